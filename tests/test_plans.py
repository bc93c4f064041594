"""Physical plans keep Silver and Gold JVM-side, without cross products or global sorts."""

import contextlib
import io

from barriopulse.jobs import audience, inputs, steps


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def test_silver_plan_is_native_and_shuffles_once(spark, small_dir):
    plan = _plan(inputs.silver(spark, small_dir))
    for op in FORBIDDEN:
        assert op not in plan, op
    # The zone index and the small user export are broadcast; only deduplication shuffles the pings.
    tree = plan.split("\n\n")[0]
    assert tree.count("BroadcastHashJoin") == 2
    assert plan.count("hashpartitioning(event_id") == 1


def test_payload_is_parsed_once(spark, small_dir):
    plan = _plan(steps.dedup_events(spark, small_dir))
    assert plan.count("from_json(") == 1


def test_gold_plans_have_no_global_sort(spark, small_dir):
    for job in (audience.metrics_by_barrio, audience.metrics_by_segment_hour, audience.campaign_recommendations):
        plan = _plan(job(spark, small_dir))
        assert "rangepartitioning" not in plan
        for op in FORBIDDEN:
            assert op not in plan, op


def test_top_k_does_not_sort_everything(spark, small_dir):
    plan = _plan(audience.top_barrio_days(spark, small_dir))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_scan_prunes_columns(spark, small_dir):
    plan = _plan(steps.locate_comuna(spark, small_dir))
    assert "ReadSchema: struct<timestamp:timestamp,topic:string,value:binary>" in plan
