"""Column functions on small hand-made rows, including malformed ones."""

import datetime as dt
import math

from pyspark.sql import functions as F

from barriopulse.functions.bands import age_band
from barriopulse.functions.timefields import local_date, local_hour, parse_instant, weekday_name
from barriopulse.operators.bronze import decode_events, to_bronze
from barriopulse.operators.dedup import dedup_events

UTC = dt.timezone.utc


def _envelope(spark, values):
    rows = [(i, i, v, dt.datetime(2026, 8, 3, 12, 0, tzinfo=UTC)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "partition int, offset bigint, value binary, timestamp timestamp")


def test_decode_tolerates_any_payload(spark):
    values = [
        b'{"event_id": "a", "latitude": "-34.6", "longitude": -58.4}',
        b'{"Event_ID": "x", "latitude": NaN}',
        b"[]",
        b"null",
        b"{bad",
        b"",
        None,
        b"{}",
        b'{"event_id": "\xff\xfe", "latitude": 1}',
        b'{"event_id": " USR_1 ", "user_id": "usr_00012", "device_type": null, "extra": [1, 2]}',
    ]
    rows = {r["offset"]: r for r in decode_events(_envelope(spark, values), ("offset",)).collect()}
    assert rows[0]["event_id"] == "a" and rows[0]["latitude"] is None and rows[0]["longitude"] == -58.4
    assert rows[1]["event_id"] is None and math.isnan(rows[1]["latitude"])
    for i in (2, 3, 4, 5, 6, 7, 8):
        assert all(rows[i][c] is None for c in ("event_id", "user_id", "timestamp", "latitude", "longitude")), i
    assert rows[9]["event_id"] == " USR_1 " and rows[9]["user_id"] == "usr_00012"
    assert rows[0]["kafka_timestamp"] == dt.datetime(2026, 8, 3, 12, 0, tzinfo=UTC).astimezone().replace(tzinfo=None)


def test_parse_instant_accepts_only_iso_with_offset(spark):
    texts = {
        "2026-08-08T22:30:00-03:00": dt.datetime(2026, 8, 9, 1, 30),
        "2026-08-08T22:30:00Z": dt.datetime(2026, 8, 8, 22, 30),
        "2026-08-08T22:30:00.5+00:00": dt.datetime(2026, 8, 8, 22, 30, 0, 500000),
        "1970-01-01T00:00:00+00:00": dt.datetime(1970, 1, 1),
        "2026-13-01T00:00:00Z": None,
        "2026-08-08T99:00:00Z": None,
        "2026-08-08T22:30:00": None,
        "2026-08-08 22:30:00Z": None,
        "31/08/2026 10:00": None,
        "2026-08-08T22:30:00.1234567Z": None,
        "not-a-time": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", F.unix_micros(parse_instant("t")).alias("us")
    )
    for row in df.collect():
        want = texts[row["t"]]
        got = None if row["us"] is None else dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=row["us"])
        assert got == want, row["t"]


def test_calendar_parts_follow_utc_not_session(spark):
    df = spark.createDataFrame([("2026-08-08T22:30:00-03:00",), (None,)], "t string").select(parse_instant("t").alias("ts"))
    out = df.select(
        local_date("ts").alias("d"), local_hour("ts").alias("h"), weekday_name(local_date("ts")).alias("w")
    ).collect()
    assert (out[0]["d"], out[0]["h"], out[0]["w"]) == (dt.date(2026, 8, 9), 1, "Sunday")
    assert (out[1]["d"], out[1]["h"], out[1]["w"]) == (None, None, None)
    ba = df.select(local_hour("ts", "America/Argentina/Buenos_Aires").alias("h")).first()["h"]
    assert ba == 22


def test_age_band_limits(spark):
    df = spark.createDataFrame([(a,) for a in (3, 30, 31, 55, 56, 112, None)], "edad int")
    got = [r["b"] for r in df.select(age_band("edad").alias("b")).collect()]
    assert got == ["Joven", "Joven", "Adulto", "Adulto", "Senior", "Senior", None]


def test_dedup_keeps_earliest_arrival_then_smallest_columns(spark):
    t0 = dt.datetime(2026, 8, 3, 12, 0, tzinfo=UTC)
    payload = lambda lat, ver: (
        '{"event_id": "e1", "user_id": "u", "timestamp": "2026-08-03T12:00:00Z", '
        f'"latitude": {lat}, "longitude": -58.4, "device_type": "iOS", "app_version": "{ver}"}}'
    ).encode()
    rows = [
        (0, 0, payload(-34.61, "3.2.1"), t0 + dt.timedelta(minutes=5)),
        (0, 1, payload(-34.62, "3.3.0"), t0),
        (0, 2, payload(-34.60, "3.3.0"), t0),
    ]
    env = spark.createDataFrame(rows, "partition int, offset bigint, value binary, timestamp timestamp")
    kept = dedup_events(to_bronze(env)).collect()
    assert len(kept) == 1 and kept[0]["latitude"] == -34.62
