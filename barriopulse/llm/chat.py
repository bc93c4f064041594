"""Perspective rotation of multi-party dialogues: one training sample per participant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNNAMED = "unknown"


def _header(message: Column) -> Column:
    named = F.when(message["name"].isNotNull(), F.concat(F.lit(" name="), message["name"])).otherwise("")
    return F.concat(F.lit("<|"), message["role"], named, F.lit("|>\n"))


def _rendered(message: Column) -> Column:
    return F.concat(_header(message), message["content"], F.lit("\n"))


def _spans(messages: Column) -> Column:
    """Character offsets of every message's content in the rendered text, and whether it is learned."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,learn:boolean>>").alias("spans"))

    def add(seen: Column, message: Column) -> Column:
        begin = seen["at"] + F.length(_header(message))
        end = begin + F.length(message["content"])
        span = F.struct(begin.alias("start"), end.alias("end"), (message["role"] == "assistant").alias("learn"))
        return F.struct((end + 1).alias("at"), F.concat(seen["spans"], F.array(span)).alias("spans"))

    return F.aggregate(messages, start, add, lambda seen: seen["spans"])


def rotate_perspectives(turns: DataFrame, context_roles: tuple[str, ...] = ("system",), turns_per_part: int | None = None) -> DataFrame:
    """Render every conversation once per participant.

    ``turns`` has conv_id, turn, role and text. In the sample of a participant,
    their own turns are the assistant's and everyone else's are users' with a
    name; turns of ``context_roles`` stay as they are and belong to no
    participant. Returns conv_id, part, speaker, n_turns, text (the rendered
    dialogue) and spans (where each turn's content lies in the text, in
    characters, and ``learn``: true for the speaker's own turns, the loss mask).

    Turns are ordered by turn number, then role and text, those without a number last; repeated turns are all
    rendered. Dialogues of any length stay whole, as part 0, unless ``turns_per_part`` asks for
    shorter samples: then they are cut after so many turns. Each part begins with all context turns
    of the parts before it, which ``n_turns`` includes, but not with what participants said there,
    and is rendered for those who speak in it. A null role is the participant "unknown", a null
    text is empty; turns with a null conv_id form one conversation. One of context turns alone gives no row.
    """
    role, text = F.coalesce("role", F.lit(UNNAMED)).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    said = turns.select("conv_id", "turn", role, text).withColumn("place", F.row_number().over(in_order) - 1)
    part = F.floor(F.col("place") / turns_per_part) if turns_per_part else F.lit(0).cast("long")
    parts = (
        said.groupBy("conv_id", part.alias("part"))
        .agg(F.array_sort(F.collect_list(F.struct("place", "role", "text"))).alias("said"))
        .withColumn("context", F.filter("said", lambda turn: turn["role"].isin(*context_roles)))
    )
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("earlier", F.flatten(F.collect_list("context").over(before)))
    speakers = F.array_except(F.transform("said", lambda turn: turn["role"]), F.array(*map(F.lit, context_roles)).cast("array<string>"))
    paired = parts.select("conv_id", "part", F.concat("earlier", "said").alias("said"), F.explode(speakers).alias("speaker"))

    def message(turn: Column) -> Column:
        own, context = turn["role"] == F.col("speaker"), turn["role"].isin(*context_roles)
        return F.struct(
            F.when(own, "assistant").when(context, turn["role"]).otherwise("user").alias("role"),
            F.when(~own & ~context, turn["role"]).alias("name"),
            turn["text"].alias("content"),
        )

    return paired.select("conv_id", "part", "speaker", F.transform("said", message).alias("messages")).select(
        "conv_id",
        "part",
        "speaker",
        F.size("messages").alias("n_turns"),
        F.array_join(F.transform("messages", _rendered), "").alias("text"),
        _spans(F.col("messages")).alias("spans"),
    )
