"""Small helpers shared by the operators of this package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barriopulse.workspace import new_run_folder

#: A word is a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ASCII_SPACE = " \t\n\x0b\x0c\r"
#: Up to so many rows of a few numbers are sent to all tasks rather than shuffling the texts.
MAX_BROADCAST_ROWS = 1_000_000


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh table in the shared run folder and read it back.

    Later steps then survive a lost executor without repeating the work, and
    Spark plans them with the table's real size.
    """
    folder = new_run_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def broadcast_if_few(numbers: DataFrame) -> DataFrame:
    """``numbers``, a stored table of a few numeric columns, marked for broadcasting if its counted rows are few."""
    return F.broadcast(numbers) if numbers.count() <= MAX_BROADCAST_ROWS else numbers


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, or the first of _name, __name and so on that no column of ``df`` has."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN)).cast("long")


def uniform(*parts: Column) -> Column:
    """A number in [0, 1) that depends on the values alone, so that reruns and retries agree."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))
