"""Event-time parsing and calendar parts that do not depend on the session time zone.

Calendar parts are computed from the instant's microseconds after shifting it to
the requested zone, so the same row gives the same parts whatever
``spark.sql.session.timeZone`` the caller runs with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time with a mandatory zone designator and an optional 1-6 digit fraction.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})\z"

# English weekday names in the order of Spark's dayofweek() (Sunday first).
WEEKDAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(text: Column | str) -> Column:
    """UTC instant written in ``text``, or null when the text is not a valid ISO instant.

    The layout is checked first, so text without an offset (which a cast would read
    in the session zone) or with another layout never yields a value; impossible
    dates and times become null through ``try_cast`` instead of failing the job.
    """
    t = _col(text)
    return F.when(t.rlike(ISO_INSTANT_PATTERN), t.try_cast("timestamp"))


def local_micros(ts: Column | str, time_zone: str = "UTC") -> Column:
    """Wall-clock microseconds of an instant in ``time_zone``, counted from 1970-01-01 00:00."""
    t = _col(ts)
    if time_zone.upper() not in ("UTC", "Z", "+00:00", "GMT"):
        t = F.from_utc_timestamp(t, time_zone)
    return F.unix_micros(t)


def local_date(ts: Column | str, time_zone: str = "UTC") -> Column:
    micros = local_micros(ts, time_zone)
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def local_hour(ts: Column | str, time_zone: str = "UTC") -> Column:
    micros = local_micros(ts, time_zone)
    return F.floor(F.pmod(micros, F.lit(_MICROS_PER_DAY)) / F.lit(_MICROS_PER_HOUR)).cast("int")


def weekday_name(date: Column) -> Column:
    """Full English weekday name; null for a null date.

    ``get`` is used rather than ``element_at``, which returns the last element
    (not null) for a null index.
    """
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.get(names, F.dayofweek(date) - 1)
