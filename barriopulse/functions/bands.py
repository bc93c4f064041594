"""Age band of a user."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barriopulse.settings import AGE_BAND_LABELS, AGE_BAND_LIMITS


def age_band(age: Column | str, limits: tuple[int, int] = AGE_BAND_LIMITS) -> Column:
    """``Joven`` up to the first limit, ``Adulto`` up to the second, else ``Senior``; null stays null."""
    a = F.col(age) if isinstance(age, str) else age
    young, adult, senior = AGE_BAND_LABELS
    return (
        F.when(a.isNull(), F.lit(None).cast("string"))
        .when(a <= limits[0], young)
        .when(a <= limits[1], adult)
        .otherwise(senior)
    )
