"""Tunable parameters of the pipeline, with defaults that match the data contract."""

from __future__ import annotations

from dataclasses import dataclass, field

# Payload fields that must be non-null for a ping to be usable.
REQUIRED_FIELDS = ("event_id", "user_id", "timestamp", "latitude", "longitude")

# Inclusive validation box of the city, in WGS84 degrees.
CITY_LAT_RANGE = (-34.70, -34.53)
CITY_LON_RANGE = (-58.53, -58.35)

# Upper age limits of the two younger bands: up to 30 "Joven", up to 55 "Adulto", else "Senior".
AGE_BAND_LIMITS = (30, 55)
AGE_BAND_LABELS = ("Joven", "Adulto", "Senior")

# Night hours (22:00-05:59) and weekend days used by the campaign rules.
NIGHT_HOURS = (22, 23, 0, 1, 2, 3, 4, 5)
WEEKEND_DAYS = ("Saturday", "Sunday")


@dataclass(frozen=True)
class PipelineSettings:
    """Everything a run may want to change, in one immutable object."""

    required_fields: tuple[str, ...] = REQUIRED_FIELDS
    lat_range: tuple[float, float] = CITY_LAT_RANGE
    lon_range: tuple[float, float] = CITY_LON_RANGE
    age_limits: tuple[int, int] = AGE_BAND_LIMITS
    time_zone: str = "UTC"
    rule_threshold: int = 1
    night_hours: tuple[int, ...] = NIGHT_HOURS
    weekend_days: tuple[str, ...] = WEEKEND_DAYS
    # Grid cell edge, in degrees, of the spatial index used to locate points.
    cell_size: float = 0.01
    # Largest zone index (estimated bytes) that is broadcast to every task.
    max_broadcast_bytes: int = 64 * 1024 * 1024
    # Largest user export (rows) that is broadcast to every task.
    max_broadcast_rows: int = 500_000
    # Salt buckets used when a join side is too large to broadcast.
    salt_buckets: int = 16
    table_format: str = "parquet"
    extra_write_options: dict = field(default_factory=dict)
