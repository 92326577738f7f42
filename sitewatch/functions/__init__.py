"""Column expressions shared by every job (all JVM-side, no Python per row)."""

from sitewatch.functions.columns import (
    clean_sensor_key,
    day_key,
    day_of,
    day_start,
    epoch_millis,
    from_epoch_millis,
    parse_reading_time,
    round2,
    round2_decimal,
    series_label,
    exact,
)

__all__ = [
    "clean_sensor_key",
    "day_key",
    "day_of",
    "day_start",
    "epoch_millis",
    "exact",
    "from_epoch_millis",
    "parse_reading_time",
    "round2",
    "round2_decimal",
    "series_label",
]
