"""Energy and water balance: what each meter measured against what the devices
behind it reported, per site and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewatch.functions import round2, round2_decimal
from sitewatch.operators.catalog import DEVICE, ENERGY, METER, RESOURCES, WATER, sensors_with

TOTAL_COLUMNS = ["site", "day", "total", "n_devices", "expected"]
LEAK_COLUMNS = ["site", "resource", "day", "leak"]


def device_totals(sums: DataFrame, catalog: DataFrame) -> DataFrame:
    """Daily device total per site and resource (energy and water in one
    pass): the already rounded daily sums added and rounded again, with how
    many devices reported and how many the catalog lists."""
    devices = sensors_with(catalog, role=DEVICE).where(F.col("resource").isin(*RESOURCES))
    expected = devices.groupBy("site", "resource").agg(F.count(F.lit(1)).alias("expected"))
    totals = (
        sums.join(devices.select("site", "sensor", "resource"), ["site", "sensor"], "inner")
        .groupBy("site", "resource", "day")
        .agg(
            F.sum(F.col("total").cast("decimal(30,6)")).alias("_sum"),
            F.count(F.lit(1)).alias("n_devices"),
        )
    )
    return totals.join(expected, ["site", "resource"], "left").select(
        "site",
        "resource",
        "day",
        round2_decimal("_sum").alias("total"),
        "n_devices",
        F.coalesce(F.col("expected"), F.lit(0)).cast("bigint").alias("expected"),
    )


def device_total(totals: DataFrame, resource: str) -> DataFrame:
    """One resource's rows of ``device_totals``."""
    return totals.where(F.col("resource") == resource).select(*TOTAL_COLUMNS)


def energy_device_total(totals: DataFrame) -> DataFrame:
    """Daily total of the energy devices per site."""
    return device_total(totals, ENERGY)


def water_device_total(totals: DataFrame) -> DataFrame:
    """Daily total of the water devices per site."""
    return device_total(totals, WATER)


def complete_days(totals: DataFrame) -> DataFrame:
    """Device totals of the days on which every catalog device reported.

    One reading makes a device present; a silent device removes the day.
    """
    return totals.where(F.col("n_devices") == F.col("expected")).select(
        "site", "resource", "day", "total", "n_devices"
    )


def meter_deltas(diffs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Meter differences keyed by site, resource and day; two meters of one
    resource at a site add up."""
    meters = sensors_with(catalog, role=METER).where(F.col("resource").isin(*RESOURCES))
    return (
        diffs.join(meters.select("site", "sensor", "resource"), ["site", "sensor"], "inner")
        .groupBy("site", "resource", "day")
        .agg(F.sum("delta").alias("delta"))
    )


def leaks(deltas: DataFrame, complete: DataFrame, day_offset: int = 0) -> DataFrame:
    """Unaccounted use per site, resource and day: the meter delta of day
    D + ``day_offset`` minus the complete device total of day D, rounded to 2
    places (ties to even on the exact value). May be negative.

    Both sides hold one row per (site, resource, day), so the join never
    multiplies rows, and both resources are matched in one join. With
    ``day_offset=1`` it serves meters read at midnight, which report the day
    before.
    """
    m = deltas.select("site", "resource", F.date_sub(F.col("day"), int(day_offset)).alias("day"), "delta")
    d = complete.select("site", "resource", "day", "total")
    return m.join(d, ["site", "resource", "day"], "inner").select(
        "site", "resource", "day", round2(F.col("delta") - F.col("total")).alias("leak")
    )


def leak(deltas: DataFrame, complete: DataFrame, resource: str, day_offset: int = 0) -> DataFrame:
    """One resource's leaks."""
    return leaks(deltas, complete, day_offset).where(F.col("resource") == resource)
