"""The daily results of one set of readings and one catalog.

Each result is a lazily built DataFrame, built once per ``DailyResults``.
Results that several outputs share come from one pass: the rollup holds the
daily averages and sums of all sensors, the device totals hold both
resources, and the leaks join both resources at once, so a query that needs
several of them does not recompute the late filter per output.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewatch.operators import balance, daily, lateness

FLAG_INPUT = ["site", "sensor", "seq", "ts", "value"]


def interval_readings(readings: DataFrame) -> DataFrame:
    """Readings of the 15-minute feed."""
    return readings.where(F.col("feed") == "min15").select(*FLAG_INPUT)


class DailyResults:
    """Every daily result derived from ``readings`` and ``catalog``.

    ``readings`` may hold copies of a record; they are removed where they
    would count. ``marks`` resumes the late filter from saved high-water marks.
    """

    def __init__(self, readings: DataFrame, catalog: DataFrame, marks: DataFrame | None = None, day_offset: int = 0):
        self.stored = readings
        self.catalog = catalog
        self.marks = marks
        self.day_offset = day_offset

    @cached_property
    def readings(self) -> DataFrame:
        return self.stored.distinct()

    @cached_property
    def flagged(self) -> DataFrame:
        return lateness.flag_late(interval_readings(self.readings), marks=self.marks)

    @cached_property
    def rollup(self) -> DataFrame:
        return daily.daily_rollup(self.flagged, self.catalog)

    @cached_property
    def avg(self) -> DataFrame:
        return daily.daily_avg(self.flagged, self.catalog, self.rollup)

    @cached_property
    def sums(self) -> DataFrame:
        return daily.daily_sum(self.flagged, self.catalog, self.rollup)

    @cached_property
    def aggregates(self) -> DataFrame:
        return daily.daily_aggregates_of(self.rollup)

    @cached_property
    def maxima(self) -> DataFrame:
        # Neither a maximum nor the admission to a day changes with copies.
        return daily.daily_max(daily.meter_readings(self.stored, self.catalog))

    @cached_property
    def diffs(self) -> DataFrame:
        return daily.daily_diff(self.maxima)

    @cached_property
    def deltas(self) -> DataFrame:
        return balance.meter_deltas(self.diffs, self.catalog)

    @cached_property
    def totals(self) -> DataFrame:
        return balance.device_totals(self.sums, self.catalog)

    @cached_property
    def energy(self) -> DataFrame:
        return balance.energy_device_total(self.totals)

    @cached_property
    def water(self) -> DataFrame:
        return balance.water_device_total(self.totals)

    @cached_property
    def complete(self) -> DataFrame:
        return balance.complete_days(self.totals)

    @cached_property
    def leaks(self) -> DataFrame:
        return balance.leaks(self.deltas, self.complete, self.day_offset)

    @cached_property
    def moves(self) -> DataFrame:
        return daily.running_moves(daily.motion_events(self.readings))
