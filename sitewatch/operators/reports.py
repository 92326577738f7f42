"""Reports built on the daily results: gaps, silent devices, leak rankings,
fleet-wide distributions and the per-site dashboard row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitewatch.functions import day_of, from_epoch_millis, round2, round2_decimal
from sitewatch.functions.columns import EXACT
from sitewatch.operators.catalog import AVG, DEVICE, ENERGY, METER, WATER, sensors_with
from sitewatch.operators.scan import top_k
from sitewatch.sources.feeds import number, parse_records, text


def meter_gap_report(maxima: DataFrame) -> DataFrame:
    """Missing meter days that break the day-over-day difference, with the
    readings on either side (one row per meter day, so the window is small)."""
    w = Window.partitionBy("site", "sensor").orderBy("day")
    d = maxima.select(
        "site",
        "sensor",
        "day",
        "max_value",
        F.lead("day").over(w).alias("_next"),
        F.lead("max_value").over(w).alias("_next_value"),
    )
    return d.where(F.datediff("_next", "day") > 1).select(
        "site",
        "sensor",
        F.date_add("day", 1).alias("gap_start"),
        F.date_sub("_next", 1).alias("gap_end"),
        (F.datediff("_next", "day") - 1).cast("int").alias("missing_days"),
        F.col("max_value").alias("before_value"),
        F.col("_next_value").alias("after_value"),
    )


def device_silence_report(totals: DataFrame, sums: DataFrame, catalog: DataFrame) -> DataFrame:
    """Devices that stayed silent on a day when other devices of the same
    resource at the site reported, which removed that day's leak."""
    short = totals.where(F.col("n_devices") < F.col("expected")).select("site", "resource", "day")
    devices = sensors_with(catalog, role=DEVICE).where(F.col("resource").isin(ENERGY, WATER)).select(
        "site", "resource", "sensor"
    )
    expected = short.join(devices, ["site", "resource"], "inner")
    reported = sums.select("site", "sensor", "day")
    return expected.join(reported, ["site", "sensor", "day"], "left_anti").select("site", "resource", "day", "sensor")


def top_leaking_sites(leaks: DataFrame, k: int = 10) -> DataFrame:
    """Per leak type and day, the ``k`` sites with the largest leak (ties to
    the smaller site), ranked from 1."""
    ranked = top_k(
        leaks,
        ["leak_type", "day"],
        [F.col("leak").desc(), F.col("site").asc()],
        k,
        spread="site",
    )
    return ranked.select("leak_type", "day", F.col("rank").cast("int").alias("rank"), "site", "leak")


def approx_leak_quantiles(leaks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Fleet-wide quartiles and 95th percentile of the daily leaks per leak
    type and day, from a mergeable quantile sketch (rank error about n/accuracy)."""
    q = F.percentile_approx("leak", [0.25, 0.5, 0.75, 0.95], accuracy)
    g = leaks.groupBy("leak_type", "day").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select(
        "leak_type",
        "day",
        "n",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p95"])],
    )


def approx_active_sensors(active: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct (site, sensor) pairs reporting each day,
    from a HyperLogLog++ sketch that merges map-side."""
    return (
        active.withColumn("day", day_of("ts"))
        .groupBy("day")
        .agg(F.approx_count_distinct(F.xxhash64("site", "sensor"), rsd).alias("active"))
    )


def site_daily_summary(rollup: DataFrame, deltas: DataFrame, motion: DataFrame, catalog: DataFrame) -> DataFrame:
    """One dashboard row per site and day: mean temperature, energy and water
    device totals, meter deltas, leaks and motion events.

    The daily rollup (averages and device sums), the meter deltas and the
    motion events are stacked into one long table and folded by a single
    grouping, so each input is computed once and there is no chain of outer
    joins. The leak of a day is derived in the same row: the meter delta
    minus the device total when every catalog device reported.
    """
    is_avg = F.col("aggregate") == AVG
    device = F.col("role") == DEVICE
    key = (
        F.when(is_avg, F.lit("mean"))
        .when(device & (F.col("resource") == ENERGY), F.lit("energy_devices"))
        .when(device & (F.col("resource") == WATER), F.lit("water_devices"))
    )
    exact = "decimal(30,6)"
    per_sensor = F.when(is_avg, F.bround(F.col("_sum") / F.col("n").cast("decimal(10,0)"), 2)).otherwise(
        F.bround(F.col("_sum"), 2)
    )
    none_dec = F.lit(None).cast(exact)
    none_dbl = F.lit(None).cast("double")
    long = (
        rollup.select("site", "day", key.alias("k"), per_sensor.cast(exact).alias("d"), none_dbl.alias("x"))
        .where(F.col("k").isNotNull())
        .unionByName(
            deltas.select(
                "site", "day", F.concat(F.lower("resource"), F.lit("_delta")).alias("k"), none_dec.alias("d"),
                F.col("delta").alias("x"),
            )
        )
        .unionByName(
            motion.where(F.col("ts").isNotNull()).select(
                "site", day_of("ts").alias("day"), F.lit("move").alias("k"), none_dec.alias("d"), none_dbl.alias("x")
            )
        )
    )

    def total(name):
        return F.sum(F.when(F.col("k") == name, F.col("d")))

    def count(name):
        return F.count(F.when(F.col("k") == name, 1))

    def value(name):
        return F.max(F.when(F.col("k") == name, F.col("x")))

    g = long.groupBy("site", "day").agg(
        total("mean").alias("_ms"),
        count("mean").alias("_mn"),
        total("energy_devices").alias("_es"),
        count("energy_devices").alias("_en"),
        total("water_devices").alias("_ws"),
        count("water_devices").alias("_wn"),
        value("energy_delta").alias("energy_delta"),
        value("water_delta").alias("water_delta"),
        count("move").alias("moves"),
    )
    devices = sensors_with(catalog, role=DEVICE)
    expected = devices.groupBy("site").agg(
        F.count(F.when(F.col("resource") == ENERGY, 1)).alias("_ee"),
        F.count(F.when(F.col("resource") == WATER, 1)).alias("_we"),
    )
    out = g.join(expected, "site", "left")
    energy = F.when(F.col("_en") > 0, round2_decimal("_es"))
    water = F.when(F.col("_wn") > 0, round2_decimal("_ws"))
    out = out.select(
        "*",
        F.when(F.col("_mn") > 0, round2_decimal(F.col("_ms") / F.col("_mn").cast("decimal(10,0)"))).alias("mean_temp"),
        energy.alias("energy_devices"),
        water.alias("water_devices"),
    )

    def leak(n, expected_n, delta, devices_total):
        complete = (F.col(n) > 0) & (F.col(n) == F.coalesce(F.col(expected_n), F.lit(0)))
        return F.when(complete & F.col(delta).isNotNull(), round2(F.col(delta) - F.col(devices_total)))

    return out.select(
        "site",
        "day",
        "mean_temp",
        "energy_devices",
        "water_devices",
        "energy_delta",
        "water_delta",
        leak("_en", "_ee", "energy_delta", "energy_devices").alias("energy_leak"),
        leak("_wn", "_we", "water_delta", "water_devices").alias("water_leak"),
        F.col("moves").cast("bigint").alias("moves"),
    )


# Feeds a leak follows from: catalog role, name, date and number of their records.
LEAK_GROUNDS = {
    "aggDayDiff": (METER, "sensorName", "diffDate", "currentValue"),
    "aggDay15min": (DEVICE, "sensorName", "aggregationDate", "sum"),
}


def _latest_figures(records: DataFrame, topic: str, name: str, date: str, figure: str) -> DataFrame:
    """(site, name, day, figure) of one feed, the message that arrived last winning each day."""
    rows = records.where(F.col("topic") == topic).select(
        "site",
        text(name).alias("name"),
        F.to_date(from_epoch_millis(number(date).cast("bigint"))).alias("day"),
        number(figure).alias("figure"),
        F.struct("timestamp", "partition", "offset").alias("arrival"),
    )
    whole = rows.where(F.col("name").isNotNull() & F.col("day").isNotNull() & F.col("figure").isNotNull())
    return whole.groupBy("site", "name", "day").agg(F.max_by("figure", "arrival").alias("figure"))


def audit_leaks(feed_messages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each published leak beside the one expected from the published meter
    differences and device sums.

    A leak is expected where a meter of the resource has a difference and every
    device a sum. One row per site, leak type and day with either; ``agrees``
    only if both are there and equal at two decimals.
    """
    records = parse_records(feed_messages.where(F.col("topic").isin("leaks", *LEAK_GROUNDS)))
    sides = []
    for topic, (role, *fields) in LEAK_GROUNDS.items():
        sensors = sensors_with(catalog, role=role).where(F.col("resource").isNotNull()).select("site", F.col("sensor").alias("name"), "resource")
        found = _latest_figures(records, topic, *fields).join(sensors, ["site", "name"], "inner")
        sides.append(found.groupBy("site", "resource", "day").agg(F.sum(F.col("figure").try_cast(EXACT)).alias(role), F.count(F.lit(1)).alias(f"n_{role}")))
    listed = sensors_with(catalog, role=DEVICE).groupBy("site", "resource").agg(F.count(F.lit(1)).alias("listed"))
    expected = (
        sides[0].join(sides[1], ["site", "resource", "day"], "inner")
        .join(listed, ["site", "resource"], "inner")
        .where(F.col(f"n_{DEVICE}") == F.col("listed"))
        .select("site", F.col("resource").alias("leak_type"), "day", round2_decimal(F.col(METER) - F.col(DEVICE)).alias("expected"))
    )
    published = _latest_figures(records, "leaks", "leakType", "leakDate", "leak").select(
        "site", F.col("name").alias("leak_type"), "day", F.col("figure").alias("published")
    )
    return published.join(expected, ["site", "leak_type", "day"], "full").where(
        F.col("published").isNotNull() | F.col("expected").isNotNull()
    ).select(
        "site", "leak_type", "day", "published", "expected",
        F.coalesce(round2(F.col("published")) == F.col("expected"), F.lit(False)).alias("agrees"),
    )
