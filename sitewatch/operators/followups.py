"""Reports that follow up on the daily results: energy used in empty buildings, leaks
balanced over several days, alerts on leaks, and sensors that the catalog does not know."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitewatch.functions import round2
from sitewatch.functions.columns import exact, round2_decimal
from sitewatch.operators import lateness
from sitewatch.operators.catalog import DEVICE, ENERGY, METER, RESOURCES, SUM, clean_catalog, sensors_with

#: Leaks above these figures raise an alert.
LEAK_LIMITS = {"Energy_leak": 32_000.0, "Water_leak": 70.0}


def energy_without_presence(flagged: DataFrame, motion: DataFrame, catalog: DataFrame, quiet_seconds: int = 3600) -> DataFrame:
    """Daily energy of each site's devices, and the part used with no motion near in time.

    A reading is idle if no motion event lies within ``quiet_seconds`` before or after it.
    Time is cut into slots of that length: an event in a reading's own slot is near
    enough, and of the slots beside it only the last or first event matters, so readings
    meet one row per slot instead of all events.
    """
    width = int(quiet_seconds) * 1_000_000
    slot = lambda ts: F.floor(F.unix_micros(ts) / F.lit(width))
    devices = sensors_with(catalog, role=DEVICE, aggregate=SUM).where(F.col("resource") == ENERGY).select("site", "sensor", "aggregate")
    used = (
        lateness.accepted(flagged).join(devices, ["site", "sensor"], "inner")
        .where(lateness.admitted(lateness.grace_days_for("aggregate")) & F.col("value").isNotNull())
        .select("site", "ts", exact("value").alias("value"), slot("ts").alias("slot"))
    )
    events = motion.where(F.col("ts").isNotNull()).groupBy("site", slot("ts").alias("slot")).agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    beside = F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1)))
    near = (
        events.select("site", "slot", "first", "last", beside.alias("to"))
        .groupBy("site", (F.col("slot") + F.col("to")).alias("slot"))
        .agg(
            F.max(F.col("to") == 0).alias("within"),
            F.max(F.when(F.col("to") == 1, F.col("last"))).alias("before"),
            F.min(F.when(F.col("to") == -1, F.col("first"))).alias("after"),
        )
    )
    at = F.unix_micros("ts")
    present = F.col("within") | (at - F.unix_micros("before") <= width) | (F.unix_micros("after") - at <= width)
    idle = F.when(F.coalesce(present, F.lit(False)), F.lit(0)).otherwise(F.col("value"))
    days = used.join(near, ["site", "slot"], "left").groupBy("site", F.to_date("ts").alias("day")).agg(F.sum("value").alias("u"), F.sum(idle).alias("i"))
    share = F.when(F.col("u") != 0, F.col("i").cast("double") / F.col("u").cast("double"))
    return days.select("site", "day", round2_decimal("u").alias("used"), round2_decimal("i").alias("idle"), share.alias("idle_share"))


def recovered_leaks(maxima: DataFrame, complete: DataFrame, catalog: DataFrame) -> DataFrame:
    """Leaks over the whole time between two days on which every meter was read.

    Covers what single days cannot: periods of several days, and days on which a meter
    was replaced and counts from zero. ``device_use`` and ``leak`` are null unless all
    devices reported on each day.
    """
    meters = sensors_with(catalog, role=METER).where(F.col("resource").isin(*RESOURCES)).select("site", "sensor", "resource")
    listed = meters.groupBy("site", "resource").agg(F.count(F.lit(1)).alias("listed"))
    of_meter = Window.partitionBy("site", "sensor").orderBy("day")
    value = exact("max_value")
    moved = value - F.lag(value).over(of_meter)
    steps = maxima.select("site", "sensor", "day", F.when(moved < 0, value).otherwise(moved).alias("step"), F.coalesce(moved < 0, F.lit(False)).alias("replaced"))
    read = (
        steps.join(meters, ["site", "sensor"], "inner")
        .groupBy("site", "resource", "day")
        .agg(F.sum("step").alias("step"), F.max("replaced").alias("replaced"), F.count(F.lit(1)).alias("n"))
        .join(listed, ["site", "resource"], "inner")
        .withColumn("whole", F.col("n") == F.col("listed"))
    )
    days = read.join(complete.select("site", "resource", "day", exact("total").alias("total")), ["site", "resource", "day"], "full")
    # One row per site, resource and day, so each window holds the days of one balance.
    onward = Window.partitionBy("site", "resource").orderBy("day").rowsBetween(0, Window.unboundedFollowing)
    periods = (
        days.withColumn("last_day", F.min(F.when(F.col("whole"), F.col("day"))).over(onward))
        .where(F.col("last_day").isNotNull())
        .groupBy("site", "resource", "last_day")
        .agg(F.sum("step").alias("meter_use"), F.sum("total").alias("total"), F.count("total").alias("n_total"), F.coalesce(F.max("replaced"), F.lit(False)).alias("replaced"))
    )
    before = F.lag("last_day").over(Window.partitionBy("site", "resource").orderBy("last_day"))
    periods = periods.withColumn("first_day", F.date_add(before, 1)).where(F.col("first_day").isNotNull())
    length = F.date_diff("last_day", "first_day") + 1
    device_use = F.when(F.col("n_total") == length, F.col("total").cast("double"))
    return (
        periods.where((length > 1) | F.col("replaced"))
        .select("site", "resource", "first_day", "last_day", F.col("meter_use").cast("double").alias("meter_use"), device_use.alias("device_use"), "replaced")
        .withColumn("leak", round2(F.col("meter_use") - F.col("device_use")))
        .select("site", "resource", "first_day", "last_day", "meter_use", "device_use", "leak", "replaced")
    )


def leak_notices(points: DataFrame, limits: dict[str, float] | None = None) -> DataFrame:
    """A notice when a site's stored leak rises above its limit, and one when it is back.

    ``since`` is when the alert began and ``peak`` the greatest leak since then. Each
    series has one leak a day, so its window stays small.
    """
    limit = F.create_map(*[F.lit(x) for kv in (limits or LEAK_LIMITS).items() for x in kv])
    write = F.struct("batch_id", "value")
    leaks = (
        points.where((F.col("field") == "leak") & F.col("measurement").isin(*(limits or LEAK_LIMITS)) & F.col("time").isNotNull())
        .groupBy("site", "measurement", "time")
        .agg(F.max(write)["value"].alias("leak"))
    )
    series = Window.partitionBy("site", "measurement").orderBy("time")
    above = F.col("leak") > limit[F.col("measurement")]
    was = F.coalesce(F.lag("above").over(series), F.lit(False))
    # The point that resolves an alert still belongs to it.
    number = F.sum((F.col("above") & ~F.col("was")).cast("int")).over(series)
    alert = Window.partitionBy("site", "measurement", "alert").orderBy("time")
    return (
        leaks.withColumn("above", above).withColumn("was", was).withColumn("alert", number)
        .withColumn("since", F.min("time").over(alert)).withColumn("peak", F.max("leak").over(alert))
        .where(F.col("above") != F.col("was"))
        .select("site", "measurement", "time", F.when(F.col("above"), "firing").otherwise("resolved").alias("status"), "leak", "since", "peak")
    )


def notice_texts(notices: DataFrame) -> DataFrame:
    """One message per time: numbers of firing and resolved alerts, then the alerts, firing ones first."""
    line = F.format_string("%s: site %s %s, leak %.2f, peak %.2f", "status", F.col("site").cast("string"), "measurement", "leak", "peak")
    g = notices.groupBy("time").agg(F.count_if(F.col("status") == "firing").alias("f"), F.count_if(F.col("status") == "resolved").alias("r"), F.sort_array(F.collect_list(line)).alias("lines"))
    return g.select("time", F.concat(F.format_string("%d firing, %d resolved\n", "f", "r"), F.array_join("lines", "\n")).alias("message"))


def _plain(name) -> Column:
    """A sensor name without case and surrounding white space."""
    return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))


def unmatched_sensors(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sensors that only send or are only listed, at sites that send anything.

    ``misspelled`` ones equal a listed name but for case and white space (``meant``).
    """
    sent = readings.groupBy("site", "sensor").agg(F.count(F.lit(1)).alias("readings"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    listed = clean_catalog(catalog).select("site", "sensor").distinct().join(sent.select("site").distinct(), "site", "left_semi")
    meant = listed.groupBy("site", _plain("sensor").alias("plain")).agg(F.min("sensor").alias("meant"))
    unknown = sent.join(listed, ["site", "sensor"], "left_anti").withColumn("plain", _plain("sensor")).join(meant, ["site", "plain"], "left")
    finding = F.when(F.col("meant").isNotNull(), "misspelled").otherwise("unlisted")
    columns = ["site", "sensor", "finding", "meant", "readings", "first_ts", "last_ts"]
    silent = listed.join(sent, ["site", "sensor"], "left_anti").select(
        "site", "sensor", F.lit("silent").alias("finding"), F.lit(None).cast("string").alias("meant"), F.lit(0).cast("bigint").alias("readings"),
        F.lit(None).cast("timestamp").alias("first_ts"), F.lit(None).cast("timestamp").alias("last_ts"),
    )
    return unknown.withColumn("finding", finding).select(*columns).unionByName(silent)
