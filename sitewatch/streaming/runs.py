"""Running the streaming stages: replaying stored tables through them and
reading their results back.

A stage is a streaming query writing Parquet with its own checkpoint below a
run folder; the next stage reads that folder as a file stream. Stages are run
with ``availableNow``, so each run processes what has arrived and stops, and
the next run resumes from the checkpoint: a replay in several slices is a
sequence of restarts. The file sink commits each micro-batch atomically, so a
restarted or retried stage never writes a batch twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from sitewatch.operators import series
from sitewatch.session import new_run_dir, prepare
from sitewatch.sources import commits, feeds, tables
from sitewatch.streaming import batches, stages

DEFAULT_SLICES = 3


class StreamRun:
    """The folders and queries of one run of streaming stages.

    ``trigger`` (for example '1 minute') keeps every stage running; without it a stage
    processes what is there and stops.
    """

    def __init__(self, spark: SparkSession, root: str, trigger: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.trigger = trigger
        self.started: list[StreamingQuery] = []
        self._schemas: dict[str, StructType] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def source(self, name: str, schema: str) -> DataFrame:
        """A stage's output (or a landing folder) as a file stream."""
        return self.spark.readStream.schema(schema).parquet(self.path(name))

    def rows_source(self, name: str, schema: str) -> DataFrame:
        """The rows of a stage that works by whole micro-batches, as a file stream."""
        return self.source(f"{name}/batches/*/rows", schema)

    def table(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """A stage's output as it stands, read through the sink's commit log.
        ``schema`` is needed where another process ran the stage."""
        if commits.exists(self.spark, f"{self.path(name)}/batches"):
            return self.rows(name, schema)
        schema = schema or self._schemas[name]
        if not commits.exists(self.spark, self.path(name)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(name))

    def rows(self, name: str, schema: str) -> DataFrame:
        """The rows of a stage that works by whole micro-batches, as they stand."""
        return batches.results(self.spark, self.path(name), "rows", schema)

    def _go(self, name: str, writer: DataStreamWriter) -> None:
        writer = writer.option("checkpointLocation", self.path(f"_checkpoints/{name}"))
        if self.trigger is not None:
            q = writer.trigger(processingTime=self.trigger).queryName(f"sitewatch_{name}").start()
            # The next stage reads what this one has written, so wait for its first batch.
            while not q.recentProgress:
                if q.awaitTermination(1):
                    raise RuntimeError(f"{q.name} stopped: {q.exception()}")
            self.started.append(q)
            return
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"stage {name} failed: {q.exception()}")

    def run(self, name: str, df: DataFrame) -> None:
        """Run a stage that adds rows to its output folder."""
        self._schemas[name] = df.schema
        self._go(name, df.writeStream.format("parquet").option("path", self.path(name)).outputMode("append"))

    def run_batches(self, name: str, df: DataFrame, write: Callable[[DataFrame, int], None]) -> None:
        """Run a stage whose micro-batches are written by ``write(df, batch_id)``,
        which must be idempotent per batch id."""
        self._go(name, df.writeStream.foreachBatch(write))

    def run_step(self, name: str, df: DataFrame, step: batches.Step) -> None:
        """Run a stage that keeps its state in tables (see ``streaming.batches``)."""
        self.run_batches(name, df, lambda batch, number: batches.run_batch(self.path(name), step, batch, number))


def slice_by_position(df: DataFrame, order: str, slices: int, folder: str) -> DataFrame:
    """Number every row's slice (0..slices-1) by its position in ``order``
    within its site, so replaying slice after slice keeps each site's
    arrival order. The range of each site is written to ``folder``: once its
    size is known, a small table is joined without a shuffle of the rows."""
    bounds = df.groupBy("site").agg(F.min(order).alias("_lo"), F.max(order).alias("_hi"))
    bounds.write.parquet(folder)
    bounds = df.sparkSession.read.schema(bounds.schema).parquet(folder)
    span = F.col("_hi") - F.col("_lo") + F.lit(1)
    pos = F.floor((F.col(order) - F.col("_lo")) * F.lit(slices) / span)
    return df.join(bounds, "site").withColumn("_slice", pos.cast("int")).drop("_lo", "_hi")


def slice_by_time(df: DataFrame, ts: str, slices: int) -> DataFrame:
    """Number every row's slice by its broker time over the whole table, so
    all sites advance together (and a shared watermark drops nothing). Only
    the table's first and last broker time reach the driver."""
    ms = F.unix_millis(F.col(ts))
    lo, hi = df.agg(F.min(ms), F.max(ms)).first()
    lo, hi = (0, 0) if lo is None else (int(lo), int(hi))
    pos = F.floor((ms - F.lit(lo)) * F.lit(slices) / F.lit(hi - lo + 1))
    return df.withColumn("_slice", pos.cast("int"))


def replay(run: StreamRun, landing: str, sliced: DataFrame, slices: int, after_each: Callable[[], None]) -> None:
    """Land the table slice by slice, running the stages after each slice.

    Slices are told apart row by row, so another scan for each costs less than
    a sorted copy of the table. With fewer ``slices`` than the table has, the
    replay stops part-way.
    """
    for k in range(slices):
        sliced.where(F.col("_slice") == k).drop("_slice").write.mode("append").parquet(run.path(landing))
        after_each()


def readings_run(spark: SparkSession, folder: str, name: str, slices: int):
    prepare(spark)
    run = StreamRun(spark, new_run_dir(spark, name))
    # Copies stay: they land in one slice, and every stage removes them where they would count.
    readings = tables.table(spark, folder, tables.READINGS).select(*stages.READINGS_COLUMNS)
    return run, slice_by_position(readings, "seq", slices, run.path("_bounds"))


def _readings_stream(run: StreamRun) -> DataFrame:
    return run.source("landing", stages.READINGS_SCHEMA)


def stream_flag_late(spark: SparkSession, folder: str, slices: int = DEFAULT_SLICES) -> DataFrame:
    """Late flags computed by the streaming stage over a sliced replay."""
    run, sliced = readings_run(spark, folder, "stream-flag-late", slices)
    replay(run, "landing", sliced, slices, lambda: run.run_step("flagged", _readings_stream(run), batches.flag_step()))
    return run.rows("flagged", stages.flagged_schema())


def stream_late_rate(spark: SparkSession, folder: str, slices: int = DEFAULT_SLICES) -> DataFrame:
    """Late rates of each site's passed days, with every correction applied."""
    run, sliced = readings_run(spark, folder, "stream-late-rate", slices)
    replay(run, "landing", sliced, slices, lambda: run.run_step("rates", _readings_stream(run), batches.late_rate_step))
    return batches.latest_rates(run.rows("rates", batches.RATE_SCHEMA))


def stream_running_moves(spark: SparkSession, folder: str, slices: int = DEFAULT_SLICES) -> DataFrame:
    """Running motion counts computed by the streaming stage."""
    run, sliced = readings_run(spark, folder, "stream-moves", slices)
    replay(run, "landing", sliced, slices, lambda: run.run_step("moves", _readings_stream(run), batches.moves_step()))
    return run.rows("moves", stages.moves_schema()).select("site", "seq", "ts", "total_moves")


def _flag(run: StreamRun) -> None:
    run.run_step("flagged", _readings_stream(run), batches.flag_step())


def _windows(run: StreamRun, catalog: DataFrame, order: list[str] = stages.SEQ_ORDER) -> None:
    run.run_step("aggregates", run.rows_source("flagged", stages.flagged_schema(order)), batches.windows_step(catalog))


def stream_daily_windows(spark: SparkSession, folder: str, slices: int = DEFAULT_SLICES) -> DataFrame:
    """Daily averages and sums emitted once their window closes."""
    run, sliced = readings_run(spark, folder, "stream-windows", slices)
    catalog = tables.catalog(spark, folder)

    def stages_once():
        _flag(run)
        _windows(run, catalog)

    replay(run, "landing", sliced, slices, stages_once)
    return run.rows("aggregates", stages.AGGREGATE_SCHEMA)


def _meter_days(spark: SparkSession, folder: str, name: str, slices: int) -> DataFrame:
    run, sliced = readings_run(spark, folder, name, slices)
    catalog = tables.catalog(spark, folder)
    replay(run, "landing", sliced, slices, lambda: run.run_step("meter_days", _readings_stream(run), batches.meter_step(catalog)))
    return run.rows("meter_days", stages.METER_SCHEMA)


def stream_daily_max(spark: SparkSession, folder: str, slices: int = DEFAULT_SLICES) -> DataFrame:
    """Daily meter maxima emitted once per closed day."""
    d = _meter_days(spark, folder, "stream-max", slices)
    return d.where(F.col("record") == "max").select("site", "sensor", "day", "max_value", "last_ts")


def stream_daily_diff(spark: SparkSession, folder: str, slices: int = DEFAULT_SLICES) -> DataFrame:
    """Day-over-day meter differences kept in keyed state."""
    d = _meter_days(spark, folder, "stream-diff", slices)
    return d.where(F.col("record") == "diff").select("site", "sensor", "day", "reading", "delta", "last_ts")


def daily_stages(run: StreamRun, catalog: DataFrame) -> None:
    """Late flags, daily averages and sums, and daily meter figures of what has landed."""
    _flag(run)
    _windows(run, catalog)
    run.run_step("meter_days", _readings_stream(run), batches.meter_step(catalog))


def stream_leak_join(spark: SparkSession, folder: str, slices: int = DEFAULT_SLICES) -> DataFrame:
    """Leaks joined continuously from closed meter deltas and closed device sums."""
    run, sliced = readings_run(spark, folder, "stream-leaks", slices)
    catalog = tables.catalog(spark, folder)

    def stages_once():
        daily_stages(run, catalog)
        _leaks(run, catalog)
        run.run("leaks_feed", feeds.leak_messages(run.source("leaks", stages.LEAK_SCHEMA).withColumnRenamed("leak_type", "resource")))

    replay(run, "landing", sliced, slices, stages_once)
    return stages.latest_leaks(run.table("leaks"))


def _leaks(run: StreamRun, catalog: DataFrame) -> None:
    aggregates, meter_days = run.rows_source("aggregates", stages.AGGREGATE_SCHEMA), run.rows_source("meter_days", stages.METER_SCHEMA)
    run.run("leaks", stages.leak_stage(aggregates, meter_days, catalog))


def _messages_run(spark, folder, name, table_name, slices):
    prepare(spark)
    run = StreamRun(spark, new_run_dir(spark, name))
    m = tables.table(spark, folder, table_name)
    return run, slice_by_time(m, "timestamp", slices)


def stream_decode_messages(spark: SparkSession, folder: str, slices: int = DEFAULT_SLICES) -> DataFrame:
    """Typed readings decoded continuously; the quarantine is the same
    table's rows with a reason (see ``quarantine_of``)."""
    run, sliced = _messages_run(spark, folder, "stream-decode", tables.MESSAGES, slices)
    replay(
        run,
        "landing",
        sliced,
        slices,
        lambda: run.run("decoded", stages.decode_stage(run.source("landing", stages.MESSAGES_SCHEMA))),
    )
    return run.table("decoded").where(F.col("reason").isNull()).select(
        "site", "feed", "sensor", "ts", "value", "partition", "offset"
    )


def quarantine_of(decoded: DataFrame) -> DataFrame:
    """Messages the decode stage could not decode, with the reason."""
    return decoded.where(F.col("reason").isNotNull()).select(
        "site", F.col("feed").alias("topic"), "partition", "offset", "reason"
    )


def stream_store_points(spark: SparkSession, folder: str, slices: int = DEFAULT_SLICES) -> DataFrame:
    """Result feeds stored continuously as points on top of the stored ones.

    Each micro-batch is appended to its own folder (``batch=<id>``,
    partitioned by date inside); a
    replayed batch adds the same rows again, which changes nothing, since
    the point table is the last write per point across the stored rows and
    all batch folders.
    """
    run, sliced = _messages_run(spark, folder, "stream-points", tables.FEED_MESSAGES, slices)

    def write(batch: DataFrame, batch_id: int) -> None:
        pts = feeds.to_points(batch.dropDuplicates(["site", "topic", "partition", "offset"]))
        pts.withColumn("date", F.to_date("time")).write.mode("append").partitionBy("date").parquet(
            run.path(f"points/batch={batch_id}")
        )

    replay(
        run,
        "landing",
        sliced,
        slices,
        lambda: run.run_batches("points", run.source("landing", stages.MESSAGES_SCHEMA), write),
    )
    stored = tables.series_points(spark, folder)
    if not commits.exists(spark, run.path("points")):
        return series.last_write(stored, keep_order=False)
    return resolve_points(stored, spark.read.schema(f"{series.STORED_SCHEMA}, offset bigint").parquet(run.path("points")))


def resolve_points(stored: DataFrame, written: DataFrame) -> DataFrame:
    """Last write per point: stored rows by batch_id, then every streamed
    micro-batch after them in batch order, then message offset."""
    s = stored.select(
        *series.POINT_KEY,
        "value",
        F.struct(F.lit(0).alias("a"), F.col("batch_id").alias("b"), F.lit(0).cast("bigint").alias("c")).alias("_w"),
    )
    w = written.select(
        *series.POINT_KEY,
        "value",
        F.struct(F.lit(1).alias("a"), F.col("batch").cast("bigint").alias("b"), F.col("offset").alias("c")).alias(
            "_w"
        ),
    )
    best = s.unionByName(w).groupBy(*series.POINT_KEY).agg(F.max(F.struct("_w", "value")).alias("_best"))
    return best.select(*series.POINT_KEY, F.col("_best.value").alias("value"))


def _decoded(run: StreamRun) -> DataFrame:
    return run.source("decoded", stages.DECODED_SCHEMA).where(F.col("reason").isNull())


def topology(run: StreamRun, catalog: DataFrame, messages: DataFrame | None = None) -> None:
    """The whole application: decode, late flag, daily windows, meter days, motion counts,
    leaks, and the seven published feeds. Each stage has its own checkpoint. ``messages``
    is the stream to read, by default what has landed."""
    order = stages.MESSAGE_ORDER
    run.run("decoded", stages.decode_stage(run.source("landing", stages.MESSAGES_SCHEMA) if messages is None else messages))
    run.run_step("flagged", _decoded(run), batches.flag_step(order))
    _windows(run, catalog, order)
    run.run_step("meter_days", _decoded(run), batches.meter_step(catalog, order))
    run.run_step("moves", _decoded(run), batches.moves_step(order))
    _leaks(run, catalog)
    run.run(
        "feeds",
        stages.publish_stage(
            run.rows_source("flagged", stages.flagged_schema(order)),
            run.rows_source("aggregates", stages.AGGREGATE_SCHEMA),
            run.rows_source("meter_days", stages.METER_SCHEMA),
            run.source("leaks", stages.LEAK_SCHEMA),
            run.rows_source("moves", stages.moves_schema(order)),
            _decoded(run),
        ),
    )


def telemetry_topology(spark: SparkSession, folder: str, slices: int = 2) -> DataFrame:
    """The whole continuous application replayed over the stored messages:
    every message published to the seven result feeds."""
    run, sliced = _messages_run(spark, folder, "topology", tables.MESSAGES, slices)
    catalog = tables.catalog(spark, folder)
    replay(run, "landing", sliced, slices, lambda: topology(run, catalog))
    return run.table("feeds")


def staged_stream_restart(spark: SparkSession, folder: str, slices: int = DEFAULT_SLICES) -> DataFrame:
    """The application in three checkpointed stages over the stored messages:
    (1) decode and flag, run after every landed slice; (2) daily aggregates;
    (3) meter differences and leaks. Stages 2 and 3 start only after stage 1
    has seen everything and are each run twice, so the result shows that a
    stage restarted alone changes nothing. Returns the leaks of stage 3."""
    run, sliced = _messages_run(spark, folder, "staged", tables.MESSAGES, slices)
    catalog = tables.catalog(spark, folder)
    order = stages.MESSAGE_ORDER

    def stage_one():
        run.run("decoded", stages.decode_stage(run.source("landing", stages.MESSAGES_SCHEMA)))
        run.run_step("flagged", _decoded(run), batches.flag_step(order))

    replay(run, "landing", sliced, slices, stage_one)
    for _ in range(2):
        _windows(run, catalog, order)
    for _ in range(2):
        run.run_step("meter_days", _decoded(run), batches.meter_step(catalog, order))
        _leaks(run, catalog)
    return stages.latest_leaks(run.table("leaks"))


def start_topology(
    spark: SparkSession,
    messages: DataFrame,
    catalog: DataFrame,
    root: str,
    trigger: str = "1 minute",
) -> list:
    """Start the whole application as continuously running queries.

    ``messages`` is a streaming DataFrame with Kafka's columns and ``site``
    (for example ``sources.messages.kafka_messages(..., stream=True)``).
    Every stage writes Parquet below ``root`` with its own checkpoint and
    reads its upstream stage's folder as a file stream, so each stage can be
    stopped and restarted alone. Stages are started upstream first, each
    once its upstream has committed a first micro-batch (which creates the
    folder it reads). Returns the running queries, upstream first.
    """
    prepare(spark)
    run = StreamRun(spark, root, trigger)
    topology(run, catalog, messages)
    return run.started
