"""The point store as a table with versions.

Points lie in Parquet folders by day. A version is a small file that lists the folders
that belong to the table; writing the next version is the only step that changes what
readers see, so a run that fails half-way changes nothing, and of two runs that start from
one version the second is refused. Files of earlier versions stay for their readers.

Each version also knows how many points every series has at each site and day, kept up to
date from what a job changed, so that listing the series reads no points.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewatch.operators.series import POINT_COLUMNS, POINT_KEY
from sitewatch.sources import commits

POINTS_SCHEMA = (
    "site bigint, measurement string, tag_key string, tag_value string, field string, time timestamp,"
    " value double, batch_id bigint"
)
SERIES_SCHEMA = "measurement string, site bigint, date date, points bigint, newest timestamp"
NO_DAY = "__HIVE_DEFAULT_PARTITION__"


@dataclass
class Version:
    """What belongs to the table: folders by day, the series list, each writer's last batch,
    and the archive of expired points."""

    number: int = 0
    days: dict[str, list[str]] = field(default_factory=dict)
    series: str | None = None
    batches: dict[str, int] = field(default_factory=dict)
    archive: list[str] = field(default_factory=list)


class PointStore:
    """A point store below ``root``. Points without a time have a day of their own, ``NO_DAY``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._made: set[str] = set()

    def current(self) -> Version:
        """The latest version; an empty one for a new store."""
        found = [n for n in commits.names(self.spark, f"{self.root}/versions") if n.endswith(".json")]
        return Version(**json.loads(commits.read_text(self.spark, f"{self.root}/versions/{found[-1]}"))) if found else Version()

    def read(self, version: Version | None = None, days: set[str] | None = None) -> DataFrame:
        """Every stored row, rewrites included, of all days or of some."""
        version = version or self.current()
        folders = [f for day, fs in version.days.items() if days is None or day in days for f in fs]
        if not folders:
            return self.spark.createDataFrame([], POINTS_SCHEMA)
        return self.spark.read.schema(POINTS_SCHEMA).parquet(*[f"{self.root}/{f}" for f in folders])

    def series(self, version: Version | None = None) -> DataFrame:
        """Points and newest time of each series by site and day, without reading points."""
        version = version or self.current()
        if version.series is None:
            return self.spark.createDataFrame([], SERIES_SCHEMA)
        return self.spark.read.schema(SERIES_SCHEMA).parquet(f"{self.root}/{version.series}")

    def write(self, points: DataFrame) -> dict[str, list[str]]:
        """Write points into folders by day that belong to no version yet.

        Rows of a series lie together, and a Bloom filter on the series name lets a scan
        of one series skip the other parts of a file.
        """
        folder = f"points/{uuid.uuid4().hex}"
        (
            points.select(*POINT_COLUMNS, F.to_date("time").alias("date"))
            .sortWithinPartitions("date", "measurement", "site", "time")
            .write.option("parquet.bloom.filter.enabled#measurement", "true")
            .option("parquet.bloom.filter.expected.ndv#measurement", "10000")
            .partitionBy("date")
            .parquet(f"{self.root}/{folder}")
        )
        self._made.add(folder)
        found = [n for n in commits.names(self.spark, f"{self.root}/{folder}") if n.startswith("date=")]
        return {n.removeprefix("date="): [f"{folder}/{n}"] for n in found}

    def series_after(self, base: Version, days: dict[str, list[str]], rewrites: bool = True) -> str:
        """Write the series list for other folders by day, counting only days whose folders changed.

        ``rewrites`` tells whether those days can hold a point more than once.
        """
        changed = {d for d in base.days.keys() | days.keys() if base.days.get(d) != days.get(d)}
        kept = self.series(base).where(~F.coalesce(F.col("date").cast("string"), F.lit(NO_DAY)).isin(*changed))
        return self.write_series(kept.unionByName(count_series(self.read(Version(days=days), changed), rewrites)))

    def write_series(self, series: DataFrame) -> str:
        """Write a series list that belongs to no version yet."""
        folder = f"series/{uuid.uuid4().hex}"
        series.select("measurement", "site", "date", "points", "newest").write.parquet(f"{self.root}/{folder}")
        self._made.add(folder)
        return folder

    def commit(self, base: Version, **changes) -> Version:
        """Make the version after ``base`` with the given changes the current one, in one step."""
        new = Version(**(asdict(base) | changes | {"number": base.number + 1}))
        staged = f"{self.root}/staged/{uuid.uuid4().hex}"
        commits.write_text(self.spark, staged, json.dumps(asdict(new)))
        if not commits.publish(self.spark, staged, f"{self.root}/versions/{new.number:012d}.json"):
            raise RuntimeError(f"version {new.number} of {self.root} was written by another run; start again from it")
        return new

    def remove_unlisted(self) -> list[str]:
        """Remove the folders by day that this object wrote and the current version no longer lists.

        Folders that other runs wrote are never touched.
        """
        live = {f for fs in self.current().days.values() for f in fs}
        gone = []
        for folder in sorted(f for f in self._made if f.startswith("points/")):
            for name in commits.names(self.spark, f"{self.root}/{folder}"):
                if name.startswith("date=") and f"{folder}/{name}" not in live:
                    commits.remove(self.spark, f"{self.root}/{folder}/{name}")
                    gone.append(f"{folder}/{name}")
        return gone


def count_series(points: DataFrame, rewrites: bool = True) -> DataFrame:
    """Number of points (rewrites counted once) and newest time of each series by site and day."""
    keys = points.select(*POINT_KEY)
    return (
        (keys.distinct() if rewrites else keys)
        .groupBy("measurement", "site", F.to_date("time").alias("date"))
        .agg(F.count(F.lit(1)).alias("points"), F.max("time").alias("newest"))
    )


def list_series(series: DataFrame) -> DataFrame:
    """One row per series: points, sites and newest time."""
    return series.groupBy("measurement").agg(
        F.sum("points").alias("points"), F.count_distinct("site").alias("sites"), F.max("newest").alias("newest")
    )
