"""The sensor catalog: which sensors a site has and how each one aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AVG, SUM, MAX, COUNT = "avg", "sum", "max", "count"
ENERGY, WATER = "Energy", "Water"
DEVICE, METER = "device", "meter"
RESOURCES = (ENERGY, WATER)

CATALOG_COLUMNS = ["site", "sensor", "aggregate", "resource", "role"]


def clean_catalog(catalog: DataFrame) -> DataFrame:
    """The catalog's columns; it holds one row per (site, sensor).

    The catalog is small (a few rows per site) and Spark broadcasts it to the
    readings' side whenever its size is under the broadcast limit (checked
    from the file size when planning and again from the measured size by
    adaptive execution), falling back to a shuffle join above it.
    """
    return catalog.select(*CATALOG_COLUMNS)


def classify_sensors(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach aggregate, resource and role to each row (null when unlisted).

    Names match exactly and case-sensitively; unlisted sensors (like a stray
    ``th9``) keep nulls and so reach no aggregate.
    """
    return df.join(clean_catalog(catalog), ["site", "sensor"], "left")


def sensors_with(catalog: DataFrame, **match) -> DataFrame:
    """(site, sensor, resource) of the catalog rows matching every given column."""
    c = clean_catalog(catalog)
    for col, val in match.items():
        c = c.where(F.col(col) == F.lit(val))
    return c.select("site", "sensor", "aggregate", "resource", "role")
