"""sitewatch: building-sensor telemetry analytics on Apache Spark.

Readings from temperature, energy, water and motion sensors of many sites are
flagged for lateness, rolled up into daily averages, sums and maxima, turned
into day-over-day meter use and compared with the devices behind each meter to
find energy and water leaks. Results are published as keyed JSON feeds and
stored as tagged time-series points. Every job runs on batch tables and, where
it makes sense, as a restartable Structured Streaming query.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
