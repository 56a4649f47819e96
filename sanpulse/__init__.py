"""sanpulse: storage-array and SAN-switch performance telemetry on Spark.

Export files and store snapshots become one long table of samples; per
series the engine computes the mean, the peak and the time of the peak per
10 minutes, hour and day, in batch or with Structured Streaming, and keeps
day-partitioned rollup tables current through upserts, backfills and retention.
"""

__version__ = "0.1.0"
