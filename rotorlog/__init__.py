"""rotorlog: bulk loading and querying of fleet telemetry on Spark.

Tab-separated event records and compressed parameter time-series chunks are
loaded into salted, key-sorted Parquet tables. The tables can be scanned by
key range, prefix, pattern or aircraft, counted, unpacked into samples and
turned into typed search documents, in batch or with Structured Streaming.
"""

__all__ = ["schemas"]
