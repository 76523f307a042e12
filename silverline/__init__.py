"""silverline: lakehouse ingestion and table upkeep on Spark.

Dropped CSV and Excel files become typed, arrival-stamped catalog tables;
loose Parquet files are filed into compact hourly partitions. Everything is
expressed as DataFrame / SQL / Structured Streaming plans.
"""
