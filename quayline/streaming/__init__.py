"""Structured Streaming jobs on the change feed.

Changes may arrive weeks late and must still be processed, so no watermark could safely evict rows
from Spark's state store. These jobs keep their state in partitioned warehouse tables instead, and
each micro-batch reads only the affected partitions. Spark's checkpoint tracks the processed files.
Micro-batch processing is idempotent, so a restart neither loses nor duplicates rows.
"""
