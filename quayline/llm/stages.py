"""Checkpointing of stage results in a work directory, so that interrupted runs can resume."""

import hashlib
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from quayline.sources import files
from quayline.sources.raw import table_path


def compute_input_version(
    spark: SparkSession, data_dir: str, tables: Iterable[str]
) -> str:
    """Return a version hash of the tables' paths, file counts, sizes and modification times."""
    fingerprints = [
        files.get_path_fingerprint(spark, table_path(data_dir, table))
        for table in tables
    ]
    return hashlib.sha256(repr(fingerprints).encode()).hexdigest()[:16]


def load_or_compute_stage(
    spark: SparkSession, stage_dir: str, compute_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Read the committed result in ``stage_dir``, computing and writing it first if none exists.

    Each attempt writes to a new subdirectory, so partial output is never read and needs no cleanup.
    """
    attempt_paths = (
        f"{stage_dir}/{name}" for name in files.list_names(spark, stage_dir)
    )
    result_path = next(
        (path for path in attempt_paths if files.is_committed(spark, path)), None
    )
    if result_path is None:
        result_path = f"{stage_dir}/{uuid.uuid4().hex}"
        compute_fn().write.parquet(result_path)
        files.mark_committed(spark, result_path)
    return spark.read.parquet(result_path)
