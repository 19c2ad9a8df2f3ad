"""Data contract checks that validate a job's stored tables and fail the job on a violation."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from quayline.errors import DataContractError
from quayline.operators.reshape import union_by_name


def row_counts(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of several tables in one job. For Parquet tables, only footers are read."""
    tagged = union_by_name(
        df.select(lit(name).alias("name")) for name, df in tables.items()
    )
    return dict.fromkeys(tables, 0) | dict(tagged.groupBy("name").count().collect())


def require_equal_row_counts(**tables: DataFrame) -> int:
    """Check that row counts match, to catch dropped or duplicated rows, and return the count."""
    counts = row_counts(tables)
    if len(set(counts.values())) > 1:
        raise DataContractError(f"row counts differ: {counts}")
    return next(iter(counts.values()))


def require_unique(df: DataFrame, key: str) -> None:
    """Check that ``key`` has no duplicate values."""
    duplicate = df.groupBy(key).count().filter("count > 1").first()
    if duplicate:
        raise DataContractError(
            f"{key} {duplicate[key]} occurs {duplicate['count']} times"
        )


def require_string_columns(df: DataFrame, columns: Collection[str]) -> None:
    """Check that ``columns`` have string type, ignoring any that are missing from ``df``."""
    mismatches = {
        name: dtype
        for name, dtype in df.dtypes
        if name in columns and dtype != "string"
    }
    if mismatches:
        raise DataContractError(f"these columns must be text: {mismatches}")


def require_columns_absent(df: DataFrame, columns: Collection[str]) -> None:
    """Check that ``df`` contains none of ``columns``."""
    if present := [name for name in columns if name in df.columns]:
        raise DataContractError(f"these columns must not be stored: {present}")
