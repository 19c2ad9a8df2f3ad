"""Write CSV exports for the serving layer and read them back as typed DataFrames.

The dialect is RFC 4180 in UTF-8 with every field quoted. Dates are ISO and nulls are empty strings.
Whitespace, commas, quotes, backslashes and line breaks inside a value survive the round trip.
Large exports use the same format with gzip compression.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, count, lit

from quayline.errors import DataContractError
from quayline.operators.checks import row_counts
from quayline.session import run_concurrently
from quayline.sources import files
from quayline.sources.schemas import to_ddl

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Multiline CSV files aren't splittable, so each must be small enough for a single task to read.
MAX_RECORDS_PER_FILE = 1_000_000

# Exports up to roughly a spreadsheet's row limit stay uncompressed so that they are easy to open.
MAX_UNCOMPRESSED_ROWS_SETTING = "spark.quayline.maxPlainExportRows"
DEFAULT_MAX_UNCOMPRESSED_ROWS = 1_000_000
GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def should_compress(fact_df: DataFrame) -> bool:
    """Return whether a fact table has more rows than ``spark.quayline.maxPlainExportRows``."""
    limit = fact_df.sparkSession.conf.get(
        MAX_UNCOMPRESSED_ROWS_SETTING, str(DEFAULT_MAX_UNCOMPRESSED_ROWS)
    )
    return fact_df.count() > int(limit)


def write_csv(df: DataFrame, output_dir: str, compress: bool = False) -> None:
    """Overwrite the export in ``output_dir``. Every part file has a trimmed, lowercase header."""
    renamed_df = df.toDF(*(name.strip().lower() for name in df.columns))
    writer = renamed_df.write.options(
        **CSV_OPTIONS, quoteAll=True, maxRecordsPerFile=MAX_RECORDS_PER_FILE
    )
    writer.options(**(GZIP_OPTIONS if compress else {})).mode("overwrite").csv(
        output_dir
    )


def export_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    output_dir: str,
    compress: bool = False,
) -> None:
    """Export each table to ``<output_dir>/<name>`` and validate the exported row counts."""

    def export_table(name: str) -> int:
        observation = Observation()
        observed_df = tables[name].observe(observation, count("*").alias("rows"))
        write_csv(observed_df, f"{output_dir}/{name}", compress)
        return observation.get["rows"]

    expected = run_concurrently(
        spark, {name: partial(export_table, name) for name in tables}
    )
    reader = spark.read.options(**CSV_OPTIONS)
    actual = row_counts(
        {
            name: reader.csv(f"{output_dir}/{name}", df.schema)
            for name, df in tables.items()
        }
    )
    if actual != expected:
        raise DataContractError(
            f"the tables have {expected} rows, but their exports {actual}"
        )
    for name in tables:
        files.mark_committed(spark, f"{output_dir}/{name}")


def read_csv(spark: SparkSession, path: str, schema: Mapping[str, str]) -> DataFrame:
    """Read a CSV file or directory with ``schema``, ignoring header order, case and padding.

    Fails on a missing column, a value of the wrong type or a part file with a different header.
    Exports are machine-generated, so any of these indicates an upstream failure.
    """
    header = spark.read.options(**CSV_OPTIONS).csv(path).columns
    names = [name.strip().lower() for name in header]
    if missing := [name for name in schema if name not in names]:
        raise DataContractError(f"{path} lacks the columns {missing}")
    file_schema = {
        raw_name: schema.get(name, "string") for raw_name, name in zip(header, names)
    }
    reader = spark.read.options(**CSV_OPTIONS, mode="FAILFAST", enforceSchema=False)
    return reader.schema(to_ddl(file_schema)).csv(path).toDF(*names).select(*schema)


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read the given columns of an export as strings, replacing nulls with empty strings."""
    df = read_csv(spark, path, dict.fromkeys(columns, "string"))
    return df.select(*(coalesce(name, lit("")).alias(name) for name in columns))
