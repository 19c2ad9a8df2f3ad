"""Input tables for the corpus jobs, each a Parquet file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from quayline.session import apply_tuning_defaults
from quayline.sources.raw import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table, which is expected to have at least the columns listed in ``SCHEMAS``."""
    return apply_tuning_defaults(spark).read.parquet(table_path(data_dir, table))
