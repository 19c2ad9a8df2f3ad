"""Bronze layer: source data as delivered, with normalised column names and audit columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    current_timestamp,
    explode,
    expr,
    lit,
    posexplode,
    raise_error,
    struct,
    transform,
    when,
    zip_with,
)

from quayline.functions.text import snake_case, unique_names
from quayline.operators.joins import lookup_join
from quayline.operators.reshape import explode_records
from quayline.sources.landing import file_headers, split_record, unescape
from quayline.sources.schemas import ORDER_LINES_SCHEMA

INITIAL_BATCH = "day1_initial"
AUDIT_COLUMNS = ("_ingest_ts", "_batch_id")

LOADED = "loaded"
MALFORMED = "malformed"
BAD_ID = "bad_id"

# Schema of a parsed source record, including audit columns.
RECORD_SCHEMA = {
    "file_name": "string",
    "line_no": "bigint",
    "outcome": "string",
    "line": "string",
    **ORDER_LINES_SCHEMA,
    "_ingest_ts": "timestamp",
    "_batch_id": "string",
}

# Stricter than Spark's cast, which also accepts 'NaN', '1e5' and '12d' as numbers.
_INTEGER = r"^\s*[+-]?\d+\s*\z"
_DECIMAL = r"^\s*[+-]?(?:\d++\.?\d*+|\.\d++)\s*\z"


def with_audit_columns(df: DataFrame, batch_id: str | Column) -> DataFrame:
    """Add the ingestion timestamp and batch ID columns."""
    return df.withColumns(
        {"_ingest_ts": current_timestamp(), "_batch_id": lit(batch_id)}
    )


def build_column_mapping(landing_df: DataFrame) -> DataFrame:
    """Map raw column names to unique snake_case names for each file and header position."""
    raw_names = col("raw_names")
    clean_names = col("clean_names")
    headers_df = file_headers(landing_df).withColumn(
        "clean_names", unique_names(transform(raw_names, snake_case))
    )
    error_message = concat(lit("cleaning changed the column count of "), "file_name")
    name_pairs = when(
        array_size(clean_names) != array_size(raw_names), raise_error(error_message)
    ).otherwise(
        zip_with(
            raw_names,
            clean_names,
            lambda a, b: struct(a.alias("raw_name"), b.alias("clean_name")),
        )
    )
    return headers_df.select("file_name", posexplode(name_pairs)).select(
        "file_name", (col("pos") + 1).alias("position"), "col.*"
    )


def parse_records(landing_df: DataFrame) -> DataFrame:
    """Parse records against the order-line schema, resolving columns by each file's header.

    Each non-header line produces one row with an ``outcome``. Loaded rows have typed columns, with
    nulls for empty or missing fields and invalid numbers. Rejected rows keep the raw ``line`` instead.
    """
    return _classify_records(landing_df).selectExpr(
        "file_name",
        "line_no",
        "outcome",
        f"if(outcome = '{LOADED}', NULL, line) AS line",
        *(
            f"if(outcome = '{LOADED}', {_typed(name)}, NULL) AS {name}"
            for name in ORDER_LINES_SCHEMA
        ),
    )


def detect_schema_drift(landing_df: DataFrame) -> DataFrame:
    """Report missing or unexpected columns and unusable headers, with file and record counts."""
    actual_names = col("names")
    expected_names = lit(list(ORDER_LINES_SCHEMA))
    differences = {
        "missing": array_except(expected_names, actual_names),
        "unexpected": array_except(actual_names, expected_names),
        "no_header": when(actual_names.isNull(), array(lit(None).cast("string"))),
    }
    headers_df = file_headers(landing_df).withColumn(
        "names", unique_names(transform("raw_names", snake_case))
    )
    findings = (
        {"finding": kind, "columns": columns} for kind, columns in differences.items()
    )
    return (
        explode_records(headers_df, ["file_name", "records"], findings)
        .withColumn("column_name", explode("columns"))
        .groupBy("finding", "column_name")
        .agg(
            count("*").alias("files"),
            F.sum("records").alias("records"),
            F.min("file_name").alias("first_file"),
        )
    )


def count_numeric_parse_failures(landing_df: DataFrame) -> DataFrame:
    """Count the non-empty fields in loaded records that failed to parse, per numeric column."""
    parse_failures = (
        {
            "column_name": name,
            "text": expr(f"if({_typed(name)} IS NULL, {_raw_field_expr(name)}, NULL)"),
        }
        for name, data_type in ORDER_LINES_SCHEMA.items()
        if data_type != "string"
    )
    return (
        explode_records(
            _classify_records(landing_df), ["file_name", "outcome"], parse_failures
        )
        .filter(when(col("outcome") == LOADED, col("text")) != "")
        .groupBy("column_name")
        .agg(
            count("*").alias("fields"),
            count_distinct("file_name").alias("files"),
            unescape(F.min("text")).alias("example"),
        )
    )


def _classify_records(landing_df: DataFrame) -> DataFrame:
    """Return each record with its split ``fields``, column ``positions`` and ``outcome``."""
    matches_header_width = coalesce(array_size("fields") == col("width"), lit(False))
    has_id = expr(_typed("order_item_id")).isNotNull()
    outcome = (
        when(~matches_header_width, MALFORMED).when(has_id, LOADED).otherwise(BAD_ID)
    )
    return (
        lookup_join(
            landing_df, _get_column_positions(landing_df), ["file_name"], "inner"
        )
        .filter(col("line_no") != col("header_line_no"))
        .withColumn("fields", split_record(col("line")))
        .withColumn("outcome", outcome)
    )


def _get_column_positions(landing_df: DataFrame) -> DataFrame:
    """Return each file's field count and each expected column's first position (null if absent)."""
    expected_names = lit(list(ORDER_LINES_SCHEMA))
    headers_df = file_headers(landing_df).withColumn(
        "names", transform("raw_names", snake_case)
    )
    positions = transform(
        expected_names, lambda name: array_position("names", name).cast("int")
    )
    return headers_df.select(
        "file_name",
        "header_line_no",
        array_size("names").alias("width"),
        transform(positions, lambda position: when(position > 0, position)).alias(
            "positions"
        ),
    )


def _raw_field_expr(name: str) -> str:
    return f"try_element_at(fields, positions[{list(ORDER_LINES_SCHEMA).index(name)}])"


def _typed(name: str) -> str:
    """Build the SQL for a column's typed value. SQL strings let all 46 columns share one JVM call."""
    raw_expr = _raw_field_expr(name)
    data_type = ORDER_LINES_SCHEMA[name]
    if data_type == "string":
        return f"""if({raw_expr} = '', NULL, replace({raw_expr}, '""', '"'))"""
    pattern = _DECIMAL if data_type == "double" else _INTEGER
    return (
        f"if({raw_expr} RLIKE r'{pattern}', try_cast({raw_expr} AS {data_type}), NULL)"
    )
