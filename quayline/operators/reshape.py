"""Helpers for unpivoting and unioning DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_records(
    df: DataFrame, id_cols: Sequence[str], records: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Explode each row into one row per record, in a single pass.

    All records must have the same keys, which name the new columns. Values are columns or literals.
    """
    structs = [
        F.struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return df.select(*id_cols, inline(array(*structs)))


def create_literal_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame from a literal in the query plan, so no Python worker is started."""
    struct = StructType.fromDDL(schema)
    records = json.dumps([dict(zip(struct.names, row)) for row in rows])
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(records), ArrayType(struct)))
    )
