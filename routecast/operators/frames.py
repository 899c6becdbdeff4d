"""General-purpose DataFrame utilities."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as fitted weights. Uses Arrow to avoid starting Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def pad_with_null_rows(df: DataFrame, column: str, num_keys: int) -> DataFrame:
    """Append an otherwise null row for each ``column`` value in ``range(num_keys)``, so that no group is missing."""
    padding_df = df.sparkSession.range(num_keys, numPartitions=1).select(
        col("id").cast("int").alias(column)
    )
    return union_all([df, padding_df])


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns, evaluating it once per row.

    With a plain projection, Catalyst would inline the expression into every filter on one of its fields.
    Wrapping it in a generator prevents this.
    """
    return df.select("*", inline(array(struct)))


def get_latest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, treating null as a distinct key.

    Unlike a window function, partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *value_columns)).alias("last_row")
    )
    return latest_df.select(*keys, "last_row.*")


def get_column_bounds(df: DataFrame, column: str | Column) -> Row:
    """Return the minimum and maximum of a column; both are None if it has no non-null values."""
    return df.agg(F.min(column), F.max(column)).first()


def scalar_sum(df: DataFrame, column: str) -> Column:
    """Return the sum of a column as a scalar subquery that any DataFrame can select."""
    return df.agg(F.sum(column)).scalar()
