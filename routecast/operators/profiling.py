"""Data profiling. Each profile covers all columns in a single scan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expr,
    get,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode,
    stddev_samp,
    when,
)
from pyspark.sql.types import FractionalType, NumericType, StructField

from routecast.operators.frames import pad_with_null_rows

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14
_SKETCH_MERGE_TASKS = 256


def preview(df: DataFrame, order_by: str, limit: int = 5) -> DataFrame:
    """Return the first ``limit`` rows sorted by ``order_by``, each with the table's total row count."""
    return (
        df.orderBy(order_by)
        .limit(limit)
        .withColumn("total_rows", df.agg(count("*")).scalar())
    )


def count_missing_values(df: DataFrame) -> DataFrame:
    """Count the null and NaN values in each column."""

    def build_counts(field: StructField) -> Column:
        nan_count = (
            f"count_if(isnan({_quote_identifier(field)}))"
            if isinstance(field.dataType, FractionalType)
            else "0L"
        )
        return expr(
            f"struct(count(*) - count({_quote_identifier(field)}) AS missing_values, {nan_count} AS nan_values)"
        )

    return (
        df.agg(
            array(*map(build_counts, df.schema)).alias("columns"),
            count("*").alias("total_rows"),
        )
        .select("total_rows", posexplode("columns").alias("position", "counts"))
        .select(_at_position(df.columns).alias("column_name"), "counts.*", "total_rows")
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Report each column's position, type and value count, plus min, max, mean and stddev if numeric. Ignores NaN."""

    def to_double_sql(field: StructField) -> str:
        value = _nan_to_null(field)
        return (
            f"double({value})"
            if isinstance(field.dataType, NumericType)
            else f"nvl2({value}, 0D, NULL)"
        )

    statistics = {
        "min_value": F.min,
        "max_value": F.max,
        "mean_value": avg,
        "stddev_value": stddev_samp,
    }
    is_numeric = _at_position(
        [isinstance(field.dataType, NumericType) for field in df.schema]
    )
    values = expr(f"array({', '.join(map(to_double_sql, df.schema))})")
    padded = pad_with_null_rows(df, "_blank", 1)
    return (
        padded.select(posexplode(values).alias("position", "value"))
        .groupBy("position")
        .agg(
            count("value").alias("value_count"),
            *(agg_fn("value").alias(name) for name, agg_fn in statistics.items()),
        )
        .select(
            _at_position(df.columns).alias("column_name"),
            (col("position") + 1).alias("column_no"),
            _at_position([dtype for _, dtype in df.dtypes]).alias("data_type"),
            "value_count",
            *(when(is_numeric, col(name)).alias(name) for name in statistics),
        )
    )


def estimate_cardinality(df: DataFrame) -> DataFrame:
    """Return each column's exact value count and approximate distinct count.

    The HyperLogLog sketches are merged in two stages so that no task receives one from every input partition.
    """

    def build_hash_sql(field: StructField) -> str:
        value = _nan_to_null(field)
        return f"nvl2({value}, xxhash64({value}), NULL) AS {_quote_identifier(field)}"

    def build_summary(field: StructField) -> Column:
        value = _quote_identifier(field)
        return expr(
            f"struct(count({value}) AS value_count, hll_sketch_agg({value}, {_SKETCH_BITS}) AS sketch)"
        )

    hashes = df.selectExpr(
        *map(build_hash_sql, df.schema),
        f"spark_partition_id() % {_SKETCH_MERGE_TASKS} AS _lane",
    )
    sketches = (
        hashes.groupBy("_lane")
        .agg(array(*map(build_summary, df.schema)).alias("columns"))
        .select(posexplode("columns").alias("position", "summary"))
        .select("position", "summary.*")
    )
    return (
        pad_with_null_rows(sketches, "position", len(df.columns))
        .groupBy(_at_position(df.columns).alias("column_name"))
        .agg(
            coalesce(F.sum("value_count"), lit(0)).alias("value_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )


def _at_position(values: list) -> Column:
    return get(lit(values), "position")


def _quote_identifier(field: StructField) -> str:
    return "`" + field.name.replace("`", "``") + "`"


def _nan_to_null(field: StructField) -> str:
    return (
        f"nanvl({_quote_identifier(field)}, NULL)"
        if isinstance(field.dataType, FractionalType)
        else _quote_identifier(field)
    )
