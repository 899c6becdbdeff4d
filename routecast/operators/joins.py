"""Many-to-one joins that handle skewed join keys."""

import heapq
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    coalesce,
    explode,
    expr,
    isnotnull,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from routecast.operators.skew import find_hot_keys, get_shuffle_partitions
from routecast.schema import LONG
from routecast.workspace import checkpoint_dataframe

MAX_BROADCAST_BYTES = 64 << 20

_BYTES_PER_VALUE, _BYTES_PER_ELEMENT = 16, 8
_SALTS_PER_TASK = 2
_RUN_BITS = (6, 12, 18, 24, 36, 50)
_MAX_RUNS = 1 << 14
_MAX_RANGES = 32


@dataclass(frozen=True)
class MeasuredTable:
    """A lookup table with one row per key, materialized and sized once for reuse across joins."""

    rows: DataFrame
    is_small: bool

    @classmethod
    def of(
        cls, table: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> "MeasuredTable":
        """Checkpoint ``table`` and set ``is_small`` if its estimated size is within ``max_broadcast_bytes``."""
        # toDF assigns new attribute IDs, avoiding an ambiguous self-join if the table derives from the other side.
        table = checkpoint_dataframe(table).toDF(*table.columns)
        return cls(table, _size_in_bytes(table) <= max_broadcast_bytes)

    def joined_to(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        row_id: Sequence[str | Column],
        how: str = "left",
    ) -> DataFrame:
        """Join ``rows`` to the table, using a broadcast join if it is small and ``salted_join`` otherwise."""
        if self.is_small:
            return rows.join(broadcast(self.rows), list(keys), how)
        return salted_join(rows, self.rows, keys, row_id, how)


def join_lookup_table(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    row_id: Sequence[str],
    how: str = "left",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that has one row per key and is usually, but not always, small.

    The table is materialized once and broadcast if it fits in ``max_broadcast_bytes``; larger ones use ``salted_join``.
    """
    return MeasuredTable.of(table, max_broadcast_bytes).joined_to(
        rows, keys, row_id, how
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    row_id: Sequence[str | Column],
    how: str = "left",
) -> DataFrame:
    """Join ``rows`` (inner, left, semi or anti) to a ``table`` of any size that has one row per key.

    Rows with hot keys are salted with a hash of the ``row_id`` columns to spread them across all tasks. Only the
    hot keys' rows in ``table`` are replicated, once per salt value.
    """
    is_hot = find_hot_keys(rows, keys)
    if is_hot is None:
        return rows.join(table, list(keys), how)

    num_salts = when(is_hot, _SALTS_PER_TASK * get_shuffle_partitions(rows)).otherwise(
        1
    )
    salted = rows.withColumn("_salt", pmod(F.hash(*row_id), num_salts))
    replicated = table.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def build_key_prefilter(rows: DataFrame, key: str) -> Column:
    """Build a cheap predicate on the integer column ``key`` that matches a superset of its values in ``rows``.

    Keys are row indexes, so a delivery or batch covers only some contiguous runs. They are grouped into the narrowest
    buckets that keep the bucket count bounded. Applied to a large table before a join, a few range predicates let the
    scan skip files and pages, and the bucket filter reduces the shuffle even if the keys span the whole table.
    """
    for bits in _RUN_BITS:
        bucket_sql = f"shiftright({key}, {bits})"
        bucket_bounds = (
            rows.filter(isnotnull(key))
            .groupBy(expr(bucket_sql))
            .agg(F.min(key), F.max(key))
        )
        buckets = sorted(bucket_bounds.limit(_MAX_RUNS + 1).collect())
        if len(buckets) <= _MAX_RUNS:
            break
    if not buckets:
        return lit(False)

    bucket_ids, min_keys, max_keys = zip(*buckets)
    split_points = heapq.nlargest(
        _MAX_RANGES - 1,
        range(1, len(buckets)),
        key=lambda i: min_keys[i] - max_keys[i - 1],
    )
    spans = pairwise([0, *sorted(split_points), len(buckets)])
    ranges_sql = " OR ".join(
        f"{key} >= {min_keys[start]}L AND {key} <= {max_keys[end - 1]}L"
        for start, end in spans
    )
    return expr(
        f"({ranges_sql}) AND {bucket_sql} IN ({', '.join(f'{bucket_id}L' for bucket_id in bucket_ids)})"
    )


def _size_in_bytes(table: DataFrame) -> int:
    return (
        table.agg(F.sum(_estimate_size_bytes(struct("*"), table.schema))).first()[0]
        or 0
    )


def _estimate_size_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate the size in bytes of a value in a broadcast table."""
    base_size = lit(_BYTES_PER_VALUE).cast(LONG)
    if isinstance(dtype, StructType):
        return sum(
            _estimate_size_bytes(value[field.name], field.dataType) for field in dtype
        )
    if isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType):
        return coalesce(
            base_size + _BYTES_PER_ELEMENT * array_size(value).cast(LONG), base_size
        )
    if isinstance(dtype, ArrayType):
        return coalesce(
            aggregate(
                value,
                base_size,
                lambda acc, x: acc + _estimate_size_bytes(x, dtype.elementType),
            ),
            base_size,
        )
    return (
        coalesce(base_size + octet_length(value), base_size)
        if isinstance(dtype, (StringType, BinaryType))
        else base_size
    )
