"""Detect hot keys that cause data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, greatest, lit

from routecast.operators.frames import scalar_sum
from routecast.workspace import PARTITIONS_SETTING

# Groups below this size are too small to overload a task.
MIN_HOT_ROWS = 1000


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get(PARTITIONS_SETTING))


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the hot keys in ``rows``, or None if there are none.

    A key is hot if its row count exceeds both ``MIN_HOT_ROWS`` and half the average shuffle partition size, so there
    are at most twice as many hot keys as partitions. Detection shuffles only hashes and partial counts.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    key_counts = rows.groupBy(expr(key_hash)).count()
    skew_threshold = scalar_sum(key_counts, "count") / (
        2 * get_shuffle_partitions(rows)
    )
    hot_keys = key_counts.filter(
        col("count") > greatest(skew_threshold, lit(MIN_HOT_ROWS))
    ).collect()
    hashes = ", ".join(f"{value}L" for value, _ in hot_keys)
    return expr(f"{key_hash} IN ({hashes})") if hot_keys else None
