"""Running aggregates over groups of any size."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import lit, spark_partition_id

from routecast.operators.frames import union_all
from routecast.operators.skew import find_hot_keys, get_shuffle_partitions
from routecast.workspace import checkpoint_dataframe

Measures = Mapping[str, tuple[Callable[[str], Column], Column]]
Order = Sequence[str | Column]


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    measures: Measures,
    block: Column | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group; they are null for a group's first row.

    ``measures`` maps each new column to an associative aggregate function (``F.sum``, ``F.min`` or ``F.max``) and
    its input. ``order`` must be unique within a group. ``df`` is evaluated more than once, so it should be
    checkpointed or cheap to recompute.

    A plain window would sort a whole group in one task, so large groups are split into consecutive blocks. ``block``
    is an optional block ID expression that must be non-decreasing in ``order`` and bound the block size. Without it,
    hot keys are detected and split by range partitioning, which adapts to any distribution.
    """
    df = df.withColumns({name: value for name, (_, value) in measures.items()})
    if block is not None:
        return _aggregate_by_block(
            df.withColumn("_block", block), keys, order, measures
        )

    is_hot = find_hot_keys(df, keys)
    window_aggs = _aggregate_preceding_rows(keys, order, measures)
    if is_hot is None:
        return df.withColumns(window_aggs)

    # Checkpoint to fix the range boundaries, which Spark would otherwise resample on each evaluation.
    range_partitioned = df.filter(is_hot).repartitionByRange(*keys, *order)
    with_block_ids = checkpoint_dataframe(
        range_partitioned.withColumn("_block", spark_partition_id())
    )
    hot_key_results = _aggregate_by_block(
        with_block_ids, keys, order, measures, task_per_block=True
    )
    return union_all([df.filter(~is_hot).withColumns(window_aggs), hot_key_results])


def _aggregate_by_block(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    measures: Measures,
    task_per_block: bool = False,
) -> DataFrame:
    """Compute running aggregates per block, starting from a seed row that aggregates all preceding blocks."""
    seed_rows = (
        df.groupBy(*keys, "_block")
        .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in measures.items()))
        .withColumns(_aggregate_preceding_rows(keys, ["_block"], measures))
        .dropna(how="all", subset=list(measures))
    )
    seeded = union_all(
        [
            df.withColumn("_is_input", lit(True)),
            seed_rows.withColumn("_is_input", lit(False)),
        ]
    )
    if task_per_block:
        # With so few blocks, hash partitioning would assign several of them to the same task.
        seeded = seeded.repartitionById(get_shuffle_partitions(df), "_block")
    aggregated = seeded.withColumns(
        _aggregate_preceding_rows([*keys, "_block"], ["_is_input", *order], measures)
    )
    return aggregated.filter("_is_input").drop("_block", "_is_input")


def _aggregate_preceding_rows(
    partition_cols: Sequence[str], order: Order, measures: Measures
) -> dict[str, Column]:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return {name: agg_fn(name).over(window) for name, (agg_fn, _) in measures.items()}
