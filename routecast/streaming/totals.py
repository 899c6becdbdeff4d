"""Running totals that a stream updates with each micro-batch."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routecast.sources.batch_log import BatchLog


@dataclass(frozen=True)
class RunningTotals:
    """Running sums of all non-key columns, grouped by ``keys``. Each batch in the log is a full snapshot."""

    log: BatchLog
    keys: Sequence[str]

    def add(self, batch_df: DataFrame, token: str) -> None:
        """Add a batch to the totals. Idempotent: a ``token`` that was already committed is ignored."""
        sum_exprs = [
            F.sum(name).alias(name)
            for name in self.log.schema.names
            if name not in self.keys
        ]
        self.log.append(
            self.read().unionByName(batch_df).groupBy(*self.keys).agg(*sum_exprs), token
        )

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self.log.read_last().select(*self.log.schema.names)
