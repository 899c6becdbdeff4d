"""An idempotent sink for exactly-once streaming writes."""

import uuid
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from routecast.operators.frames import create_small_dataframe
from routecast.schema import LONG, build_schema
from routecast.sources import files

_PREFIX, _DIGITS = "batch=", 12


@dataclass(frozen=True)
class BatchLog:
    """A Parquet folder of atomically appended batches, numbered from 0 in the column ``number_column``.

    Each batch is a partition ``batch=<number>-<token>``, so any Parquet reader can read the folder. The token is an
    idempotency key: appending with it again is a no-op, so a batch replayed after a crash adds no rows. A log
    supports only one writer at a time.

    If ``part_by``, an integer SQL expression, is set, each batch is split into independently readable subpartitions.
    """

    spark: SparkSession
    path: str
    schema: StructType
    number_column: str = "batch_no"
    part_by: str | None = None

    def append(self, df: DataFrame, token: str | None = None) -> bool:
        """Append a batch and return whether it was new. Schema columns missing from ``df`` read back as null."""
        batch_names = files.names(self.spark, self.path, _batch_glob("*"))
        if token in (name.partition("-")[2] for name in batch_names):
            return False
        batch_number = _next_batch_number(batch_names[-1] if batch_names else None)
        input_columns = df.columns
        columns = [
            col(field.name).cast(field.dataType)
            for field in self.schema
            if field.name in input_columns
        ]
        batch_df = df.select(
            *columns, lit(batch_number).cast(LONG).alias(self.number_column)
        )
        name = f"{_PREFIX}{batch_number:0{_DIGITS}}-{token or uuid.uuid4().hex}"
        with files.atomic_folder(self.spark, f"{self.path}/{name}") as staging_path:
            if self.part_by:
                partitioned_df = batch_df.withColumn("part", expr(self.part_by)).hint(
                    "rebalance", "part"
                )
                partitioned_df.write.partitionBy("part").parquet(staging_path)
            else:
                batch_df.write.parquet(staging_path)
        return True

    def holds(self, token: str) -> bool:
        """Return whether a batch was committed with ``token``."""
        return self._last_batch(files.escape_glob(token)) is not None

    def batch_count(self) -> int:
        """Return the number of committed batches, which is also the next batch number."""
        return _next_batch_number(self._last_batch())

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self._scan([self.path] if self._last_batch() else [])

    def read_last(self) -> DataFrame:
        """Read the latest batch."""
        last_batch = self._last_batch()
        return self._scan([f"{self.path}/{last_batch}"] if last_batch else [])

    def read_parts(self, partitions: Collection[int]) -> DataFrame:
        """Read the given subpartitions of every batch, without listing or opening files in any others."""
        partition_names = {f"part={partition}" for partition in partitions}
        folders = files.list_paths(self.spark, self.path, f"{_batch_glob('*')}/part=*")
        return self._scan(
            [
                folder
                for folder in folders
                if folder.rpartition("/")[2] in partition_names
            ]
        )

    def parts_of(self, df: DataFrame) -> set[int]:
        """Return the subpartitions that ``df`` would be written to."""
        return {
            part
            for (part,) in df.select(expr(self.part_by).alias("part"))
            .distinct()
            .dropna()
            .collect()
        }

    def _last_batch(self, token_pattern: str = "*") -> str | None:
        return files.find_last_file_name(
            self.spark, self.path, _batch_glob(token_pattern)
        )

    def _scan(self, paths: list[str]) -> DataFrame:
        schema = build_schema(*self.schema, **{self.number_column: LONG})
        if not paths:
            return create_small_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


def _batch_glob(token_pattern: str) -> str:
    return f"{_PREFIX}{'[0-9]' * _DIGITS}-{token_pattern}"


def _next_batch_number(last_batch: str | None) -> int:
    return int(last_batch.removeprefix(_PREFIX)[:_DIGITS]) + 1 if last_batch else 0
