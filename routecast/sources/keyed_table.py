"""A partitioned Parquet table that supports upserts."""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, pmod, spark_partition_id
from pyspark.sql.types import StructType

from routecast.operators.frames import create_small_dataframe
from routecast.sources import files
from routecast.workspace import cached

_MAX_FILES_PER_TASK = 16


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per ``key``, partitioned into ``bucket_count`` buckets.

    ``bucket_by`` is a SQL expression over the key that determines each row's bucket. An upsert rewrites only the
    affected buckets and commits them atomically as a new version folder, so an interrupted upsert leaves the table
    unchanged. Readers load the latest version of each bucket.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    bucket_by: str
    bucket_count: int

    def version(self) -> int:
        """Return the current table version, which equals the number of committed writes."""
        latest_name = files.find_last_file_name(self.spark, self.path, "version-*")
        return int(latest_name.removeprefix("version-")) if latest_name else 0

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the current rows, optionally restricted to ``buckets``."""
        requested_buckets = set(
            range(self.bucket_count) if buckets is None else buckets
        )
        latest_paths: dict[int, str] = {}
        for bucket, path in self._bucket_folders():
            if bucket in requested_buckets:
                latest_paths.setdefault(bucket, path)
            if len(latest_paths) == len(requested_buckets):
                break
        if not latest_paths:
            return create_small_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *latest_paths.values(), recursiveFileLookup=True
        )

    def upsert(self, updates: DataFrame, survivor: Column) -> None:
        """Upsert ``updates``, which must contain one row per key.

        ``survivor`` is an aggregate expression that merges a key's existing row and its update into a struct of the
        columns to keep. A single range shuffle co-locates both rows, balances the tasks and leaves the output files
        sorted by key.
        """
        version = self.version() + 1
        updates, keys = self._bucketed(updates), ("bucket", *self.key)
        if version == 1:
            self._write(
                (
                    updates.repartitionByRange(*keys)
                    if self._is_scattered(updates)
                    else updates
                ),
                version,
            )
            return
        with cached(updates):
            affected_buckets = [
                row.bucket for row in updates.select("bucket").distinct().collect()
            ]
            combined_df = (
                self._bucketed(self.read(affected_buckets))
                .union(updates)
                .repartitionByRange(*keys)
            )
            self._write(
                combined_df.groupBy(*keys)
                .agg(survivor.alias("row"))
                .select(*keys, "row.*"),
                version,
            )

    def superseded(self) -> list[str]:
        """List the bucket folders superseded by newer versions, which a retention job can delete."""
        latest_paths: dict[int, str] = {}
        return [
            path
            for bucket, path in self._bucket_folders()
            if latest_paths.setdefault(bucket, path) != path
        ]

    def _bucketed(self, df: DataFrame) -> DataFrame:
        return df.to(self.schema).withColumn(
            "bucket", pmod(expr(self.bucket_by), lit(self.bucket_count))
        )

    def _is_scattered(self, bucketed_df: DataFrame) -> bool:
        """Return whether writing without repartitioning would produce many small files."""
        if self.bucket_count <= _MAX_FILES_PER_TASK:
            return False
        task_buckets = bucketed_df.select(
            spark_partition_id().alias("task"), "bucket"
        ).distinct()
        return (
            not task_buckets.groupBy("task")
            .count()
            .filter(col("count") > _MAX_FILES_PER_TASK)
            .isEmpty()
        )

    def _write(self, bucketed_df: DataFrame, version: int) -> None:
        with files.atomic_folder(self.spark, self._folder_of(version)) as staging_path:
            bucketed_df.write.partitionBy("bucket").parquet(staging_path)

    def _bucket_folders(self) -> Iterator[tuple[int, str]]:
        """Yield ``(bucket, path)`` for every bucket folder, latest version first."""
        for version_path in map(self._folder_of, range(self.version(), 0, -1)):
            for name in files.names(self.spark, version_path, "bucket=*"):
                yield int(name.removeprefix("bucket=")), f"{version_path}/{name}"

    def _folder_of(self, version: int) -> str:
        return f"{self.path}/version-{version:012}"
