"""Exact deduplication against a persistent index of previously seen texts.

The index is a Parquet table of SHA-256 digests, bucketed and sorted by digest. Each batch is aggregated to one row
per digest and sort-merge joined to the index bucket by bucket, so the index is never shuffled regardless of its size.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower, sha2, unhex

from routecast.llm.documents import (
    DOCUMENT_KEY,
    document_key_columns,
    select_kept_documents,
    text_or_empty,
)
from routecast.operators.joins import salted_join
from routecast.sources import files
from routecast.workspace import PARTITIONS_SETTING, materialize_to_parquet

_FOLDER_PREFIX = "buckets-"


class DigestIndex:
    """Persistent index that maps the digest of each text seen so far to the id of the document kept for it.

    Opening a ``path`` for the first time creates an empty index with the given number of ``buckets``, by default
    one per shuffle partition. The index persists across sessions. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        existing_folder = files.find_last_file_name(spark, path, f"{_FOLDER_PREFIX}*")
        stored_buckets = existing_folder and int(
            existing_folder.removeprefix(_FOLDER_PREFIX)
        )
        if stored_buckets and buckets not in (None, stored_buckets):
            raise ValueError(
                f"the index at {path} has {stored_buckets} buckets; use copy_to for another number"
            )

        self.buckets = (
            stored_buckets or buckets or int(spark.conf.get(PARTITIONS_SETTING))
        )
        folder = files.qualified_path(spark, f"{path}/{_FOLDER_PREFIX}{self.buckets}")
        files.make_folder(spark, folder)
        self._spark = spark
        self._table = f"digest_index_{hashlib.sha256(folder.encode()).hexdigest()[:32]}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION {{folder}}",
            folder=folder,
        )

    def entries(self) -> DataFrame:
        """Return the current index entries: ``digest`` and ``keep_id``."""
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index."""
        return df.join(self.entries().hint("merge"), "digest", "left_anti")

    def admit(self, documents: DataFrame) -> DataFrame:
        """Flag exact duplicates in a batch and append new digests to the index. Null text is treated as empty.

        Among duplicates, the already indexed document is kept, or else the one with the largest id. Returns one row
        per input row: ``doc_id``, ``keep_id``, ``group_size`` (rows in this batch with the same text), ``kept`` and
        ``text_sha256``. Idempotent: rerunning a batch, e.g. after a crash, appends nothing and returns the same rows.
        """
        return self._verdicts(documents).drop("text_hash")

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Index a batch as ``admit`` does, and return one unmodified row per kept document."""
        return select_kept_documents(documents, self._verdicts(documents))

    def copy_to(self, path: str, buckets: int | None = None) -> "DigestIndex":
        """Copy the index with one file per bucket. Use this to compact small files or increase the bucket count."""
        target_index = DigestIndex(self._spark, path, buckets or self.buckets)
        target_index._append_unseen(self.entries())
        return target_index

    def _verdicts(self, documents: DataFrame) -> DataFrame:
        digest = unhex(sha2(text_or_empty(), 256))
        digests = materialize_to_parquet(
            documents.select(*document_key_columns(), digest.alias("digest")), "digests"
        )
        groups = digests.groupBy("digest").agg(
            F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
        )
        # Materialize, or with a small index Spark pushes the anti-join below the aggregate, sending a hot key to one task.
        groups = materialize_to_parquet(groups, "groups")
        self._append_unseen(groups)

        indexed_groups = groups.drop("keep_id").join(
            self.entries().hint("merge"), "digest"
        )
        return salted_join(
            digests, indexed_groups, ["digest"], row_id=DOCUMENT_KEY
        ).select(
            *DOCUMENT_KEY,
            "keep_id",
            "group_size",
            col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
            lower(F.hex("digest")).alias("text_sha256"),
        )

    def _append_unseen(self, df: DataFrame) -> None:
        new_entries = self.unseen(df.select("digest", "keep_id"))
        new_entries.repartition(self.buckets, "digest").write.insertInto(self._table)
