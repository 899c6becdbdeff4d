"""Exact top-k search by inner product with vector-approximation files (Weber, Schek and Blott, 1998).

Vectors are stored in pages, each with a quantised approximation (its grid cell) that uses a few bits per component.
A search first scans only the approximations to get lower and upper bounds on every score. It then prunes pages that
cannot contain a result, and scores the exact vectors in descending order of upper bound until the top k are final.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    floor,
    forall,
    greatest,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from routecast.llm.vector_pages import (
    APPROXIMATION_COLUMNS,
    BOUNDS_SCHEMA,
    PAGE_SCHEMA,
    SCORE_SCHEMA,
    refine_top_k,
    scan_bounds,
    build_quantised_page,
)
from routecast.operators.joins import join_lookup_table, salted_join
from routecast.operators.skew import get_shuffle_partitions
from routecast.workspace import materialize_to_parquet

# A task scans one block of queries against one lane (a bucket of pages) of at most this many pages.
_PAGES_PER_LANE = 64


def to_fixed_point(vector: Column, scale: int) -> Column:
    """Convert a float vector to the integers ``floor(scale * x)``, or null if any component is null or not finite."""
    is_finite = forall(vector, lambda x: F.abs(x) < np.inf)
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


@dataclass(frozen=True)
class ApproximationFile:
    """An index of integer vectors for exact search.

    Vectors and queries are DataFrames with an integer ``vec_id`` and an integer array ``vector``. Rows with a null id,
    a null vector or a null component are dropped. Rows are deduplicated by id, keeping the greatest vector. Vectors
    may differ in length; missing components are treated as 0.
    """

    pages: DataFrame

    @classmethod
    def build(
        cls, vectors: DataFrame, path: str, bits: int = 6, page_rows: int = 2048
    ) -> "ApproximationFile":
        """Index ``vectors`` in a new directory, with 1 to 8 ``bits`` per component and about ``page_rows`` per page."""
        if not 1 <= bits <= 8:
            raise ValueError(f"a cell number takes from 1 to 8 bits, not {bits}")

        def build_page(rows: pa.Table) -> pa.Table:
            return build_quantised_page(rows, bits)

        paged = _clean_vectors(vectors).withColumn(
            "page", _hash_to_bucket("vec_id", math.ceil(vectors.count() / page_rows))
        )
        paged.groupBy("page").applyInArrow(build_page, PAGE_SCHEMA).write.parquet(path)
        return cls.open(vectors.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "ApproximationFile":
        """Load the index that ``build`` wrote to ``path``."""
        return cls(spark.read.schema(PAGE_SCHEMA).parquet(path))

    def search(
        self,
        queries: DataFrame,
        k: int,
        skip_own_id: bool = False,
        block_rows: int = 1024,
    ) -> DataFrame:
        """Return up to ``k`` highest-scoring vectors for each query, breaking ties by the smaller id.

        The result has ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Queries are processed in blocks of
        about ``block_rows``, so there is no limit on their number. A score that overflows 64 bits raises an error.
        """
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        queries = materialize_to_parquet(
            _clean_vectors(queries).toDF("query_id", "vector"), "queries"
        )
        bounds = materialize_to_parquet(
            self._bounds(queries, k, skip_own_id, block_rows), "bounds"
        )

        # At least k vectors reach the k-th highest lower bound, so pages with a smaller upper bound can be pruned.
        thresholds = (
            _rank_per_query(bounds, desc("lower"))
            .filter(col("rank") == k)
            .select("query_id", "lower")
        )
        candidates = bounds.join(
            thresholds.toDF("query_id", "floor"), "query_id", "left"
        ).fillna({"floor": -np.inf})
        candidate_pages = materialize_to_parquet(
            candidates.filter("upper >= floor")
            .select("query_id", "floor", "page")
            .distinct(),
            "visits",
        )

        scores = self._scores(candidate_pages, queries, k, skip_own_id, block_rows)
        top_k = _rank_per_query(scores, desc("score"), "vec_id").filter(
            col("rank") <= k
        )
        return top_k.select("query_id", "rank", "vec_id", "score")

    def _bounds(
        self, queries: DataFrame, k: int, skip_own_id: bool, block_rows: int
    ) -> DataFrame:
        """Compute score bounds by cogrouping every query block with every page lane. Exact vectors are not read."""
        num_blocks = max(math.ceil(queries.count() / block_rows), 1)
        num_pages = max(self.pages.count(), 1)
        num_lanes = max(
            math.ceil(num_pages / _PAGES_PER_LANE),
            min(math.ceil(get_shuffle_partitions(queries) / num_blocks), num_pages),
        )
        query_blocks = queries.withColumn(
            "block", _hash_to_bucket("query_id", num_blocks)
        ).withColumn("lane", _explode_range(lit(num_lanes)))
        page_lanes = self.pages.select(
            *APPROXIMATION_COLUMNS, (col("page") % num_lanes).alias("lane")
        )
        page_lanes = page_lanes.withColumn("block", _explode_range(lit(num_blocks)))

        def scan_lane(block: pa.Table, lane: pa.Table) -> pa.Table:
            return scan_bounds(block, lane, k, skip_own_id)

        return (
            query_blocks.groupBy("block", "lane")
            .cogroup(page_lanes.groupBy("block", "lane"))
            .applyInArrow(scan_lane, BOUNDS_SCHEMA)
        )

    def _scores(
        self,
        candidate_pages: DataFrame,
        queries: DataFrame,
        k: int,
        skip_own_id: bool,
        block_rows: int,
    ) -> DataFrame:
        """Score queries against their candidate pages. Hot pages are replicated once per query block to limit skew."""
        replica_counts = candidate_pages.groupBy("page").agg(
            ceil(F.count("*") / block_rows).alias("copies")
        )
        query_blocks = salted_join(
            candidate_pages.join(queries, "query_id"),
            replica_counts,
            ["page"],
            row_id=["query_id"],
        )
        query_blocks = query_blocks.withColumn(
            "copy", _hash_to_bucket("query_id", col("copies"))
        )
        page_replicas = join_lookup_table(
            self.pages, replica_counts, ["page"], row_id=["page"], how="inner"
        )
        page_replicas = page_replicas.withColumn("copy", _explode_range(col("copies")))

        def refine_page(block: pa.Table, page: pa.Table) -> pa.Table:
            return refine_top_k(block, page, k, skip_own_id)

        return (
            query_blocks.groupBy("page", "copy")
            .cogroup(page_replicas.groupBy("page", "copy"))
            .applyInArrow(refine_page, SCORE_SCHEMA)
        )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    valid = typed.filter(col("vec_id").isNotNull() & forall("vector", isnotnull))
    return valid.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _hash_to_bucket(column: str, num_buckets: int | Column) -> Column:
    return pmod(xxhash64(column), greatest(lit(num_buckets), lit(1)))


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0), count.cast("long") - 1))


def _rank_per_query(df: DataFrame, *order_by: Column | str) -> DataFrame:
    return df.withColumn(
        "rank", row_number().over(Window.partitionBy("query_id").orderBy(*order_by))
    )
