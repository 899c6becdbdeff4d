"""Encode carrier and airport codes as numeric indexes, in descending order of frequency."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc, col, count, count_if, desc, lit

from routecast.operators.joins import join_lookup_table
from routecast.operators.running import with_running_aggregates
from routecast.schema import CODE_FIELDS, SCHEDULE_FIELDS
from routecast.workspace import checkpoint_dataframe, materialize_to_parquet

INDEX_COLUMNS = {name: f"{name}_index" for name in CODE_FIELDS}
FEATURE_COLUMNS = tuple(INDEX_COLUMNS.get(name, name) for name in SCHEDULE_FIELDS)

# Maximum number of codes, across the three columns, to keep as in-memory lists and send to every executor.
MAX_LISTED_CODES = 50_000


@dataclass(frozen=True)
class CodeLists:
    """The known codes of each column, in index order."""

    labels: Mapping[str, tuple[str, ...]]

    @property
    def sizes(self) -> dict[str, int]:
        """The number of known codes per column, which is also the index assigned to unknown codes."""
        return {name: len(self.labels[name]) for name in CODE_FIELDS}

    def encode(self, flights: DataFrame) -> DataFrame:
        """Add or replace the index columns. Filter first: Spark cannot push predicates down past an indexer."""
        return self.indexers.transform(flights.drop(*INDEX_COLUMNS.values()))

    @cached_property
    def indexers(self) -> PipelineModel:
        """An MLlib pipeline with one ``StringIndexerModel`` per code column."""
        return PipelineModel(
            [
                StringIndexerModel.from_labels(
                    list(self.labels[name]), name, index_col, handleInvalid="keep"
                )
                for name, index_col in INDEX_COLUMNS.items()
            ]
        )


@dataclass(frozen=True)
class CodeTable:
    """A materialised lookup table of ``rank_codes`` output, used when there are too many codes to hold in memory."""

    index: DataFrame

    @cached_property
    def sizes(self) -> dict[str, int]:
        """The number of known codes per column, which is also the index assigned to unknown codes."""
        counts = (
            count_if(col("column_name") == name).alias(name) for name in CODE_FIELDS
        )
        return self.index.agg(*counts).first().asDict()

    def encode(self, flights: DataFrame) -> DataFrame:
        """Add or replace the index columns."""
        flights = flights.drop(*INDEX_COLUMNS.values())
        for name, index_col in INDEX_COLUMNS.items():
            lookup = (
                self.index.filter(col("column_name") == name)
                .select("code", "code_index")
                .toDF(name, index_col)
            )
            joined = join_lookup_table(flights, lookup, [name], flights.columns)
            flights = joined.select(*flights.columns, index_col).fillna(
                {index_col: self.sizes[name]}
            )
        return flights


Codes = CodeLists | CodeTable


def fit_codes(flights: DataFrame, max_listed: int = MAX_LISTED_CODES) -> Codes:
    """Index the codes of complete flights, as lists for up to ``max_listed`` codes and as a lookup table otherwise."""
    return fit_codes_from_counts(count_codes(flights), max_listed)


def fit_codes_from_counts(
    counts: DataFrame, max_listed: int = MAX_LISTED_CODES
) -> Codes:
    """Index codes as ``fit_codes`` does, using precomputed ``count_codes`` output."""
    top_codes = counts.orderBy(*_index_order()).limit(max_listed + 1).collect()
    if len(top_codes) > max_listed:
        return CodeTable(materialize_to_parquet(_assign_code_indexes(counts), "codes"))
    return CodeLists(
        {
            name: tuple(row.code for row in top_codes if row.column_name == name)
            for name in CODE_FIELDS
        }
    )


def rank_codes(flights: DataFrame) -> DataFrame:
    """Return the frequency and index of every code in the complete flights, breaking ties by code point order."""
    return _assign_code_indexes(count_codes(flights))


def count_codes(flights: DataFrame, *group_cols: str) -> DataFrame:
    """Return the ``flight_count`` per ``column_name`` and ``code``, also grouped by any ``group_cols``."""
    codes = flights.unpivot(list(group_cols), list(CODE_FIELDS), "column_name", "code")
    return codes.groupBy(*group_cols, "column_name", "code").agg(
        count("*").alias("flight_count")
    )


def feature_array(columns: Sequence[str] = FEATURE_COLUMNS) -> Column:
    """Return the unscaled features of an encoded flight as an array of doubles."""
    return array(*columns).cast("array<double>")


def _assign_code_indexes(counts: DataFrame) -> DataFrame:
    ranked = with_running_aggregates(
        checkpoint_dataframe(counts),
        ["column_name"],
        _index_order(),
        {"code_index": (F.sum, lit(1.0))},
    )
    return ranked.fillna({"code_index": 0.0})


def _index_order() -> list[Column]:
    return [desc("flight_count"), asc("code")]
