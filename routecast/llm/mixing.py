"""Mix sources to target weights, with exact word counts.

Each document gets a hash-based sample key. Within a source, documents are range-sorted by that key, and the *cutoff*
is the point where their cumulative size reaches the source's budget. Only keys and sizes are sorted: given one cutoff
per source, the texts are then sampled and repeated without a shuffle.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    split,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from routecast.llm.documents import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    document_key_columns,
    text_or_empty,
)
from routecast.operators.frames import create_small_dataframe
from routecast.operators.running import with_running_aggregates
from routecast.operators.skew import get_shuffle_partitions
from routecast.workspace import materialize_to_parquet, unique_name

# Budgets are allocated on the driver and broadcast, so a corpus with more sources than this is rejected.
MAX_SOURCES = 100_000

_MAX_RANGE_ROWS, _RANGES_PER_TASK = 1_000_000, 2
_MAX_SAMPLE_KEY = (1 << 63) - 1
_BUDGET_SCHEMA = "source string, source_size long, target double, epochs long, rest long, range_width long"

Source = str | None
Weights = Mapping[Source, float]


@dataclass(frozen=True)
class Recipe:
    """Source weights and sampling settings for a mixture.

    ``weights`` maps sources to weights, or is a callable that builds that mapping from the sources in code point
    order, null last. Sources without a weight are excluded. The mixture has ``scale`` times the word count of the
    corpus. Each source is capped at ``max_epochs`` times its own word count; any shortfall is redistributed among the
    other sources by weight.
    """

    weights: Weights | Callable[[Sequence[Source]], Weights]
    scale: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0


def cycle_weights(*weights: float) -> Callable[[Sequence[Source]], Weights]:
    """Return a function that assigns ``weights`` to sources round-robin."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def allocate_with_caps(
    total: Fraction, weights: Weights, caps: Mapping[Source, Fraction]
) -> dict[Source, Fraction]:
    """Allocate ``total`` by weight, capping each source and redistributing the excess among the rest."""
    active_weights = {
        source: Fraction(weights[source]) for source in caps if weights.get(source)
    }
    remaining_weight = sum(active_weights.values())
    targets = dict.fromkeys(caps, Fraction(0))
    for source in sorted(
        active_weights, key=lambda source: caps[source] / active_weights[source]
    ):
        targets[source] = min(
            caps[source], total * active_weights[source] / remaining_weight
        )
        total = total - targets[source]
        remaining_weight = remaining_weight - active_weights[source]
    return targets


class Mixture:
    """A deterministic sampling plan that applies ``Recipe`` to documents with a ``source`` column.

    A source's budget is its rounded target. It is filled with full epochs and then with documents in sample key order,
    the last of which is truncated; if that document has duplicate rows, they split the remainder, rounded down. Null
    is treated as a separate source. Documents without words have size 0 and are never sampled.
    """

    def __init__(self, documents: DataFrame, settings: Recipe):
        self._documents = documents
        self._draw = shiftrightunsigned(
            xxhash64(lit(settings.seed), *document_key_columns()), 1
        )
        sizes = documents.select(
            "doc_id", "source", self._draw.alias("draw"), _word_count().alias("size")
        )
        self._sizes = materialize_to_parquet(sizes, "sizes")
        self._cuts = materialize_to_parquet(
            _cuts(self._sizes, _compute_budgets(self._sizes, settings)), "cuts"
        )

    def allotments(self) -> DataFrame:
        """Return each input row's ``size``, its source's ``source_size`` and ``target``, and the words ``taken``."""
        cutoff, size = col("cut"), col("size")
        n_sampled_words = cutoff.epochs * size + _last_epoch_word_count(
            cutoff, col("draw"), size
        )
        df = _join_on_source(self._sizes, self._cuts, "cut")
        return df.select(
            "doc_id",
            "size",
            "cut.source_size",
            "cut.target",
            n_sampled_words.alias("taken"),
            "source",
        )

    def documents(
        self, epoch_column: str | None = None, length_column: str | None = None
    ) -> DataFrame:
        """Return the sampled documents, with one row for each epoch that includes the document.

        ``epoch_column`` names a column to add for the zero-based epoch. ``length_column`` names an existing character
        count column, which is updated for truncated texts.
        """
        cutoff_column = unique_name("cut")
        temp_epoch_column = unique_name("epoch")
        df = _join_on_source(
            self._documents.filter(col("text").rlike(WORD_PATTERN)),
            self._cuts,
            cutoff_column,
        )
        full_epochs = col(cutoff_column).epochs
        cutoff_key = col(cutoff_column).draw
        word_limit = when(
            self._draw == cutoff_key,
            _last_epoch_word_count(col(cutoff_column), self._draw, _word_count()),
        )
        n_copies = full_epochs + when(
            (self._draw < cutoff_key) | (word_limit > 0), 1
        ).otherwise(0)
        df = df.withColumn(
            temp_epoch_column,
            explode(when(n_copies > 0, sequence(lit(0), n_copies - 1))),
        )

        truncated_text = when(
            col(temp_epoch_column) == full_epochs,
            _truncate_to_words(word_limit.cast("int")),
        )
        columns = {"text": coalesce(truncated_text, "text")}
        if epoch_column:
            columns[epoch_column] = col(temp_epoch_column)
        if length_column:
            columns[length_column] = coalesce(length(truncated_text), length_column)
        return df.withColumns(columns).drop(cutoff_column, temp_epoch_column)


def _compute_budgets(sizes: DataFrame, settings: Recipe) -> DataFrame:
    """Compute each source's target, split into full ``epochs`` and a remainder (``rest``), and its key range width."""
    totals = (
        sizes.groupBy("source")
        .agg(F.sum("size"), count("*"))
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"there are over {MAX_SOURCES} sources; group them before mixing"
        )
    sources = sorted(
        (source for source, _, _ in totals), key=lambda source: (source is None, source)
    )
    weights = (
        settings.weights(sources) if callable(settings.weights) else settings.weights
    )
    if min(settings.scale, settings.max_epochs, *weights.values()) < 0:
        raise ValueError("weights, scale and max_epochs must not be negative")

    caps = {
        source: Fraction(settings.max_epochs) * n_words for source, n_words, _ in totals
    }
    targets = allocate_with_caps(
        Fraction(settings.scale) * sum(n_words for _, n_words, _ in totals),
        weights,
        caps,
    )
    rows_per_range = sum(n_rows for _, _, n_rows in totals) / (
        _RANGES_PER_TASK * get_shuffle_partitions(sizes)
    )
    budgets = []
    for source, n_words, n_rows in totals:
        full_epochs, remainder = divmod(
            min(round(targets[source]), math.floor(caps[source])), max(n_words, 1)
        )
        range_width = _MAX_SAMPLE_KEY // math.ceil(
            n_rows / min(rows_per_range, _MAX_RANGE_ROWS)
        )
        budgets.append(
            (
                source,
                n_words,
                float(targets[source]),
                full_epochs,
                remainder,
                range_width,
            )
        )
    return create_small_dataframe(
        sizes.sparkSession, budgets, StructType.fromDDL(_BUDGET_SCHEMA)
    )


def _cuts(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Add each budget's cutoff: the key (``draw``) that exhausts its remainder, with its ``size`` and words ``taken``."""
    key_sizes = _join_on_source(
        sizes.groupBy("source", "draw").agg(F.sum("size").alias("size")),
        budgets,
        "budget",
    )
    key_sizes = key_sizes.select(
        "source",
        "draw",
        "size",
        "budget.rest",
        expr("draw div budget.range_width").alias("range"),
    )
    running_totals = with_running_aggregates(
        key_sizes,
        ["source"],
        ["draw"],
        {"before": (F.sum, col("size"))},
        block=col("range"),
    )

    remaining = col("rest") - coalesce("before", lit(0))
    cutoffs = running_totals.filter(
        (remaining >= 0) & (remaining < col("size"))
    ).select("source", "draw", "size", remaining.alias("taken"))
    return _join_on_source(budgets, cutoffs, "cut").select(
        "source", "source_size", "target", "epochs", "cut.*"
    )


def _join_on_source(df: DataFrame, lookup: DataFrame, struct_column: str) -> DataFrame:
    """Attach the matching ``lookup`` row as a struct, using a null-safe broadcast left join on ``source``."""
    join_key = unique_name("source")
    lookup = lookup.select(
        col("source").alias(join_key),
        struct(*lookup.drop("source").columns).alias(struct_column),
    )
    return df.join(
        broadcast(lookup), col("source").eqNullSafe(col(join_key)), "left"
    ).drop(join_key)


def _last_epoch_word_count(cutoff: Column, sample_key: Column, size: Column) -> Column:
    prorated_size = call_function("div", size * cutoff.taken, cutoff.size)
    return (
        when(sample_key < cutoff.draw, size)
        .when(sample_key == cutoff.draw, prorated_size)
        .otherwise(0)
    )


def _word_count() -> Column:
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")


def _truncate_to_words(n_words: Column) -> Column:
    """Truncate the text after ``n_words`` words. Return null if ``n_words`` is null."""
    segments = split(
        "text", lit(f"(?<=[^{WHITESPACE_CHARS}])(?=[{WHITESPACE_CHARS}])"), n_words + 1
    )
    return array_join(F.slice(segments, 1, n_words), "")
