"""Toxicity filtering with a text-only convolutional classifier and per-language decision thresholds."""

import io
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    create_map,
    floor,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from routecast.llm.documents import document_key_columns, text_or_empty
from routecast.llm.text_cnn import NetworkSettings, TextCnn, train_network
from routecast.llm.words import map_in_chunks, release_memory
from routecast.operators.frames import create_small_dataframe
from routecast.operators.joins import join_lookup_table
from routecast.workspace import checkpoint_dataframe, materialize_to_parquet

# Thresholds are calibrated on the driver from one histogram per language. Exceeding this limit raises an error.
MAX_LANGUAGES = 10_000

_SCORE_BINS = 100
_MIN_CLASS_ROWS = 10
_CALIBRATION_FOLDS = 8
_SAVED_MODEL_SCHEMA = (
    "network binary, thresholds map<string, double>, default_threshold double"
)


@dataclass(frozen=True)
class SampleLimits:
    """Per-class limits on distinct texts and total bytes in the training sample, since training runs on the driver."""

    texts: int = 10_000
    text_bytes: int = 16 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted network and its per-language thresholds. Null and unlisted languages use ``default_threshold``."""

    network: TextCnn
    thresholds: Mapping[str, float]
    default_threshold: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        limits: SampleLimits = SampleLimits(),
        settings: NetworkSettings = NetworkSettings(),
    ) -> "ToxicityModel":
        """Train on ``documents`` (with ``lang``) joined on ``doc_id`` to ``labels``, where ``toxic`` is 0 or 1.

        Null ids and other label values are ignored, and conflicting labels resolve to 1. The network is trained on a
        hash-based sample within ``limits``, and its scores are adjusted to the toxic rate across all labels. All
        held-out rows (at least an eighth) are used to calibrate the thresholds. With no labels, nothing is flagged.
        """
        valid_labels = labels.filter(col("toxic").cast("int").isin(0, 1))
        deduplicated_labels = valid_labels.groupBy("doc_id").agg(
            F.max(col("toxic").cast("int")).alias("toxic")
        )
        texts = documents.select(
            *document_key_columns(), "lang", _valid_utf8_text().alias("text")
        )
        # The labelled rows are read four times, so materialize them to avoid rescanning or reshuffling the corpus.
        labelled = materialize_to_parquet(
            join_lookup_table(
                texts,
                deduplicated_labels,
                ["doc_id"],
                row_id=["text_hash"],
                how="inner",
            ),
            "labelled",
        )

        in_sample = _build_sample_filter(labelled, limits)
        toxic_count, total_count = deduplicated_labels.agg(
            count_if(col("toxic") == 1), F.count("*")
        ).first()
        network = _train(labelled.filter(in_sample), settings).for_share(
            (toxic_count + 1) / (total_count + 2)
        )
        release_memory()
        return cls(network, *_calibrate_thresholds(network, labelled, in_sample))

    def judge(self, documents: DataFrame) -> DataFrame:
        """Add a toxicity ``score`` from 0 to 1, the language's ``threshold``, and an ``is_toxic`` flag.

        The score is computed from the full text only. Null and empty texts all get the same score.
        """
        threshold_map = create_map(
            *(lit(value) for entry in self.thresholds.items() for value in entry)
        )
        language_threshold = try_element_at(
            threshold_map.cast("map<string, double>"), col("lang")
        )
        threshold = coalesce(language_threshold, lit(self.default_threshold))
        scored = documents.withColumns(
            {"score": _score(self.network, _valid_utf8_text()), "threshold": threshold}
        )
        return scored.withColumn("is_toxic", col("score") >= col("threshold"))

    def drop_toxic(self, documents: DataFrame) -> DataFrame:
        """Drop the documents that ``judge`` flags as toxic and return the rest unchanged."""
        packed = documents.select(struct("*").alias("row"), "text", "lang")
        return self.judge(packed).filter(~col("is_toxic")).select("row.*")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        weights_buffer = io.BytesIO()
        np.savez_compressed(weights_buffer, **vars(self.network))
        row = (
            weights_buffer.getvalue(),
            list(self.thresholds.items()),
            self.default_threshold,
        )
        create_small_dataframe(
            spark, [row], StructType.fromDDL(_SAVED_MODEL_SCHEMA)
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by ``save``."""
        row = spark.read.parquet(path).first()
        return cls(
            TextCnn(**np.load(io.BytesIO(row.network))),
            row.thresholds,
            row.default_threshold,
        )


def find_best_threshold(
    histograms: np.ndarray, class_totals: np.ndarray, fallback: float
) -> float:
    """Return the threshold with the fewest expected misclassifications, breaking ties by distance to ``fallback``.

    ``histograms`` holds the score histograms of non-toxic and toxic rows, which are reweighted to ``class_totals``.
    Returns ``fallback`` if either class has too few rows.
    """
    sample_counts = histograms.sum(axis=1)
    if sample_counts.min() < _MIN_CLASS_ROWS:
        return fallback
    non_toxic_cdf, toxic_cdf = (
        np.cumsum(histograms, axis=1)[:, :-1] / sample_counts[:, None]
    )
    expected_errors = (
        class_totals[0] * (1 - non_toxic_cdf) + class_totals[1] * toxic_cdf
    )
    best_thresholds = (
        np.flatnonzero(np.isclose(expected_errors, expected_errors.min())) + 1
    ) / histograms.shape[1]
    return float(best_thresholds[np.abs(best_thresholds - fallback).argmin()])


def _build_sample_filter(labelled: DataFrame, limits: SampleLimits) -> Column:
    """Build a predicate that selects, per class, the eligible texts with the lowest hashes, up to ``limits``."""
    byte_length = octet_length("text")
    is_eligible = (pmod("text_hash", _CALIBRATION_FOLDS) != 0) & (
        byte_length <= limits.text_bytes
    )
    within_cutoff = lit(False)
    for label in (0, 1):
        in_class = col("toxic") == label
        lengths = (
            labelled.filter(is_eligible & in_class)
            .select("text_hash", byte_length.alias("length"))
            .distinct()
        )
        # Checkpoint first; with a direct collect, every task would send its own top-N rows to the driver.
        lowest_hash_rows = sorted(
            checkpoint_dataframe(
                lengths.orderBy("text_hash").limit(limits.texts)
            ).collect()
        )
        sample_size = int(
            np.searchsorted(
                np.cumsum([row.length for row in lowest_hash_rows]),
                limits.text_bytes,
                "right",
            )
        )
        if sample_size:
            within_cutoff |= in_class & (
                col("text_hash") <= lowest_hash_rows[sample_size - 1].text_hash
            )
    return is_eligible & within_cutoff


def _train(sample: DataFrame, settings: NetworkSettings) -> TextCnn:
    training_data = (
        sample.select("text_hash", "toxic", "text")
        .distinct()
        .orderBy("text_hash", "toxic")
        .toArrow()
    )
    return train_network(
        training_data["text"], training_data["toxic"].to_numpy(), settings
    )


def _calibrate_thresholds(
    network: TextCnn, labelled: DataFrame, in_sample: Column
) -> tuple[dict[str, float], float]:
    """Return the per-language thresholds and a default threshold calibrated across all languages."""
    score = _score(network, when(~in_sample, col("text")))
    # Scores on training rows are optimistic, so those rows go in a separate bin that only counts towards class totals.
    score_bin = when(in_sample, _SCORE_BINS).otherwise(
        least(floor(score * _SCORE_BINS), lit(_SCORE_BINS - 1))
    )
    bin_counts = (
        labelled.withColumn("bin", score_bin).groupBy("lang", "toxic", "bin").count()
    )
    bins_by_language = bin_counts.groupBy("lang").agg(
        collect_list(struct("toxic", "bin", "count"))
    )
    bins_by_language = bins_by_language.limit(MAX_LANGUAGES + 1).collect()
    if len(bins_by_language) > MAX_LANGUAGES:
        raise ValueError(f"the column lang has over {MAX_LANGUAGES} values")

    histograms = defaultdict(lambda: np.zeros((2, _SCORE_BINS + 1)))
    for language, bins in bins_by_language:
        for label, score_bin, count in bins:
            histograms[language][label, score_bin] = count

    def select_threshold(histogram: np.ndarray, fallback: float) -> float:
        return find_best_threshold(histogram[:, :-1], histogram.sum(axis=1), fallback)

    default_threshold = select_threshold(
        sum(histograms.values(), histograms.default_factory()), 0.5
    )
    return {
        lang: select_threshold(histogram, default_threshold)
        for lang, histogram in histograms.items()
        if lang is not None
    }, default_threshold


def _score(network: TextCnn, text: Column) -> Column:
    return map_in_chunks(
        lambda texts: pa.array(network.probabilities(texts)), text, "double"
    )


def _valid_utf8_text() -> Column:
    return make_valid_utf8(text_or_empty())
