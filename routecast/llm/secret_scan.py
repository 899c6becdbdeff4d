"""Scan documents for credentials.

High-recall regexes find candidates, most of which are checksums, identifiers or placeholders. A random forest trained on
labelled findings filters out those false positives.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    desc,
    inline,
    length,
    lit,
    make_valid_utf8,
    overlay,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from routecast.llm.documents import (
    DOCUMENT_KEY,
    document_key_columns,
    text_or_empty,
    join_annotations,
)
from routecast.llm.secret_features import (
    CONTEXT_CHARACTERS,
    SecretFeatureExtractor,
    find_candidate_spans,
)
from routecast.llm.words import map_in_chunks, iter_chunk_slices
from routecast.operators.frames import create_small_dataframe
from routecast.workspace import checkpoint_dataframe, materialize_to_parquet

# Input columns for feature extraction.
EVIDENCE_COLUMNS = ("candidate", "before", "after", "path")

_CANDIDATE_SCHEMA = "start long, candidate string, before string, after string"
_WORD_COUNT_CHUNK_BYTES = 8 << 20
_TRAINING_TASKS = 8


def find_candidates(documents: DataFrame, path_col: str = "source") -> DataFrame:
    """Return one row per candidate secret, with its document key, zero-based ``start`` and ``EVIDENCE_COLUMNS``.

    ``path_col`` names the column holding each document's source path. Null and empty texts produce no findings, and
    duplicate documents produce duplicate findings.
    """
    candidates = map_in_chunks(
        _extract_candidates,
        make_valid_utf8("text"),
        f"array<struct<{_CANDIDATE_SCHEMA}>>",
    )
    texts = documents.select(
        *document_key_columns(),
        col(path_col).cast("string").alias("path"),
        text_or_empty().alias("text"),
    )
    return texts.select(*DOCUMENT_KEY, inline(candidates), "path")


def find_common_words(documents: DataFrame, max_words: int = 50_000) -> list[str]:
    """Return the ``max_words`` most frequent alphabetic words in the corpus, for use as the scanner's dictionary."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (
            batch["text"][chunk]
            for batch in batches
            for chunk in iter_chunk_slices(batch["text"], _WORD_COUNT_CHUNK_BYTES)
        )
        return map(_count_words, texts)

    texts = documents.select(make_valid_utf8(text_or_empty()).alias("text"))
    word_counts = (
        texts.mapInArrow(count_words, "word string, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    word_counts = materialize_to_parquet(word_counts, "word_counts")

    # Apply a frequency cutoff first, so the driver receives about ``max_words`` rows in total rather than per task.
    histogram = (
        word_counts.groupBy("n").count().orderBy(desc("n")).limit(max_words).collect()
    )
    cumulative_counts = accumulate(num_words for _, num_words in histogram)
    min_frequency = next(
        (
            row.n
            for row, num_words in zip(histogram, cumulative_counts)
            if num_words >= max_words
        ),
        0,
    )
    return [
        row.word
        for row in word_counts.filter(col("n") >= min_frequency)
        .orderBy(desc("n"), "word")
        .limit(max_words)
        .collect()
    ]


@dataclass(frozen=True)
class SecretScanner:
    """A fitted random forest and the dictionary used to extract its features."""

    forest: RandomForestClassificationModel | None
    dictionary: Sequence[str]

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        dictionary: Sequence[str],
        max_findings: int = 200_000,
        num_trees: int = 40,
        seed: int = 0,
    ) -> "SecretScanner":
        """Train on findings that have the ``EVIDENCE_COLUMNS`` and a boolean ``is_secret`` label.

        Null evidence is treated as empty, and unlabelled and duplicate rows are dropped. At most ``max_findings`` rows
        are sampled by hash. With no labelled rows, no forest is trained and every candidate is classified as a secret.
        """
        labelled = findings.select(
            *EVIDENCE_COLUMNS, col("is_secret").cast("double").alias("label")
        ).dropna(subset="label")
        if labelled.isEmpty():
            return cls(None, dictionary)

        hashed = labelled.distinct().withColumn(
            "hash", xxhash64(*EVIDENCE_COLUMNS, "label")
        )
        # The forest's random sampling depends on partitioning and row order, so derive both from the row content.
        sample = (
            hashed.orderBy("hash")
            .limit(max_findings)
            .repartition(_TRAINING_TASKS)
            .sortWithinPartitions("hash")
        )
        classifier = RandomForestClassifier(
            numTrees=num_trees, maxDepth=10, featureSubsetStrategy="onethird", seed=seed
        )
        training_data = checkpoint_dataframe(
            sample.select("label", _build_feature_vector(dictionary).alias("features"))
        )
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
        return cls(
            classifier.fit(training_data.withMetadata("label", label_metadata)),
            dictionary,
        )

    def judge(self, findings: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add the predicted ``probability`` and an ``is_secret`` flag, true when it is at least ``threshold``."""
        rows = findings.select(struct("*").alias("row"), *EVIDENCE_COLUMNS)
        if self.forest is None:
            probability = lit(1.0)
        else:
            rows = self.forest.transform(
                rows.withColumn("features", _build_feature_vector(self.dictionary))
            )
            probability = vector_to_array("probability")[1]
        scored = rows.select(
            col("row").withField("probability", probability).alias("row")
        ).select("row.*")
        return scored.withColumn("is_secret", col("probability") >= threshold)

    def scan(
        self, documents: DataFrame, path_col: str = "source", threshold: float = 0.5
    ) -> DataFrame:
        """Extract candidates with ``find_candidates`` and classify them with ``judge``."""
        return self.judge(find_candidates(documents, path_col), threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save a fitted scanner to a new directory."""
        if self.forest is None:
            raise ValueError("this scanner has learnt nothing")
        self.forest.save(f"{path}/forest")
        create_small_dataframe(
            spark, zip(self.dictionary), StructType.fromDDL("word string")
        ).write.parquet(f"{path}/dictionary")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SecretScanner":
        """Load a scanner written by ``save``."""
        word_rows = spark.read.parquet(f"{path}/dictionary").collect()
        return cls(
            RandomForestClassificationModel.load(f"{path}/forest"),
            [row.word for row in word_rows],
        )


def redact(
    documents: DataFrame, findings: DataFrame, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each finding flagged ``is_secret`` with ``mask`` in the text. Other rows and columns are unchanged."""
    span = struct("start", length("candidate").alias("length"))
    spans_descending = sort_array(collect_set(span), asc=False).alias("places")
    annotated, annotation_col = join_annotations(
        documents,
        findings.filter("is_secret").groupBy(*DOCUMENT_KEY).agg(spans_descending),
    )

    def mask_span(text: Column, span: Column) -> Column:
        return overlay(text, lit(mask), (span["start"] + 1).cast("int"), span["length"])

    return annotated.withColumn(
        "text",
        coalesce(aggregate(col(annotation_col)["places"], "text", mask_span), "text"),
    ).drop(annotation_col)


def _extract_candidates(texts: pa.Array) -> pa.Array:
    def extract_findings(text: str) -> list[tuple]:
        context_size = CONTEXT_CHARACTERS
        return [
            (
                start,
                text[start:end],
                text[max(start - context_size, 0) : start],
                text[end : end + context_size],
            )
            for start, end in find_candidate_spans(text)
        ]

    finding_type = pa.struct(
        {"start": pa.int64(), **dict.fromkeys(EVIDENCE_COLUMNS[:3], pa.string())}
    )
    return pa.array(
        [extract_findings(text.as_py()) for text in texts], pa.list_(finding_type)
    )


def _count_words(texts: pa.Array) -> pa.RecordBatch:
    counts = pc.value_counts(pc.ascii_split_whitespace(texts).flatten())
    words = pc.utf8_lower(counts.field("values")).cast(pa.string())
    return pa.record_batch({"word": words, "n": counts.field("counts")}).filter(
        pc.utf8_is_alpha(words)
    )


def _build_feature_vector(dictionary: Sequence[str]) -> Column:
    extractor = SecretFeatureExtractor(dictionary)

    @arrow_udf("array<double>")
    def extract_features(
        candidates: pa.Array,
        left_contexts: pa.Array,
        right_contexts: pa.Array,
        paths: pa.Array,
    ) -> pa.Array:
        findings = zip(
            *(
                texts.fill_null("").to_pylist()
                for texts in (candidates, left_contexts, right_contexts, paths)
            )
        )
        features = [
            list(map(float, extractor.features(*finding))) for finding in findings
        ]
        return pa.array(features, pa.list_(pa.float64()))

    return array_to_vector(extract_features(*EVIDENCE_COLUMNS))
