"""Queries that run the operators with production settings on the corpus tables of a dataset folder.

Some queries return digests instead of texts or token ids, so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
)

from routecast.llm.bpe import BytePairCodec
from routecast.llm.documents import WHITESPACE_CHARS, text_or_empty
from routecast.llm.exact_dedup import DigestIndex
from routecast.llm.line_dedup import drop_recurring_lines
from routecast.llm.mixing import Mixture, Recipe, cycle_weights
from routecast.llm.simhash import find_near_duplicate_groups
from routecast.llm.substring_dedup import remove_repeated_substrings
from routecast.llm.suffix_dedup import remove_repeated_passages
from routecast.llm.toxicity import ToxicityModel
from routecast.llm.vector_search import ApproximationFile, to_fixed_point
from routecast.sources.dataset import Dataset
from routecast.workspace import new_work_folder

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
MIXTURE_SETTINGS = Recipe(cycle_weights(5, 2, 1), scale=1.5, max_epochs=2)

VECTOR_SCALE, QUERY_EVERY, NEIGHBOURS = 256, 50, 5
LABEL_FOLDS = 5


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy that exact deduplication retains."""
    return DigestIndex(spark, new_work_folder(spark, "digest_index")).admit(
        read_table(spark, data_dir, "documents")
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours of every fiftieth embedding by fixed-point inner product, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", to_fixed_point(col("embedding"), VECTOR_SCALE).alias("vector")
    )
    index = ApproximationFile.build(
        vectors, new_work_folder(spark, "approximation_file")
    )
    return index.search(
        vectors.filter(col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS, skip_own_id=True
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mixture."""
    return Mixture(
        read_table(spark, data_dir, "documents"), MIXTURE_SETTINGS
    ).allotments()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, with predictions at 0.5 and at its language's threshold."""
    documents = read_table(spark, data_dir, "documents")
    scored = fit_toxicity(spark, data_dir).judge(documents)
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted,
        "threshold",
        "is_toxic",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    round_trip = BytePairCodec.load(RANK_FILE).round_trip(col("text"))
    return read_table(spark, data_dir, "documents").select(
        "doc_id",
        size(round_trip.token_ids).cast("long").alias("n_tokens"),
        sha2(concat_ws(",", round_trip.token_ids.cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2(round_trip.decoded, 256).alias("decoded_sha256"),
    )


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the lines whose template recurs across documents."""
    cleaned = drop_recurring_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", "text")


def short_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 13 or more words found in an earlier document, and hash the remaining text."""
    deduplicated = remove_repeated_substrings(read_table(spark, data_dir, "documents"))
    irregular_whitespace_pattern = (
        f"[{WHITESPACE_CHARS}]{{2,}}|[{WHITESPACE_CHARS}&&[^ ]]"
    )
    normalized_text = trim(
        regexp_replace(text_or_empty(), irregular_whitespace_pattern, " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def long_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words found in an earlier document, and report the removed spans."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "n_words", "n_removed", "spans", "text")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the corpus tables: ``documents``, ``labels`` or ``embeddings``."""
    return spark.read.parquet(Dataset(spark, data_dir).path_of(name))


def fit_toxicity(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the dataset's labels, holding out a fifth for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return ToxicityModel.fit(read_table(spark, data_dir, "documents"), labels)


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % LABEL_FOLDS == 0
