"""Prepare raw documents for training: filter toxic content, deduplicate, mix sources and tokenize.

Run with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``. ``DATA_DIR`` contains ``documents.parquet`` and
``labels.parquet``. With ``--work FOLDER``, an interrupted run resumes after its last completed stage.
"""

import argparse
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size

from routecast.llm.bpe import BytePairCodec
from routecast.llm.exact_dedup import DigestIndex
from routecast.llm.mixing import Mixture
from routecast.llm.queries import RANK_FILE, MIXTURE_SETTINGS, fit_toxicity, read_table
from routecast.llm.simhash import drop_near_duplicates
from routecast.session import build_session
from routecast.sources import files
from routecast.workspace import new_work_folder, materialize_to_parquet, unique_name

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the dataset's labels and keep documents scoring below their language's threshold."""
    _set_default_arrow_batch_size(spark)
    return fit_toxicity(spark, sf_dir).drop_toxic(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id. Null text is treated as empty."""
    return DigestIndex(spark, new_work_folder(spark, "digest_index")).deduplicate(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (SimHash of 4-word shingles, Hamming distance <= 4)."""
    _set_default_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fill each source's budget, using each document with words at most twice and truncating the last to fit."""
    return Mixture(docs, MIXTURE_SETTINGS).documents(length_column="n_chars")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as BPE token ids and flag whether it round-trips. Null text yields no tokens."""
    _set_default_arrow_batch_size(spark)
    round_trip = BytePairCodec.load(RANK_FILE).round_trip(col("text"))
    return docs.select(
        "doc_id",
        "lang",
        "source",
        size(round_trip.token_ids).cast("long").alias("n_tokens"),
        round_trip.token_ids.alias("token_ids"),
        (round_trip.decoded == coalesce("text", lit("")).cast("binary")).alias(
            "round_trips"
        ),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the dataset's documents, materializing each stage's output in the shared directory."""
    return materialize_to_parquet(
        run_pending_stages(spark, sf_dir, new_work_folder(spark, "pipeline")), "tokens"
    )


def run_pending_stages(spark: SparkSession, sf_dir: str, work: str) -> DataFrame:
    """Run the ``STAGES`` with no output in ``work`` yet, and return the final result for the caller to write.

    Each stage attempt writes to its own directory, which is reused only if it has a ``_SUCCESS`` marker. A work
    directory is tied to one dataset, which must not change between attempts; any other dataset is rejected.
    """
    docs = read_table(spark, sf_dir, "documents")
    _claim_work_dir(spark, work, files.qualified_path(spark, sf_dir))
    *upstream_stages, (_, final_stage) = STAGES
    for name, stage in upstream_stages:
        success_markers = files.list_paths(spark, work, f"{name}_*/_SUCCESS")
        stage_dir = (
            posixpath.dirname(success_markers[0])
            if success_markers
            else f"{work}/{unique_name(name)}"
        )
        if not success_markers:
            stage(spark, docs, sf_dir).write.parquet(stage_dir)
        docs = spark.read.parquet(files.escape_glob(stage_dir))
    return final_stage(spark, docs, sf_dir)


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new Parquet folder for the encoded documents")
    parser.add_argument(
        "--work",
        help="a shared folder for the stages' results; name it again to resume",
    )
    args = parser.parse_args(argv)
    spark = build_session()
    if files.exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    run_pending_stages(
        spark, args.data_dir, args.work or new_work_folder(spark, "pipeline")
    ).write.parquet(args.output)


def _claim_work_dir(spark: SparkSession, work: str, dataset: str) -> None:
    """Record which dataset the work directory belongs to, or raise if it belongs to a different one."""
    marker_path = f"{work}/_dataset"
    if not files.exists(spark, marker_path):
        files.write_text(spark, marker_path, dataset)
    elif (recorded_dataset := files.read_text(spark, marker_path)) != dataset:
        raise ValueError(
            f"{work} holds results for {recorded_dataset}, not for {dataset}"
        )


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Use small Arrow batches unless the session already configures a size.

    Batches use the executor's limited off-heap memory, and Spark's default allows 64 MiB per batch.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


if __name__ == "__main__":
    main()
