"""Clean, mix, encode and search Parquet tables of documents and vectors."""

import argparse
import inspect
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame

from routecast.llm import (
    line_dedup,
    queries,
    secret_scan,
    simhash,
    substring_dedup,
    suffix_dedup,
)
from routecast.llm.bpe import BytePairCodec
from routecast.llm.exact_dedup import DigestIndex
from routecast.llm.minimisers import Winnowing
from routecast.llm.mixing import Mixture, Recipe
from routecast.llm.toxicity import ToxicityModel
from routecast.llm.vector_search import ApproximationFile
from routecast.session import build_session

_TREE = line_dedup.TemplateTree()
_SHORT = substring_dedup.SHORT_PASSAGES
_LONG = suffix_dedup.LONG_PASSAGES


def drop_copies(documents: DataFrame, index: str) -> DataFrame:
    """Drop exact duplicates using a persistent digest index, and add the new texts to the index."""
    return DigestIndex(documents.sparkSession, index).deduplicate(documents)


def drop_near_copies(
    documents: DataFrame, max_distance: int = simhash.MAX_DISTANCE
) -> DataFrame:
    """Drop near-duplicates, keeping one document per cluster of similar SimHash fingerprints."""
    return simhash.drop_near_duplicates(documents, max_distance=max_distance)


def drop_lines(
    documents: DataFrame,
    similarity: float = _TREE.similarity,
    min_documents: int = _TREE.min_documents,
) -> DataFrame:
    """Remove lines whose template recurs across documents."""
    tree_settings = line_dedup.TemplateTree(
        similarity=similarity, min_documents=min_documents
    )
    return line_dedup.drop_recurring_lines(documents, tree_settings)


def drop_substrings(
    documents: DataFrame, words: int = _SHORT.window, anchor_words: int = _SHORT.anchor
) -> DataFrame:
    """Remove short word sequences that occur in an earlier document, using seed-and-extend matching."""
    return substring_dedup.remove_repeated_substrings(
        documents, Winnowing(words, anchor_words)
    )


def drop_passages(
    documents: DataFrame, words: int = _LONG.window, anchor_words: int = _LONG.anchor
) -> DataFrame:
    """Remove long passages that occur in an earlier document, using a sparse suffix array."""
    return suffix_dedup.remove_repeated_passages(
        documents, Winnowing(words, anchor_words)
    )


def train_toxicity(documents: DataFrame, labels: DataFrame, model: str) -> None:
    """Fit and calibrate a toxicity model, and save it in a new folder."""
    ToxicityModel.fit(documents, labels).save(documents.sparkSession, model)


def drop_toxic(documents: DataFrame, model: str) -> DataFrame:
    """Keep the documents that a saved model classifies as non-toxic."""
    return ToxicityModel.load(documents.sparkSession, model).drop_toxic(documents)


def find_secrets(documents: DataFrame, path_column: str = "source") -> DataFrame:
    """List candidate credentials for manual labelling in a boolean is_secret column."""
    return secret_scan.find_candidates(documents, path_column)


def train_secrets(documents: DataFrame, findings: DataFrame, model: str) -> None:
    """Fit a secret scanner on labelled findings and the documents' common words, and save it in a new folder."""
    secret_scan.SecretScanner.fit(
        findings, secret_scan.find_common_words(documents)
    ).save(documents.sparkSession, model)


def redact_secrets(
    documents: DataFrame, model: str, path_column: str = "source"
) -> DataFrame:
    """Redact the credentials detected by a saved scanner."""
    scanner = secret_scan.SecretScanner.load(documents.sparkSession, model)
    return secret_scan.redact(documents, scanner.scan(documents, path_column))


def mix(
    documents: DataFrame,
    weights: str,
    scale: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Mix the sources according to weights given as a JSON object."""
    return Mixture(
        documents, Recipe(json.loads(weights), scale, max_epochs, seed)
    ).documents(epoch_column="epoch")


def tokenize(
    documents: DataFrame, rank_file: str = queries.RANK_FILE, rank_folder: str = ""
) -> DataFrame:
    """Add token ids using a BPE rank file, read from $TOKENIZER_DIR by default."""
    return BytePairCodec.load(rank_file, rank_folder).tokenize(documents)


def index_vectors(vectors: DataFrame, index: str) -> None:
    """Build a vector-approximation file from vec_id and an integer vector, in a new folder."""
    ApproximationFile.build(vectors, index)


def search_vectors(
    vectors: DataFrame, index: str, k: int = queries.NEIGHBOURS
) -> DataFrame:
    """For each query vector, find the k indexed vectors with the highest inner product."""
    return ApproximationFile.open(vectors.sparkSession, index).search(vectors, k)


COMMANDS = (
    *(drop_copies, drop_near_copies, drop_lines, drop_substrings, drop_passages),
    *(train_toxicity, drop_toxic, find_secrets, train_secrets, redact_secrets),
    *(mix, tokenize, index_vectors, search_vectors),
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one of the ``COMMANDS``. Its parameters are CLI options; DataFrames are read from and written to Parquet."""
    options = vars(_build_parser().parse_args(argv))
    spark = build_session()
    command = options.pop("command")
    output_path = options.pop("output", None)
    for name, parameter in inspect.signature(command).parameters.items():
        if parameter.annotation is DataFrame:
            options[name] = spark.read.parquet(options[name])
    result = command(**options)
    if output_path:
        result.write.parquet(output_path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m routecast.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        signature = inspect.signature(command)
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
        for name, parameter in signature.parameters.items():
            option = f"--{name.replace('_', '-')}"
            option_type = parameter.annotation
            if parameter.default is parameter.empty:
                subparser.add_argument(
                    option,
                    required=True,
                    help="a Parquet table" if option_type is DataFrame else None,
                )
            else:
                subparser.add_argument(
                    option,
                    type=option_type,
                    default=parameter.default,
                    help="default: %(default)r",
                )
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--output", required=True, help="a new Parquet folder for the result"
            )
    return parser
