"""Byte-level BPE encoding and decoding, as column expressions.

Texts are encoded in batches. Each task deduplicates the words in its shard of the corpus, applies the BPE merges to
all distinct words at once (see ``merge_replay``), and concatenates the words' token ids for each text. No shuffle is
required.
"""

import base64
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, size

from routecast.llm.merge_replay import Vocabulary, apply_bpe_merges
from routecast.llm.word_splitting import character_kinds, split_words
from routecast.llm.words import (
    to_binary_array,
    map_in_chunks,
    flatten_bytes,
    counts_to_offsets,
    iter_chunk_slices,
)

# Bytes of text encoded per batch. Larger shards have proportionally fewer distinct words, but use more memory.
SHARD_BYTES = 8 << 20

_DECODE_CHUNK_TOKENS = 1 << 18


@dataclass(frozen=True)
class BytePairCodec:
    """BPE encoder and decoder. Encoding matches tiktoken given the same ranks and no special tokens."""

    vocabulary: Vocabulary

    @classmethod
    def load(cls, file_name: str, folder: str | None = None) -> "BytePairCodec":
        """Read a rank file, with a base64 token and its rank per line. ``folder`` defaults to ``$TOKENIZER_DIR``."""
        lines = (
            Path(folder or os.environ["TOKENIZER_DIR"], file_name)
            .read_bytes()
            .splitlines()
        )
        entries = (line.split() for line in lines if line)
        return cls(
            Vocabulary.of(
                {base64.b64decode(token): int(rank) for token, rank in entries}
            )
        )

    def encode(self, text: Column) -> Column:
        """Encode text as token ids. Null or empty text yields an empty array."""
        vocabulary = self.vocabulary
        char_classes = character_kinds()
        return map_in_chunks(
            lambda shard: encode_shard(shard, vocabulary, char_classes),
            text,
            "array<int>",
            SHARD_BYTES,
        )

    def decode(self, token_ids: Column) -> Column:
        """Decode token ids to bytes. Nulls decode to empty bytes; an id outside the vocabulary raises an error."""
        tokens = self.vocabulary.tokens
        return map_in_chunks(
            lambda id_lists: _decode(id_lists, tokens),
            token_ids,
            "binary",
            _DECODE_CHUNK_TOKENS,
        )

    def round_trip(self, text: Column) -> Column:
        """Return a struct with a text's ``token_ids`` and their ``decoded`` bytes.

        Selecting both ``encode(text)`` and ``decode(encode(text))`` would make Spark encode every text twice.
        """
        vocabulary = self.vocabulary
        char_classes = character_kinds()

        def encode_and_decode(shard: pa.Array) -> pa.Array:
            token_ids = encode_shard(shard, vocabulary, char_classes)
            decoded = [
                _decode(token_ids[chunk], vocabulary.tokens)
                for chunk in iter_chunk_slices(token_ids, _DECODE_CHUNK_TOKENS)
            ]
            return pa.StructArray.from_arrays(
                [token_ids, pa.concat_arrays(decoded)], ["token_ids", "decoded"]
            )

        return map_in_chunks(
            encode_and_decode, text, "token_ids array<int>, decoded binary", SHARD_BYTES
        )

    def tokenize(self, documents: DataFrame) -> DataFrame:
        """Add ``token_ids`` and ``n_tokens`` columns to the documents."""
        encoded = documents.withColumn("token_ids", self.encode(col("text")))
        return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


def encode_shard(
    texts: pa.Array, vocabulary: Vocabulary, char_classes: np.ndarray
) -> pa.ListArray:
    """Return the token ids of each text. ``char_classes`` is the lookup table from ``character_kinds``."""
    words, word_offsets = split_words(texts, char_classes)
    words = words.dictionary_encode()
    token_ids = apply_bpe_merges(words.dictionary, vocabulary).take(words.indices)
    return pa.ListArray.from_arrays(
        token_ids.offsets.take(word_offsets), token_ids.values
    )


def _decode(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    data, byte_offsets = flatten_bytes(tokens.take(id_lists.flatten()))
    token_offsets = counts_to_offsets(
        pc.list_value_length(id_lists).fill_null(0).to_numpy()
    )
    return to_binary_array(data, byte_offsets[token_offsets]).cast(pa.binary())
