"""Vectorised word splitting and hashing that works directly on Arrow buffers. Runs on executors."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Processing text in chunks of this size keeps NumPy's temporary arrays small enough for the CPU caches.
CHUNK_BYTES = 1 << 20

_SPACE = ord(" ")
_LANE_BYTES, _SHORT_WORD_BYTES = 8, 32
_LANE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(_LANE_BYTES + 1)], np.uint64
)


def iter_chunk_slices(
    texts: pa.Array, chunk_size: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield one or more consecutive slices of about ``chunk_size`` bytes each (elements, for a list array)."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(texts.type) else pc.binary_length
    )
    lengths = length_fn(texts).fill_null(0).to_numpy().astype(np.int64)
    boundaries = (
        np.flatnonzero(np.diff((np.cumsum(lengths) - lengths) // chunk_size)) + 1
    )
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def map_in_chunks(
    func: Callable[[pa.Array], pa.Array],
    column: Column,
    return_type: str,
    chunk_size: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to a text or array column as an Arrow UDF.

    Spark's batches can be large, so they are processed and yielded in chunks to bound a task's memory usage.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from (
            func(batch[chunk])
            for batch in batches
            for chunk in iter_chunk_slices(batch, chunk_size)
        )
        release_memory()

    return arrow_udf(process_batches, return_type)(column)


def release_memory() -> None:
    """Release unused memory to the OS. Python workers are reused and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def is_not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != _SPACE) & ((data < ord("\t")) | (data > ord("\r")))


@dataclass(frozen=True)
class Words:
    """Word boundaries for a batch of texts. Word ``i`` is ``data[starts[i]:ends[i]]``.

    Text ``t`` spans the words ``first[t]:first[t + 1]`` and the bytes ``offsets[t]:offsets[t + 1] - 1``. A separator
    space is inserted after each text.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = is_not_space,
    ) -> "Words":
        """Split texts into runs of bytes that satisfy ``is_word_byte``."""
        data, offsets = flatten_bytes(texts)
        data = np.insert(data, offsets[1:], _SPACE)
        offsets = offsets + np.arange(len(offsets))
        boundaries = np.flatnonzero(np.diff(is_word_byte(data), prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.first)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, using only its first ``max_bytes`` bytes if given."""
        lengths = np.clip(self.ends - self.starts, 0, max_bytes)
        padded = np.concatenate([self.data, np.zeros(_LANE_BYTES, np.uint8)])
        lane_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def read_lanes(
            word_indexes: np.ndarray | slice, byte_offset: int
        ) -> np.ndarray:
            num_bytes = np.minimum(lengths[word_indexes] - byte_offset, _LANE_BYTES)
            return (
                lane_view[self.starts[word_indexes] + byte_offset]
                & _LANE_MASKS[num_bytes]
            )

        hashes = mix64(mix64(lengths.astype(np.uint64)) ^ read_lanes(slice(None), 0))
        for byte_offset in range(_LANE_BYTES, _SHORT_WORD_BYTES, _LANE_BYTES):
            remaining = np.flatnonzero(lengths > byte_offset)
            hashes[remaining] = mix64(
                hashes[remaining] ^ read_lanes(remaining, byte_offset)
            )
        for word_index in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
            hashes[word_index] = xxhash.xxh64_intdigest(
                self.data[self.starts[word_index] :][: lengths[word_index]]
            )
        return hashes

    def single_spaced(self) -> tuple[bytes, np.ndarray]:
        """Return the concatenated words, each followed by one space, and their boundary offsets."""
        data = self.data.copy()
        keep_mask = is_not_space(data)
        data[self.ends], keep_mask[self.ends] = _SPACE, True
        return data[keep_mask].tobytes(), counts_to_offsets(self.ends - self.starts + 1)
