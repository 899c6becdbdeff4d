"""A convolutional text classifier in NumPy (Kim, 2014) over hashed word embeddings (Svenstrup et al., 2017).

A word's embedding is the sum of three rows of one table. Two are indexed by the word's hash, so a collision affects
only part of the embedding, and one by its prefix, so words with the same stem share parameters. Filters of several
widths are convolved over the whole text, followed by global max pooling and a logistic output layer.

A single hash collision could flip a prediction, and long texts contain many out-of-vocabulary words. The model
therefore keeps a bitmap of the hashes seen in training, with far more buckets than the table, and maps the rest to zero.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from routecast.llm.words import (
    Words,
    counts_to_offsets,
    iter_chunk_slices,
    concat_ranges,
)

_STEM_BYTES = 5
_HASH_SPACE_SIZE = 1 << 26
_PRIOR_PSEUDOCOUNT = 10


@dataclass(frozen=True)
class NetworkSettings:
    """Network architecture and training hyperparameters."""

    table_rows: int = 1 << 19
    dimensions: int = 8
    widths: Sequence[int] = (1, 2, 3)
    filters_per_width: int = 8
    epochs: int = 3
    min_steps: int = 300
    batch_size: int = 16
    word_dropout: float = 0.1
    learning_rate: float = 0.01
    embedding_rate: float = 0.5
    seed: int = 0

    def __post_init__(self):
        if self.dimensions < 2:
            raise ValueError("a word's vector needs at least two dimensions")


@dataclass(frozen=True)
class TextCnn:
    """Model weights. Each row of ``kernels`` is one filter, zero-padded to the maximum filter width.

    The last row of ``embeddings`` is the zero vector, used for out-of-vocabulary hashes (bit not set in ``seen``).
    """

    seen: np.ndarray
    embeddings: np.ndarray
    kernels: np.ndarray
    kernel_biases: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's probability of class 1. Case and punctuation are ignored; null is treated as empty."""
        hashes, word_counts = compute_word_hashes(texts)
        oov_index = np.uint32(len(self.embeddings) - 1)
        in_vocabulary = self.seen.take(hashes >> 3) >> (hashes & 7) & 1
        windows, _, window_offsets = self.windows(
            np.where(in_vocabulary, hashes % oov_index, oov_index), word_counts
        )
        return self.decide(
            np.maximum.reduceat(self.kernels @ windows.T, window_offsets[:-1], axis=1).T
        )[1]

    def for_share(self, positive_rate: float) -> "TextCnn":
        """Return a copy with the output bias adjusted from balanced training classes to the prior ``positive_rate``."""
        return replace(
            self,
            output_bias=self.output_bias
            + np.float32(math.log(positive_rate / (1 - positive_rate))),
        )

    def windows(
        self, embedding_ids: np.ndarray, word_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sliding windows of embeddings (im2col), each word's position, and each text's window offset.

        Each text is zero-padded separately, so its windows don't depend on adjacent texts.
        """
        embedding_dim = self.embeddings.shape[1]
        width = self.kernels.shape[1] // embedding_dim
        window_offsets = counts_to_offsets(word_counts + width)
        positions = concat_ranges(window_offsets[:-1] + width, word_counts)
        vectors = np.zeros((window_offsets[-1] + width, embedding_dim), np.float32)
        vectors[positions] = sum(
            self.embeddings.take(ids, axis=0) for ids in embedding_ids.T
        )
        unrolled = np.lib.stride_tricks.sliding_window_view(
            vectors.ravel(), width * embedding_dim
        )[::embedding_dim]
        return np.ascontiguousarray(unrolled[:-1]), positions, window_offsets

    def decide(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute the hidden activations and class 1 probability from each text's max-pooled features."""
        hidden = np.maximum(pooled + self.kernel_biases, 0)
        logits = hidden.astype(np.float64) @ self.output + self.output_bias
        return hidden, np.exp(-np.logaddexp(0, -logits))


def compute_word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the three hashes of each word and the word count of each text."""
    words = Words.of(pc.utf8_lower(texts), _is_letter_or_digit)
    word_hashes = words.hashes().view(np.uint32)
    stem_hashes = words.hashes(_STEM_BYTES).view(np.uint32)
    return (
        np.stack([word_hashes[::2], word_hashes[1::2], stem_hashes[::2]], axis=1)
        & np.uint32(_HASH_SPACE_SIZE - 1),
        words.counts(),
    )


def train_network(
    texts: pa.Array | pa.ChunkedArray,
    labels: np.ndarray,
    settings: NetworkSettings = NetworkSettings(),
) -> TextCnn:
    """Train the network on texts labelled 0 or 1, minimising log loss over class-balanced batches.

    If either class is missing, training is skipped and the model predicts the smoothed positive rate for every text.
    That rate is below 0.5 unless class 1 is the only class present.
    """
    rng = np.random.default_rng(settings.seed)
    examples, seen_bitmap = [], np.zeros(_HASH_SPACE_SIZE // 8, np.uint8)
    for chunk in iter_chunk_slices(texts):
        hashes, word_counts = compute_word_hashes(
            pa.chunked_array(texts[chunk]).combine_chunks()
        )
        np.bitwise_or.at(seen_bitmap, hashes >> 3, (1 << (hashes & 7)).astype(np.uint8))
        examples += np.split(hashes % settings.table_rows, np.cumsum(word_counts))[:-1]
    network = TextCnn(
        seen_bitmap, *_initialize_weights(examples, labels, settings, rng)
    )
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, class_indices)):
        network.output[:], network.output_bias[:] = 0, math.log(
            (len(class_indices[1]) + 0.5) / (len(class_indices[0]) + 1)
        )
        return network

    optimiser = _Adam(
        [network.kernels, network.kernel_biases, network.output, network.output_bias]
    )
    kernel_mask = network.kernels != 0
    num_steps = max(
        settings.min_steps,
        math.ceil(settings.epochs * len(examples) / settings.batch_size),
    )
    for step in range(num_steps):
        batch_indices = np.concatenate(
            [rng.choice(indices, settings.batch_size // 2) for indices in class_indices]
        )
        batch = [
            examples[i][rng.random(len(examples[i])) >= settings.word_dropout]
            for i in batch_indices
        ]
        (kernel_grads, *other_grads), embedding_ids, embedding_grads = (
            compute_gradients(network, batch, labels[batch_indices])
        )
        lr_decay = 1 - step / num_steps
        optimiser.step(
            [kernel_grads * kernel_mask, *other_grads],
            lr_decay * settings.learning_rate,
        )
        # Plain SGD updates an embedding in proportion to how often it gets a gradient, to avoid overfitting rare words.
        np.subtract.at(
            network.embeddings,
            embedding_ids,
            lr_decay * settings.embedding_rate * embedding_grads[:, None],
        )
    return network


def compute_gradients(
    network: TextCnn, batch: Sequence[np.ndarray], labels: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return mean log loss gradients for the four dense parameters, and the embedding ids and their sparse gradients."""
    embedding_ids = np.concatenate(batch)
    windows, positions, window_offsets = network.windows(
        embedding_ids, np.array([len(example) for example in batch])
    )
    feature_maps = network.kernels @ windows.T
    max_indices = np.stack(
        [
            segment.argmax(axis=1)
            for segment in np.split(feature_maps, window_offsets[1:-1], axis=1)
        ]
    )
    max_indices += window_offsets[:-1, None]
    hidden, probabilities = network.decide(
        np.take_along_axis(feature_maps, max_indices.T, axis=1).T
    )

    logit_grads = (probabilities - labels) / len(batch)
    pooled_grads = logit_grads[:, None] * network.output * (hidden > 0)
    kernel_grads = np.einsum("tf,tfw->fw", pooled_grads, windows[max_indices])
    dense_grads = [
        kernel_grads,
        pooled_grads.sum(axis=0),
        logit_grads @ hidden,
        logit_grads.sum(keepdims=True),
    ]

    embedding_dim = network.embeddings.shape[1]
    width = windows.shape[1] // embedding_dim
    position_to_word = np.full(len(windows) + width, -1)
    position_to_word[positions] = np.arange(len(embedding_ids))
    word_indices = position_to_word[max_indices[:, :, None] + np.arange(width)].ravel()
    embedding_grads = (pooled_grads[:, :, None] * network.kernels).reshape(
        -1, embedding_dim
    )
    return (
        dense_grads,
        embedding_ids[word_indices[word_indices >= 0]],
        embedding_grads[word_indices >= 0],
    )


def _initialize_weights(
    examples: Sequence[np.ndarray],
    labels: np.ndarray,
    settings: NetworkSettings,
    rng: np.random.Generator,
) -> list[np.ndarray]:
    """Initialize embeddings with class 1 log-count ratios in two dimensions, and each filter to detect one dimension.

    Max pooling backpropagates to one window per filter. With random initialization, that window rarely contains one of
    the few discriminative words in a long text (Li et al., 2017). A single filter also cannot count occurrences. Each
    row therefore stores its ratio in the first dimension and in another selected by its index, so texts with more
    discriminative words activate more filters.
    """
    doc_freqs = np.zeros((2, settings.table_rows), np.float32)
    for embedding_ids, label in zip(examples, labels):
        doc_freqs[label, embedding_ids.ravel()] += 1
    positive_rate = (labels.sum() + 1) / (len(labels) + 2)
    log_ratios = np.log1p(
        doc_freqs[1] / (_PRIOR_PSEUDOCOUNT * positive_rate)
    ) - np.log1p(doc_freqs[0] / (_PRIOR_PSEUDOCOUNT * (1 - positive_rate)))
    embeddings = np.zeros((settings.table_rows + 1, settings.dimensions), np.float32)
    discriminative_ids = np.flatnonzero((doc_freqs[1] > 1) & (log_ratios > 0))
    embeddings[discriminative_ids, 0] = log_ratios[discriminative_ids] / 3
    embeddings[
        discriminative_ids, 1 + discriminative_ids % (settings.dimensions - 1)
    ] = log_ratios[discriminative_ids]

    widths = np.repeat(settings.widths, settings.filters_per_width)
    kernels = rng.normal(0, 0.1, (len(widths), widths.max(), settings.dimensions))
    filter_indices = np.arange(len(widths))
    kernels[
        filter_indices, rng.integers(widths), filter_indices % settings.dimensions
    ] += 1
    kernels[np.arange(widths.max()) >= widths[:, None]] = 0
    dense_weights = [
        kernels.reshape(len(widths), -1),
        -rng.random(len(widths)),
        np.full(len(widths), 0.1),
        [-1],
    ]
    return [embeddings, *(np.array(weights, np.float32) for weights in dense_weights)]


class _Adam:
    """Adam optimiser (Kingma and Ba, 2015) with default hyperparameters. Updates the weights in place."""

    def __init__(self, weights: Sequence[np.ndarray]):
        self.state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in weights
        ]
        self.steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self.steps += 1
        learning_rate *= math.sqrt(1 - 0.999**self.steps) / (1 - 0.9**self.steps)
        for (weights, first_moment, second_moment), gradient in zip(
            self.state, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)


def _is_letter_or_digit(data: np.ndarray) -> np.ndarray:
    """Flag word bytes in lowercase UTF-8: ASCII alphanumerics, and non-ASCII except Latin-1 and general punctuation."""
    is_word_byte = (
        (data >= 0x80)
        | (data >= ord("a")) & (data <= ord("z"))
        | (data >= ord("0")) & (data <= ord("9"))
    )
    latin1_punct_starts = np.flatnonzero(data == 0xC2)
    general_punct_starts = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))
    is_word_byte[latin1_punct_starts[:, None] + np.arange(2)] = is_word_byte[
        general_punct_starts[:, None] + np.arange(3)
    ] = False
    return is_word_byte
