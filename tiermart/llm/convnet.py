"""A small convolutional text classifier in NumPy (Kim, 2014).

Each word and its stems are hashed to buckets, whose embeddings are summed into a word vector.
Filters of several widths are convolved over the vectors, k-max pooling keeps each filter's top
activations across the text, and a logistic layer produces the score. As a result, an insult has
the same effect regardless of text length, and one borderline word can be distinguished from several.
"""

import io
from dataclasses import dataclass, fields
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tiermart.llm.hashtable import PackedHashTable
from tiermart.llm.strings import (
    Strings,
    split_by_size,
    byte_set,
    splitmix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    expand_ranges,
)

STEM_BYTES = (4, 5)
BUCKETS_PER_WORD = 1 + len(STEM_BYTES)
EMBEDDING_DIM = 8
FILTER_WIDTHS = np.repeat([1, 2, 3], 4)
POOLING_TOP_K = 3
# Bucket IDs are 32-bit hashes, so a harmless word very rarely collides with an insult.
# Only buckets that occur in enough training texts get an embedding; the rest map to zero.
MIN_TEXTS_PER_BUCKET = 2
MAX_EMBEDDINGS = 300_000

# Each bucket is initialized from its positive rate, smoothed with PRIOR_TEXTS negative
# pseudo-counts and raised to the power SHARPNESS.
PRIOR_TEXTS, SHARPNESS = 4, 2
STEPS, BATCH_TEXTS = 400, 32
LEARNING_RATE = 0.02
EMBEDDING_RATE = 0.1
WEIGHT_DECAY = 1e-3

_WORD_COUNT_BATCH_SIZE = 1 << 18
_MAX_FILTER_WIDTH = int(FILTER_WIDTHS.max())
_FILTER_MASK = (np.arange(_MAX_FILTER_WIDTH) < FILTER_WIDTHS[:, None])[:, :, None]
_WORD_BYTES = byte_set(b"abcdefghijklmnopqrstuvwxyz0123456789", non_ascii=True)


@dataclass(frozen=True)
class HashedTexts:
    """Hashed word features: one row of `buckets` per word, with `offsets` marking text boundaries."""

    buckets: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "HashedTexts":
        words = Strings.of(pc.utf8_lower(texts)).words(_WORD_BYTES)
        head, tail = words.strings.packed()
        stems = [head << (64 - 8 * size) | size for size in STEM_BYTES]
        hashes = [
            splitmix64(key).astype(np.uint32)
            for key in (splitmix64(head) ^ tail, *stems)
        ]
        return cls(np.stack(hashes, axis=1), words.offsets)


@dataclass
class ConvNet:
    """A convolutional binary classifier over hashed word embeddings.

    Row 0 of `embeddings` is the zero vector; the remaining rows correspond to `buckets` in order.
    `filters` has shape (filter, position, dimension) and is zero beyond each filter's width.
    """

    buckets: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def from_bytes(cls, data: bytes) -> "ConvNet":
        with np.load(io.BytesIO(data)) as arrays:
            return cls(**arrays)

    def to_bytes(self) -> bytes:
        """Serialize the network as an `.npz` archive."""
        buffer = io.BytesIO()
        np.savez(
            buffer, **{field.name: getattr(self, field.name) for field in fields(self)}
        )
        return buffer.getvalue()

    def score(self, texts: pa.Array) -> tuple[np.ndarray]:
        """Return the positive-class probability for each text."""
        hashed = HashedTexts.of(texts)
        padded_rows, starts, stops = _pad_sequences(
            self.embedding_rows(hashed.buckets), hashed.offsets
        )
        return (
            self._probabilities(
                self._pooled(self._vectors(padded_rows), starts, stops)[1]
            ),
        )

    def embedding_rows(self, buckets: np.ndarray) -> np.ndarray:
        return self._rows.get([buckets.ravel().astype(np.uint64)]).reshape(
            buckets.shape
        )

    def gradients(self, rows: np.ndarray, offsets: np.ndarray, labels: np.ndarray):
        """Compute gradients of the mean log loss.

        Returns the gradients of `dense`, the embedding rows to update, and their gradients.
        """
        padded_rows, starts, stops = _pad_sequences(rows, offsets)
        vectors = self._vectors(padded_rows)
        top_positions, pooled = self._pooled(vectors, starts, stops)
        logit_grads = (self._probabilities(pooled) - labels) / len(labels)
        # Gradients flow only through the windows selected by k-max pooling.
        windows = top_positions[..., None] + np.arange(_MAX_FILTER_WIDTH)
        conv_grads = logit_grads[:, None, None] * self.weights * (pooled > 0)
        dense_grads = [
            np.einsum("tkf,tkfpd->fpd", conv_grads, vectors[windows]) * _FILTER_MASK,
            conv_grads.sum(axis=(0, 1)),
            np.tensordot(logit_grads, pooled, 1),
            logit_grads.sum(keepdims=True),
        ]
        return (
            dense_grads,
            padded_rows[windows],
            (conv_grads[..., None, None] * self.filters)[..., None, :],
        )

    @property
    def dense(self) -> list[np.ndarray]:
        return [self.filters, self.filter_biases, self.weights, self.bias]

    @cached_property
    def _rows(self) -> PackedHashTable:
        """Map buckets to embedding rows. Built on each worker, as it is as large as the network."""
        return PackedHashTable(
            [self.buckets.astype(np.uint64)], np.arange(1, len(self.buckets) + 1)
        )

    def _vectors(self, padded_rows: np.ndarray) -> np.ndarray:
        return sum(self.embeddings.take(rows, axis=0) for rows in padded_rows.T)

    def _pooled(self, vectors: np.ndarray, starts: np.ndarray, stops: np.ndarray):
        """Return the k-max pooled positions and activations, each shaped (text, rank, filter)."""
        n_windows = len(vectors) - _MAX_FILTER_WIDTH + 1
        feature_maps = sum(
            self.filters[:, i] @ vectors[i : i + n_windows].T
            for i in range(_MAX_FILTER_WIDTH)
        )
        shape = (len(starts), *self.weights.shape)
        filter_indices = np.arange(len(feature_maps))
        top_positions = np.empty(shape, np.int64)
        top_values = np.empty(shape)
        for rank in range(POOLING_TOP_K):
            top_positions[:, rank] = [
                a + feature_maps[:, a:b].argmax(axis=1) for a, b in zip(starts, stops)
            ]
            top_values[:, rank] = feature_maps[filter_indices, top_positions[:, rank]]
            feature_maps[filter_indices, top_positions[:, rank]] = -np.inf
        return top_positions, np.maximum(top_values + self.filter_biases, 0)

    def _probabilities(self, pooled: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(
            ((pooled * self.weights).sum(axis=(1, 2)) + self.bias) / 2
        )


def train(texts: list[np.ndarray], labels: np.ndarray, seed: int = 0) -> ConvNet:
    """Train a network on each text's hash buckets. Single-class data yields a constant score.

    Duplicates would make every word in a text look predictive, so texts with the same minimum
    bigram hash share a total sample weight of one.
    """
    rng = np.random.default_rng(seed)
    signatures = [_min_bigram_hash(buckets) for buckets in texts]
    _, group_ids, group_sizes = np.unique(
        signatures, return_inverse=True, return_counts=True
    )
    weights = 1 / group_sizes[group_ids]
    net = _initialize_network(texts, labels, weights, rng)
    if len(set(labels)) < 2:
        net.weights[:], net.bias[:] = 0, 5 if labels.any() else -5
        return net

    first_moments, second_moments = (
        [np.zeros_like(param) for param in net.dense] for _ in range(2)
    )
    batches = rng.choice(len(texts), (STEPS, BATCH_TEXTS), p=weights / weights.sum())
    for step, batch in enumerate(batches, start=1):
        rows = net.embedding_rows(np.concatenate([texts[i] for i in batch]))
        offsets = lengths_to_offsets([len(texts[i]) for i in batch])
        dense_grads, active_rows, embedding_grads = net.gradients(
            rows, offsets, labels[batch]
        )
        # Use Adam for dense parameters and SGD for embeddings, both with linear learning rate decay.
        lr_scale = 1 - (step - 1) / STEPS
        for param, grad, first_moment, second_moment in zip(
            net.dense, dense_grads, first_moments, second_moments
        ):
            grad = grad + WEIGHT_DECAY * param * (
                param is net.filters or param is net.weights
            )
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            denom = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6
            param -= lr_scale * LEARNING_RATE * first_moment / (1 - 0.9**step) / denom
        np.subtract.at(
            net.embeddings, active_rows, lr_scale * EMBEDDING_RATE * embedding_grads
        )
        net.embeddings[0] = 0
    return net


def _initialize_network(texts, labels, weights, rng: np.random.Generator) -> ConvNet:
    """Initialize a network, seeding embedding dimension 0 from each bucket's smoothed positive rate.

    With purely random initialization, pooling would rarely select the few informative words, so
    they would receive no gradient (Li et al., 2017).
    """
    buckets, total_counts, positive_counts = _count_buckets(
        texts, weights, weights * labels
    )
    selected = np.argsort(-total_counts, kind="stable")[:MAX_EMBEDDINGS]
    selected = selected[total_counts[selected] > MIN_TEXTS_PER_BUCKET - 0.5]
    embeddings = rng.normal(0, 0.01, (len(selected) + 1, EMBEDDING_DIM)).astype(
        np.float32
    )
    embeddings[1:, 0] = (
        positive_counts[selected] / (total_counts[selected] + PRIOR_TEXTS)
    ) ** SHARPNESS
    embeddings[0] = 0
    filters = rng.normal(0, 0.3, (len(FILTER_WIDTHS), _MAX_FILTER_WIDTH, EMBEDDING_DIM))
    filters[:, :, 0] += 1
    return ConvNet(
        buckets=buckets[selected],
        embeddings=embeddings,
        filters=(filters * _FILTER_MASK).astype(np.float32),
        filter_biases=np.zeros(len(FILTER_WIDTHS)),
        weights=np.full((POOLING_TOP_K, len(FILTER_WIDTHS)), 0.3),
        bias=np.array([-4.0]),
    )


def _count_buckets(texts: list[np.ndarray], *weights: np.ndarray) -> list[np.ndarray]:
    """Return the distinct buckets and their weighted document frequencies, per `weights` array."""
    buckets, totals = np.uint32([]), [np.zeros(0) for _ in weights]
    for batch in split_by_size([len(words) for words in texts], _WORD_COUNT_BATCH_SIZE):
        text_buckets = [np.unique(words) for words in texts[batch]]
        text_indices = batch.start + offsets_to_segment_ids(
            lengths_to_offsets([len(ids) for ids in text_buckets])
        )
        all_buckets = np.concatenate([buckets, *text_buckets])
        buckets, inverse = np.unique(all_buckets, return_inverse=True)
        totals = [
            np.bincount(inverse, np.concatenate([total, weight[text_indices]]))
            for total, weight in zip(totals, weights)
        ]
    return [buckets, *totals]


def _min_bigram_hash(buckets: np.ndarray) -> np.uint64:
    word_hashes = np.append(buckets[:, 0], np.uint32([0, 0])).astype(np.uint64)
    return splitmix64(~(word_hashes[:-1] << 32 | word_hashes[1:])).min()


def _pad_sequences(
    rows: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Append zero padding to each text so that no filter spans two texts.

    Returns the padded rows and the start and stop of each text's window range. Each range ends with
    padding-only windows, so even an empty text has enough values for k-max pooling.
    """
    lengths = np.diff(offsets)
    starts = offsets[:-1] + (POOLING_TOP_K + _MAX_FILTER_WIDTH) * np.arange(
        len(lengths)
    )
    padded_rows = np.zeros(
        (len(rows) + (POOLING_TOP_K + _MAX_FILTER_WIDTH) * len(lengths), rows.shape[1]),
        rows.dtype,
    )
    padded_rows[expand_ranges(starts, lengths)] = rows
    return padded_rows, starts, starts + lengths + POOLING_TOP_K
