"""A convolutional text classifier (Kim, 2014) in numpy.

Each word vector is the sum of hashed embeddings of the word and its byte prefixes, so words with the same stem
share parameters and a single hash collision has little effect. Convolution filters of several widths are applied
to the vectors, followed by global max pooling and a logistic output layer.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from foliomill.llm.arrays import (
    NON_ALPHANUMERIC,
    ODD_MULTIPLIER,
    mark_run_starts,
    sliding_uint64,
    mask_low_bytes,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    slice_by_size,
    split_words,
    slice_by_bytes,
)

_PREFIX_LENGTHS = (4, 5, 6)
_BUCKET_BITS = 19
_PADDING_INDEX = 1 << _BUCKET_BITS
_EMBEDDING_DIM = 8
_KERNEL_WIDTHS = (1, 2, 3)
_FILTERS_PER_WIDTH = 4
_MAX_KERNEL_WIDTH = max(_KERNEL_WIDTHS)
# Masks out the window positions beyond each filter's kernel width.
_KERNEL_MASK = (
    np.arange(_MAX_KERNEL_WIDTH)[:, None, None]
    < np.repeat(_KERNEL_WIDTHS, _FILTERS_PER_WIDTH)[None, :, None]
)

_WORDS_PER_BATCH = 1 << 14
_WORDS_PER_COUNT_BATCH = 1 << 18
_TRAIN_BATCH_SIZE = 32
_MIN_TRAIN_STEPS = 300
_LEARNING_RATE = 0.02
_EMBEDDING_LEARNING_RATE = 0.05
_PRIOR_PSEUDOCOUNT = 30


class Encoded(NamedTuple):
    """Texts encoded as embedding bucket indices, one column per word. Each text is right-padded by the max kernel width."""

    buckets: np.ndarray
    bounds: np.ndarray

    def take(self, text_indices: np.ndarray) -> "Encoded":
        lengths = self.bounds[text_indices + 1] - self.bounds[text_indices]
        word_indices = concat_ranges(self.bounds[text_indices], lengths)
        return Encoded(
            np.stack([row[word_indices] for row in self.buckets]),
            counts_to_offsets(lengths),
        )


def encode(texts: pa.Array) -> Encoded:
    # Allocate for the worst case of one word per two bytes. Untouched pages use no physical memory.
    buckets = np.empty(
        (
            len(_PREFIX_LENGTHS) + 1,
            texts.nbytes // 2 + (_MAX_KERNEL_WIDTH + 1) * len(texts),
        ),
        np.int32,
    )
    bounds = np.zeros(len(texts) + 1, np.int64)
    for batch in slice_by_bytes(texts):
        words = split_words(texts[batch], NON_ALPHANUMERIC)
        leading_bytes = sliding_uint64(words.data)[words.starts]
        prefixes = [
            mask_low_bytes(leading_bytes, np.minimum(words.lengths, length))
            | np.uint64(length << 56)
            for length in _PREFIX_LENGTHS
        ]
        bounds[batch.start : batch.stop + 1] = bounds[batch.start] + counts_to_offsets(
            np.diff(words.bounds) + _MAX_KERNEL_WIDTH
        )
        for row, hashes in zip(buckets, [words.hashes(), *prefixes], strict=True):
            bucket_ids = hashes * ODD_MULTIPLIER >> 64 - _BUCKET_BITS
            row[bounds[batch.start] : bounds[batch.stop]] = np.insert(
                bucket_ids,
                np.repeat(words.bounds[1:], _MAX_KERNEL_WIDTH),
                _PADDING_INDEX,
            )
    return Encoded(buckets[:, : bounds[-1]], bounds)


@dataclass
class TextCnn:
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probability(self, texts: Encoded) -> np.ndarray:
        return self._output_for(self._activations(self._maxima(texts)))

    def gradients(
        self, texts: Encoded, labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return the gradients of the summed log loss as (dense gradients, bucket indices, embedding gradients)."""
        max_positions = np.array(
            [
                start + self._responses(texts, start, stop).argmax(axis=1)
                for start, stop in _get_window_ranges(texts)
            ]
        )
        buckets = texts.buckets[
            :, max_positions[:, :, None] + np.arange(_MAX_KERNEL_WIDTH)
        ]
        windows = self.embeddings[buckets].sum(axis=0)
        activations = self._activations(
            np.einsum("tfpd,pfd->tf", windows, self.filters)
        )
        error = self._output_for(activations) - labels
        pooled_grads = error[:, None] * self.output * (activations > 0)
        dense_grads = [
            np.einsum("tf,tfpd->pfd", pooled_grads, windows) * _KERNEL_MASK,
            pooled_grads.sum(axis=0),
            error @ activations,
            error.sum(keepdims=True),
        ]
        word_grads = np.einsum("tf,pfd->tfpd", pooled_grads, self.filters)
        non_padding = buckets != _PADDING_INDEX
        return (
            dense_grads,
            buckets[non_padding],
            np.broadcast_to(word_grads, (*buckets.shape, _EMBEDDING_DIM))[non_padding],
        )

    def dense_parameters(self) -> list[np.ndarray]:
        return [self.filters, self.filter_bias, self.output, self.output_bias]

    def _responses(self, texts: Encoded, start: int, stop: int) -> np.ndarray:
        """Return each filter's convolution output for the windows starting at word positions ``[start, stop)``."""
        vectors = sum(
            self.embeddings.take(row[start : stop + _MAX_KERNEL_WIDTH - 1], axis=0)
            for row in texts.buckets
        )
        return sum(
            self.filters[offset] @ vectors[offset : offset + stop - start].T
            for offset in range(_MAX_KERNEL_WIDTH)
        )

    def _maxima(self, texts: Encoded) -> np.ndarray:
        """Apply global max pooling to each text, in batches of words so that memory use is independent of text length."""
        maxima = np.zeros((len(texts.bounds) - 1, self.filters.shape[1]))
        # Windows starting at these padding positions would overlap the next text.
        cross_boundary_starts = (
            texts.bounds[1:, None] - np.arange(_MAX_KERNEL_WIDTH - 1, 0, -1)
        ).ravel()
        end = texts.bounds[-1] - _MAX_KERNEL_WIDTH + 1
        for start in range(0, end, _WORDS_PER_BATCH):
            stop = min(start + _WORDS_PER_BATCH, end)
            responses = self._responses(texts, start, stop)
            responses[
                :,
                cross_boundary_starts[
                    slice(*np.searchsorted(cross_boundary_starts, [start, stop]))
                ]
                - start,
            ] = 0
            text_slice = slice(
                np.searchsorted(texts.bounds, start, "right") - 1,
                np.searchsorted(texts.bounds, stop),
            )
            pooled = np.maximum.reduceat(
                responses, np.maximum(texts.bounds[text_slice] - start, 0), axis=1
            )
            maxima[text_slice] = np.maximum(maxima[text_slice], pooled.T)
        return maxima

    def _activations(self, maxima: np.ndarray) -> np.ndarray:
        return np.maximum(maxima + self.filter_bias, 0)

    def _output_for(self, activations: np.ndarray) -> np.ndarray:
        return np.exp(
            -np.logaddexp(
                0, -(activations * self.output).sum(axis=1) - self.output_bias
            )
        )


def train_cnn(
    texts: Encoded, labels: np.ndarray, epochs: int = 2, seed: int = 0
) -> TextCnn:
    """Train a network by backpropagation, using Adam for the dense parameters and SGD for the embeddings.

    Unless both classes are present, the model predicts the smoothed positive rate (0.5 with no data) for every text.
    """
    rng = np.random.default_rng(seed)
    network = _init_network(texts, labels, rng)
    if len(np.unique(labels)) < 2:
        network.output[:] = 0
        return network
    steps = max(epochs * len(labels) // _TRAIN_BATCH_SIZE, _MIN_TRAIN_STEPS)
    order = np.concatenate(
        [
            rng.permutation(len(labels))
            for _ in range(steps * _TRAIN_BATCH_SIZE // len(labels) + 1)
        ]
    )
    adam_moments = [
        np.zeros((2, *parameter.shape)) for parameter in network.dense_parameters()
    ]
    for step in range(1, steps + 1):
        batch_indices = order[(step - 1) * _TRAIN_BATCH_SIZE : step * _TRAIN_BATCH_SIZE]
        dense_grads, buckets, embedding_grads = network.gradients(
            texts.take(batch_indices), labels[batch_indices]
        )
        decay = 1 - step / (steps + 1)
        for parameter, grad, (first_moment, second_moment) in zip(
            network.dense_parameters(), dense_grads, adam_moments, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
            )
            parameter -= decay * _LEARNING_RATE * update
        np.subtract.at(
            network.embeddings,
            buckets,
            (decay * _EMBEDDING_LEARNING_RATE * embedding_grads).astype(np.float32),
        )
    return network


def _get_window_ranges(texts: Encoded) -> zip:
    """Return each text's range of valid window start positions. The last window is all padding, so its output is 0."""
    return zip(
        texts.bounds[:-1].tolist(),
        (texts.bounds[1:] - _MAX_KERNEL_WIDTH + 1).tolist(),
        strict=True,
    )


def _init_network(
    texts: Encoded, labels: np.ndarray, rng: np.random.Generator
) -> TextCnn:
    """Initialize one embedding dimension with each bucket's log-count ratio, and weight the filters toward it.

    Max pooling propagates the gradient to only one window per text. With purely random initialization, that
    window would rarely contain the few discriminative words among thousands.
    """
    embeddings = 0.01 * rng.standard_normal(
        (_PADDING_INDEX + 1, _EMBEDDING_DIM), np.float32
    )
    embeddings[:, 0] = _compute_log_count_ratios(texts, labels) / len(texts.buckets)
    embeddings[_PADDING_INDEX] = 0
    filters = 0.1 * rng.standard_normal(
        (_MAX_KERNEL_WIDTH, _KERNEL_MASK.shape[1], _EMBEDDING_DIM), np.float32
    )
    filters[:, :, :1] += 1 / _KERNEL_MASK.sum(axis=0)
    log_odds = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    num_filters = filters.shape[1]
    return TextCnn(
        embeddings,
        filters * _KERNEL_MASK,
        -rng.random(num_filters) / 2,
        np.full(num_filters, 0.3),
        np.array([log_odds]),
    )


def _compute_log_count_ratios(texts: Encoded, labels: np.ndarray) -> np.ndarray:
    """Return each bucket's smoothed log ratio of positive to negative document frequency, clipped below at 0.

    Positive counts are reduced by one, since every rare word occurs in some text and one occurrence is no evidence.
    """
    counts = np.zeros((2, _PADDING_INDEX + 1))
    for batch in slice_by_size(np.diff(texts.bounds), _WORDS_PER_COUNT_BATCH):
        batch_texts = texts.take(np.arange(batch.start, batch.stop))
        pairs = np.sort(
            (
                counts_to_segment_ids(np.diff(batch_texts.bounds))
                * (_PADDING_INDEX + 1)
                + batch_texts.buckets
            ).ravel()
        )
        text_indices, bucket_ids = np.divmod(
            pairs[mark_run_starts(pairs)], _PADDING_INDEX + 1
        )
        counts += np.bincount(
            labels[batch][text_indices] * (_PADDING_INDEX + 1) + bucket_ids,
            minlength=counts.size,
        ).reshape(2, -1)
    counts[1] = np.maximum(counts[1] - 1, 0)
    class_priors = (np.bincount(labels, minlength=2)[:, None] + 1) / (len(labels) + 2)
    rates = counts / class_priors + _PRIOR_PSEUDOCOUNT
    return np.maximum(np.log(rates[1] / rates[0]), 0)
