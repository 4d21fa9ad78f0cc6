"""A small convolutional text classifier in NumPy (Kim, "CNNs for sentence classification", 2014).

Each word vector is the sum of the hashed embeddings of the word and its prefixes, so inflected
forms share parameters. Filters of several widths are convolved over the whole text and max-pooled,
and a logistic layer converts the pooled activations into a score.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matchvault.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts, changes, runs

# Prefix length in bytes for each word feature; None means the whole word.
_FEATURE_PREFIX_BYTES = (None, 6, 4)
_WORDS_PER_PASS = 2**14
# Feature counts are capped per text and smoothed with a label-neutral pseudocount.
_MAX_COUNT_PER_TEXT = 3
_PRIOR_COUNT = 8


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and training hyperparameters."""

    slots: int = 2**21
    embedding_size: int = 8
    widths: Sequence[int] = (1, 2, 3)
    filters_per_width: int = 8
    epochs: int = 4
    min_steps: int = 150
    batch_size: int = 32
    filter_rate: float = 0.01
    embedding_rate: float = 0.01
    initial_spread: float = 0.1
    word_dropout: float = 0.7
    seed: int = 0


def extract_word_features(texts: pa.Array) -> list[np.ndarray]:
    """Return a matrix of 32-bit word and prefix hashes per text, one row per lowercased word."""
    words = TokenizedTexts.of(pc.utf8_lower(texts), ALPHANUMERIC_TABLE)
    hashes = [
        words.hashes(size).astype(np.uint32) + n
        for n, size in enumerate(_FEATURE_PREFIX_BYTES)
    ]
    return np.split(np.column_stack(hashes), words.bounds[1:-1])


@dataclass
class ConvNet:
    """A fitted classifier.

    A feature's hash selects a slot, which holds a row index into ``embeddings``. The row is used
    only if its entry in ``hashes`` matches the feature, so a slot collision does not map an unseen
    word to a known one. Row 0 is all zeros and represents unknown words and padding.
    """

    slots: np.ndarray
    hashes: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    biases: np.ndarray
    weights: np.ndarray
    intercept: np.ndarray

    @classmethod
    def fit(
        cls, texts: Sequence[np.ndarray], labels: np.ndarray, config: TrainingConfig
    ) -> Self:
        """Train on :func:`extract_word_features` output and 0/1 labels. Both classes must occur."""
        rng = np.random.default_rng(config.seed)
        model = cls._initial(texts, labels, config, rng)
        dense_params = [model.filters, model.biases, model.weights, model.intercept]
        optimizer = _Adam(dense_params)
        filter_mask = model.filters != 0

        num_batches = -(-len(texts) // config.batch_size)
        epochs = max(config.epochs, -(-config.min_steps // num_batches))
        permutations = (rng.permutation(len(texts)) for _ in range(epochs))
        batches = (
            batch
            for order in permutations
            for batch in np.array_split(order, num_batches)
        )
        for batch, decay in zip(batches, np.linspace(1, 0, epochs * num_batches)):
            # Word dropout stops the network from relying on the most predictive word of each text.
            # The rate decays to zero so that phrases are seen intact late in training.
            dropout_rate = config.word_dropout * decay
            inputs = (model._rows(texts[n]) for n in batch)
            masked = (
                rows * (rng.random((len(rows), 1)) >= dropout_rate) for rows in inputs
            )
            peaks = np.stack([model._peaks(text) for text in masked])
            lr_scale = 0.1 + 0.9 * decay
            word_grads, (filter_grads, *other_grads) = model._gradients(
                peaks, labels[batch]
            )
            optimizer.step(
                [filter_grads * filter_mask, *other_grads],
                lr_scale * config.filter_rate,
            )
            # Unlike an adaptive optimizer, plain SGD barely changes a word that is seen only once.
            update = (lr_scale * config.embedding_rate * word_grads).astype(np.float32)
            np.subtract.at(model.embeddings, peaks, update[..., None, :])
            model.embeddings[0] = 0
        return model

    def scores(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Predict each text's probability of label 1 from :func:`extract_word_features` output."""
        *_, scores = self._forward(
            np.stack([self._peaks(self._rows(text)) for text in texts])
        )
        return scores

    @classmethod
    def _initial(
        cls,
        texts: Sequence[np.ndarray],
        labels: np.ndarray,
        config: TrainingConfig,
        rng: np.random.Generator,
    ) -> Self:
        """Initialize a network with filters biased towards words associated with label 1.

        Max pooling propagates the gradient to only one window per text, so random initialization
        would be slow to find the few informative words in a long text.
        """
        feature_stats = [
            _compute_feature_stats(features, labels)
            for features in zip(*(text.T for text in texts))
        ]
        hashes, doc_freqs, association = map(np.concatenate, zip(*feature_stats))
        ranking = np.lexsort((-doc_freqs, -association))
        used_slots, first_idx = np.unique(
            hashes[ranking] % config.slots, return_index=True
        )
        selected = ranking[first_idx]
        slots = np.zeros(config.slots, np.int32)
        slots[used_slots] = np.arange(1, len(selected) + 1)

        # Give frequent words enough initial variance for wide filters to distinguish their phrases.
        stddev = config.initial_spread * np.sqrt(doc_freqs[selected, None] / len(texts))
        embeddings = np.zeros((len(selected) + 1, config.embedding_size))
        embeddings[1:] = rng.normal(0, stddev, embeddings[1:].shape)
        embeddings[1:, 0] += association[selected]
        widths = np.repeat(config.widths, config.filters_per_width)
        filters = rng.normal(0, 0.3, (len(widths), max(widths), config.embedding_size))
        filters[:, :, 0] += 1 / widths[:, None]
        filters[np.arange(max(widths)) >= widths[:, None]] = 0
        prior_logit = np.log([labels.mean() / (1 - labels.mean())])
        parameters = (
            embeddings,
            filters,
            np.zeros(len(widths)),
            np.full(len(widths), 0.2),
            prior_logit,
        )
        vocab_hashes = np.concatenate([np.zeros(1, np.uint32), hashes[selected]])
        return cls(
            slots, vocab_hashes, *(values.astype(np.float32) for values in parameters)
        )

    def _rows(self, features: np.ndarray) -> np.ndarray:
        """Look up a text's embedding row indices, padded so even an empty text fills a window."""
        rows = np.zeros(
            (len(features) + self.filters.shape[1], len(_FEATURE_PREFIX_BYTES)),
            np.int32,
        )
        candidates = self.slots.take(features % len(self.slots))
        np.multiply(
            candidates,
            self.hashes.take(candidates) == features,
            out=rows[: len(features)],
        )
        return rows

    def _vectors(self, rows: np.ndarray) -> np.ndarray:
        return sum(
            self.embeddings.take(feature, axis=0)
            for feature in np.moveaxis(rows, -1, 0)
        )

    def _peaks(self, rows: np.ndarray) -> np.ndarray:
        """Return the embedding row indices of each filter's highest-activation window in a text."""
        num_filters, width, _ = self.filters.shape
        running_max = np.full(num_filters, -np.inf)
        starts = np.zeros(num_filters, np.int64)
        for offset in range(0, len(rows) - width + 1, _WORDS_PER_PASS):
            chunk = rows[offset : offset + _WORDS_PER_PASS + width - 1]
            vectors, num_windows = self._vectors(chunk), len(chunk) - width + 1
            activations = sum(
                self.filters[:, tap] @ vectors[tap : tap + num_windows].T
                for tap in range(width)
            )
            max_idx = activations.argmax(axis=1)
            chunk_max = activations[np.arange(num_filters), max_idx]
            starts = np.where(chunk_max > running_max, offset + max_idx, starts)
            running_max = np.maximum(chunk_max, running_max)
        return rows[starts[:, None] + np.arange(width)]

    def _forward(self, peaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        windows = self._vectors(peaks)
        pooled = np.maximum((windows * self.filters).sum(axis=(2, 3)) + self.biases, 0)
        logits = (pooled * self.weights).sum(axis=1, dtype=np.float64) + self.intercept
        return windows, pooled, np.exp(-np.logaddexp(0, -logits))

    def _gradients(
        self, peaks: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return summed log loss gradients for each word in ``peaks`` and the dense parameters."""
        windows, pooled, scores = self._forward(peaks)
        errors = scores - labels
        activation_grads = errors[:, None] * self.weights * (pooled > 0)
        expanded_grads = activation_grads[:, :, None, None]
        filter_grads = (expanded_grads * windows).sum(axis=0)
        bias_grads = activation_grads.sum(axis=0)
        return expanded_grads * self.filters, [
            filter_grads,
            bias_grads,
            errors @ pooled,
            errors.sum(),
        ]


class _Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates parameters in place."""

    def __init__(self, parameters: list[np.ndarray]):
        self._state = [(param, *np.zeros((2, *param.shape))) for param in parameters]
        self._steps = 0

    def step(self, gradients: list[np.ndarray], rate: float) -> None:
        self._steps += 1
        rate *= np.sqrt(1 - 0.999**self._steps) / (1 - 0.9**self._steps)
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= rate * first_moment / (np.sqrt(second_moment) + 1e-8)


def _compute_feature_stats(
    texts: Sequence[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each feature's hash, document frequency and association with label 1 (from 0 to 1).

    Features that occur in only one text are excluded.
    """
    occurrences = _sorted_feature_occurrences(texts, 1)
    run_starts, doc_freqs = runs(changes(occurrences))
    hashes = occurrences[run_starts[doc_freqs > 1]]
    doc_freqs = doc_freqs[doc_freqs > 1]

    def count_occurrences(label: int) -> np.ndarray:
        occurrences = _sorted_feature_occurrences(
            [texts[n] for n in np.flatnonzero(labels == label)], _MAX_COUNT_PER_TEXT
        )
        return np.searchsorted(occurrences, hashes, "right") - np.searchsorted(
            occurrences, hashes
        )

    neg_counts = count_occurrences(0)
    pos_counts = count_occurrences(1)
    base_rate = pos_counts.sum() / (neg_counts.sum() + pos_counts.sum() + 1)
    smoothed_rate = (pos_counts + _PRIOR_COUNT * base_rate) / (
        neg_counts + pos_counts + _PRIOR_COUNT
    )
    return (
        hashes,
        doc_freqs,
        (np.maximum(smoothed_rate - base_rate, 0) / (1 - base_rate)) ** 2,
    )


def _sorted_feature_occurrences(
    texts: Sequence[np.ndarray], max_per_text: int
) -> np.ndarray:
    """Return the sorted features of all texts, each at most ``max_per_text`` times per text."""
    feature_counts = (np.unique(text, return_counts=True) for text in texts)
    occurrences = np.concatenate(
        [
            np.repeat(hashes, np.minimum(counts, max_per_text))
            for hashes, counts in feature_counts
        ]
    )
    occurrences.sort()
    return occurrences
