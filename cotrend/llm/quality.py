"""A byte-level text quality classifier: a small convolutional network implemented in NumPy.

Each document is split into overlapping chunks that cover all of its bytes. Each chunk goes through
a 1D convolution, global max pooling and a hidden layer to produce a logit. The document's
probability is the sigmoid of the mean chunk logit.

Scores depend only on the text, so duplicate rows get the same score and other columns are ignored.
Null text is treated as empty, and empty text is scored as a single chunk of padding. Long texts are
scored without truncation, a few chunks at a time.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotrend.llm.batches import (
    PAD_BYTE,
    flatten_to_bytes,
    lengths_to_offsets,
    map_text_batches,
    expand_run_lengths,
)
from cotrend.llm.sampling import SampleLimit, draw_stratified_sample

THRESHOLD = 0.7
TRAINING_SAMPLE_LIMIT = SampleLimit(rows=4_096, text_bytes=32 << 20)

CHUNK_BYTES = 256
OVERLAP_BYTES = 8
FILTER_BYTES = 4
NUM_FILTERS = 32
HIDDEN_UNITS = 16
# Sized so that a block's convolution output fits in one CPU core's cache.
CHUNKS_PER_BLOCK = 8

TRAINING_STEPS = 600
DOCS_PER_STEP = 32
CHUNKS_PER_DOC = 2
LEARNING_RATE = 0.02
WEIGHT_DECAY = 0.01


class Chunks(NamedTuple):
    """Chunked texts: ``data`` has one chunk per row, ``fill`` its log fill ratio, ``counts`` the chunks per text."""

    data: np.ndarray
    fill: np.ndarray
    counts: np.ndarray


def chunk_texts(texts: pa.Array) -> Chunks:
    """Split texts into evenly spaced chunks overlapping by at least ``OVERLAP_BYTES``. Only short texts are padded."""
    data, offsets = flatten_to_bytes(texts)
    lengths = np.diff(offsets)
    excess_bytes = np.maximum(lengths - CHUNK_BYTES, 0)
    num_strides = -(-excess_bytes // (CHUNK_BYTES - OVERLAP_BYTES))
    text_idx, chunk_idx = expand_run_lengths(num_strides + 1)
    starts = offsets[text_idx] + excess_bytes[text_idx] * chunk_idx // np.maximum(
        num_strides[text_idx], 1
    )
    padded = np.concatenate([data, np.zeros(CHUNK_BYTES, np.uint8)])
    chunks = np.lib.stride_tricks.sliding_window_view(padded, CHUNK_BYTES)[starts]
    valid_bytes = np.minimum(lengths[text_idx], CHUNK_BYTES).astype(np.int16)
    chunks[np.arange(CHUNK_BYTES, dtype=np.int16) >= valid_bytes[:, None]] = PAD_BYTE
    return Chunks(
        chunks,
        np.log((valid_bytes + 1) / (CHUNK_BYTES + 1)).astype(np.float32),
        num_strides + 1,
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


class Network(NamedTuple):
    """CNN parameters. ``filters[i, byte]`` holds each filter's weight for that byte at window position ``i``."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "Network":
        """Initialize a network with random filters and a zero output layer, so every chunk's logit is 0."""
        filters = rng.normal(0, 0.1, (FILTER_BYTES, 256, NUM_FILTERS))
        hidden = rng.normal(0, NUM_FILTERS**-0.5, (NUM_FILTERS + 1, HIDDEN_UNITS))
        params = (
            filters,
            hidden,
            np.zeros(HIDDEN_UNITS),
            np.zeros(HIDDEN_UNITS),
            np.zeros(1),
        )
        return cls(*(param.astype(np.float32) for param in params))

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution output, with shape (windows, chunks, filters)."""
        columns = chunks.T.astype(np.intp, order="C")
        num_windows = CHUNK_BYTES - FILTER_BYTES + 1
        responses = self.filters[0].take(columns[:num_windows], axis=0)
        for offset in range(1, FILTER_BYTES):
            responses += self.filters[offset].take(
                columns[offset : offset + num_windows], axis=0
            )
        return responses

    def _head(
        self, pooled: np.ndarray, fill: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        features = np.column_stack([pooled, fill])
        activations = np.tanh(features @ self.hidden + self.hidden_bias)
        return features, activations, activations @ self.output + self.output_bias

    def log_odds(self, chunks: np.ndarray, fill: np.ndarray) -> np.ndarray:
        pooled = np.empty((len(chunks), NUM_FILTERS))
        for start in range(0, len(chunks), CHUNKS_PER_BLOCK):
            block = slice(start, start + CHUNKS_PER_BLOCK)
            pooled[block] = self._responses(chunks[block]).max(axis=0)
        return self._head(pooled, fill)[2]

    def gradient(
        self, chunks: np.ndarray, fill: np.ndarray, labels: np.ndarray
    ) -> "Network":
        """Backpropagate the mean log loss. Each document must have the same number of consecutive ``chunks``."""
        responses = self._responses(chunks)
        max_positions = responses.argmax(axis=0)
        features, activations, logits = self._head(responses.max(axis=0), fill)
        errors = sigmoid(logits.reshape(len(labels), -1).mean(axis=1)) - labels
        grad_logits = np.repeat(errors, len(chunks) // len(labels)) / len(chunks)
        grad_hidden = np.outer(grad_logits, self.output) * (1 - activations**2)
        grad_pooled = grad_hidden @ self.hidden[:NUM_FILTERS].T
        grad_filters = np.zeros(self.filters.shape)
        for offset in range(FILTER_BYTES):
            input_bytes = np.take_along_axis(chunks, max_positions + offset, axis=1)
            np.add.at(
                grad_filters[offset], (input_bytes, np.arange(NUM_FILTERS)), grad_pooled
            )
        return Network(
            grad_filters,
            features.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_logits @ activations,
            grad_logits.sum(keepdims=True),
        )


def _train_network(texts: pa.Array, labels: np.ndarray, seed: int) -> Network:
    """Train with Adam on class-balanced mini-batches of randomly sampled chunks."""
    rng = np.random.default_rng(seed)
    network = Network.untrained(rng)
    class_indices = [np.flatnonzero(labels == label) for label in (False, True)]
    if not all(map(len, class_indices)):
        return network
    chunks = chunk_texts(texts)
    chunk_offsets = lengths_to_offsets(chunks.counts)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, TRAINING_STEPS + 1):
        batch_docs = np.concatenate(
            [rng.choice(indices, DOCS_PER_STEP // 2) for indices in class_indices]
        )
        doc_idx = np.repeat(batch_docs, CHUNKS_PER_DOC)
        chunk_idx = chunk_offsets[doc_idx] + rng.integers(chunks.counts[doc_idx])
        grads = network.gradient(
            chunks.data[chunk_idx], chunks.fill[chunk_idx], labels[batch_docs]
        )
        learning_rate = LEARNING_RATE * (1 - step / (TRAINING_STEPS + 1))
        for param, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
            )
            param -= learning_rate * (update + WEIGHT_DECAY * param)
    return network


@dataclass(frozen=True)
class QualityModel:
    """A network trained on balanced classes, plus ``prior``, the log-odds of the positive class across all labels."""

    network: Network
    prior: float

    def probabilities(self, texts: pa.Array) -> pa.Array:
        chunks = chunk_texts(texts)
        logit_sums = np.add.reduceat(
            self.network.log_odds(chunks.data, chunks.fill),
            lengths_to_offsets(chunks.counts)[:-1],
        )
        return pa.array(sigmoid(logit_sums / chunks.counts + self.prior))

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text is high quality."""
        return map_text_batches(self.probabilities, "double", text)

    def accepted(
        self, docs: DataFrame, threshold: float = THRESHOLD, text_col: str = "text"
    ) -> DataFrame:
        """Filter to rows scoring at least ``threshold``, without modifying them or triggering a shuffle."""
        return docs.filter(self.score(text_col) >= threshold)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    sample_limit: SampleLimit = TRAINING_SAMPLE_LIMIT,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Fit a model on a sample of documents labelled high (1) or low (0) quality, capped at ``sample_limit``.

    If either class is missing, training is skipped and every text scores the fraction of positive
    labels. That prior is smoothed with pseudocounts of three positives and one negative, so a model
    fitted without labels scores 0.75 and rejects nothing at the default threshold.
    """
    binary_labels = labels.select(id_col, F.col(label_col).cast("boolean"))
    sample = draw_stratified_sample(
        docs.select(id_col, text_col), binary_labels, sample_limit
    )
    rows = sample.rows.toArrow().sort_by([("draw", "ascending"), ("text", "ascending")])
    network = _train_network(
        rows["text"].combine_chunks(), rows["label"].to_numpy(), seed
    )
    num_positive = sample.population.get(True, 0) + 3
    num_negative = sample.population.get(False, 0) + 1
    return QualityModel(network, float(np.log(num_positive / num_negative)))
