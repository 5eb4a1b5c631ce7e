"""Toxicity severity grading using cumulative-link ordinal regression (McCullagh, 1980).

The log-odds that a text exceeds a grade are the sum of its feature weights minus that grade's
threshold. Weights are shared across grades, and the thresholds are ordered. All distinct words in a
text are mapped to a fixed number of slots by feature hashing. Weights are sparse and non-negative,
so benign words neither inflate the score of a long text nor offset toxic words.

Predictions depend only on the text, so duplicate rows get the same result and other columns are ignored.
Null text is treated as empty, and empty text gets the grade probabilities of a text with no weighted features.
"""

import warnings
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotrend.llm.batches import to_list_array, lengths_to_offsets, map_text_batches
from cotrend.llm.quality import sigmoid
from cotrend.llm.sampling import SampleLimit, draw_stratified_sample
from cotrend.llm.words import Words, mix64

FEATURE_BITS = 24
L1_PENALTY = 1.0
PARTS = 5
L2_PENALTY_ON_PARTS = 0.01
L2_PENALTY_ON_WHOLE_TEXTS = 1.0
TRAINING_SAMPLE_LIMIT = SampleLimit(rows=8_192, text_bytes=32 << 20)

MAX_PASSES = 200
SWEEPS_PER_PASS = 5
INITIAL_ACTIVE_FEATURES = 64
TOLERANCE = 0.02
SEVERITY_SCHEMA = "struct<severity: double, grade: int, probabilities: array<double>>"


def _extract_features(
    texts: pa.Array, slot_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, feature slot) pairs, optionally filtered by ``slot_mask``."""
    words = Words(texts)
    slots = (words.hashes() >> 64 - FEATURE_BITS).view(np.int64)
    selected = (
        np.arange(len(slots))
        if slot_mask is None
        else np.flatnonzero(slot_mask[slots % len(slot_mask)])
    )
    pairs = np.sort(words.owners(selected) << FEATURE_BITS | slots[selected])
    return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 1 << FEATURE_BITS)


@dataclass(frozen=True)
class SeverityModel:
    """An ordinal model: ascending ``grades``, ``thresholds`` between them, and sorted ``slots`` with ``weights``."""

    grades: np.ndarray
    thresholds: np.ndarray
    slots: np.ndarray
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the grade probabilities, with shape (texts, grades)."""
        slot_mask = np.zeros(1 << 16, bool)
        slot_mask[self.slots % len(slot_mask)] = True
        text_idx, slots = _extract_features(texts, slot_mask)
        in_model = np.isin(slots, self.slots, kind="sort")
        scores = np.bincount(
            text_idx[in_model],
            self.weights[np.searchsorted(self.slots, slots[in_model])],
            len(texts),
        )
        return np.diff(sigmoid(self.thresholds - scores[:, None]), prepend=0, append=1)

    def _verdicts(self, texts: pa.Array) -> pa.Array:
        probs = self.probabilities(texts)
        median = self.grades[(probs.cumsum(axis=1) < 0.5).sum(axis=1)]
        prob_lists = to_list_array(
            probs.ravel(), np.arange(len(texts) + 1) * len(self.grades)
        )
        columns = [
            pa.array(probs @ self.grades),
            pa.array(median, pa.int32()),
            prob_lists,
        ]
        return pa.StructArray.from_arrays(
            columns, ["severity", "grade", "probabilities"]
        )

    def predict(self, text: Column | str) -> Column:
        """Return a struct of expected ``severity``, median ``grade`` (lower on a tie) and all ``probabilities``."""
        return map_text_batches(self._verdicts, SEVERITY_SCHEMA, text)


class _Likelihood:
    """The weighted likelihood of ordinal ``levels``, given linear predictors (``sums``) and thresholds (``cuts``)."""

    def __init__(self, levels: np.ndarray, sample_weights: np.ndarray):
        self.levels = levels
        self.importance = sample_weights
        self.sums = np.zeros(len(levels))
        self.mass = np.bincount(levels, sample_weights)
        cdf = np.cumsum(self.mass)[:-1] / self.mass.sum()
        self.cuts = np.concatenate([[-np.inf], np.log(cdf / (1 - cdf)), [np.inf]])

    def _tails(self, rows: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted probabilities of a grade below and a grade above the true one."""
        levels = self.levels[rows]
        scores = self.sums[rows]
        return sigmoid(self.cuts[levels] - scores), sigmoid(
            scores - self.cuts[levels + 1]
        )

    def derivatives(
        self, rows: np.ndarray | slice = slice(None)
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and second derivatives of each example's loss with respect to its linear predictor."""
        below, above = self._tails(rows)
        sample_weights = self.importance[rows]
        return sample_weights * (above - below), sample_weights * (
            below * (1 - below) + above * (1 - above)
        )

    def move_cuts(self) -> float:
        """Take a Newton step, damped to keep the thresholds ordered. Return the max absolute gradient before it."""
        below, above = self._tails(slice(None))
        terms = below, above, below * (1 - below), above * (1 - above)
        low_grad, high_grad, low_hess, high_hess = (
            np.bincount(self.levels, self.importance * term) for term in terms
        )
        gaps = np.diff(self.cuts)
        gap_grad = self.mass / np.expm1(gaps)
        gap_hess = gap_grad * (1 + 1 / np.expm1(gaps))
        grads = (low_grad + gap_grad)[1:] - (high_grad + gap_grad)[:-1]
        hess_diag = np.diag(
            (low_hess + gap_hess)[1:] + (high_hess + gap_hess)[:-1] + 1e-9
        )
        step = np.linalg.solve(
            hess_diag - np.diag(gap_hess[1:-1], 1) - np.diag(gap_hess[1:-1], -1), grads
        )
        self.cuts[1:-1] -= step / max(1, np.abs(step).max() / min(1, gaps.min() / 3))
        return np.abs(grads).max()


class _ElasticNetPenalty(NamedTuple):
    """L1 plus L2 penalty on non-negative weights ``w``: ``costs * w + stiffness * (w - centres) ** 2 / 2``."""

    costs: np.ndarray
    centres: np.ndarray
    stiffness: float


def _fit_weights(
    likelihood: _Likelihood,
    rows: np.ndarray,
    uses: np.ndarray,
    penalty: _ElasticNetPenalty,
) -> np.ndarray:
    """Run active-set coordinate descent. ``rows`` has ``uses[i]`` consecutive example indices for feature ``i``."""
    (l1, centres, l2), offsets, weights = (
        penalty,
        lengths_to_offsets(uses),
        np.zeros(len(uses)),
    )
    for _ in range(MAX_PASSES):
        max_threshold_grad = likelihood.move_cuts()
        grads = (
            np.add.reduceat(likelihood.derivatives()[0][rows], offsets[:-1])
            + l1
            + l2 * (weights - centres)
        )
        if (
            np.where(weights > 0, np.abs(grads), -grads).max(initial=max_threshold_grad)
            < TOLERANCE
        ):
            return weights
        active = np.flatnonzero(weights)
        candidates = np.flatnonzero((weights == 0) & (grads < 0))
        working_set = np.append(
            candidates[np.argsort(l1[candidates], kind="stable")][
                : INITIAL_ACTIVE_FEATURES + len(active)
            ],
            active,
        )
        for _ in range(SWEEPS_PER_PASS):
            for feature in working_set:
                feature_rows = rows[offsets[feature] : offsets[feature + 1]]
                grad, hess = map(np.sum, likelihood.derivatives(feature_rows))
                grad += l1[feature] + l2 * (weights[feature] - centres[feature])
                step = min(max(-grad / (hess + l2), -weights[feature], -1), 1)
                weights[feature] += step
                likelihood.sums[feature_rows] += step
            likelihood.move_cuts()
            working_set = working_set[weights[working_set] > 0]
    warnings.warn(
        f"The severity model has not converged after {MAX_PASSES} passes",
        RuntimeWarning,
        stacklevel=4,
    )
    return weights


def _fit_two_stage_model(
    features: pa.ListArray,
    grades: np.ndarray,
    text_likelihood: _Likelihood,
    l1_penalty: float,
) -> SeverityModel:
    """Select and fit features on random parts of each text, then refit the weights and thresholds on full texts.

    Toxic words co-occur, so fitting only on full texts would concentrate the weight on a few of them.
    Each part has few enough that each must be predictive on its own, as with dropout. Selection uses an
    adaptive lasso: a feature is heavily penalized if its association with the grades is no stronger than
    the maximum expected by chance.
    """
    text_idx = pc.list_parent_indices(features).to_numpy()
    slots = features.flatten().to_numpy().astype(np.int64)
    if not len(slots):
        return SeverityModel(grades, text_likelihood.cuts[1:-1], slots, np.empty(0))
    part_idx = text_idx * PARTS + (
        mix64((text_idx << FEATURE_BITS | slots).view(np.uint64)) % PARTS
    ).view(np.int64)
    slots, part_idx = np.divmod(np.sort(slots << 32 | part_idx), 1 << 32)
    slots, counts = np.unique(slots, return_counts=True)

    part_likelihood = _Likelihood(
        np.repeat(text_likelihood.levels, PARTS),
        np.repeat(text_likelihood.importance, PARTS),
    )
    levels = part_likelihood.levels[part_idx]
    z_scores = np.add.reduceat(
        levels - levels.mean(), lengths_to_offsets(counts)[:-1]
    ) / np.sqrt(counts * levels.var() + 1e-9)
    adaptive_l1 = (
        l1_penalty * (2 * np.log(len(counts)) / np.maximum(z_scores, 0.1) ** 2) ** 2
    )
    initial_weights = _fit_weights(
        part_likelihood,
        part_idx,
        counts,
        _ElasticNetPenalty(adaptive_l1, np.zeros(len(counts)), L2_PENALTY_ON_PARTS),
    )

    selected = initial_weights > 0
    refit_penalty = _ElasticNetPenalty(
        np.zeros(selected.sum()), initial_weights[selected], L2_PENALTY_ON_WHOLE_TEXTS
    )
    weights = _fit_weights(
        text_likelihood,
        part_idx[np.repeat(selected, counts)] // PARTS,
        counts[selected],
        refit_penalty,
    )
    return SeverityModel(grades, text_likelihood.cuts[1:-1], slots[selected], weights)


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    l1_penalty: float = L1_PENALTY,
    sample_limit: SampleLimit = TRAINING_SAMPLE_LIMIT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> SeverityModel:
    """Fit a model on a sample of documents labelled with integer grades, capped at ``sample_limit``.

    Rare grades are oversampled, then reweighted to their population frequency. With only one grade the
    model always predicts that grade, and with no labels it predicts 0. Warns if the fit does not converge.
    """

    def featurize_batch(texts: pa.Array) -> pa.Array:
        text_idx, slots = _extract_features(texts)
        return to_list_array(
            slots.astype(np.int32), np.searchsorted(text_idx, np.arange(len(texts) + 1))
        )

    sample = draw_stratified_sample(
        docs.select(id_col, text_col),
        labels.select(id_col, F.col(label_col).cast("int")),
        sample_limit,
    )
    rows = sample.rows.select(
        "draw",
        "label",
        map_text_batches(featurize_batch, "array<int>", "text").alias("slots"),
    )
    rows = rows.toArrow().sort_by("draw")
    grades, levels, sample_counts = np.unique(
        rows["label"].to_numpy(), return_inverse=True, return_counts=True
    )
    if len(grades) < 2:
        return SeverityModel(
            np.resize(grades, 1), np.empty(0), np.empty(0, np.int64), np.empty(0)
        )
    class_weights = (
        np.array([sample.population[grade] for grade in grades]) / sample_counts
    )
    text_likelihood = _Likelihood(levels, (class_weights / class_weights.min())[levels])
    return _fit_two_stage_model(
        rows["slots"].combine_chunks(), grades, text_likelihood, l1_penalty
    )
