"""Sample documents that resemble a target corpus using importance resampling (Xie et al., 2023).

Word n-grams are hashed into buckets and counted over the full corpus and target. A document's weight
is the mean log ratio of its features' relative frequencies in the two. Adding Gumbel noise and taking
the top scores samples without replacement, in proportion to the exponential of the weight. Weights
and scores are natural logs stored as integer thousandths, so sums do not depend on evaluation order.

Texts are scanned twice and never shuffled or persisted. A null or empty text has no features and
weight 0; long texts are not truncated. Each row is counted and sampled separately, including duplicates.
Ties are broken by smallest id; a null id sorts last and gets the same noise as an empty id. An empty
corpus produces no rows, and an empty target gives a uniform distribution. Other columns are ignored.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cotrend.llm.batches import (
    split_at_offsets,
    flatten_to_bytes,
    lengths_to_offsets,
    map_text_batches,
    iter_text_slices,
    sanitize_text,
)
from cotrend.llm.corpus import null_to_empty
from cotrend.llm.crc import crc32_of_spans
from cotrend.llm.words import SEPARATORS_TO_SPACES
from cotrend.operators.sieve import bloom_semi_join
from cotrend.sources.folders import materialize

SCALE = 1_000
SPACE = ord(" ")
WORD_BYTES = np.frombuffer(SEPARATORS_TO_SPACES.lower(), np.uint8)


def _factorize(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``values``, returning each value's code and the index of one occurrence of each code."""
    encoded = values.dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    positions = np.empty(len(encoded.dictionary), np.int64)
    positions[codes] = np.arange(len(codes))
    return codes, positions


@dataclass(frozen=True)
class HashedNgramFeatures:
    """Space-joined n-grams of up to ``longest_run`` words, hashed into buckets with CRC-32.

    Words are split on non-alphanumeric ASCII characters, and only A to Z are lowercased.
    """

    buckets: int = 10_000
    longest_run: int = 2

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return bucket ids indexed by n-gram length and start word, and the word offset of each text.

        N-grams that would extend past the end of their text go in the sentinel bucket ``buckets``.
        """
        data, text_starts = flatten_to_bytes(texts)
        data = np.insert(WORD_BYTES.take(data), text_starts[1:], SPACE)
        in_word = data != SPACE
        ends_word = np.roll(in_word, 1) & ~in_word
        offsets = np.searchsorted(
            np.flatnonzero(ends_word), text_starts + np.arange(len(text_starts))
        )
        # Keep exactly one space after each word so that every n-gram is a contiguous byte span.
        data = data[in_word | ends_word]
        boundaries = np.insert(np.flatnonzero(data == SPACE) + 1, 0, 0)

        codes, positions = word_codes, _ = _factorize(
            split_at_offsets(data, boundaries)
        )
        buckets = np.full((self.longest_run, len(codes)), self.buckets)
        for extra_words, row in enumerate(buckets):
            if extra_words:
                codes, positions = _factorize(
                    pa.array(codes[:-1] * len(word_codes) + word_codes[extra_words:])
                )
            starts = boundaries[positions]
            bucket_by_code = (
                crc32_of_spans(
                    data, starts, boundaries[positions + extra_words + 1] - 1 - starts
                )
                % self.buckets
            )
            row[: len(codes)] = bucket_by_code.take(codes)
            for shift in range(1, extra_words + 1):
                row[offsets[offsets >= shift] - shift] = self.buckets
        return buckets, offsets

    def counts(self, docs: DataFrame, text_col: str) -> np.ndarray:
        """Count the features in each bucket across all texts. Each task emits one row per non-empty bucket."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(self.buckets + 1, np.int64)
            for batch in batches:
                for texts in iter_text_slices(batch[0]):
                    totals += np.bincount(
                        self.of(texts)[0].ravel(), minlength=len(totals)
                    )
            nonempty_buckets = np.flatnonzero(totals[:-1])
            yield pa.record_batch(
                {"bucket": nonempty_buckets, "features": totals[nonempty_buckets]}
            )

        partial_counts = docs.select(sanitize_text(text_col).alias("text")).mapInArrow(
            count_partition, "bucket bigint, features bigint"
        )
        buckets, feature_counts = (
            partial_counts.groupBy("bucket").sum("features").toArrow().columns
        )
        totals = np.zeros(self.buckets, np.int64)
        totals[buckets.to_numpy()] = feature_counts.to_numpy()
        return totals


@dataclass(frozen=True)
class ImportanceModel:
    """Importance weight model. ``gains`` holds each bucket's log ratio of target to corpus relative frequency."""

    features: HashedNgramFeatures
    gains: np.ndarray

    def _weigh_batch(self, texts: pa.Array) -> pa.Array:
        buckets, offsets = self.features.of(texts)
        totals = np.diff(
            lengths_to_offsets(np.append(self.gains, 0).take(buckets).sum(axis=0))[
                offsets
            ]
        )
        word_counts = np.diff(offsets)
        feature_counts = sum(
            np.maximum(word_counts - extra_words, 0)
            for extra_words in range(len(buckets))
        )
        weights = totals // np.maximum(feature_counts, 1)
        return pa.StructArray.from_arrays(
            [word_counts, feature_counts, weights], ["n_words", "n_features", "weight"]
        )

    def weigh(self, text: Column | str) -> Column:
        """Return a struct of a text's ``n_words``, ``n_features`` and ``weight`` (mean log ratio, rounded down)."""
        return map_text_batches(
            self._weigh_batch,
            "struct<n_words: bigint, n_features: bigint, weight: bigint>",
            text,
        )


def fit_importance(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgramFeatures = HashedNgramFeatures(),
    text_col: str = "text",
) -> ImportanceModel:
    """Fit an importance model on all texts in ``docs`` and ``target``, with add-one smoothing on both."""
    corpus_counts, target_counts = (
        (features.counts(df, text_col) + 1).astype(float) for df in (docs, target)
    )
    ratios = target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
    return ImportanceModel(
        features, np.array([math.floor(SCALE * math.log(ratio)) for ratio in ratios])
    )


@dataclass(frozen=True)
class SamplingConfig:
    """Sample ``percent`` (rounded down) of the documents with at least ``min_words``. ``seed`` determines the noise."""

    percent: int = 25
    min_words: int = 20
    seed: int = 7

    def noise(self, doc_id: Column | str) -> Column:
        """Derive Gumbel noise from the seed and id only, so it is deterministic across runs and task retries."""
        digest = F.sha2(F.concat(F.lit(f"{self.seed}:"), null_to_empty(doc_id)), 256)
        uniform = (
            F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5
        ) / 2.0**32
        return F.floor(-SCALE * F.log(-F.log(uniform)))


def _rank_top_percent(scored: DataFrame, percent: int) -> DataFrame:
    """Add a ``rank`` to the top ``percent`` of ``eligible`` rows without a single-partition sort of all rows.

    Scores are logs of counts in integer thousandths, so there are fewer than 120,000 distinct values. Their
    histogram gives each score's starting rank, and the noise prevents skew on any single score.
    """
    histogram = scored.filter("eligible").groupBy("eligible", "score").count()
    num_higher = F.sum("count").over(Window.orderBy(F.desc("score"))) - F.col("count")
    quota = F.expr(f"{percent:d} * sum(count) OVER () DIV 100")
    rank_offsets = histogram.select(
        "eligible", "score", num_higher.alias("higher"), quota.alias("quota")
    )
    with_offsets = scored.join(
        F.broadcast(materialize(rank_offsets.filter("higher < quota"))),
        ["eligible", "score"],
        "left",
    )
    tiebreak_window = Window.partitionBy("score").orderBy(
        F.asc_nulls_last("id"), "n_features"
    )
    candidates = with_offsets.filter("higher IS NOT NULL").withColumn(
        "tie", F.row_number().over(tiebreak_window)
    )
    ranked = candidates.withColumn(
        "rank", F.expr("if(higher + tie <= quota, higher + tie, NULL)")
    )
    return ranked.unionByName(
        with_offsets.filter("higher IS NULL"), allowMissingColumns=True
    )


def rank_by_importance(
    docs: DataFrame,
    model: ImportanceModel,
    config: SamplingConfig = SamplingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_features``, ``weight``, ``score`` and one-based ``rank`` (null if not sampled)."""
    weighted = docs.select(
        F.col(id_col).alias("id"), model.weigh(text_col).alias("found")
    ).select("id", "found.*")
    scoring_cols = {
        "eligible": F.col("n_words") >= config.min_words,
        "score": F.col("weight") + config.noise("id"),
    }
    ranked = _rank_top_percent(
        materialize(weighted.withColumns(scoring_cols)), config.percent
    )
    return ranked.select(
        F.col("id").alias(id_col), "n_features", "weight", "score", "rank"
    )


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    config: SamplingConfig = SamplingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows of the sampled documents unchanged. Rows with the same id are kept or dropped together."""
    ranks = rank_by_importance(docs, model, config, id_col, text_col)
    return bloom_semi_join(
        docs, id_col, materialize(ranks.filter(ranks[-1].isNotNull()).select(ranks[0]))
    )
