"""Tests for importance resampling against a reference implementation that counts every feature."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cotrend.llm import importance, queries
from cotrend.llm.crc import MAX_MATRIX_WIDTH, crc32_of_spans
from cotrend.llm.importance import SamplingConfig, HashedNgramFeatures
from tests.llm.support import (
    query_corpus,
    documents,
    generate_random_words,
    get_physical_plan,
    read_texts_by_id,
)
from tests.support import assert_rows_equal, create_df


def reference_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )


def reference_buckets(
    text: str | None, features: HashedNgramFeatures = HashedNgramFeatures()
) -> list[int]:
    words = reference_words(text)
    spans = [
        (start, size)
        for size in range(1, features.longest_run + 1)
        for start in range(len(words) - size + 1)
    ]
    return [
        zlib.crc32(" ".join(words[start : start + size]).encode()) % features.buckets
        for start, size in spans
    ]


def reference_ranks(
    rows: list[tuple],
    target: list[str | None],
    config: SamplingConfig = SamplingConfig(),
) -> list[tuple]:
    buckets = [reference_buckets(text) for _, text in rows]
    corpus_counts = Counter(bucket for doc_buckets in buckets for bucket in doc_buckets)
    target_counts = Counter(
        bucket for text in target for bucket in reference_buckets(text)
    )
    corpus_size = corpus_counts.total() + 10_000
    target_size = target_counts.total() + 10_000
    log_ratios = {
        bucket: math.floor(
            1000
            * math.log(
                (target_counts[bucket] + 1) * corpus_size / ((count + 1) * target_size)
            )
        )
        for bucket, count in corpus_counts.items()
    }
    scored = []
    for (doc_id, _), doc_buckets in zip(rows, buckets):
        weight = sum(map(log_ratios.get, doc_buckets)) // max(len(doc_buckets), 1)
        id_hash = int(
            hashlib.sha256(
                f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        scored.append([doc_id, len(doc_buckets), weight, weight + noise, None])
    eligible = [
        row
        for row, (_, text) in zip(scored, rows)
        if len(reference_words(text)) >= config.min_words
    ]
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0] or 0, row[1]))
    for rank, row in enumerate(eligible[: config.percent * len(eligible) // 100], 1):
        row[4] = rank
    return list(map(tuple, scored))


def compute_ranks(
    spark,
    rows: list[tuple],
    target: list[str | None],
    config: SamplingConfig = SamplingConfig(),
):
    docs = documents(spark, rows).repartition(3)
    model = importance.fit_importance(
        docs, create_df(spark, "text string", [(text,) for text in target])
    )
    return importance.rank_by_importance(docs, model, config)


def test_crc32_matches_zlib_for_short_and_long_spans():
    data = np.random.default_rng(1).integers(0, 256, 3_000_000, np.uint8)
    lengths = np.array([*range(1, 9 * MAX_MATRIX_WIDTH), 65_536, 2_999_000] * 2)
    starts = np.arange(len(lengths))
    expected = [
        zlib.crc32(data[start : start + length])
        for start, length in zip(starts, lengths)
    ]
    assert crc32_of_spans(data, starts, lengths).tolist() == expected


@settings(deadline=None)
@given(
    st.lists(st.text("aZ9 _-\n\x00\x7fÉé中\U0001f9ec", max_size=60), max_size=6),
    st.integers(1, 4),
)
def test_hashed_ngram_features_match_reference(texts, max_ngram_size):
    features = HashedNgramFeatures(97, max_ngram_size)
    buckets, offsets = features.of(pa.array(["skipped", *texts]).slice(1))
    actual = [
        buckets[:, start:stop].ravel() for start, stop in zip(offsets, offsets[1:])
    ]
    assert [row[row < 97].tolist() for row in actual] == [
        reference_buckets(text, features) for text in texts
    ]


@pytest.mark.parametrize(
    "target", [[" ".join(generate_random_words(30, 1)), None, ""], []]
)
def test_ranks_match_reference_on_edge_cases(spark, target):
    rows = [
        (doc_id, " ".join(generate_random_words(15 + doc_id, doc_id % 4)))
        for doc_id in range(30)
    ]
    rows += [rows[9]] * 12 + [
        (None, rows[20][1]),
        (-4, None),
        (40, ""),
        (41, "?!"),
        (42, "é" * 300_000),
    ]
    rows += [(43, " ".join(generate_random_words(200_000, 5))), (9, rows[25][1])]
    for config in (SamplingConfig(), SamplingConfig(percent=100, min_words=0, seed=8)):
        assert_rows_equal(
            compute_ranks(spark, rows, target, config),
            reference_ranks(rows, target, config),
        )


def test_score_ties_are_broken_by_smallest_doc_id(spark):
    rows = [(doc_id, "the same words") for doc_id in range(600)]
    ranked = (
        compute_ranks(spark, rows, [], SamplingConfig(percent=50, min_words=0))
        .filter("rank IS NOT NULL")
        .orderBy("rank")
        .collect()
    )
    assert len({row.score for row in ranked}) < len(ranked) == 300
    assert ranked == sorted(ranked, key=lambda row: (-row.score, row.doc_id))


def test_resample_favours_target_like_documents_and_preserves_columns(spark):
    target_text, other_text = (
        " ".join(generate_random_words(40, seed)) for seed in (1, 2)
    )
    docs = documents(
        spark,
        [(doc_id, other_text if doc_id % 4 else target_text) for doc_id in range(400)],
    )
    sampled = importance.resample(
        docs,
        importance.fit_importance(
            docs, create_df(spark, "text string", [(target_text,)] * 200)
        ),
    )
    assert sampled.columns == docs.columns and sampled.count() == 100
    assert sampled.filter(sampled.text == target_text).count() >= 90


def test_query_matches_reference_without_single_partition_sort(
    spark, sample_dir, empty_corpus
):
    target = [text for [text] in query_corpus(sample_dir, "SELECT text FROM benchmark")]
    result = queries.resampled_documents(spark, sample_dir)
    assert "SinglePartition" not in get_physical_plan(result)
    assert_rows_equal(
        result, reference_ranks(list(read_texts_by_id(sample_dir).items()), target)
    )
    assert {dtype for _, dtype in result.dtypes} == {"bigint"}
    assert queries.resampled_documents(spark, empty_corpus).isEmpty()
