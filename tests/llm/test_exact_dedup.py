import hashlib

import pytest

from cotrend.llm import exact_dedup, queries, queries_sql
from cotrend.llm.exact_dedup import (
    IGNORE_WHITESPACE_RULE,
    find_duplicate_groups,
    drop_exact_duplicates,
)
from tests.llm.support import query_corpus, documents, read_texts_by_id
from tests.support import assert_rows_equal

LONG_TEXT = "word " * 400_000
# (doc_id, text, expected keep_id, expected group size)
DUPLICATE_GROUPS = [
    (1, "a b", 3, 4),
    (2, "ab", 3, 4),
    (3, "a\r\nb", 3, 4),
    (4, "\x0ba\x0cb", 3, 4),
    (5, "a\u00a0b", 5, 1),
    (6, "A b", 6, 1),
    (7, None, 9, 3),
    (8, "", 9, 3),
    (9, "\t", 9, 3),
    (10, LONG_TEXT + "x", 10, 2),
    (11, LONG_TEXT + "y", 11, 1),
    (12, LONG_TEXT + "x", 10, 2),
    (13, "twice", 13, 3),
    (13, "twice", 13, 3),
    (None, "twice", 13, 3),
    (None, "nameless", None, 1),
    (-4, "é\U0001f9ec", -4, 1),
]


@pytest.fixture(params=[32, 0], ids=["128 bits", "all hashes collide"])
def hash_digits(request, monkeypatch, as_if_large):
    monkeypatch.setattr(exact_dedup, "HASH_DIGITS", request.param)


def test_finds_duplicate_groups_in_edge_case_rows(spark, hash_digits):
    def compute_digest(text: str | None) -> str:
        return hashlib.sha256(b"".join((text or "").encode().split())).hexdigest()

    result = find_duplicate_groups(
        documents(spark, [row[:2] for row in DUPLICATE_GROUPS]), IGNORE_WHITESPACE_RULE
    )
    assert_rows_equal(
        result,
        [
            (doc_id, keep_id, size, doc_id == keep_id, compute_digest(text))
            for doc_id, text, keep_id, size in DUPLICATE_GROUPS
        ],
    )


def test_keeps_one_complete_row_per_group(spark, hash_digits):
    docs = documents(spark, [row[:2] for row in DUPLICATE_GROUPS])
    deduplicated = drop_exact_duplicates(docs, IGNORE_WHITESPACE_RULE)
    assert deduplicated.dtypes == docs.dtypes
    assert_rows_equal(
        deduplicated,
        documents(
            spark,
            {
                (doc_id, text)
                for doc_id, text, keep_id, _ in DUPLICATE_GROUPS
                if doc_id == keep_id
            },
        ),
    )


def test_default_rule_compares_exact_bytes_and_keeps_smallest_id(spark):
    docs = documents(spark, [(9, "a b"), (2, "a b"), (1, "ab")]).withColumnsRenamed(
        {"doc_id": "key", "text": "body"}
    )
    assert_rows_equal(
        find_duplicate_groups(docs, id_col="key", text_col="body").select(
            "key", "keep_id"
        ),
        [(9, 2), (2, 2), (1, 1)],
    )


def test_query_matches_brute_force_comparison(spark, sample_dir):
    texts = read_texts_by_id(sample_dir)
    normalized = {
        doc_id: b"".join(text.encode().split()) for doc_id, text in texts.items()
    }
    expected = []
    for doc_id, content in normalized.items():
        group = [
            other_id
            for other_id, other_content in normalized.items()
            if other_content == content
        ]
        keep_id = min(group, key=lambda other_id: (-len(texts[other_id]), other_id))
        expected.append(
            (
                doc_id,
                keep_id,
                len(group),
                doc_id == keep_id,
                hashlib.sha256(content).hexdigest(),
            )
        )
    assert_rows_equal(queries.exact_copies(spark, sample_dir), expected)


def test_query_matches_reference_sql(spark, sample_dir, empty_corpus):
    for data_dir in (sample_dir, empty_corpus):
        assert_rows_equal(
            queries.exact_copies(spark, data_dir),
            query_corpus(data_dir, queries_sql.EXACT_COPIES),
        )
