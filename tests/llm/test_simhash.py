import random
import re
import string
from itertools import combinations

import pytest
import xxhash

from cotrend.llm import queries
from cotrend.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import documents, generate_random_words, read_texts_by_id
from tests.support import assert_rows_equal, create_df


def reference_fingerprint(text: str | None) -> int:
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )


def reference_connected_components(fingerprints: dict[int, int]) -> dict[int, int]:
    components = {doc_id: doc_id for doc_id in fingerprints}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    while any(components[a] != components[b] for a, b in edges):
        for a, b in edges:
            components[a] = components[b] = min(components[a], components[b])
    return components


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def generate_edge_case_texts() -> dict[int, str | None]:
    base_words = generate_random_words(1_500, 1)
    edited_texts = [
        " ".join(base_words[:i] + ["changed"] + base_words[i + 1 :])
        for i in range(0, 1_500, 100)
    ]
    short_texts = [
        None,
        "",
        " \t\n",
        "one",
        "ONE\x0btwo",
        "one two",
        "É a b",
        "é a b",
        "a b c",
        "a b c d",
        "x x x x x y",
    ]
    return dict(
        enumerate(
            [*short_texts, *edited_texts, " ".join(generate_random_words(70_000, 2))],
            -3,
        )
    )


def test_groups_match_reference_on_edge_cases(spark, as_if_large):
    texts = generate_edge_case_texts()
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    components = reference_connected_components(fingerprints)
    assert any(
        fingerprints[doc_id] != fingerprints[component_id]
        for doc_id, component_id in components.items()
    )
    expected = [
        (doc_id, to_signed_int64(fingerprints[doc_id]), components[doc_id])
        for doc_id in [*texts, 2]
    ] + [(None, to_signed_int64(fingerprints[0]), None)]
    assert_rows_equal(
        find_near_duplicate_groups(
            documents(spark, [*texts.items(), (2, texts[2]), (None, texts[0])])
        ),
        expected,
    )


def test_deduplication_keeps_smallest_doc_id_per_group(spark):
    docs = documents(
        spark,
        [
            (5, "a b c"),
            (2, "A  b c"),
            (7, "other"),
            (7, "other"),
            (None, "a b c"),
            (8, None),
            (9, ""),
        ],
    )
    assert_rows_equal(
        drop_near_duplicates(docs), docs.filter("doc_id IS NULL OR doc_id IN (2, 7, 8)")
    )


def test_groups_sharing_a_doc_id_are_merged(spark, as_if_large):
    rows = [
        (1, "a b c"),
        (5, "a b c"),
        (5, "d e f"),
        (7, "d e f"),
        (9, "d e f"),
        (9, "g h i"),
        (2, "g h i"),
        (3, "j"),
    ]
    docs = documents(spark, rows)
    assert_rows_equal(
        find_near_duplicate_groups(docs).drop("fingerprint"),
        [(doc_id, 3 if doc_id == 3 else 1) for doc_id, _ in rows],
    )
    assert_rows_equal(drop_near_duplicates(docs), docs.filter("doc_id IN (1, 3)"))


@pytest.mark.parametrize(
    ("distance", "bucket_limit"), [(0, None), (1, None), (2, None), (2, 3), (3, None)]
)
def test_finds_exactly_the_pairs_within_hamming_distance(spark, distance, bucket_limit):
    rng = random.Random(distance)
    flippable_bits = [0, 1, 7, 30, 31, 32, 33, 45, 62, 63]
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    variants = {
        centre ^ sum(1 << bit for bit in rng.sample(flippable_bits, rng.randint(0, 5)))
        for centre in centres
        for _ in range(90)
    }
    fingerprints = list(enumerate(variants))
    expected = [
        (b, a)
        for (a, hash_a), (b, hash_b) in combinations(fingerprints, 2)
        if (hash_a ^ hash_b).bit_count() <= distance
    ]
    fingerprints_df = create_df(
        spark,
        "id bigint, fingerprint bigint",
        [(doc_id, to_signed_int64(value)) for doc_id, value in fingerprints],
    )
    assert_rows_equal(
        find_near_duplicate_pairs(fingerprints_df, distance, bucket_limit), expected
    )


def test_query_matches_brute_force_pairwise_comparison(spark, sample_dir, empty_corpus):
    for data_dir in (sample_dir, empty_corpus):
        fingerprints = {
            doc_id: reference_fingerprint(text)
            for doc_id, text in read_texts_by_id(data_dir).items()
        }
        expected = [
            (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
            for doc_id, component_id in reference_connected_components(
                fingerprints
            ).items()
        ]
        assert_rows_equal(queries.near_copies(spark, data_dir), expected)
