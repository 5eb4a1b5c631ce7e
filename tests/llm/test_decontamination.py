import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cotrend.llm import decontamination, queries
from cotrend.llm.decontamination import (
    ContaminationRule,
    contamination,
    drop_contaminated,
    find_contamination,
)
from cotrend.llm.tiling import Passage, find_greedy_tiles
from cotrend.llm.words import mix64
from tests.llm.support import (
    SCHEMAS,
    query_corpus,
    documents,
    generate_random_words,
    read_texts_by_id,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows_equal, create_df

ITEM = generate_random_words(24, 1)
FILLER = generate_random_words(40, 2)
TEMPLATE = generate_random_words(7, 3)
TEMPLATED_ITEMS = [
    (100 + index, " ".join(TEMPLATE + generate_random_words(9, 100 + index)))
    for index in range(80)
]
ITEMS = [
    (1, " ".join(ITEM)),
    (1, " ".join(ITEM)),
    (2, "Who painted the Garden of Earthly Delights"),
    (4, "far too short"),
    (3, None),
    (None, " ".join(generate_random_words(10, 4))),
    *TEMPLATED_ITEMS,
]
DOCS = [
    (1, " ".join(FILLER + ITEM + FILLER)),
    (
        2,
        " ".join(
            ITEM[18:] + FILLER[:3] + ITEM[12:18] + ITEM[6:12] + ["and"] + ITEM[:6]
        ),
    ),
    (3, "!! \n".join(ITEM).upper()),
    (4, " ".join(ITEM[:12])),
    (4, " ".join(ITEM[:12])),
    (5, " ".join(ITEM[:11] * 5)),
    (6, " ".join(reversed(ITEM))),
    (7, None),
    (8, ""),
    (9, "far too short: who painted the Garden of Earthly Worries"),
    (14, "Quiz: who painted the Garden of Earthly Delights?"),
    (10, " ".join(FILLER * 5_000 + generate_random_words(10, 4))),
    (11, " ".join(FILLER + TEMPLATE)),
    (12, " ".join(TEMPLATED_ITEMS[5][1].split()[-5:] + FILLER + TEMPLATE)),
    (13, ". ".join(text for _, text in TEMPLATED_ITEMS)),
    (None, " ".join(ITEM)),
]


def reference_tiles(
    item: list, doc: list, min_match: int
) -> list[tuple[int, int, int]]:
    item, doc, tiles = list(item), list(doc), []

    def match_length(i: int, j: int) -> int:
        length = 0
        while (
            i + length < len(item)
            and j + length < len(doc)
            and item[i + length] == doc[j + length] is not None
        ):
            length += 1
        return length

    while True:
        neg_length, i, j = min(
            (
                (-match_length(i, j), i, j)
                for i in range(len(item))
                for j in range(len(doc))
            ),
            default=(0,) * 3,
        )
        if -neg_length < min_match:
            return tiles
        item[i : i - neg_length] = doc[j : j - neg_length] = [None] * -neg_length
        tiles.append((i, j, -neg_length))


@settings(deadline=None, max_examples=300, database=None)
@given(
    *[st.lists(st.integers(1, 3), max_size=30)] * 2, st.integers(1, 4), st.booleans()
)
def test_greedy_tiles_match_exhaustive_search(item, doc, min_match, hashes_collide):
    passages = [
        Passage(
            words, mix64(np.array(words, np.uint64)) * np.uint64(not hashes_collide)
        )
        for words in (item, doc)
    ]
    assert find_greedy_tiles(*passages, min_match) == reference_tiles(
        item, doc, min_match
    )


def test_detects_contamination_in_edge_case_rows(spark, as_if_large):
    benchmark = with_conflicting_columns(create_df(spark, SCHEMAS["benchmark"], ITEMS))
    with pytest.warns(UserWarning, match="2 items have under 4 words"):
        result = contamination(documents(spark, DOCS), benchmark).collect()
    clean_rows = [(doc_id, False, 0, None, None) for doc_id in (5, 6, 7, 8, 9, 11)]
    full_matches = [(doc_id, True, 1, 1, 1.0) for doc_id in (1, 2, 3, None)]
    other_matches = [
        (10, True, 1, None, 1.0),
        (12, True, 1, 105, 5 / 9),
        (13, True, 80, 100, 1.0),
        (14, True, 1, 2, 1.0),
    ]
    assert_rows_equal(
        [row[:5] for row in result],
        [*clean_rows, *full_matches, *other_matches, *[(4, True, 1, 1, 0.5)] * 2],
    )
    [reordered_tiles] = [row.tiles for row in result if row.doc_id == 2]
    assert reordered_tiles == [(0, 22, 6), (6, 15, 6), (12, 9, 6), (18, 0, 6)]


def test_shared_template_does_not_pair_document_with_every_item(spark):
    items = decontamination._prepare_benchmark_items(
        create_df(spark, SCHEMAS["benchmark"], TEMPLATED_ITEMS), ContaminationRule()
    )
    texts = create_df(
        spark, "id bigint, text string", [row for row in DOCS if row[0] in (11, 12)]
    )
    assert [
        row.id
        for row in decontamination.find_candidate_pairs(texts, items, 4).collect()
    ] == [12]


def test_long_shared_instruction_alone_is_not_flagged_or_tiled(spark):
    item_suffixes = [generate_random_words(15, 1_000 + index) for index in range(300)]
    benchmark = create_df(
        spark,
        SCHEMAS["benchmark"],
        enumerate(" ".join(ITEM[:20] + words) for words in item_suffixes),
    )
    rows = [
        *((doc_id, " ".join(FILLER + ITEM[:20])) for doc_id in range(300)),
        (-1, " ".join(item_suffixes[7])),
    ]
    items = decontamination._prepare_benchmark_items(benchmark, ContaminationRule())
    texts = create_df(spark, "id bigint, text string", rows)
    assert [
        row.id
        for row in decontamination.find_candidate_pairs(texts, items, 4).collect()
    ] == [-1]
    assert_rows_equal(
        find_contamination(documents(spark, rows), benchmark).drop("tiles"),
        [(-1, 7, 1.0)],
    )


def test_query_matches_brute_force_tiling(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_SIEVE_SLOTS", 64)
    rng = random.Random(4)
    items = [rng.choices(FILLER[:5], k=rng.randint(4, 16)) for _ in range(20)]
    items += [
        TEMPLATE + rng.choices(FILLER[:5], k=rng.randint(1, 16)) for _ in range(20)
    ]
    docs = []
    for item in items * 2:
        split_pos = rng.randrange(len(item))
        num_skipped = rng.randrange(6)
        docs.append(
            item[split_pos + num_skipped :]
            + rng.choices(FILLER[:5], k=rng.randrange(4))
            + item[:split_pos]
        )

    ngram_counts = Counter(
        tuple(item[start : start + 4])
        for item in items
        for start in range(len(item) - 3)
    )
    matches_by_doc = [[] for _ in docs]
    for item_id, item in enumerate(items):
        template_starts = [
            start
            for start in range(len(item) - 3)
            if ngram_counts[tuple(item[start : start + 4])] > 16
        ]
        non_template = set(range(len(item))) - {
            start + offset for start in template_starts for offset in range(4)
        }
        scored = non_template if len(non_template) >= 4 else set(range(len(item)))
        for doc, matches in zip(docs, matches_by_doc):
            covered = {
                start + offset
                for start, _, length in reference_tiles(item, doc, 4)
                for offset in range(length)
            }
            if len(covered) >= min(8, len(item)) and len(covered & scored) >= max(
                4, len(scored) / 2
            ):
                matches.append((-len(covered & scored) / len(scored), item_id))
    expected = [
        (doc_id, bool(hits), len(hits), min(hits)[1] if hits else None)
        for doc_id, hits in enumerate(matches_by_doc)
    ]
    assert 10 < sum(map(bool, matches_by_doc)) < 70

    rows = [
        (doc_id, " ".join(doc), None, None, None) for doc_id, doc in enumerate(docs)
    ]
    data_dir = write_corpus(
        tmp_path, documents=rows, benchmark=enumerate(map(" ".join, items))
    )
    assert_rows_equal(
        queries.benchmark_contamination(spark, data_dir).drop("coverage", "tiles"),
        expected,
    )


def test_detects_items_that_are_mostly_template(spark):
    items = [(item_id, " ".join(ITEM + [word])) for item_id, word in enumerate(FILLER)]
    matches = find_contamination(
        documents(spark, [(1, " ".join(ITEM))]),
        create_df(spark, SCHEMAS["benchmark"], items),
    )
    assert_rows_equal(
        matches.drop("tiles"), [(1, item_id, 24 / 25) for item_id, _ in items]
    )


def test_drop_contaminated_preserves_clean_rows(spark):
    docs = documents(spark, [row for row in DOCS if row[0] != 10])
    with pytest.warns(UserWarning, match="cannot be searched"):
        clean_docs = drop_contaminated(
            docs, create_df(spark, SCHEMAS["benchmark"], ITEMS)
        )
    assert_rows_equal(
        drop_contaminated(docs, create_df(spark, SCHEMAS["benchmark"], [])), docs
    )
    assert_rows_equal(clean_docs, docs.filter("doc_id IN (5, 6, 7, 8, 9, 11)"))


def test_query_flags_documents_containing_benchmark_items(
    spark, sample_dir, empty_corpus
):
    def normalize_text(text: str) -> str:
        return " ".join(["", *re.findall(r"[^\W_]+", text.lower()), ""])

    for data_dir in (sample_dir, empty_corpus):
        items = [
            normalize_text(text)
            for (text,) in query_corpus(data_dir, "SELECT text FROM benchmark")
        ]
        texts = {
            doc_id: normalize_text(text)
            for doc_id, text in read_texts_by_id(data_dir).items()
        }
        expected = [
            (doc_id, any(item in text for item in items))
            for doc_id, text in texts.items()
        ]
        assert_rows_equal(
            queries.benchmark_contamination(spark, data_dir).select(
                "doc_id", "contaminated"
            ),
            expected,
        )
