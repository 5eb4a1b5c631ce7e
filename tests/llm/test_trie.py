"""Tests for the prefix trie against a dict-based reference implementation. All turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cotrend.llm import queries
from cotrend.llm.trie import build_prefix_trie
from cotrend.llm.turns import assign_blocks, with_turn_positions
from tests.llm.support import SCHEMAS, query_corpus, with_conflicting_columns
from tests.support import assert_rows_equal, create_df


def reference_trie(sequences: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    children, members, terminal_ids = [{}], [[]], [[]]
    nodes = [(None, 0, 0)]
    for conv_id, turns in sorted(sequences.items()):
        node = 0
        members[node].append(conv_id)
        for depth, turn in enumerate(turns, 1):
            if turn not in children[node]:
                children[node][turn] = len(nodes)
                nodes.append((node, depth, len(turn[1])))
                for table, empty in ((children, {}), (members, []), (terminal_ids, [])):
                    table.append(empty)
            node = children[node][turn]
            members[node].append(conv_id)
        terminal_ids[node].append(conv_id)

    leaf_counts, saved_tokens, rows = {}, {}, []
    for node, (parent, depth, tokens) in reversed(list(enumerate(nodes))):
        child_nodes = children[node].values()
        leaf_counts[node] = sum(leaf_counts[child] for child in child_nodes) or 1
        saved_tokens[node] = (
            sum(saved_tokens[child] for child in child_nodes)
            + (len(members[node]) - 1) * tokens
        )
        digest = hashlib.sha256(
            ",".join(map(str, terminal_ids[node])).encode()
        ).hexdigest()
        parent_conv_id = None if parent is None else members[parent][0]
        rows.append(
            (
                members[node][0],
                depth,
                parent_conv_id,
                len(members[node]),
                len(child_nodes),
                leaf_counts[node],
                saved_tokens[node],
                digest,
            )
        )
    return rows


def conversations(spark, rows):
    return with_conflicting_columns(
        create_df(spark, SCHEMAS["conversations"], rows)
    ).withColumn("position", F.lit(7))


def describe_trie(trie):
    return trie.with_end_digests().drop("node", "parent", "tokens")


def build_trie(spark, sequences: dict[int, list[tuple[str, str]]]):
    rows = [
        (conv_id, 3 * position, *turn)
        for conv_id, turns in sequences.items()
        for position, turn in enumerate(turns)
    ]
    conv_ids_df = create_df(
        spark, "conv_id bigint", [(conv_id,) for conv_id in sequences]
    )
    return build_prefix_trie(
        conversations(spark, random.Random(1).sample(rows, len(rows))).repartition(5),
        conv_ids_df,
    )


def generate_branching_sequences(
    count: int, max_new_turns: int
) -> dict[int, list[tuple[str, str]]]:
    rng, sequences = random.Random(count), {-3: []}
    for conv_id in rng.sample(range(-2, 10 * count), count):
        base_turns = rng.choice(list(sequences.values()))
        new_turns = [
            (rng.choice(["user", "assistant"]), rng.choice(["", "a", "é中"]))
            for _ in range(rng.randint(0, max_new_turns))
        ]
        sequences[conv_id] = base_turns[
            : rng.randint(0, len(base_turns))
        ] + new_turns * rng.randint(0, 1)
    return sequences


def test_trie_matches_hand_computed_example(spark):
    hello = ("user", "hello")
    why = ("assistant", "why")
    bye = ("assistant", "bye!")
    trie = build_trie(
        spark, {5: [hello, why], 2: [hello, why], 9: [hello, bye], 4: [hello], 7: []}
    )
    assert_rows_equal(
        trie.nodes.drop("node", "parent"),
        [
            (2, 0, None, 5, 1, 2, 18, 0),
            (2, 1, 2, 4, 2, 2, 18, 5),
            (2, 2, 2, 2, 0, 1, 3, 3),
            (9, 2, 2, 1, 0, 1, 0, 4),
        ],
    )
    terminal_nodes = trie.members.filter("is_last").join(
        trie.nodes.selectExpr("node", "conv_id AS first"), "node"
    )
    assert_rows_equal(
        terminal_nodes.select("conv_id", "first", "depth"),
        [(5, 2, 2), (2, 2, 2), (9, 9, 2), (4, 2, 1), (7, 2, 0)],
    )


@pytest.mark.parametrize("symbols_per_row", [4, 1_024])
def test_trie_matches_reference_on_branching_conversations(
    spark, as_if_large, monkeypatch, symbols_per_row
):
    monkeypatch.setattr("cotrend.llm.trie.SYMBOLS_PER_ROW", symbols_per_row)
    monkeypatch.setattr("cotrend.llm.trie.IDS_PER_ROW", symbols_per_row)
    monkeypatch.setattr("cotrend.llm.turns.TURNS_PER_BLOCK", symbols_per_row)
    sequences = generate_branching_sequences(150, 20) | {
        5_000 + size: [("user", "a")] * size for size in (15, 16, 17, 64)
    }
    assert_rows_equal(
        describe_trie(build_trie(spark, sequences)), reference_trie(sequences)
    )


def test_handles_long_conversation_and_many_duplicates(spark):
    long_conversation = [("user", str(i)) for i in range(5_000)]
    sequences = {
        0: long_conversation,
        1: [*long_conversation[:4_096], ("user", "x" * 3_000_000)],
    } | dict.fromkeys(range(2, 3_000), long_conversation[:2])
    assert_rows_equal(
        describe_trie(build_trie(spark, sequences)), reference_trie(sequences)
    )


def test_handles_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, None, None),
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (1, 1, "user", "c"),
        (1, 1, "user", "c"),
    ]
    rows += [
        (2, -9, "", ""),
        (2, 4, "user", "b"),
        (2, 4, "user", "a"),
        (2, 5, "user", "c"),
        (2, 6, "user", "c"),
    ]
    rows += [
        (3, 0, "a:", "b"),
        (4, 0, "a", ":b"),
        (None, 0, "a", ":b"),
        (None, 1, "user", "alone"),
    ]
    nodes = build_prefix_trie(conversations(spark, rows)).nodes.select(
        "conv_id", "depth", "n_convs"
    )
    assert_rows_equal(
        nodes,
        [
            (1, 0, 5),
            *[(1, depth, 2) for depth in range(1, 6)],
            (3, 1, 1),
            (4, 1, 2),
            (None, 2, 1),
        ],
    )


def test_many_tied_and_duplicate_turns_are_numbered_in_bounded_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr("cotrend.llm.turns.MOST_ROWS_PER_BLOCK", 100)
    skewed_turns = [(None, "user", "again")] * 300 + [
        (i // 150, "user", f"{i:03}") for i in range(300)
    ]
    ordered_turns = {None: skewed_turns, 7: skewed_turns[:300], 8: skewed_turns[-2:]}
    expected = [
        (conv_id, *turn, position)
        for conv_id, conv_turns in ordered_turns.items()
        for position, turn in enumerate(conv_turns)
    ]
    turns = create_df(
        spark,
        SCHEMAS["conversations"],
        [row[:-1] for row in random.Random(1).sample(expected, 902)],
    )
    assert_rows_equal(with_turn_positions(turns, "text"), expected)
    assert (
        assign_blocks(turns, "text")
        .groupBy("_block")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 200
    )
    assert_rows_equal(
        describe_trie(build_prefix_trie(turns.filter("conv_id = 7"))),
        reference_trie({7: [("user", "again")] * 300}),
    )


def test_node_ids_are_independent_of_trie_height(spark):
    turns = [("user", str(i)) for i in range(40)]
    shallow_trie_nodes, deep_trie_nodes = (
        build_trie(spark, {1: turns[:size]}).nodes.filter("depth <= 5").select("node")
        for size in (5, 40)
    )
    assert_rows_equal(shallow_trie_nodes, deep_trie_nodes)


def test_query_matches_reference(spark, sample_dir, empty_corpus):
    sequences = defaultdict(list)
    for conv_id, *turn in query_corpus(
        sample_dir, "SELECT conv_id, role, text FROM conversations ORDER BY turn"
    ):
        sequences[conv_id].append(tuple(turn))
    nodes = queries.shared_prefixes(spark, sample_dir).drop("node", "parent", "tokens")
    assert_rows_equal(nodes, [row[:-1] for row in reference_trie(sequences)])
    assert queries.shared_prefixes(spark, empty_corpus).isEmpty()
