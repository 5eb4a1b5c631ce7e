"""Build a prefix trie of conversations using van Emde Boas recursion.

All conversations are split at half the trie's height, and the prefix at each split point gets a node ID.
The upper halves form the upper trie, and the lower halves form a forest with one tree per ID. Both have
half the height, so one recursive call builds them together until every path is a single edge. Exactly
one split separates any node from any of its descendants. A subtree's totals are therefore the node's own
values plus the totals of the lower trees rooted at the splits whose upper half contains the node.

Texts are hashed on read and never shuffled. Node IDs are SHA-256 hashes truncated to 128 bits. No row holds
more than ``SYMBOLS_PER_ROW`` turns of a conversation, and no step collects all members of a node.
A very large conversation is sorted in blocks, even if all its rows have the same turn number.

Turns are ordered by ``turn``, nulls first, and then by hash, so equal sets of tied turns produce
equal paths. Duplicate rows count as separate turns. A null role or text is treated as empty, and long
texts are not truncated. Rows with a null ``conv_id`` form one conversation, which is a node's smallest
member only if it is the sole member. Empty input produces no nodes, not even a root. Other columns are ignored.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotrend.llm.corpus import null_to_empty
from cotrend.llm.turns import with_turn_positions
from cotrend.operators.skew import salted_join
from cotrend.sources.folders import materialize, scratch_scope

NODE_ID_BYTES = 16
ROOT_ID = bytes(NODE_ID_BYTES)
# Must be a power of two so that no split falls inside a symbol.
SYMBOLS_PER_ROW = 1_024
IDS_PER_ROW = 1_024
SUBTREE_TOTAL_COLUMNS = ("n_leaves", "saved_tokens")


def _name(*parts: Column | str) -> Column:
    return F.unhex(
        F.substring(F.sha2(F.concat_ws(":", *parts), 256), 1, 2 * NODE_ID_BYTES)
    )


def _build_tiers(symbols: DataFrame, height: int, span: int) -> list[DataFrame]:
    """Group ``symbols`` into rows of ``span`` turns, then build coarser tiers until a row covers ``height``.

    Each row becomes one symbol in the next tier, and covers ``length`` turns starting at offset ``depth``.
    """
    sorted_symbols = F.sort_array(
        F.collect_list(F.struct("position", F.hex("digest").alias("digest"), "tokens"))
    )
    start = F.col("position") - F.col("position") % span
    tier = symbols.groupBy("conversation", start.alias("depth"))
    tier = tier.agg(F.sum("length").alias("length"), sorted_symbols.alias("symbols"))
    if span >= height:
        return [tier]
    tier = materialize(tier)
    coarser = tier.withColumns(
        {
            "position": F.col("depth"),
            "digest": _name("symbols.digest"),
            "tokens": F.lit(0),
        }
    )
    return [tier, *_build_tiers(coarser, height, span * SYMBOLS_PER_ROW)]


def _split_paths(paths: DataFrame, half: int, turns_per_symbol: int) -> DataFrame:
    """Split each path after ``half`` turns. Shorter paths stay entirely in the upper trie.

    A path starts at node ``root`` and, if it spans the full height, ends at node ``tip``.
    The ``above`` and ``below`` columns list the split points that the path lies above and below.
    """
    width = half // turns_per_symbol
    has_lower = f"length > {half}"
    upper = f"""struct(
        depth, least(length, {half}) AS length, slice(symbols, 1, {width}) AS symbols, root, cut AS tip,
        if({has_lower}, array_append(above, cut), above) AS above, below, is_last AND NOT {has_lower} AS is_last)"""
    lower = f"""struct(
        depth + {half} AS depth, length - {half} AS length, slice(symbols, {width + 1}, {width}) AS symbols,
        cut AS root, tip, above, array_append(below, cut) AS below, is_last)"""
    split_id = F.when(
        F.col("length") >= half,
        _name(F.hex("root"), F.slice("symbols", 1, width)["digest"]),
    )
    halves_expr = f"inline(if({has_lower}, array({upper}, {lower}), array({upper})))"
    return paths.withColumn("cut", split_id).selectExpr("conversation", halves_expr)


def _build_edges(
    paths: DataFrame, height: int, finer_tiers: list[DataFrame]
) -> DataFrame:
    """Return one edge per turn of ``paths``, which form a forest no taller than ``height``."""
    turns_per_symbol = SYMBOLS_PER_ROW ** len(finer_tiers)
    if height == 1:
        return paths
    if height == turns_per_symbol:
        expanded_paths = paths.drop("symbols").join(
            finer_tiers[-1].drop("length"), ["conversation", "depth"]
        )
        return _build_edges(expanded_paths, height, finer_tiers[:-1])
    return _build_edges(
        _split_paths(paths, height // 2, turns_per_symbol), height // 2, finer_tiers
    )


def _build_node_memberships(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Return one row per conversation and node on its path, including the root."""
    turn_counts = turns.selectExpr("conv_id", "1 AS length").union(
        conv_ids.selectExpr("conv_id", "0")
    )
    lengths = materialize(
        turn_counts.groupBy("conv_id").agg(F.sum("length").alias("length"))
    )
    # The height exceeds every length, so each prefix is a split point at some level and gets a node ID.
    height = 1 << (lengths.agg(F.max("length")).first()[0] or 0).bit_length()

    symbols = with_turn_positions(turns, "digest").withColumns(
        {"conversation": F.struct("conv_id"), "length": F.lit(1)}
    )
    *finer_tiers, top_tier = _build_tiers(symbols, height, SYMBOLS_PER_ROW)
    root = F.lit(ROOT_ID)
    null_id = F.lit(None).cast("binary")
    no_splits = F.array().cast("array<binary>")
    initial_columns = {
        "root": root,
        "tip": null_id,
        "above": no_splits,
        "below": F.array(root),
        "is_last": F.lit(True),
    }
    edges = _build_edges(
        top_tier.withColumns(initial_columns), height, finer_tiers
    ).selectExpr(
        "conversation.conv_id",
        "depth + 1 AS depth",
        "tip AS node",
        "root AS parent",
        "symbols[0].tokens AS tokens",
        "above",
        "below",
        "is_last",
    )
    zero, is_empty = F.lit(0), F.col("length") == 0
    return edges.union(
        lengths.select(
            "conv_id", zero, root, null_id, zero, F.array(root), no_splits, is_empty
        )
    )


def _aggregate_subtrees(nodes: DataFrame, memberships: DataFrame) -> DataFrame:
    """Count each node's children and sum ``SUBTREE_TOTAL_COLUMNS`` over its subtree."""
    sums = {
        name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("n_children", *SUBTREE_TOTAL_COLUMNS)
    }
    lower_tree_nodes = nodes.select(
        F.explode("below").alias("cut"), *SUBTREE_TOTAL_COLUMNS
    )
    lower_tree_totals = lower_tree_nodes.groupBy("cut").agg(
        *[sums[name] for name in SUBTREE_TOTAL_COLUMNS]
    )
    descendant_splits = (
        memberships.select("node", F.explode("above").alias("cut"))
        .filter("node != cut")
        .distinct()
    )
    subtotals = [
        nodes.select("node", *SUBTREE_TOTAL_COLUMNS),
        nodes.filter("depth > 0").selectExpr("parent AS node", "1 AS n_children"),
        lower_tree_totals.withColumnRenamed("cut", "node"),
        salted_join(descendant_splits, lower_tree_totals, ["cut"], ["node"]).drop(
            "cut"
        ),
    ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), subtotals)
        .groupBy("node")
        .agg(*sums.values())
    )


def _stream_member_digests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Incrementally compute the SHA-256 of each node's comma-joined ``ids``. A node's rows must be consecutive."""

    def hash_ids(node_rows: Iterator[tuple]) -> str:
        hasher = hashlib.sha256(next(node_rows)[1].encode())
        for _, ids in node_rows:
            hasher.update(f",{ids}".encode())
        return hasher.hexdigest()

    rows = (
        row
        for batch in batches
        for row in zip(batch["node"].to_pylist(), batch["ids"].to_pylist())
    )
    digests = (
        {"node": node, "ends_sha256": hash_ids(node_rows)}
        for node, node_rows in groupby(rows, itemgetter(0))
    )
    while chunk := list(islice(digests, IDS_PER_ROW)):
        yield pa.RecordBatch.from_pylist(chunk)


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct prefix of turns. A node's members are the conversations with that prefix.

    ``nodes`` holds each node's smallest member ``conv_id``, ``depth``, ``parent_conv_id``, ``n_convs``
    and ``n_children``, plus the subtree totals ``n_leaves`` and ``saved_tokens`` (tokens that prefix
    sharing avoids recomputing). These are followed by the ``node`` and ``parent`` IDs and ``tokens``,
    the token count of the node's last turn. A prefix has the same ID in every table.

    ``members`` maps each ``conv_id`` and ``depth`` to a ``node``. ``is_last`` marks a conversation's final node.
    """

    nodes: DataFrame
    members: DataFrame

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, a hash of the ascending, comma-joined IDs of members that end there.

        ID ranges are sorted and serialized in parallel. Only hashing a node's ID list is sequential.
        """
        terminals = self.members.filter("is_last AND conv_id IS NOT NULL")
        ids_csv = F.array_join(
            F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
        )
        id_ranges = terminals.groupBy(
            "node", F.expr(f"conv_id DIV {IDS_PER_ROW} AS range")
        ).agg(ids_csv.alias("ids"))
        sorted_ranges = id_ranges.repartition("node").sortWithinPartitions(
            "node", "range"
        )
        digests = sorted_ranges.mapInArrow(
            _stream_member_digests, "node binary, ends_sha256 string"
        )
        enriched = self.nodes.join(digests, "node", "left").fillna(
            {"ends_sha256": hashlib.sha256().hexdigest()}
        )
        *leading_columns, node, parent, tokens = self.nodes.columns
        return enriched.select(*leading_columns, "ends_sha256", node, parent, tokens)


def build_prefix_trie(
    conversations: DataFrame,
    conv_ids: DataFrame | None = None,
    count_tokens: Callable[[Column], Column] = F.length,
) -> PrefixTrie:
    """Build a prefix trie from ``(conv_id, turn, role, text)`` rows.

    A ``conv_id`` that appears only in ``conv_ids`` is treated as an empty conversation. By default,
    each code point counts as one token.
    """
    role = null_to_empty("role")
    text = null_to_empty("text")
    digest = _name(F.length(role).cast("string"), role, text)
    tokens = count_tokens(text).cast("bigint")
    with scratch_scope() as scope:
        turns = materialize(
            conversations.select(
                "conv_id", "turn", digest.alias("digest"), tokens.alias("tokens")
            )
        )
        memberships = scope.keep(
            materialize(
                _build_node_memberships(
                    turns, turns.limit(0) if conv_ids is None else conv_ids
                )
            )
        )
    nodes = materialize(
        memberships.groupBy("node", "parent", "depth", "tokens", "below").agg(
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"),
            F.bool_and("is_last").cast("bigint").alias("n_leaves"),
            ((F.count("*") - 1) * F.col("tokens")).alias("saved_tokens"),
        )
    )
    parents = nodes.filter("n_leaves = 0").selectExpr(
        "node AS parent", "conv_id AS parent_conv_id"
    )
    with_parents = salted_join(
        nodes.drop("below", *SUBTREE_TOTAL_COLUMNS),
        parents,
        ["parent"],
        ["node"],
        "left",
    )
    enriched = with_parents.join(
        _aggregate_subtrees(nodes, memberships), "node"
    ).select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        *SUBTREE_TOTAL_COLUMNS,
        "node",
        "parent",
        "tokens",
    )
    return PrefixTrie(
        enriched, memberships.select("conv_id", "depth", "node", "is_last")
    )
