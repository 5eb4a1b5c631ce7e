"""Near-duplicate detection using SimHash and multi-index hashing (Norouzi et al., 2012).

Each fingerprint is split into two segments, and each segment is the key of a hash table. Fingerprints
within a small Hamming distance are even closer in at least one segment, so it is enough to probe a
small Hamming ball around each segment value and verify the full distance of the candidates.

Fingerprints are deduplicated before the search, and Hamming balls are enumerated per bucket rather than
per document, so duplicate groups cannot create hot keys. The work per fingerprint has a fixed upper bound.

Null text is treated as empty, and texts with no words have fingerprint zero. Long texts are not truncated.
Rows with the same id count as one document: they are kept or dropped together, and the groups of all
their texts are merged. Rows with a null id belong to no group, and empty input gives empty output.
Columns other than the id and text columns are ignored, regardless of their names.
"""

from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotrend.llm.batches import map_text_batches
from cotrend.operators.components import find_connected_components
from cotrend.operators.sieve import bloom_anti_join
from cotrend.operators.skew import salted_join, get_shuffle_partitions
from cotrend.sources.folders import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
SEGMENT_BITS = 32
SEGMENTS = 64 // SEGMENT_BITS
# The 64-bit Hamming ball contains 43,744 neighbours at this distance, and 679,120 at the next.
MAX_SUPPORTED_DISTANCE = 3
SHINGLES_PER_VOTE = 65_535


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    # On bytes, lower() only affects A-Z, and split() only splits on ASCII whitespace.
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_VOTE):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_VOTE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the signed 64-bit SimHash: a bit is set if more than half of the shingles' XXH64 hashes have it set.

    Every occurrence of a shingle is counted. A text shorter than ``shingle_words`` is a single shingle.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_fingerprint(text_bytes, shingle_words)
            for text_bytes in texts.cast(pa.large_binary()).to_pylist()
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return map_text_batches(fingerprint_batch, "bigint", text)


def _hamming_ball_masks(num_bits: int, radius: int) -> list[int]:
    """Return all masks of width ``num_bits`` with at most ``radius`` bits set, as signed 64-bit integers."""
    single_bits = [1 << bit for bit in range(num_bits)]
    masks = [
        sum(flipped)
        for count in range(radius + 1)
        for flipped in combinations(single_bits, count)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _to_array_literal(masks: list[int]) -> Column:
    return F.expr(
        f"cast(array({', '.join(f'{mask}L' for mask in masks)}) AS array<bigint>)"
    )


def _segment_radii(max_distance: int) -> list[int]:
    """Return per-segment search radii that cover all pairs within ``max_distance``. A radius of -1 skips a segment."""
    radius, remainder = divmod(max_distance, SEGMENTS)
    return [
        radius if segment <= remainder else radius - 1 for segment in range(SEGMENTS)
    ]


def _find_pairs_by_segment(entries: DataFrame, max_distance: int) -> DataFrame:
    """Join each bucket to the buckets in its Hamming ball, then filter candidate pairs by full Hamming distance."""
    buckets = entries.groupBy("segment", "value").agg(
        F.collect_list(F.struct("fingerprint", "id")).alias("members")
    )
    segment_masks = F.array(
        *[
            _to_array_literal(_hamming_ball_masks(SEGMENT_BITS, radius))
            for radius in _segment_radii(max_distance)
        ]
    )
    exploded = buckets.withColumn("flips", F.explode(segment_masks[F.col("segment")]))
    # Hamming distance is symmetric, so each bucket only probes values less than or equal to its own.
    probes = exploded.filter("value ^ flips <= value").selectExpr(
        "segment", "value ^ flips AS value", "members AS seekers"
    )
    candidates = probes.join(buckets, ["segment", "value"]).select(
        F.inline("seekers"), "members"
    )

    def is_near_duplicate(member: Column) -> Column:
        return F.bit_count(
            member["fingerprint"].bitwiseXOR(F.col("fingerprint"))
        ).between(1, max_distance)

    return candidates.select(
        "id", F.explode(F.filter("members", is_near_duplicate)["id"]).alias("other")
    )


def _find_pairs_by_hamming_ball(
    queries: DataFrame, fingerprints: DataFrame, masks: list[int]
) -> DataFrame:
    """Find pairs by probing ``fingerprints`` for every value in the Hamming ball of each query fingerprint."""
    distinct_queries = queries.repartition(
        get_shuffle_partitions(queries), "fingerprint"
    ).distinct()
    exploded = distinct_queries.withColumn("flips", F.explode(_to_array_literal(masks)))
    probes = exploded.selectExpr("id", "fingerprint ^ flips AS fingerprint")
    return probes.join(
        fingerprints.withColumnRenamed("id", "other"), "fingerprint"
    ).select("id", "other")


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int | None = None,
) -> DataFrame:
    """Return all id pairs ``(node, parent)``, with ``parent < node``, whose fingerprints are within ``max_distance``.

    ``fingerprints`` must be a materialized DataFrame with one ``id`` per distinct ``fingerprint``. Buckets
    with more than ``bucket_limit`` fingerprints are never collected or compared pairwise; their members
    probe the full 64-bit Hamming ball instead, which is also exact. The limit defaults to the
    bucket size at which probing becomes cheaper.
    """
    if not 0 <= max_distance <= MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"The distance must be from 0 to {MAX_SUPPORTED_DISTANCE} bits"
        )
    full_masks = _hamming_ball_masks(64, max_distance)[1:]
    segment_values = [
        F.shiftright("fingerprint", SEGMENT_BITS * segment).bitwiseAND(
            2**SEGMENT_BITS - 1
        )
        for segment in range(SEGMENTS)
    ]
    entries = fingerprints.select(
        "id",
        "fingerprint",
        F.posexplode(F.array(*segment_values)).alias("segment", "value"),
    )
    bucket_sizes = entries.groupBy("segment", "value").agg(F.count("*").alias("crowd"))
    hot_buckets = materialize(
        bucket_sizes.filter(F.col("crowd") > (bucket_limit or len(full_masks)))
    )
    entries = salted_join(
        entries, hot_buckets, ["segment", "value"], ["fingerprint"], "left"
    )

    hot_entries = entries.filter("crowd IS NOT NULL").select("id", "fingerprint")
    pairs = _find_pairs_by_segment(entries.filter("crowd IS NULL"), max_distance)
    pairs = pairs.union(
        _find_pairs_by_hamming_ball(hot_entries, fingerprints, full_masks)
    ).filter("id != other")
    return pairs.selectExpr(
        "greatest(id, other) AS node", "least(id, other) AS parent"
    ).distinct()


def _link_shared_ids(hashed_docs: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """Build ``(node, parent)`` edges from each id with multiple fingerprints to the smallest id for each of them."""
    has_multiple = F.min("fingerprint") != F.max("fingerprint")
    shared_ids = materialize(
        hashed_docs.groupBy("id")
        .agg(has_multiple.alias("varies"))
        .filter("varies")
        .select("id")
    )
    versions = materialize(
        salted_join(hashed_docs, shared_ids, ["id"], ["fingerprint"]).distinct()
    )
    edges = salted_join(
        versions,
        fingerprints.withColumnRenamed("id", "parent"),
        ["fingerprint"],
        ["id"],
    )
    return edges.filter("parent < id").selectExpr("id AS node", "parent")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits.
    """
    hashed_docs = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            fingerprint(text_col, shingle_words).alias("fingerprint"),
        )
    )
    fingerprints = materialize(
        hashed_docs.dropna().groupBy("fingerprint").agg(F.min("id").alias("id"))
    )
    edges = find_near_duplicate_pairs(fingerprints, max_distance).union(
        _link_shared_ids(hashed_docs.dropna(), fingerprints)
    )
    parents = find_connected_components(edges).withColumnRenamed("node", "id")
    components = fingerprints.join(parents, "id", "left").selectExpr(
        "fingerprint", "coalesce(parent, id) AS component"
    )
    return salted_join(hashed_docs, components, ["fingerprint"], ["id"], "left").select(
        F.col("id").alias(id_col),
        "fingerprint",
        F.expr("if(id IS NULL, NULL, component) AS component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the rows with the smallest id in each near-duplicate group, and all rows with a null id, unmodified."""
    groups = find_near_duplicate_groups(
        docs, shingle_words, max_distance, id_col, text_col
    ).toDF("id", "fingerprint", "first")
    return bloom_anti_join(
        docs, id_col, materialize(groups.filter("id != first").select("id"))
    )
