"""Filter wide rows by key with a Bloom filter, to avoid shuffling the entire table.

The filter is a blocked Bloom filter stored as a table ``(slot, bits)``. It has at most ``SLOTS``
rows of 16 bytes regardless of the number of keys, so it is always safe to broadcast. It has no
false negatives, and an exact join removes the false positives. A saturated filter matches
every key, which hurts performance but not correctness.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 19
# The low bits of a hash select the slot. The 6-bit field at each of these offsets selects one of its 64 bits.
BIT_SHIFTS = (46, 52, 58)


def _slot(key_hash: Column, num_slots: int | None = None) -> Column:
    return key_hash.bitwiseAND((num_slots or SLOTS) - 1)


def _bits(key_hash: Column) -> Column:
    mask = F.lit(0).cast("bigint")
    for shift in BIT_SHIFTS:
        bit_index = F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
        )
    return mask


def build_bloom_filter(
    rows: DataFrame, key_hash: Column, num_slots: int | None = None
) -> DataFrame:
    """Build a Bloom filter from 64-bit hashes. ``num_slots`` must be a power of two and defaults to ``SLOTS``."""
    return rows.groupBy(_slot(key_hash, num_slots).alias("slot")).agg(
        F.bit_or(_bits(key_hash)).alias("bits")
    )


class LocalBloomFilter:
    """An array-backed Bloom filter for hashes computed inside Python tasks."""

    def __init__(self, bloom_filter: DataFrame, num_slots: int | None = None):
        table = bloom_filter.toArrow()
        self._bits = np.zeros(num_slots or SLOTS, np.uint64)
        self._bits[table["slot"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned hashes that may be in the filter."""
        indices = np.arange(len(hashes))
        bits = self._bits[(hashes & len(self._bits) - 1).view(np.int64)]
        for shift in BIT_SHIFTS:
            is_set = (bits >> (hashes >> shift & 63) & 1).astype(bool)
            indices = indices[is_set]
            hashes = hashes[is_set]
            bits = bits[is_set]
        return indices


def split_by_bloom_filter(
    rows: DataFrame, key: str, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``key`` may be in the single-column ``keys`` and those whose key definitely is not."""
    bloom_filter = F.broadcast(build_bloom_filter(keys, F.xxhash64(keys[0])))
    key_hash = F.xxhash64(rows[key])
    might_contain = (bloom_filter["slot"] == _slot(key_hash)) & (
        bloom_filter["bits"].bitwiseAND(_bits(key_hash)) == _bits(key_hash)
    )
    return rows.join(bloom_filter, might_contain, "left_semi"), rows.join(
        bloom_filter, might_contain, "left_anti"
    )


def bloom_semi_join(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` is in ``keys``, a materialized single-column DataFrame. The join is null-safe."""
    candidates, _ = split_by_bloom_filter(rows, key, keys)
    return candidates.join(keys, candidates[key].eqNullSafe(keys[0]), "left_semi")


def bloom_anti_join(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` is not in ``keys``, the complement of ``bloom_semi_join``."""
    candidates, unmatched = split_by_bloom_filter(rows, key, keys)
    return unmatched.union(
        candidates.join(keys, candidates[key].eqNullSafe(keys[0]), "left_anti")
    )
