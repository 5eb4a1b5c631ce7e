import numpy as np
import pytest
from pyspark.sql import functions as F

from cotrend.operators import sieve
from tests.support import assert_rows_equal, create_df


@pytest.mark.parametrize("slots", [1, sieve.SLOTS], ids=["overfull", "roomy"])
def test_bloom_joins_are_exact_regardless_of_filter_saturation(
    spark, monkeypatch, slots
):
    monkeypatch.setattr(sieve, "SLOTS", slots)
    df = create_df(spark, "slot bigint", zip([*range(600), None, 3]))
    keys_df = create_df(spark, "bits bigint", zip([*range(0, 900, 3), None]))
    assert_rows_equal(
        sieve.bloom_semi_join(df, "slot", keys_df), zip([*range(0, 600, 3), None, 3])
    )
    assert_rows_equal(
        sieve.bloom_anti_join(df, "slot", keys_df),
        [(key,) for key in range(600) if key % 3],
    )


def test_local_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 20_000)
    bloom_filter = sieve.LocalBloomFilter(
        sieve.build_bloom_filter(
            create_df(spark, "hash bigint", zip(hashes[:5_000].tolist())), F.col("hash")
        )
    )
    matched_indices = bloom_filter.passing(hashes.view(np.uint64))
    assert (
        matched_indices[:5_000].tolist() == list(range(5_000))
        and len(matched_indices) < 5_010
    )
