"""Tests for the shuffle behavior of point-in-time correlations."""

import re
from datetime import timedelta

from cotrend.operators.correlation import weekly_correlation
from cotrend.plans import weekly
from tests.support import day, parse_timestamp

EARLY = parse_timestamp("2021-02-20")
LATE = parse_timestamp("2021-03-20")
CUTOFFS = [day("2021-01-01"), day("2021-03-01"), day("2021-04-01")]
DAYS = [
    str(day("2021-01-04") + timedelta(weeks=week_offset)) for week_offset in range(6)
]


def test_rows_replicated_per_cutoff_are_merged_without_extra_shuffle(spark, sample_dir):
    plan = (
        weekly.correlation_as_known(spark, sample_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    shuffle_keys = [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
    ]
    assert [keys for keys in shuffle_keys if "as_of" in keys] == [
        ["product_id", "as_of"]
    ] * 2
