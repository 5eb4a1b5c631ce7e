"""Tests that Arrow batches stay within a few megabytes regardless of pages per task, using synthetic pages."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cotrend.operators import pages
from cotrend.session import BATCH_BYTES, BATCH_SETTING

PAGE_BYTES = 100_000


def batch_sizes(html, _):
    """Stub the parser, returning one element per page whose text is the size of its batch in bytes."""

    @F.arrow_udf("string")
    def get_batch_bytes(batch: pa.Array) -> pa.Array:
        return pa.array([str(batch.nbytes)] * len(batch))

    return F.array(
        F.struct(F.lit(0).alias("selector"), get_batch_bytes(html).alias("text"))
    )


@pytest.mark.parametrize("chosen", [None, 1 << 20])
def test_parser_batches_respect_default_or_configured_size_limit(
    spark, monkeypatch, chosen
):
    session = spark.newSession()
    if chosen:
        session.conf.set(BATCH_SETTING, chosen)
    monkeypatch.setattr(pages, "element_texts", batch_sizes)
    metadata_exprs = (
        "id AS product_id",
        "NULL AS crawled_at",
        "1 AS page_no",
        "200 AS http_status",
    )
    pages_df = session.range(200, numPartitions=1).selectExpr(
        *metadata_exprs, f"rpad(string(id), {PAGE_BYTES}, ' ') AS html"
    )
    sizes = [
        int(row.elements[0].text) for row in pages.extract_elements(pages_df).collect()
    ]
    assert len(sizes) == 200 and max(sizes) < (chosen or BATCH_BYTES) + 2 * PAGE_BYTES
