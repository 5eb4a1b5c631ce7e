"""Size-limited stratified sampling of labelled documents for classifier training."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotrend.llm.batches import sanitize_text
from cotrend.sources.folders import materialize

MAX_LABELS = 1_024


@dataclass(frozen=True)
class SampleLimit:
    """The maximum row count and total text bytes of a training sample."""

    rows: int
    text_bytes: int


@dataclass(frozen=True)
class Sample:
    """``rows`` has ``draw`` (a random sort key), ``label`` and ``text``. ``population`` has the full label counts."""

    rows: DataFrame
    population: dict


def draw_stratified_sample(
    docs: DataFrame, labels: DataFrame, sample_limit: SampleLimit
) -> Sample:
    """Deterministically sample untruncated texts from ``docs`` (id, text), stratified by ``labels`` (id, label).

    Each label gets an equal share, or all its rows if it has fewer, so rare labels stay represented.
    Labels with a null id, a null value or no matching document are ignored, and texts are deduplicated
    per label. Texts are selected greedily if they fit in the remaining ``sample_limit``. Long texts are
    deprioritized in proportion to their share of the byte budget so they do not displace shorter ones.
    """
    docs = docs.toDF("id", "text")
    labels = labels.toDF("id", "label").dropna()
    label_counts = labels.groupBy("label").count().limit(MAX_LABELS + 1).toArrow()
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"A classifier takes at most {MAX_LABELS} different labels")

    # Scaling by label count gives each label about one row per unit of "draw", so the filter keeps the sort small.
    uniform = F.shiftrightunsigned(F.xxhash64("id", "label"), 11) / 2.0**53
    labels_with_counts = labels.join(
        F.broadcast(labels.sparkSession.createDataFrame(label_counts)), "label"
    )
    draws = labels_with_counts.select(
        "id", "label", (uniform * F.col("count")).alias("draw")
    )
    sampled_labels = (
        draws.filter(F.col("draw") < 2 * sample_limit.rows)
        .orderBy("draw")
        .limit(sample_limit.rows)
    )
    grouped = docs.join(F.broadcast(sampled_labels), "id").groupBy(
        "label", sanitize_text("text").alias("text")
    )
    texts = materialize(
        grouped.agg(F.min("draw").alias("draw")).withColumn(
            "key", F.xxhash64("label", "text")
        )
    )

    sort_key = F.greatest(
        F.col("draw") / (2 * sample_limit.rows), F.col("size") / sample_limit.text_bytes
    )
    sizes = texts.select("key", "draw", F.octet_length("text").alias("size")).orderBy(
        sort_key, "draw", "key"
    )
    selected_keys = []
    remaining_bytes = sample_limit.text_bytes
    for key, _, size in sizes.take(sample_limit.rows):
        if size <= remaining_bytes:
            selected_keys.append(key)
            remaining_bytes -= size
    keys_df = docs.sparkSession.createDataFrame(
        pa.table({"key": pa.array(selected_keys, pa.int64())})
    )
    rows = texts.join(F.broadcast(keys_df), "key").select("draw", "label", "text")
    return Sample(rows, dict(zip(*label_counts.to_pydict().values())))
