"""Convert raw documents to token IDs: quality filtering, exact and near deduplication, decontamination and encoding.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. The directory
``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark`` tables.

Every stage treats null text as empty, processes long text without truncation, and returns an empty table
for empty input. Only ``doc_id`` and ``text`` are read. The filtering stages return whole rows unchanged,
so other columns may contain nulls and have any names.
"""

from pyspark.sql import DataFrame, SparkSession

from cotrend.llm import decontamination, exact_dedup, queries, simhash
from cotrend.llm.corpus import Corpus
from cotrend.llm.pieces import PieceCodec
from cotrend.session import configure_arrow_batch_size
from cotrend.sources.folders import materialize, release_materialized, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text the quality model rejects. Duplicate rows are kept or dropped together."""
    configure_arrow_batch_size(spark)
    return queries.quality_model(spark, sf_dir).accepted(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Prefer the longest text, then the smallest ID (nulls last)."""
    return exact_dedup.drop_exact_duplicates(docs, exact_dedup.IGNORE_WHITESPACE_RULE)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows with the smallest ID in each near-duplicate cluster, plus rows with a null ID."""
    configure_arrow_batch_size(spark)
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by a benchmark item. Rows with the same ID are dropped together."""
    configure_arrow_batch_size(spark)
    return decontamination.drop_contaminated(
        docs, Corpus(spark, sf_dir).read("benchmark")
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as ``doc_id`` and ``token_ids``, and verify that the tokens decode to the original text."""
    configure_arrow_batch_size(spark)
    return PieceCodec().encoded(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``.

    Each result is materialized as Parquet in shared scratch storage, so losing an executor only recomputes
    part of one stage. A stage's input and intermediate data are released as soon as its output is written.
    """
    docs = Corpus(spark, sf_dir).read_for_parsing("documents")
    for _, stage in STAGES:
        with scratch_scope() as scope:
            result = scope.keep(materialize(stage(spark, docs, sf_dir)))
        release_materialized(docs)
        docs = result
    return docs
