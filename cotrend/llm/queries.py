"""Queries that run each operator with its production settings on the full tables of a corpus directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotrend.llm import (
    chat,
    decontamination,
    exact_dedup,
    importance,
    language,
    packing,
    pseudonyms,
    quality,
    simhash,
    toxicity,
    trie,
)
from cotrend.llm.archive import Archive, build_page_index
from cotrend.llm.corpus import Corpus, held_out
from cotrend.llm.pieces import PieceCodec
from cotrend.session import configure_arrow_batch_size
from cotrend.sources.folders import create_scratch_folder

PSEUDONYM_KEY_SETTING = "spark.cotrend.pseudonyms.secret"


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    configure_arrow_batch_size(spark)
    return Corpus(spark, data_dir).read_for_parsing("documents")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that leak a benchmark item, reporting the item and the extent and position of the overlap."""
    configure_arrow_batch_size(spark)
    corpus = Corpus(spark, data_dir)
    return decontamination.contamination(
        corpus.read("documents"), corpus.read("benchmark")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and whether deduplication keeps it."""
    return exact_dedup.find_duplicate_groups(
        Corpus(spark, data_dir).read("documents"), exact_dedup.IGNORE_WHITESPACE_RULE
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Fit the quality model on the corpus labels, excluding the held-out set."""
    corpus = Corpus(spark, data_dir)
    return quality.fit_quality(corpus.read("documents"), corpus.to_learn_from("labels"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label."""
    score = quality_model(spark, data_dir).score("text")
    scored = _read_documents(spark, data_dir).select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= quality.THRESHOLD).cast("int")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the held-out documents."""
    prediction = language.fit_languages(
        Corpus(spark, data_dir).to_learn_from("documents")
    ).identify("text")
    scored = _read_documents(spark, data_dir).select(
        "doc_id", held_out().alias("held_out"), prediction.alias("guess")
    )
    return scored.selectExpr(
        "doc_id", "held_out", "guess.lang AS lang_pred", "guess.score"
    )


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected severity and median grade, flagging grades above 0 as toxic."""
    corpus = Corpus(spark, data_dir)
    prediction = toxicity.fit_severity(
        corpus.read("documents"), corpus.to_learn_from("labels")
    ).predict("text")
    scored = _read_documents(spark, data_dir).select(
        "doc_id", held_out().alias("held_out"), prediction.alias("verdict")
    )
    return scored.selectExpr(
        "doc_id",
        "verdict.grade > 0 AS toxic",
        "verdict.severity",
        "verdict.grade",
        "held_out",
    )


def pseudonymised_documents(
    spark: SparkSession, data_dir: str, secret: str | None = None
) -> DataFrame:
    """Pseudonymise the PII in each document using ``secret``, falling back to the one in the session config."""
    secret = secret or spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not secret:
        raise ValueError(
            f"Set {PSEUDONYM_KEY_SETTING} to a secret. Whoever knows it can undo the pseudonyms"
        )
    result = pseudonyms.pseudonymise("text", secret.encode())
    pseudonymised = _read_documents(spark, data_dir).select(
        "doc_id", result.alias("result")
    )
    return pseudonymised.selectExpr(
        "doc_id", "result.text", "size(result.spans) AS replaced", "result.spans"
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to the original text."""
    return PieceCodec().encoded(_read_documents(spark, data_dir))


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all conversations as training windows, each with its text and loss mask."""
    return chat.build_chat_windows(Corpus(spark, data_dir).read("conversations"))


def conversation_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute round-trip digests of formatted conversations to check that no turn or target is lost or duplicated."""
    return chat.compute_round_trip_digests(
        Corpus(spark, data_dir).read("conversations")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages to a scratch directory, reassemble their WARC records and return an index of them."""
    archive = Archive(spark, create_scratch_folder(spark))
    archive.store_pages(
        Corpus(spark, data_dir).read("pages"), captured_at=datetime.now(UTC)
    )
    return build_page_index(archive.records())


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's similarity to the benchmark, and its rank if it is in the 25% importance sample."""
    docs = _read_documents(spark, data_dir)
    return importance.rank_by_importance(
        docs, importance.fit_importance(docs, Corpus(spark, data_dir).read("benchmark"))
    )


def shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix with its conversation count and the tokens saved by sharing it."""
    return trie.build_prefix_trie(Corpus(spark, data_dir).read("conversations")).nodes


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    pieces = packing.pack_pieces(_read_documents(spark, data_dir)).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of token ids, each with its document boundaries."""
    return packing.assemble_sequences(
        packing.pack_pieces(_read_documents(spark, data_dir))
    )
