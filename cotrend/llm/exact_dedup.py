"""Exact deduplication: group by a 128-bit content hash, then compare the bytes within each group.

Only ids and hashes are shuffled for the full corpus. Texts are shuffled only for documents that share a
hash, and identical texts are combined map-side first, so a text with millions of duplicates is safe.

Null text is treated as empty, and texts of any length are compared in full. Null ids sort last.
Columns other than the id and text are ignored, whatever their names. Empty input produces no rows.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotrend.llm.corpus import select_id_and_text, null_to_empty
from cotrend.operators.sieve import bloom_semi_join, bloom_anti_join
from cotrend.operators.skew import salted_join
from cotrend.sources.folders import materialize

ASCII_WHITE_SPACE = r"[\x20\x09-\x0D]+"
# Number of leading SHA-256 hex digits used as the content hash (128 bits).
HASH_DIGITS = 32


@dataclass(frozen=True)
class DedupRule:
    """Defines which texts are duplicates and which one to keep.

    Texts are duplicates if their bytes are equal after removing all matches of the ``ignore`` regex. The
    smallest id is kept; with ``prefer_longest``, the smallest id among the texts with the most code points.
    """

    ignore: str | None = None
    prefer_longest: bool = False

    def content(self, text: Column) -> Column:
        return (F.regexp_replace(text, self.ignore, "") if self.ignore else text).cast(
            "binary"
        )

    def rank(self, doc_id: Column, text: Column) -> Column:
        length_sort_key = -F.length(text) if self.prefer_longest else F.lit(0)
        return F.struct(
            length_sort_key.alias("shortness"),
            doc_id.isNull().alias("no_id"),
            doc_id.alias("id"),
        )


# Treat texts that differ only in whitespace as duplicates, and keep the one with the most whitespace.
IGNORE_WHITESPACE_RULE = DedupRule(ignore=ASCII_WHITE_SPACE, prefer_longest=True)


def _with_hash(rows: DataFrame) -> DataFrame:
    return rows.withColumn("hash", F.unhex(F.substring("sha256", 1, HASH_DIGITS)))


def _compute_digests(texts: DataFrame, rule: DedupRule) -> DataFrame:
    return materialize(
        texts.select("id", F.sha2(rule.content(F.col("text")), 256).alias("sha256"))
    )


def _find_candidate_duplicate_ids(digests: DataFrame) -> DataFrame:
    hashes = _with_hash(digests).select("id", "hash")
    duplicate_hashes = materialize(
        hashes.groupBy("hash").count().filter("count > 1").select("hash")
    )
    return materialize(
        salted_join(hashes, duplicate_hashes, ["hash"], ["id"]).select("id").distinct()
    )


def find_duplicate_groups(
    docs: DataFrame,
    rule: DedupRule = DedupRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``keep_id``, ``group_size``, ``kept`` and the ``text_sha256`` of the compared bytes.

    ``keep_id`` is the id of the document retained from the group. Identical rows each count towards
    ``group_size`` and get the same result, since they share an id.
    """
    texts = select_id_and_text(docs, id_col, text_col)
    digests = _compute_digests(texts, rule)
    candidate_ids = _find_candidate_duplicate_ids(digests)

    text = F.col("text")
    candidates = bloom_semi_join(texts, "id", candidate_ids).select(
        "id",
        rule.rank(F.col("id"), text).alias("rank"),
        rule.content(text).alias("content"),
    )
    candidates = _with_hash(
        materialize(candidates.withColumn("sha256", F.sha2("content", 256)))
    )
    groups = candidates.groupBy("hash", F.col("content").alias("group_content")).agg(
        F.min("rank")["id"].alias("keep_id"), F.count("*").alias("group_size")
    )
    verified = salted_join(candidates, groups, ["hash"], ["id"]).filter(
        _bytes_equal("content", "group_content")
    )
    singletons = bloom_anti_join(digests, "id", candidate_ids).selectExpr(
        "id", "id AS keep_id", "1L AS group_size", "sha256"
    )
    return singletons.union(verified.select(*singletons.columns)).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("sha256").alias("text_sha256"),
    )


def _bytes_equal(left: str, right: str) -> Column:
    # Spark would add a plain equality to the join key, and then hash and sort the full texts.
    return F.col(left).between(F.col(right), F.col(right))


def drop_exact_duplicates(
    docs: DataFrame,
    rule: DedupRule = DedupRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row per duplicate group, with all columns unchanged. Identical rows are also deduplicated."""
    candidate_ids = _find_candidate_duplicate_ids(
        _compute_digests(select_id_and_text(docs, id_col, text_col), rule)
    )
    text, row = null_to_empty(text_col), F.struct("*")
    candidates = bloom_semi_join(docs, id_col, candidate_ids).select(
        row.alias("row"),
        F.struct(rule.rank(F.col(id_col), text), F.xxhash64(row.cast("string"))).alias(
            "rank"
        ),
        rule.content(text).alias("content"),
    )
    groups = _with_hash(
        candidates.withColumn("sha256", F.sha2("content", 256))
    ).groupBy("hash", "content")
    deduplicated = groups.agg(F.min_by("row", "rank").alias("row")).select("row.*")
    return bloom_anti_join(docs, id_col, candidate_ids).union(deduplicated)
