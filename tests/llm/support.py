"""Helpers for building and querying small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_arrow_table, create_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = "id hash slot bits row rank content sha256 keep_id fingerprint item label draw score payload tokens".split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit(name if index % 2 else None).cast("string")
            for index, name in enumerate(CONFLICTING_COLUMNS)
        }
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with extra columns that collide with the operators' column names."""
    return with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", rows)
    )


def generate_random_words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(4, 11)))
        for _ in range(count)
    ]


def write_corpus(output_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all corpus tables to ``output_dir``. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def query_corpus(data_dir: str, sql: str) -> list[tuple]:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.execute(sql).fetchall()


def read_texts_by_id(data_dir: str) -> dict[int, str]:
    return dict(query_corpus(data_dir, "SELECT doc_id, text FROM documents"))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
