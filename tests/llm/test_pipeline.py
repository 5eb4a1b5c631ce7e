from pathlib import Path

import pyarrow.parquet as pq
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from cotrend.llm.corpus import get_vocabulary_path
from cotrend.llm.pieces import DEFAULT_MODEL
from tests.llm.support import (
    query_corpus,
    documents,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows_equal, read_input_rows


def test_each_stage_drops_only_expected_documents(spark, sample_dir, tmp_path):
    longest_text_sql = "SELECT text FROM documents NATURAL JOIN labels WHERE quality = 1 ORDER BY n_chars DESC LIMIT 1"
    words = query_corpus(sample_dir, longest_text_sql)[0][0].split()[::-1]
    first, second, third, benchmark_text = (
        " ".join(words[start : start + 200]) for start in range(0, 800, 200)
    )
    # Synthetic documents, ordered by the stage that should drop them.
    expected_dropped = {
        -1: "the### of$$$ and&&& in*** " * 40,
        -2: first,
        -3: f"{second} " * 20 + "with one more clause",
        -4: f"{first} {benchmark_text}",
    }
    expected_retained = [
        (-12, first + "\n"),
        (-13, f"{second} " * 20),
        (None, third),
        (-16, " ".join(words[800:1_000] * 1_500)),
    ]
    edge_cases = [expected_retained[0], (-14, None), (-15, "")]
    extra_rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*expected_dropped.items(), *expected_retained, *edge_cases]
    ]
    tables = {
        "documents": read_input_rows(sample_dir, "documents") + extra_rows,
        "labels": read_input_rows(sample_dir, "labels"),
    }
    data_dir = write_corpus(tmp_path, benchmark=[(1, benchmark_text)], **tables)

    docs = source = with_conflicting_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    for stage_number, (name, stage) in enumerate(corpus_pipeline.STAGES, 1):
        assert docs.dtypes == source.dtypes
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        ids = pq.read_table(tmp_path / name)["doc_id"].to_pylist()
        assert set(ids) & expected_dropped.keys() == set(
            list(expected_dropped)[stage_number:]
        ), name
        # Null and empty texts get the same quality score and are then treated as duplicates.
        assert (-14 in ids) == (-15 in ids and stage_number == 1)
    assert len(ids) == len(set(ids)) > 0.7 * len(tables["documents"]) and {
        doc_id for doc_id, _ in expected_retained
    } <= set(ids)
    tokenizer = SentencePieceProcessor(
        model_file=str(get_vocabulary_path(DEFAULT_MODEL))
    )
    tokens = {
        doc_id: tokenizer.encode(text or "") for doc_id, text, *_ in tables["documents"]
    }
    expected = [(doc_id, tokens[doc_id], len(tokens[doc_id]), True) for doc_id in ids]
    assert_rows_equal(docs, expected)
    assert_rows_equal(corpus_pipeline.run(spark, data_dir), expected)


def test_downstream_stages_handle_null_and_empty_texts(spark, sample_dir):
    docs = documents(spark, [(2, None), (1, "")])
    retained_ids = [
        {row.doc_id for row in stage(spark, docs, sample_dir).collect()}
        for _, stage in corpus_pipeline.STAGES[1:]
    ]
    assert retained_ids == [{1}, {1}, {1, 2}, {1, 2}]


def test_run_leaves_only_final_output_in_checkpoint_dir(
    spark, empty_corpus, tmp_path: Path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    result = corpus_pipeline.run(session, empty_corpus)
    assert result.collect() == [] and result.columns == [
        "doc_id",
        "token_ids",
        "n_tokens",
        "round_trip",
    ]
    assert len(list(tmp_path.iterdir())) == 1
