import pyarrow.parquet as pq

from cotrend.llm import __main__ as command_line
from tests.llm.support import write_corpus


def test_command_writes_complete_output(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "submitted_session", lambda: spark)
    # The conversation is synthetic.
    input_dir = write_corpus(tmp_path, conversations=[(1, 0, "assistant", "hello")])
    command_line.main(
        ["chat", "--inputs", input_dir, "--output", str(tmp_path / "windows")]
    )
    assert pq.read_table(tmp_path / "windows")["text"].to_pylist() == [
        "<|im_start|>assistant\nhello<|im_end|>\n"
    ]
