"""Corpus table readers and the train/test split of documents."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotrend.sources.inputs import Inputs

FOLDS = 4
HELD_OUT_FOLD = 2


class Corpus(Inputs):
    """A directory with the ``documents``, ``labels``, ``benchmark``, ``conversations`` and ``pages`` tables."""

    def read(self, name: str) -> DataFrame:
        """Read a table with the schema inferred from its files, since corpora have their own metadata columns."""
        return self.spark.read.parquet(self.path(name))

    def to_learn_from(self, name: str) -> DataFrame:
        """Read the training split of a table, excluding held-out documents."""
        return self.read(name).filter(~held_out())


def get_vocabulary_path(name: str) -> Path:
    """Return the path of the named vocabulary file under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise FileNotFoundError(
            f"Pass the path of a vocabulary, or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return Path(os.environ["TOKENIZER_DIR"], name)


def held_out(id_col: str = "doc_id") -> Column:
    """Return true for the quarter of ids whose labels must not be used in training. Null ids are never held out."""
    return (F.crc32(F.col(id_col).cast("string")) % FOLDS).eqNullSafe(HELD_OUT_FOLD)


def null_to_empty(text: Column | str) -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return F.coalesce(
        (F.col(text) if isinstance(text, str) else text).cast("string"), F.lit("")
    )


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only ``id`` and ``text``, pruning other columns so they cannot collide with intermediate ones."""
    return docs.select(F.col(id_col).alias("id"), null_to_empty(text_col).alias("text"))
