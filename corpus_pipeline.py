"""From raw documents to token ids: the stages that a corpus passes before training.

Each stage takes the documents that the one before left, and ``tables_dir`` for the labels and
test items it needs.  ``run`` writes every stage's result below the shared checkpoint folder, so
a lost executor repeats at most one stage's tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.decontaminate import remove_passages
from rillet.llm.exact_duplicates import drop_exact_duplicates
from rillet.llm.near_duplicates import drop_near_duplicates
from rillet.llm.quality import drawn_rows, good_texts
from rillet.llm.sentence_pieces import encode_pieces
from rillet.llm.tables import read, saved


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that resemble those labelled as good."""
    return drawn_rows(docs, good_texts(spark, read(spark, tables_dir, "documents"), tables_dir))


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def without_test_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with passages of test items cut out; those that are mostly such passages go."""
    left = remove_passages(docs, read(spark, tables_dir, "benchmark"))
    return left.withColumn("n_chars", F.length("text").cast(left.schema["n_chars"].dataType))


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with their piece ids, and whether these decode to the text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = encode_pieces(docs, model, ids="ids", decoded="decoded")
    return coded.withColumn("round_trip", F.col("decoded") == F.coalesce("text", F.lit(""))).drop("decoded")


STAGES = [
    ("quality", good_quality),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("decontamination", without_test_items),
    ("token ids", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents in ``tables_dir``."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
