"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash.

Only rows that share both their length and their prefix hash with another row have their
whole text compared, so the shuffles carry lengths and hashes, and the texts of likely
copies.  Counts and the chosen row of a group are aggregated before the shuffle, so one
text held by a third of all rows stays cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.tables import read, saved

PREFIX_CHARACTERS = 128


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     carry: dict[str, Column] | None = None) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept`` and ``carry``.

    Texts are equal when their bytes are; a null text equals an empty one.  Of equal texts
    the row with the largest id stays (a null id is the smallest); of rows that repeat both
    id and text, exactly one has ``kept``.  An empty table gives an empty result.  Other
    columns of ``docs`` are ignored, whatever their names, but for the expressions in
    ``carry``, which are returned under their keys.
    """
    extra = carry or {}
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), F.octet_length(whole).alias("bytes"),
        F.xxhash64(F.substring(whole, 1, PREFIX_CHARACTERS)).alias("prefix"), whole.alias("whole"),
        *[value.alias(f"carry_{name}") for name, value in extra.items()])
    others = [f"carry_{name}" for name in extra]

    keyed = saved(rows.drop("whole"), "text-keys")
    lengths = saved(keyed.groupBy("bytes").count().filter("count > 1").select("bytes"), "shared-lengths")
    likely = saved(keyed.join(lengths, "bytes", "left_semi").groupBy("bytes", "prefix").count()
                   .filter("count > 1").select("bytes", "prefix"), "likely-copies")

    hashed = saved(rows.join(likely, ["bytes", "prefix"], "left_semi")
                   .select("doc_id", "bytes", F.sha2("whole", 256).alias("full"), *others)
                   .withColumn("row", F.monotonically_increasing_id()), "hashed-copies")
    groups = hashed.groupBy("bytes", "full").agg(
        F.max(F.struct("doc_id", "row")).alias("top"), F.count("*").alias("group_size"))
    copies = hashed.join(groups, ["bytes", "full"]).select(
        "doc_id", F.col("top.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("top.row")).alias("kept"),
        *others)
    single = keyed.join(likely, ["bytes", "prefix"], "left_anti").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), *others)
    return single.unionByName(copies).withColumnsRenamed({f"carry_{name}": name for name in extra})


def drop_exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; see :func:`exact_duplicates`."""
    mark = F.xxhash64(F.coalesce(F.col(text), F.lit("")))
    dropped = saved(exact_duplicates(docs, doc_id, text, {"mark": mark}).filter(~F.col("kept"))
                    .select(F.col("doc_id").alias("dropped_id"), F.col("mark").alias("dropped_mark"), "keep_id")
                    .distinct(), "dropped-copies")
    same_row = F.col(doc_id).eqNullSafe(F.col("dropped_id")) & (mark == F.col("dropped_mark"))
    repeats_id = F.col("dropped_id").eqNullSafe(F.col("keep_id"))
    rest = docs.join(dropped.filter(~repeats_id), same_row, "left_anti")
    repeated = dropped.filter(repeats_id)
    return rest.join(repeated, same_row, "left_anti").unionByName(
        rest.join(repeated, same_row, "left_semi").dropDuplicates([doc_id, text]))


def exact_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of equal texts and the SHA-256 of its text."""
    return exact_duplicates(read(spark, tables_dir, "documents"), carry={
        "text_sha256": F.sha2(F.coalesce(F.col("text"), F.lit("")), 256)})
