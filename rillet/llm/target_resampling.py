"""Importance resampling towards a target distribution, on Arrow kernels.

Texts are lower-cased, split into words and dictionary-encoded by Arrow.  Runs of words are pairs
of dictionary indices, one index shifted against the other, so each distinct run is hashed once
per batch.  Its bucket's gain is the log ratio of two bucket models: how much likelier the target
is to hold it than the corpus.  A text weighs the sum of its gains; with Gumbel noise added, the
highest scores are a sample without replacement that follows the target.

The models are counted over all texts.  Only their buckets, whose number is a parameter, meet on
the driver.  Ranks come from a range sort with one offset per partition, so the sample may be of
any size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.tables import read, saved, with_python
from rillet.llm.words import slices

#: Every ASCII character but letters and digits separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Each word's index among the distinct words, its text's position, and the distinct words."""
    parts = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), SEPARATORS)
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(parts).to_numpy(zero_copy_only=False))
    encoded = pc.list_flatten(parts).dictionary_encode()
    codes, words = encoded.indices.to_numpy(zero_copy_only=False), encoded.dictionary.to_pylist()
    if "" in words:  # before a leading separator and after a trailing one
        inside = codes != words.index("")
        codes, owner = codes[inside], owner[inside]
    return codes.astype(np.int64), owner, words


def feature_buckets(texts: pa.Array, longest: int = 1, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The buckets of all runs of 1 to ``longest`` words, each one's text, and the words per text."""
    codes, owner, words = word_codes(texts)
    encoded = [word.encode() for word in words]
    sums = np.array([crc32(word) for word in encoded], np.int64)
    runs, found, owners = codes, [pc.take(sums % buckets, codes).to_numpy(zero_copy_only=False)], [owner]
    for size in range(2, longest + 1):
        # Runs of one word less that the same text continues, each with its next word.
        whole = owner[size - 1:] == owner[:max(0, len(owner) - size + 1)]
        pairs, position = np.unique(runs[:len(whole)] * len(words) + codes[size - 1:], return_inverse=True)
        sums = np.array([crc32(b" " + encoded[pair % len(words)], int(sums[pair // len(words)])) for pair in pairs.tolist()], np.int64)
        runs = position
        found.append(pc.take(sums % buckets, position[whole]).to_numpy(zero_copy_only=False))
        owners.append(owner[size - 1:][whole])
    return np.concatenate(found), np.concatenate(owners), np.bincount(owner, minlength=len(texts))


def bucket_counts(texts: DataFrame, text: str = "text", longest: int = 1, buckets: int = BUCKETS) -> list[int]:
    """How often the runs of words of all ``texts`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches, text):
            total += np.bincount(feature_buckets(batch.column(text), longest, buckets)[0], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": held, "times": total[held]})

    counts = [0] * buckets
    rows = with_python(texts).select(text).mapInArrow(count, "bucket long, times long")
    for bucket, times in rows.groupBy("bucket").agg(F.sum("times")).collect():
        counts[bucket] = times
    return counts


def bucket_gains(wanted: list[int], raw: list[int]) -> np.ndarray:
    """1000 times the log of each bucket's share among the target's runs over that among all, rounded down."""
    of_wanted, of_raw = float(sum(wanted) + len(wanted)), float(sum(raw) + len(raw))
    return np.array([math.floor(1000 * math.log((t + 1) * of_raw / ((s + 1) * of_wanted)))
                     for t, s in zip(wanted, raw, strict=True)], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, doc_id: str = "doc_id", text: str = "text", longest: int = 1) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of each row: the summed gains of its text's runs."""
    rows = with_python(docs).select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found, owner, words = feature_buckets(batch.column("text"), longest, len(shared.value))
            order = np.argsort(owner, kind="stable") if longest > 1 else slice(None)
            features = np.bincount(owner, minlength=batch.num_rows)
            weights = np.zeros(batch.num_rows, np.int64)
            held = features > 0
            if held.any():
                starts = (np.cumsum(features) - features)[held]
                weights[held] = np.add.reduceat(shared.value[found[order]], starts)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_words": words.astype(np.int64),
                                              "n_features": features.astype(np.int64), "weight": weights})

    return rows.mapInArrow(add, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_words long, n_features long, weight long")


def noise(doc_id: str, seed: int) -> F.Column:
    """1000 times Gumbel noise, rounded down, that depends on ``seed`` and a row's id alone."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("long") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def with_rank(rows: DataFrame, order: list[F.Column], rank: str = "rank") -> DataFrame:
    """``rows`` with their position in ``order``, from 1.

    The rows are sorted by ranges and written with their places; one row per partition, its
    size, is all that is summed in one place.
    """
    placed = saved(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright("_place", 33)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    return placed.withColumn("_part", part).join(F.broadcast(offsets), "_part").withColumn(
        rank, F.col("_before") + F.col("_place").bitwiseAND((1 << 33) - 1) + 1).drop("_part", "_place", "_before")


def resample_to_target(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
                       buckets: int = BUCKETS, seed: int = 2024, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for each row of ``docs``.

    ``percent`` of the rows with ``least_words`` words or more are drawn: those of the highest
    score, ties to the smaller id; ``rank`` is their place, null for all others.  Null texts and
    texts without words have no features and weigh 0.  Rows that repeat an id draw the same noise
    and are ranked one after the other; rows without an id share the noise of an empty one and
    come last among ties.  Very long texts are weighed whole, other columns ignored; an empty
    table gives an empty result, an empty ``target`` one that follows chance and rare words.
    """
    gains = bucket_gains(bucket_counts(target, text, longest, buckets), bucket_counts(docs, text, longest, buckets))
    scored = weigh(docs, gains, doc_id, text, longest).withColumn("score", F.col("weight") + noise("doc_id", seed))
    scored = saved(scored, "target-scores")
    long_enough = F.col("n_words") >= least_words
    drawn = scored.filter(long_enough).count() * percent // 100
    ranked = with_rank(scored.filter(long_enough), [F.col("score").desc(), F.col("doc_id").asc_nulls_last()])
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")).unionByName(
        scored.filter(~long_enough).select(*columns, F.lit(None).cast("long").alias("rank")))


def target_sample_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's weight towards the test items' words, and its rank if the sample holds it."""
    return resample_to_target(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
