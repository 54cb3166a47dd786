"""Quality selection by importance resampling.

Two generative models of hashed n-grams are counted, one over texts of the wanted kind and one
over the whole raw corpus.  A text's importance weight is its probability under the first over
that under the second; a sample drawn by these weights from the raw texts looks like the wanted
ones.  Adding Gumbel noise to the logarithms and taking the largest k draws it without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.tables import labelled_sample, read, saved, with_python
from rillet.llm.words import LOWER, SPACES, coded, slices, split, text_bytes

BUCKETS = 10_000
#: With so many occurrences expected, half of a bucket's log ratio counts.
RELIABLE = 20

#: Letters by case and digits stand for their kind, other ASCII characters for themselves.
KIND = np.arange(256, dtype=np.uint8)
KIND[0x30:0x3A] = ord("0")
KIND[0x41:0x5B] = ord("A")
KIND[0x61:0x7B] = ord("a")
KIND[0x80:] = ord("a")


def ngram_buckets(texts: pa.Array, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """The hashed n-grams of all texts, and the text of each.

    The n-grams are single words, and runs of one to three word shapes: the kinds of a word's
    characters with repeats left out, and whether it repeats the word before it.
    """
    data, offsets = text_bytes(texts)
    words = split(LOWER[data], offsets, SPACES)
    codes, distinct = coded(words.values)
    kinds = KIND[data]
    space = SPACES[data]
    changes = np.ones(len(data), bool)
    changes[1:] = (kinds[1:] != kinds[:-1]) | space[1:] | space[:-1]
    changes[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    ends = np.append(0, np.cumsum(changes))[offsets]
    shapes, shape_names = coded(split(kinds[changes], ends, SPACES).values)
    text = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    if not len(codes):
        return np.zeros(0, np.int64), text
    inner = np.append(False, text[1:] == text[:-1])
    again = inner & np.append(False, codes[1:] == codes[:-1])
    one = _hashes(shape_names)[shapes] * np.uint64(2) + again
    two = np.where(inner, one * np.uint64(0x9E3779B97F4A7C15) + np.append(one[:1], one[:-1]), one)
    three = np.where(np.append(False, inner[:-1]) & inner, two * np.uint64(0xC2B2AE3D27D4EB4F) + np.append(two[:1], two[:-1]), two)
    grams = np.concatenate([_hashes(distinct)[codes], one, two[inner], three[inner]])
    grams ^= grams >> np.uint64(29)
    return (grams % np.uint64(buckets)).astype(np.int64), np.concatenate([text, text, text[inner], text[inner]])


def _hashes(words: pa.StringArray) -> np.ndarray:
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)


def _bucket_counts(docs: DataFrame, text: str) -> np.ndarray:
    """How often each bucket occurs in all texts of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in slices(batches, text):
            total += np.bincount(ngram_buckets(batch.column(text))[0], minlength=BUCKETS)
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(BUCKETS), "times": total})

    counts = np.zeros(BUCKETS)
    rows = with_python(docs).select(text).mapInArrow(count, "bucket long, times long").groupBy("bucket").agg(F.sum("times"))
    for bucket, times in rows.collect():
        counts[bucket] = times
    return counts


def importance_weights(docs: DataFrame, target: DataFrame, text: str = "text", weight: str = "log_weight") -> DataFrame:
    """``docs`` with the log of each text's probability under ``target`` over that under ``docs``.

    Both models count every text.  A null or empty text, and every text if ``target`` has
    none, weighs 0.  An existing column of this name is replaced.
    """
    wanted, raw = _bucket_counts(target, text), _bucket_counts(docs, text)
    # What the raw model expects to see among as many n-grams as the target has.
    expected = raw * wanted.sum() / max(1, raw.sum())
    # Buckets too rare to compare the two models count for little.
    ratio = np.log((wanted + 1) / (expected + 1)) * expected / (expected + RELIABLE)
    shared = docs.sparkSession.sparkContext.broadcast(ratio if wanted.any() else np.zeros(BUCKETS))
    out = with_python(docs).withColumn(weight, F.lit(0.0))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            grams, texts = ngram_buckets(batch.column(text))
            weights = np.bincount(texts, shared.value[grams], minlength=batch.num_rows)
            columns = dict(zip(batch.schema.names, batch.columns, strict=True)) | {weight: pa.array(weights.astype(float))}
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return out.mapInArrow(weigh, out.schema)


def gumbel(doc_id: str, seed: int) -> Column:
    """Standard Gumbel noise that depends on a row's id and the seed alone."""
    uniform = (F.pmod(F.xxhash64(F.col(doc_id), F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(-F.log(uniform))


def kth_largest(rows: DataFrame, column: str, k: int, few: int = 10_000) -> float:
    """The k-th largest value of ``column``, found by counting in ever finer bins."""
    rows, left = rows.select(column), k
    while True:
        low, high, number = rows.agg(F.min(column), F.max(column), F.count(column)).first()
        if number <= few:
            return sorted((r[0] for r in rows.collect()), reverse=True)[left - 1]
        if low == high:
            return low
        place = F.least(F.floor((F.col(column) - low) / (high - low) * 1000), F.lit(999))
        for bin_number, times in sorted(rows.groupBy(place).count().collect(), reverse=True):
            if left <= times:
                break
            left -= times
        rows = rows.filter(place == bin_number)


def _weighed(docs: DataFrame, target: DataFrame, k: int | None, least_log_weight: float, doc_id: str, text: str,
             seed: int) -> tuple[DataFrame, float]:
    """``docs`` with ``doc_id``, ``log_weight`` and the noisy ``key``, in a struct beside ``row``, and the k-th largest key."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.struct("*").alias("row"))
    weighted = importance_weights(rows, target.select(F.col(text).alias("text"))).withColumn(
        "key", F.col("log_weight") + F.coalesce(gumbel("doc_id", seed), F.lit(0.0)))
    keys = saved(weighted.select("log_weight", "key"), "importance")
    k = keys.filter(F.col("log_weight") >= least_log_weight).count() if k is None else min(k, keys.count())
    return weighted, kth_largest(keys, "key", k) if k else float("inf")


def resample(docs: DataFrame, target: DataFrame, k: int | None = None, least_log_weight: float = -10.0,
             doc_id: str = "doc_id", text: str = "text", seed: int = 1) -> DataFrame:
    """``doc_id, log_weight, kept`` for each row: ``k`` rows drawn without replacement by importance.

    By default ``k`` is the number of rows whose log weight is not below ``least_log_weight``:
    a little under 0, where short texts of either kind lie, so that few wanted ones go.  Rows
    that repeat an id draw the same noise, so rows equal in id and text stay or go together;
    rows without an id draw none.  An empty table gives an empty result.
    """
    weighted, least = _weighed(docs.select(doc_id, text), target, k, least_log_weight, doc_id, text, seed)
    return weighted.select("doc_id", "log_weight", (F.col("key") >= least).alias("kept"))


def drawn_rows(docs: DataFrame, target: DataFrame, k: int | None = None, least_log_weight: float = -10.0,
               doc_id: str = "doc_id", text: str = "text", seed: int = 1) -> DataFrame:
    """The drawn rows of ``docs`` with all their columns; see :func:`resample`."""
    weighted, least = _weighed(docs, target, k, least_log_weight, doc_id, text, seed)
    return weighted.filter(F.col("key") >= least).select("row.*")


def good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str, labelled_rows: int = 20_000) -> DataFrame:
    """About ``labelled_rows`` labelled texts at most, those of good quality among them."""
    return labelled_sample(docs.select("doc_id", "text"), read(spark, tables_dir, "labels"), "quality", labelled_rows).filter(
        "quality = 1").select("text")


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's importance weight and whether the sample that resembles good texts holds it."""
    docs = read(spark, tables_dir, "documents")
    return resample(docs, good_texts(spark, docs, tables_dir))
