"""Near duplicates by MinHash with sequential Bayesian verification.

1. Each text becomes its set of word shingles and a MinHash signature of it; equal sets are one
   node from here on.
2. Nodes that agree in a whole band of the signature are candidates.  Each bucket of a band
   links its nodes to one of them, which is enough to gather all candidates into families
   without making their pairs.
3. Inside a family, signatures are compared batch by batch.  A pair is dropped as soon as the
   posterior probability that it is similar enough falls below a chosen chance of missing it;
   the pairs that remain are verified on their full sets, unless other links connect them already.

Families of any size are cut into blocks of bounded size, and every pair of blocks is compared.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.components import components
from rillet.llm.tables import read, saved, with_python
from rillet.llm.words import LOWER, SPACES, coded, ragged, slices, split, text_bytes

SHINGLE = 5
BANDS, ROWS = 64, 6
HASHES = BANDS * ROWS
BATCH = 32
FACTORS = np.random.default_rng(20_231).integers(1, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(texts: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all word shingles, in order, and where each text's begin and end.

    A text of fewer words is one shingle; a text without words has none.
    """
    data, offsets = text_bytes(texts)
    words = split(LOWER[data], offsets, SPACES)
    codes, distinct = coded(words.values)
    hashed = pd.util.hash_array(distinct.to_numpy(zero_copy_only=False), categorize=False)[codes] if len(codes) else np.zeros(0, np.uint64)
    lengths = np.diff(words.bounds)
    numbers = np.where(lengths == 0, 0, np.maximum(1, lengths - size + 1))
    padded = np.append(hashed, np.zeros(size, np.uint64))
    starts = ragged(numbers, words.bounds[:-1])
    left = np.repeat(words.bounds[1:], numbers) - starts
    out = np.zeros(len(starts), np.uint64)
    for i in range(size):
        out = out * MULTIPLIER + np.where(left > i, padded[starts + i], np.uint64(0))
    out ^= out >> np.uint64(31)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    return out ^ out >> np.uint64(29), np.append(0, np.cumsum(numbers))


def signatures(hashes: np.ndarray, bounds: np.ndarray, chunk: int = 2048) -> np.ndarray:
    """One MinHash signature per text; texts without shingles get the largest values."""
    out = np.full((len(bounds) - 1, HASHES), 2**32 - 1, np.uint32)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), chunk):
        stop = min(len(short), start + chunk)
        first, last = np.searchsorted(bounds, start, side="right") - 1, np.searchsorted(bounds, stop)
        inside = np.arange(first, last)[np.diff(bounds[first:last + 1]) > 0]
        least = np.minimum.reduceat(np.multiply.outer(short[start:stop], FACTORS), np.maximum(bounds[inside] - start, 0), axis=0)
        out[inside] = np.minimum(out[inside], least)
    return out


def least_matches(similarity: float, miss: float) -> list[int]:
    """After each batch of hashes, the fewest matches with which a pair stays.

    With a uniform prior, the posterior probability of at least ``similarity`` after ``m``
    matches in ``t`` hashes is that of at most ``m`` successes in ``t + 1`` trials of that chance.
    """
    out = []
    for tried in range(BATCH, HASHES + 1, BATCH):
        total, matches = 0.0, -1
        while total < miss:
            matches += 1
            total += math.comb(tried + 1, matches) * similarity**matches * (1 - similarity)**(tried + 1 - matches)
        out.append(matches)
    return out


def _sets(texts: pa.Array) -> Iterator[tuple[np.ndarray, bytes | None]]:
    hashes, bounds = shingle_hashes(texts)
    for a, b in zip(bounds.tolist(), bounds[1:].tolist(), strict=False):
        own = np.unique(hashes[a:b])
        yield own, hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 2 << 20):
        hashes, bounds = shingle_hashes(batch.column("text"))
        sizes, nodes = [], []
        for a, b in zip(bounds.tolist(), bounds[1:].tolist(), strict=False):
            own = np.unique(hashes[a:b])
            sizes.append(len(own))
            nodes.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None)
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "text_hash": batch.column("text_hash"), "n_shingles": pa.array(sizes, pa.int64()), "node": pa.array(nodes, pa.binary()),
            "signature": pa.array([row.tobytes() for row in signatures(hashes, bounds)], pa.binary())})


def linked_pairs(sets: list[np.ndarray], marks: np.ndarray, block: np.ndarray, percent: int, least: list[int]) -> list[tuple[int, int]]:
    """Links that connect all members whose sets are similar enough, one for each merge.

    ``marks`` holds the signatures.  If ``block`` names two blocks, only pairs across them are
    compared, since each block is compared with itself elsewhere.
    """
    sizes = np.array([len(x) for x in sets])
    label = np.arange(len(sets))
    across = len(np.unique(block)) > 1
    links = []
    for i in range(len(sets) - 1):
        rest = np.arange(i + 1, len(sets))
        rest = rest[(label[rest] != label[i]) & (100 * np.minimum(sizes[rest], sizes[i]) >= percent * np.maximum(sizes[rest], sizes[i]))]
        if across:
            rest = rest[block[rest] != block[i]]
        matches = np.zeros(len(rest), np.int64)
        for batch, needed in enumerate(least):
            part = slice(batch * BATCH, (batch + 1) * BATCH)
            matches += (marks[rest, part] == marks[i, part]).sum(axis=1)
            rest, matches = rest[matches >= needed], matches[matches >= needed]
            if not len(rest):
                break
        for j in rest[np.argsort(-matches, kind="stable")].tolist():
            if label[i] != label[j]:
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                    links.append((i, j))
                    label[label == label[j]] = label[i]
    return links


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 75,
                    miss: float = 1e-6, block_shingles: int = 4_000_000) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept, text_hash`` for each row of ``docs``.

    Texts are linked if ``percent`` or more of the shingles of either are in both.  A row's
    component is the smallest id reachable over links; that row is ``kept``.  Null texts and
    texts without words have no shingles and are linked with nothing.  Rows that repeat an id
    are judged by their own texts; other columns are ignored; an empty table stays empty.
    """
    rows = with_python(docs).select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    sketched = saved(rows.mapInArrow(_sketch, f"doc_id {id_type}, text_hash long, n_shingles long, node binary, signature binary"), "sketches")
    nodes = saved(sketched.filter("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")), "nodes")

    bands = nodes.select("node", F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(
        i, F.substring(F.col("signature"), i * (4 * ROWS) + 1, F.lit(4 * ROWS))))).alias("bucket"))
    buckets = bands.groupBy("bucket").agg(F.min("node").alias("first"), F.count("*").alias("members")).filter("members > 1")
    families = components(bands.join(buckets.drop("members"), "bucket").select("node", "first"), "node", "first")

    members = saved(families.join(nodes, "node"), "family-members")
    blocks = members.groupBy("root").agg(F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = members.join(blocks, "root").withColumn("block", own).drop("n_shingles")
    found = rows.join(dealt.withColumnRenamed("doc_id", "first_id"), F.col("doc_id").eqNullSafe(F.col("first_id")))

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            sets, names = zip(*_sets(batch.column("text")), strict=True)
            same = pa.array([a == b for a, b in zip(names, batch.column("node").to_pylist(), strict=True)])
            columns = {name: batch.column(name) for name in ("root", "node", "block", "blocks", "signature")}
            yield pa.RecordBatch.from_pydict(columns | {"shingles": pa.array([x.tobytes() for x in sets], pa.binary())}).filter(same)

    kept_columns = "root binary, node binary, block int, blocks int, signature binary"
    pairs = found.mapInArrow(shingle, f"{kept_columns}, shingles binary").withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    least = least_matches(percent / 100, miss)

    def verify(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        names = group.column("node").to_pylist()
        order = sorted({name: i for i, name in enumerate(names)}.items())
        chosen = [i for _, i in order]
        sets, marks = group.column("shingles").to_pylist(), group.column("signature").to_pylist()
        links = linked_pairs([np.frombuffer(sets[i], np.uint64) for i in chosen],
                             np.frombuffer(b"".join(marks[i] for i in chosen), np.uint32).reshape(len(chosen), HASHES),
                             group.column("block").to_numpy()[chosen], percent, least)
        return pa.table({"a": pa.array([order[i][0] for i, _ in links], pa.binary()),
                         "b": pa.array([order[j][0] for _, j in links], pa.binary())})

    links = pairs.groupBy("root", "low", "high").applyInArrow(verify, "a binary, b binary")
    roots = components(links)
    firsts = roots.join(nodes.select("node", "doc_id"), "node").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    linked = roots.join(firsts, "root").select("node", "component_id")
    named = saved(nodes.select("node", "doc_id").join(linked, "node", "left").select(
        "node", F.coalesce("component_id", "doc_id").alias("component_id")), "node-components")
    return sketched.select("doc_id", "text_hash", "n_shingles", "node").join(named, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.coalesce("component_id", "doc_id")).alias("kept"), "text_hash")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each component, all columns kept; see :func:`near_duplicates`."""
    dropped = saved(near_duplicates(docs, doc_id, text, **options).filter(~F.col("kept")).select(
        F.col("doc_id").alias("dropped_id"), F.col("text_hash").alias("dropped_hash")), "near-duplicates")
    return docs.join(dropped, F.col(doc_id).eqNullSafe(F.col("dropped_id")) & (
        F.xxhash64(text) == F.col("dropped_hash")), "left_anti")


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the smallest id among its near duplicates and theirs."""
    return near_duplicates(read(spark, tables_dir, "documents"))
