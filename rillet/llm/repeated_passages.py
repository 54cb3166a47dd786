"""Removal of passages that repeat across documents, by sorting suffixes.

A passage is ``LENGTH`` bytes; it is removed from every document but the one with the smallest
id that holds it.  These steps keep this exact without sorting every suffix of a corpus:

1. Every passage marks its *anchor*: of its ``GRAM``-byte strings, the one with the least hash.
   Equal passages have equal anchors, so an anchor found in one place only starts no repeat.
2. The text around an anchor that any passage with it can reach is its *surroundings*.  Where
   a smaller document has the same ones, all these passages go at once, by their hash.
3. What is left are anchors with different surroundings, at the borders of repeated text.  These
   surroundings go to one shard by anchor, which sorts their suffixes by induced sorting, in
   runs that fit in memory: suffixes on a falling or a rising slope are placed from the sorted
   ones between them, through one queue for each first byte, kept in files.  Neighbours that
   share ``LENGTH`` bytes are one passage; all but those of the smallest id are removed.
4. The removed bytes of a document are the union of its removed passages.

Equal surroundings within a batch are settled there, so a passage that a third of all documents
hold costs each shard one row per batch.
"""

from __future__ import annotations

import tempfile
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.tables import read, saved, with_python
from rillet.llm.words import ragged, slices, text_bytes

LENGTH, GRAM = 50, 20
REACH = LENGTH - GRAM
NEVER = np.uint64(2**64 - 1)


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each ``width`` neighbouring values, by doubling."""
    done, out = 1, values
    while done < width:
        step = min(done, width - done)
        out = pick(out[:-step], out[step:])
        done += step
    return out


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of all passages' anchors in ``data``, their hashes, and those of their surroundings.

    Surroundings that a text's start or end cuts off hash to 0.
    """
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    hashes, done = data.astype(np.uint64) + np.uint64(1), 1
    with np.errstate(over="ignore"):
        powers = {1: hashes}
        while done * 2 <= GRAM:
            hashes = hashes[:-done] * np.uint64(pow(0x9E3779B97F4A7C15, done, 2**64)) + hashes[done:]
            done *= 2
            powers[done] = hashes
        rest = GRAM - done
        hashes = hashes[:len(data) - GRAM + 1] * np.uint64(pow(0x9E3779B97F4A7C15, rest, 2**64)) + powers[rest][done:]
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        hashes ^= hashes >> np.uint64(32)
    inner = offsets[1:-1]
    across = ragged(np.full(len(inner), GRAM - 1), inner - GRAM + 1)
    hashes[across[(across >= 0) & (across < len(hashes))]] = NEVER
    least = _sliding(hashes, REACH + 1, np.minimum)
    # Passages across two texts choose nothing.
    across = ragged(np.full(len(inner), LENGTH - 1), inner - LENGTH + 1)
    least[across[(across >= 0) & (across < len(least))]] = 0
    edge = np.zeros(REACH, np.uint64)
    chosen = np.flatnonzero((hashes <= _sliding(np.concatenate([edge, least, edge]), REACH + 1, np.maximum)) & (hashes != NEVER))
    text = np.searchsorted(offsets, chosen, side="right") - 1
    whole = (chosen - REACH >= offsets[text]) & (chosen + LENGTH <= offsets[text + 1])
    around = np.zeros(len(chosen), np.uint64)
    start = chosen[whole] - REACH
    with np.errstate(over="ignore"):
        # Eight bytes at a time; the surroundings are ten times as long.
        eights = powers[8]
        found = np.zeros(len(start), np.uint64)
        for part in range(0, REACH + LENGTH, 8):
            found = (found ^ eights[start + part]) * np.uint64(0x9FB21C651E98DF25)
            found ^= found >> np.uint64(29)
    around[whole] = found
    return chosen, hashes[chosen], around


def sorted_suffixes(text: np.ndarray, folder: str) -> np.ndarray:
    """The suffixes of ``text`` in the order of their first ``LENGTH`` bytes, by induced sorting."""
    n = len(text)
    padded = np.append(text, np.zeros(LENGTH + 8, np.uint8))
    step = np.append(np.sign(np.diff(text.astype(np.int16))), -1)
    nearest = np.minimum.accumulate(np.where(step != 0, np.arange(n), n - 1)[::-1])[::-1]
    rising = step[nearest] > 0
    valleys = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    windows = np.lib.stride_tricks.sliding_window_view(padded, 56)[valleys].copy().view(">u8")
    valleys = valleys[np.lexsort(windows.T[::-1])]

    sizes = np.bincount(text, minlength=256)
    ends = np.cumsum(sizes)
    with tempfile.TemporaryFile(dir=folder) as file:
        file.truncate(max(1, 4 * n))
        queue = np.memmap(file, np.int32, "r+", shape=(n,))

        def grow(found: np.ndarray, heads: np.ndarray, way: int) -> None:
            """Append suffixes to the queues of their first bytes, upwards or downwards."""
            first = text[found]
            order = np.argsort(first, kind="stable")
            present, start, number = np.unique(first[order], return_index=True, return_counts=True)
            place = np.repeat(heads[present], number) + way * (np.arange(len(order)) - np.repeat(start, number))
            queue[place] = found[order]
            heads[present] += way * number

        def before(found: np.ndarray, slope: bool) -> np.ndarray:
            earlier = found[found > 0] - 1
            return earlier[rising[earlier] == slope]

        in_valleys = np.split(valleys, np.cumsum(np.bincount(text[valleys], minlength=256))[:-1])
        heads = ends - sizes
        falling = heads.copy()
        grow(np.array([n - 1]), heads, 1)  # the end of the text counts as falling
        for byte in np.flatnonzero(sizes).tolist():
            at = int(falling[byte])
            while at < heads[byte]:
                found, at = np.array(queue[at:heads[byte]]), int(heads[byte])
                grow(before(found, False), heads, 1)
            grow(before(in_valleys[byte], False), heads, 1)
        tails = ends - 1
        for byte in np.flatnonzero(sizes).tolist()[::-1]:
            at = int(ends[byte]) - 1
            while at > tails[byte]:
                found, at = np.array(queue[tails[byte] + 1:at + 1])[::-1], int(tails[byte])
                grow(before(found, True), tails, -1)
            grow(before(np.array(queue[falling[byte]:heads[byte]])[::-1], True), tails, -1)
        return np.array(queue)


def repeats(cuttings: list[bytes], docs: np.ndarray, folder: str) -> list[tuple[int, int, int]]:
    """Passages of each cutting that a smaller document holds: (cutting, first start, after last start)."""
    text = np.frombuffer(b"\0".join(cuttings), np.uint8)
    lengths = np.fromiter(map(len, cuttings), np.int64, len(cuttings))
    heads = np.cumsum(lengths + 1) - lengths - 1
    cutting = np.repeat(np.arange(len(cuttings)), lengths + 1)[:len(text)]
    complete = np.arange(len(text)) + LENGTH <= (heads + lengths)[cutting]
    order = sorted_suffixes(text, folder)
    order = order[complete[order]]
    padded = np.append(text, np.zeros(8, np.uint8))
    words = np.lib.stride_tricks.as_strided(padded, (len(text), 8), (1, 1))
    new = np.zeros(len(order), bool)
    new[:1] = True
    for shift in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        word = words[order + shift].copy().view(np.uint64)[:, 0]
        new[1:] |= word[1:] != word[:-1]
    if not len(order):
        return []
    holder = docs[cutting[order]]
    starts = np.flatnonzero(new)
    first = np.repeat(np.minimum.reduceat(holder, starts), np.diff(np.append(starts, len(order))))
    removed = np.zeros(len(text) + 1, bool)
    removed[order[holder > first]] = True
    edges = np.flatnonzero(np.diff(np.append(False, removed).astype(np.int8)))
    begin, end = edges[::2], edges[1::2]
    # A separator follows each cutting, so no run crosses two.
    own = cutting[begin]
    return list(zip(own.tolist(), (begin - heads[own]).tolist(), (end - heads[own]).tolist(), strict=True))


ALONE, COMPARE, REMOVE = 0, 1, 2


def _judged(hashes: np.ndarray, around: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For occurrences of anchors: remove (a smaller document has the same surroundings), compare or leave."""
    state = np.zeros(len(hashes), np.int8)
    if len(hashes):
        order = np.lexsort([docs, around, hashes])
        new_anchor = np.append(True, hashes[order][1:] != hashes[order][:-1])
        new_around = new_anchor | np.append(True, around[order][1:] != around[order][:-1])
        first = np.flatnonzero(new_around)
        least = np.repeat(docs[order][first], np.diff(np.append(first, len(order))))
        heads = np.flatnonzero(new_anchor)
        kinds = np.repeat(np.add.reduceat(new_around.astype(int), heads), np.diff(np.append(heads, len(order))))
        state[order] = np.where(docs[order] > least, REMOVE, np.where(kinds > 1, COMPARE, ALONE))
    return state


def _mark_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per anchor; those that the batch itself shows to be removed get any key and need no other rows."""
    for batch in slices(batches, "text"):
        data, offsets = text_bytes(batch.column("text"))
        place, hashes, around = anchors(data, offsets)
        text = np.searchsorted(offsets, place, side="right") - 1
        docs = batch.column("doc_id").to_numpy()[text]
        # Cut-off surroundings equal no others, so they are always compared.
        own = (docs.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9FB21C651E98DF25) ^ place.astype(np.uint64)
        around = np.where(around == 0, own, around)
        removed = _judged(hashes, around, docs) == REMOVE
        keys = np.where(removed, place.astype(np.uint64) * NEVER, hashes).view(np.int64)
        yield pa.RecordBatch.from_pydict({"hash": keys, "around": np.where(removed, np.uint64(0), around).view(np.int64), "doc_id": docs,
                                          "variant": batch.column("variant").to_numpy()[text],
                                          "place": np.where(removed, -1 - (place - offsets[text]), place - offsets[text]).astype(np.int32)})


def _judge_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places to remove or to compare, from all occurrences of some anchors; removed places are below zero."""
    received = list(batches)
    if received:
        rows = pa.Table.from_batches(received).combine_chunks()
        hashes, around, docs, variant, place = (rows[name].to_numpy() for name in ("hash", "around", "doc_id", "variant", "place"))
        settled = place < 0
        state = np.full(len(place), REMOVE, np.int8)
        state[~settled] = _judged(hashes[~settled], around[~settled], docs[~settled])
        place = np.where((state == REMOVE) & ~settled, -1 - place, place)
        kept = np.flatnonzero(state != ALONE)
        for start in range(0, len(kept), 100_000):
            part = kept[start:start + 100_000]
            yield pa.RecordBatch.from_pydict({"doc_id": docs[part], "variant": variant[part], "place": place[part]})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The surroundings of each anchor to compare; equal ones of a document are one row with all their places."""
    for batch in slices(batches, "text"):
        data, offsets = text_bytes(batch.column("text"))
        raw = data.tobytes()
        rows = []
        for doc_id, variant, base, end, places in zip(
                batch.column("doc_id").to_pylist(), batch.column("variant").to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist(),
                batch.column("compare").to_pylist(), strict=True):
            found: dict[tuple[int, bytes], list[int]] = {}
            for place in places:
                first = max(place - REACH, 0)
                cutting = raw[base + first:min(base + place + LENGTH, end)]
                if len(cutting) >= LENGTH:
                    found.setdefault((zlib.crc32(raw[base + place:base + place + GRAM]), cutting), []).append(first)
            rows.extend((anchor, doc_id, variant, first, cutting) for (anchor, cutting), first in found.items())
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(
                zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.binary()), strict=True)],
                names=["anchor", "doc_id", "variant", "first", "cutting"])


def _sort_shard(batches: Iterator[pa.RecordBatch], most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Removed passages of a shard's cuttings, which come in the order of their anchors."""
    with tempfile.TemporaryDirectory() as folder:
        waiting: list[tuple] = []
        size = 0

        def settle() -> Iterator[pa.RecordBatch]:
            found = repeats([row[4] for row in waiting], np.array([row[1] for row in waiting]), folder)
            if found:
                rows = [(*waiting[i][1:3], first + a, first + b) for i, a, b in found for first in waiting[i][3]]
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(
                    zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int32(), pa.int32()), strict=True)],
                    names=["doc_id", "variant", "first", "after"])

        for batch in batches:
            columns = [batch.column(name).to_pylist() for name in ("anchor", "doc_id", "variant", "first", "cutting")]
            for row in zip(*columns, strict=True):
                if size >= most_bytes and row[0] != waiting[-1][0]:
                    yield from settle()
                    waiting, size = [], 0
                waiting.append(row)
                size += len(row[4]) + 4 * len(row[3])
        if waiting:
            yield from settle()


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        rows = []
        for text, places, first, after in zip(*(batch.column(x).to_pylist() for x in ("text", "removed", "first", "after")), strict=True):
            raw = (text or "").encode()
            ranges = [*zip(first or [], after or [], strict=True), *((-1 - x - REACH, -x) for x in places or [])]
            kept, end, removed, spans = [], 0, 0, 0
            for a, b in sorted(ranges):
                b += LENGTH - 1
                if a > end or not spans:
                    kept.append(raw[end:a])
                    spans += 1
                    removed += b - a
                    end = b
                elif b > end:
                    removed += b - end
                    end = b
            rows.append((len(raw), removed, spans, b"".join([*kept, raw[end:]])))
        n_bytes, removed, spans, kept = zip(*rows, strict=True)
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_bytes": pa.array(n_bytes, pa.int64()),
                                          "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64()),
                                          "kept": pa.array(kept, pa.binary())})


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for each row: its bytes without repeated passages.

    A passage is any 50 bytes of UTF-8; it stays in the document with the smallest id that has
    it, however often, and goes from all others, judged on the texts as given.  ``kept`` is the
    remaining bytes, which may cut a character.  A null text is empty; texts under 50 bytes
    and rows without an id stay whole; rows that repeat an id count as one document, each
    with its own text; an empty table stays empty.
    """
    given = with_python(docs).select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    repeated = saved(given.groupBy("doc_id").count().filter("count > 1").select("doc_id", F.lit(True).alias("several")), "repeated-ids")
    # Tells the texts of one id apart; most ids have one text, which needs no hash.
    rows = given.join(repeated, "doc_id", "left").select(
        "doc_id", F.when(F.col("several"), F.xxhash64("text")).otherwise(F.lit(0).cast("long")).alias("variant"), "text")
    key = ["doc_id", "variant"]
    long = rows.filter(F.col("doc_id").isNotNull() & (F.octet_length("text") >= LENGTH))
    judged = long.mapInArrow(_mark_anchors, "hash long, around long, doc_id long, variant long, place int").repartition("hash").mapInArrow(
        _judge_anchors, "doc_id long, variant long, place int")
    # Rows with the same id and text find the same places.
    places = saved(judged.groupBy(key).agg(F.array_distinct(F.collect_list("place")).alias("places")).select(
        *key, F.filter("places", lambda x: x < 0).alias("removed"), F.filter("places", lambda x: x >= 0).alias("compare")), "anchors")
    cut = long.join(places.filter(F.size("compare") > 0).select(*key, "compare"), key).mapInArrow(
        _cut, "anchor long, doc_id long, variant long, first array<int>, cutting binary")
    spans = saved(cut.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _sort_shard, "doc_id long, variant long, first int, after int").groupBy(key).agg(
        F.collect_set(F.struct("first", "after")).alias("spans")).select(*key, "spans.first", "spans.after"), "repeats")
    found = places.select(*key, "removed").join(spans, key, "full")
    return rows.join(found, key, "left").mapInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its bytes, the removed ones and their runs, and the SHA-256 of the rest."""
    return remove_repeats(read(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
