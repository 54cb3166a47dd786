"""Token-id files: a corpus encoded in document order, in packed binary blocks.

Documents are sorted by id across the cluster; each task encodes one range of ids and writes
one shard.  A shard's rows hold packs of neighbouring documents: their ids, where each ends,
and their token ids packed by :mod:`rillet.llm.frame_of_reference`.  The shards are written
by Spark's Parquet writer, so any storage works and a repeated task leaves no partial files.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from tokenizers import Tokenizer

from rillet.llm.frame_of_reference import pack, unpack
from rillet.llm.tables import read, with_python
from rillet.llm.words import LOWER, SPACES, coded, ragged, slices, split, text_bytes
from rillet.session import checkpoint_root, fresh_name

#: An apostrophe may belong to a contraction, and the signs of special tokens stay with their names.
UNCUT_SIGNS = b"'<>|"


class WordEncoder:
    """Encodes texts with a tokenizer that ignores case and white space, each distinct word once.

    Such a tokenizer never joins characters across white space, nor across the border of a
    letter and most signs, so a text's ids are those of its pieces in order.  The
    ids of up to ``most_words`` pieces are kept between batches.
    """

    def __init__(self, definition: bytes, most_words: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        self.tokenizer = Tokenizer.from_buffer(definition)
        # Small letters up to U+024F pass the normaliser and the splitting pattern unchanged, so such pieces skip both.
        steps = json.loads(definition)
        of_letters = steps["pre_tokenizer"].get("pretokenizers", [steps["pre_tokenizer"]])[-1]
        self.letters_only = Tokenizer.from_str(json.dumps(steps | {"normalizer": None, "pre_tokenizer": of_letters, "added_tokens": [], "post_processor": None}))
        #: Tokens that the tokenizer looks for before it ignores case, in small letters.
        self.added = [LOWER[np.frombuffer(token.content.encode(), np.uint8)].tobytes()
                      for token in self.tokenizer.get_added_tokens_decoder().values() if token.content]
        self.most_words = most_words
        #: Known pieces by number, and where the ids of each begin and how many they are.
        self.known: dict[str, int] = {}
        self.ids, self.starts, self.lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _look_up(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids at hand, and where each word's begin and how many they are."""
        number = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(number < 0)
        new = [words[i] for i in missing.tolist()]
        letters = np.fromiter((word.isalpha() and word.islower() and max(word) < "\u0250" for word in new), bool, len(new))
        missing = np.concatenate([missing[letters], missing[~letters]])
        new, found = [words[i] for i in missing.tolist()], []
        for tokenizer, some in ((self.letters_only, new[:letters.sum()]), (self.tokenizer, new[letters.sum():])):
            for start in range(0, len(some), 10_000):
                found += [encoding.ids for encoding in tokenizer.encode_batch_fast(some[start:start + 10_000], add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        number[missing] = np.arange(len(new)) + len(self.known)
        ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum()))])
        starts, lengths = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths]), np.concatenate([self.lengths, lengths])
        kept = min(len(starts), self.most_words)
        if kept > len(self.known):
            self.known.update(zip(new, range(len(self.known), kept), strict=False))
            self.starts, self.lengths = starts[:kept], lengths[:kept]
            self.ids = ids[:starts[kept]] if kept < len(starts) else ids
        return ids, starts[number], lengths[number]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end_id``, and where each text ends."""
        data, offsets = text_bytes(texts)
        # Comparing bytes is several times faster than looking each up in a table; differences wrap around.
        lower = data + ((data - ord("A") < 26).view(np.uint8) << 5)
        letter, beyond = lower - ord("a") < 26, data >= 0x80
        sign = (data - 0x21 < 0x5E) & ~letter & (data - ord("0") >= 10)
        for byte in UNCUT_SIGNS:
            sign &= data != byte
        cut = np.zeros(len(data), dtype=bool)
        cut[1:] = sign[:-1] & letter[1:]
        # A Latin letter from U+00C0 to U+024F ends one byte later; two characters among these are signs.
        letter[1:] |= (data[:-1] - 0xC3 < 7) & (data[1:] != 0x97) & (data[1:] != 0xB7)
        cut[1:] |= letter[:-1] & sign[1:]
        # A mark after a capital may combine with the small letter only, so such capitals stay.
        small, raw = lower.copy(), lower.tobytes()
        np.copyto(small[:-1], data[:-1], where=beyond[1:])
        for token in self.added:
            at = raw.find(token)
            while at >= 0:
                small[at:at + len(token)] = data[at:at + len(token)]
                at = raw.find(token, at + 1)
        words = split(small, offsets, SPACES, cut)
        codes, distinct = coded(words.values)
        known, starts, lengths = self._look_up(distinct.to_pylist())
        of_word = lengths[codes]
        ids = known[ragged(of_word, starts[codes])]
        ends = np.append(0, np.cumsum(of_word))[words.bounds[1:]]
        return np.insert(ids, ends, end_id), ends + np.arange(1, len(ends) + 1)


_ENCODERS: dict[int, WordEncoder] = {}


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1,
                      doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode ``docs`` in ascending order of id and write the token files to ``path``.

    A null or empty text is its end id alone; rows that repeat an id stand next to each
    other; null ids come first; an empty table gives files without documents.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, "rb") as file:
        definition = spark.sparkContext.broadcast(file.read())
    id_type = docs.schema[doc_id].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = zlib.crc32(definition.value)
        encoder = _ENCODERS.get(key) or _ENCODERS.setdefault(key, WordEncoder(definition.value))
        shard, before = TaskContext.get().partitionId(), 0
        for batch in slices(batches, "text"):
            ids, ends = encoder.encode(batch.column("text"), end_id)
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int32()), "first_token": pa.array([before], pa.int64()),
                "n_tokens": pa.array([len(ids)], pa.int64()),
                "doc_ids": pa.ListArray.from_arrays([0, len(ends)], batch.column("doc_id")),
                "ends": pa.array([ends], pa.list_(pa.int64())), "packed": pa.array([pack(ids)], pa.binary())})
            before += len(ids)

    (with_python(docs).select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, f"shard int, first_token long, n_tokens long, doc_ids array<{id_type}>, ends array<long>, packed binary")
     .write.option("compression", "none").parquet(path))


def _documents(spark: SparkSession, path: str, name: str, kind: str, value: Callable[[np.ndarray], object],
               arrow_type: pa.DataType) -> DataFrame:
    """One row per document in the files: ``doc_id, start, n_tokens`` and ``value`` of its ids."""
    shards = spark.read.parquet(path)
    id_type: DataType = shards.schema["doc_ids"].dataType.elementType

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                ids = unpack(row.column("packed")[0].as_buffer())
                ends = row.column("ends").flatten().to_numpy()
                starts = np.append(0, ends[:-1])
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array(np.full(len(ends), row.column("shard")[0].as_py(), np.int32)),
                    "doc_id": row.column("doc_ids").flatten(),
                    "start": pa.array(starts + row.column("first_token")[0].as_py()),
                    "n_tokens": pa.array(ends - starts),
                    name: pa.array([value(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)], arrow_type)})

    # One row per shard, so this order and this broadcast stay small at any corpus size.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    totals = shards.groupBy("shard").agg(F.sum("n_tokens").alias("total")).select(
        "shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    return (with_python(shards).mapInArrow(
        decode, f"shard int, doc_id {id_type.simpleString()}, start long, n_tokens long, {name} {kind}")
        .join(F.broadcast(totals), "shard")
        .select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", name))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in the token files at ``path``."""
    return _documents(spark, path, "ids", "array<bigint>", lambda ids: ids.astype(np.int64), pa.list_(pa.int64()))


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the token files at ``path``.

    ``start`` counts the ids of all documents before it; the checksum is the CRC-32 of its
    ids as little-endian unsigned 32-bit integers.
    """
    return _documents(spark, path, "ids_crc32", "bigint", lambda ids: zlib.crc32(ids.astype("<u4").tobytes()), pa.int64())


def token_file_report(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents as token files and report each document as read back from them."""
    path = f"{checkpoint_root(spark)}/rillet/{fresh_name('token-files')}"
    write_token_files(read(spark, tables_dir, "documents"), path,
                      tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return token_checksums(spark, path)
