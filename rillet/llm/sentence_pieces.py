"""SentencePiece encoding and decoding as shortest paths through a weighted transducer.

A model file compiles into one transducer: the normaliser writes spaces as the model does,
every piece is a path from its characters to its id, and a character without a piece is a
path to its bytes.  Composed with a text, it gives a lattice of all segmentations, whose
tropical shortest path is the encoding.

In a unigram model a piece weighs its negative score.  In a byte-pair model two neighbouring
pieces weigh nothing if the model's merges leave the border between them alone, and infinity
otherwise; exactly one segmentation then has a finite weight, the one that merging gives.

No piece holds two characters that never stand together in any piece, so texts are cut
between such characters, and each distinct part is composed and solved once.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from rillet.llm.tables import read, with_python
from rillet.llm.words import coded, ragged, slices, split, text_bytes

SPACE = "▁"
NORMAL, USER_DEFINED, BYTE = 1, 4, 6
UNIGRAM, BYTE_PAIR = 1, 2
#: How much less than the worst piece a character without one scores in a unigram model.
UNKNOWN_PENALTY = 10.0
NOTHING = np.zeros(256, dtype=bool)


class PieceTransducer:
    """The compiled normaliser, pieces and byte fallback of a SentencePiece model."""

    def __init__(self, definition: bytes, most_parts: int = 400_000, most_borders: int = 1_000_000):
        model = model_format.ModelProto.FromString(definition)
        rules, trained = model.normalizer_spec, model.trainer_spec
        if rules.precompiled_charsmap or not rules.escape_whitespaces:
            raise ValueError("only models that keep characters as they are and mark spaces can be compiled")
        if trained.model_type not in (UNIGRAM, BYTE_PAIR) or not trained.byte_fallback:
            raise ValueError("only unigram and byte-pair models with byte fallback can be compiled")
        self.prefix, self.squeeze = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        self.merges = trained.model_type == BYTE_PAIR
        self.most_parts, self.most_borders = most_parts, most_borders
        usable = [(i, p) for i, p in enumerate(model.pieces) if p.type in (NORMAL, USER_DEFINED)]
        self.ids = {p.piece.replace(SPACE, " "): i for i, p in usable}
        self.texts = {i: text for text, i in self.ids.items()}
        self.scores = {i: p.score for i, p in usable}
        self.longest = max(map(len, self.ids))
        self.bytes = [0] * 256
        for i, p in enumerate(model.pieces):
            if p.type == BYTE:
                self.bytes[int(p.piece[1:-1], 16)] = i
        self.unknown = UNKNOWN_PENALTY - min(self.scores.values())

        joined = np.zeros((256, 256), dtype=bool)
        joined[:, 0x80:0xC0] = True  # inside a character
        for text in self.ids:
            raw = np.frombuffer(text.encode(), np.uint8)
            joined[raw[:-1], raw[1:]] = True
        self.apart = ~joined

        outputs = [b""] * len(model.pieces)
        for text, i in self.ids.items():
            outputs[i] = text.encode()
        for value, i in enumerate(self.bytes):
            outputs[i] = bytes([value])
        self.output = np.frombuffer(b"".join(outputs), np.uint8)
        self.output_length = np.array([len(x) for x in outputs])
        self.output_start = np.cumsum(self.output_length) - self.output_length

        self.spines = {i: self._spines(text) for text, i in self.ids.items()} if self.merges else {}
        self.borders: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}

    def _spines(self, text: str) -> tuple[list[tuple[str, float]], list[tuple[str, float]]]:
        """How a piece's first and last symbol grow as it is merged, each with the cost of the merge that ends it."""
        symbols = list(text)
        first, last = [], []
        while len(symbols) > 1:
            costs = [self._merge_cost(a, b) for a, b in zip(symbols, symbols[1:], strict=False)]
            cost = min(costs)
            if cost == inf:
                break
            at = costs.index(cost)
            if at == 0:
                first.append((symbols[0], cost))
            if at == len(symbols) - 2:
                last.append((symbols[-1], cost))
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
        return [*first, (symbols[0], inf)], [*last, (symbols[-1], inf)]

    def _merge_cost(self, left: str, right: str) -> float:
        piece = self.ids.get(left + right)
        return inf if piece is None else -self.scores[piece]

    def _stays(self, left: int, right: int) -> bool:
        """Whether merging leaves the border between two pieces alone.

        Both sides grow merge by merge, the cheapest first and the leftmost of equals; the
        border goes if its two symbols can be merged before either grows on.
        """
        known = self.borders.get((left, right))
        if known is not None:
            return known
        ending, starting = self.spines[left][1], self.spines[right][0]
        i = j = 0
        stays = True
        while stays:
            (a, grows_a), (b, grows_b) = ending[i], starting[j]
            cost = self._merge_cost(a, b)
            if cost < grows_a and cost <= grows_b and cost < inf:
                stays = False
            elif grows_a == grows_b == inf:
                break
            elif grows_a <= grows_b:
                i += 1
            else:
                j += 1
        if len(self.borders) < self.most_borders:
            self.borders[left, right] = stays
        return stays

    def shortest_path(self, part: str) -> list[int]:
        """The ids along the cheapest path through the lattice of ``part``."""
        size, ids, longest, merges = len(part), self.ids, self.longest, self.merges
        whole = ids.get(part)
        if whole is not None and merges and len(self.spines[whole][0]) and self.spines[whole][0][-1][0] == part:
            return [whole]
        # Per position: the weight so far, the start of the last arc and its piece (-1: bytes).
        weight, start, piece = [0.0] + [inf] * size, [0] * (size + 1), [-1] * (size + 1)
        for end in range(1, size + 1):
            for begin in range(max(0, end - longest), end):
                found = ids.get(part[begin:end])
                if found is None:
                    continue
                if merges:
                    before = piece[begin]
                    if begin and before >= 0 and not self._stays(before, found):
                        continue
                    if self.spines[found][0][-1][0] != part[begin:end]:
                        continue  # merging never builds this piece
                    weight[end], start[end], piece[end] = weight[begin], begin, found
                    break
                cost = weight[begin] - self.scores[found]
                if cost < weight[end]:
                    weight[end], start[end], piece[end] = cost, begin, found
            if weight[end] == inf or not merges and piece[end] < 0:
                weight[end], start[end], piece[end] = weight[end - 1] + self.unknown, end - 1, -1
        out: list[int] = []
        end = size
        while end:
            begin = start[end]
            if piece[end] >= 0:
                out.append(piece[end])
            else:
                out.extend(self.bytes[x] for x in reversed(part[begin:end].encode()))
            end = begin
        return out[::-1]

    def normalise(self, texts: pa.Array) -> pa.Array:
        """Texts with spaces as the model reads them; nulls are empty."""
        texts = pc.replace_substring(pc.fill_null(texts, ""), SPACE, " ")
        if self.squeeze:
            texts = pc.utf8_trim(pc.replace_substring_regex(texts, " +", " "), " ")
        if self.prefix:
            texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        return texts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, end to end, and where each text's begin and end."""
        data, offsets = text_bytes(self.normalise(texts))
        cut = np.zeros(len(data), dtype=bool)
        cut[1:] = self.apart[data[:-1], data[1:]]
        parts = split(data, offsets, NOTHING, cut)
        codes, distinct = coded(parts.values)
        each = []
        for part in distinct.to_pylist():
            ids = self.known.get(part)
            if ids is None:
                ids = array("i", self.shortest_path(part)).tobytes()
                if len(self.known) < self.most_parts:
                    self.known[part] = ids
            each.append(ids)
        flat = np.frombuffer(b"".join(each), np.int32)
        lengths = np.fromiter(map(len, each), np.int64, len(each)) // 4
        of_part = lengths[codes]
        bounds = np.append(0, np.cumsum(of_part))[parts.bounds]
        return flat[ragged(of_part, (np.cumsum(lengths) - lengths)[codes])], bounds

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The texts whose ids lie between neighbouring ``bounds``, without the marked first space."""
        lengths = self.output_length[ids]
        data = self.output[ragged(lengths, self.output_start[ids])]
        ends = np.append(0, np.cumsum(lengths))[bounds]
        if self.prefix:
            keep = np.ones(len(data), dtype=bool)
            heads = ends[:-1][ends[:-1] < ends[1:]]
            keep[heads] = data[heads] != 0x20
            data, ends = data[keep], np.append(0, np.cumsum(keep))[ends]
        return pa.LargeStringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(ends.astype(np.int64).tobytes()), pa.py_buffer(data.tobytes()))


def _compiled(spark: SparkSession, model_file: str):
    with open(model_file, "rb") as file:
        return spark.sparkContext.broadcast(PieceTransducer(file.read()))


def encode_pieces(docs: DataFrame, model_file: str, text: str = "text", ids: str = "ids",
                  decoded: str | None = None) -> DataFrame:
    """``docs`` with the piece ids of ``text`` in column ``ids`` and, if named, their text in ``decoded``.

    A null or empty text has no ids; characters without a piece become bytes; an empty table
    stays empty.  Existing columns with these names are replaced.
    """
    shared = _compiled(docs.sparkSession, model_file)
    out = with_python(docs).withColumns({ids: F.array().cast("array<int>")} | ({decoded: F.lit("")} if decoded else {}))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, 2 << 20):
            found, bounds = shared.value.encode(batch.column(text))
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            columns[ids] = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(found, pa.int32()))
            if decoded:
                columns[decoded] = shared.value.decode(found, bounds).cast(pa.string())
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return out.mapInArrow(encode, out.schema)


def decode_pieces(docs: DataFrame, model_file: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """``docs`` with the text that the piece ids in ``ids`` stand for; null ids give an empty text."""
    shared = _compiled(docs.sparkSession, model_file)
    out = with_python(docs).withColumn(text, F.lit("")).withColumn(ids, F.col(ids).cast("array<int>"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(ids)
            bounds = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)))
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            columns[text] = shared.value.decode(lists.flatten().to_numpy(zero_copy_only=False), bounds).cast(pa.string())
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return out.mapInArrow(decode, out.schema)


def piece_report(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document's piece ids, their number, and whether they decode to its text."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    coded_docs = encode_pieces(docs, model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"),
                               decoded="decoded")
    return coded_docs.select("doc_id", F.size("ids").alias("n_ids"), "ids",
                             (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))
