"""Find and cut passages of test items out of training texts.

The normalised test items become one generalised suffix automaton over words.  Each text is
read through it word by word, tracking the longest match that ends at each word, so every
occurrence of an item's window is found in one pass, however the windows overlap.  Stretches
of text whose neighbouring words never stand together in any item cannot hold a window and
are skipped before the automaton sees them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.tables import read, with_python
from rillet.llm.words import LOWER, PUNCTUATION, coded, ragged, slices, split, text_bytes

WINDOW = 10


class ItemAutomaton:
    """A suffix automaton of word sequences that knows the windows of each sequence.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter.
    """

    def __init__(self, window: int = WINDOW):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.windows: dict[int, set[int]] = {}
        self.short: dict[int, dict[int, set[int]]] = {}

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _longer(self, last: int, word: int) -> int:
        """Extend the sequence that ends in state ``last`` by ``word``."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        new = None if known is not None else self._state(self.length[last] + 1, {}, 0)
        at = last
        while new is not None and at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at < 0:
            return new
        target = self.next[at][word]
        if self.length[target] != self.length[at] + 1:
            copy = self._state(self.length[at] + 1, dict(self.next[target]), self.link[target])
            self.link[target] = copy
            while at >= 0 and self.next[at].get(word) == target:
                self.next[at][word] = copy
                at = self.link[at]
            target = copy
        if new is None:
            return target
        self.link[new] = target
        return new

    def add(self, words: list[int]) -> None:
        last = 0
        for word in words:
            last = self._longer(last, word)

    def mark(self, item: int, words: list[int]) -> None:
        """Note the windows of an item; call once all items are added."""
        state, size = 0, min(self.window, len(words))
        for at, word in enumerate(words):
            state = self.next[state][word]
            if at + 1 >= size:
                holder = self._holder(state, size)
                if size == self.window:
                    self.windows.setdefault(holder, set()).add(item)
                else:
                    self.short.setdefault(holder, {}).setdefault(size, set()).add(item)

    def _holder(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of what ``state`` stands for."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def hits(self, words: list[int]) -> tuple[list[tuple[int, int]], set[int]]:
        """Spans of words inside windows, as (first, after last), and the items they are from."""
        state = matched = 0
        spans: list[tuple[int, int]] = []
        items: set[int] = set()
        for at, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            state = self.next[state].get(word, 0)
            matched = matched + 1 if state else 0
            found = 0
            if matched >= self.window:
                items |= self.windows[self._holder(state, self.window)]
                found = matched
            if self.short:
                up = state
                while up > 0:
                    for size, ends in self.short.get(up, {}).items():
                        if size <= matched:
                            items |= ends
                            found = max(found, size)
                    up = self.link[up]
            if found:
                start = at + 1 - found
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, at + 1))
        return spans, items


class ItemIndex:
    """The automaton of a group of items, with what is needed to feed it texts."""

    def __init__(self, items: list[tuple[int, str | None]], window: int):
        self.numbers = [number for number, _ in items]
        words = split(*_normalised(pa.array([text for _, text in items], pa.string())), PUNCTUATION)
        codes, self.vocabulary = coded(words.values)
        parts = [codes[a:b].tolist() for a, b in zip(words.bounds, words.bounds[1:], strict=False)]
        self.automaton = ItemAutomaton(window)
        for part in parts:
            self.automaton.add(part)
        for item, part in enumerate(parts):
            if part:
                self.automaton.mark(item, part)
        self.shortest = min([window, *(len(part) for part in parts if part)])
        self.pairs = np.unique(np.concatenate(
            [np.zeros(0, np.int64), *(self._pairs(np.array(part[:-1]), np.array(part[1:])) for part in parts if len(part) > 1)]))

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * (len(self.vocabulary) + 1) + right

    def hits(self, texts: pa.Array) -> tuple[np.ndarray, list[list[tuple[int, int, int, int]]], list[list[int]]]:
        """Words per text; spans as (first word, after last word, first byte, after last byte); items."""
        words = split(*_normalised(texts), PUNCTUATION)
        n = len(words.bounds) - 1
        spans: list[list[tuple[int, int, int, int]]] = [[] for _ in range(n)]
        found: list[set[int]] = [set() for _ in range(n)]
        if len(words.values) and len(self.vocabulary):
            codes, distinct = coded(words.values)
            known = pc.fill_null(pc.index_in(distinct, value_set=self.vocabulary), -1).to_numpy(zero_copy_only=False)[codes]
            text_of = np.repeat(np.arange(n), np.diff(words.bounds))
            joined = (known[1:] >= 0) & (known[:-1] >= 0) & (text_of[1:] == text_of[:-1])
            at = np.flatnonzero(joined)
            joined[at] = np.isin(self._pairs(known[at], known[at + 1]), self.pairs)
            starts = np.flatnonzero((known >= 0) & ~np.append(False, joined))
            ends = np.flatnonzero((known >= 0) & ~np.append(joined, False)) + 1
            long = ends - starts >= self.shortest
            for start, end in zip(starts[long].tolist(), ends[long].tolist(), strict=True):
                text = int(text_of[start])
                got, items = self.automaton.hits(known[start:end].tolist())
                found[text] |= items
                for a, b in got:
                    a, b = a + start, b + start
                    base = int(words.bounds[text])
                    spans[text].append((a - base, b - base, int(words.first[a]), int(words.last[b - 1])))
        return np.diff(words.bounds), spans, [sorted(self.numbers[i] for i in items) for items in found]


def _normalised(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(texts)
    return LOWER[data], offsets


SPANS = pa.list_(pa.struct([(name, pa.int64()) for name in ("first_word", "after_word", "first_byte", "after_byte")]))


def _groups(items: DataFrame, item_id: str, text: str, most_words: int) -> Iterator[list[tuple]]:
    group: list[tuple] = []
    size = 0
    for row in items.select(item_id, text).toLocalIterator():
        group.append((row[0], row[1]))
        size += len((row[1] or "").split()) + 1
        if size >= most_words:
            yield group
            group, size = [], 0
    yield group


def find_passages(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", window: int = WINDOW, words_per_pass: int = 500_000) -> DataFrame:
    """``docs`` with ``n_words``, ``spans`` of words found in test items, and those ``items``.

    Letters A-Z are lower-cased; words are runs of letters, digits and non-ASCII characters.
    A span covers every word inside an occurrence of a window: ``window`` consecutive words
    of an item, or a shorter item as a whole.  A null or empty text has no words, an item
    without words has no window, and an empty table gives an empty result.  Columns of
    ``docs`` named like the new ones are replaced.

    Items are read in groups of ``words_per_pass`` words, each broadcast as one automaton of
    bounded size; with more items, the same texts pass through several automatons in turn.
    """
    spark = docs.sparkSession
    found = with_python(docs).withColumns({
        "n_words": F.lit(0).cast("long"), "spans": F.array().cast(
            "array<struct<first_word:bigint,after_word:bigint,first_byte:bigint,after_byte:bigint>>"),
        "items": F.array().cast("array<string>")})
    for group in _groups(items, item_id, item_text, words_per_pass):
        shared = spark.sparkContext.broadcast(ItemIndex(group, window))

        def mark(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, text):
                counts, spans, numbers = shared.value.hits(batch.column(text))
                earlier_spans, earlier = batch.column("spans").to_pylist(), batch.column("items").to_pylist()
                merged = [_merged([tuple(x.values()) for x in old] + new) for old, new in zip(earlier_spans, spans, strict=True)]
                columns = dict(zip(batch.schema.names, batch.columns, strict=True)) | {
                    "n_words": pa.array(counts, pa.int64()),
                    "spans": pa.array([[dict(zip(("first_word", "after_word", "first_byte", "after_byte"), x, strict=True))
                                        for x in one] for one in merged], SPANS),
                    "items": pa.array([old + [str(x) for x in new] for old, new in zip(earlier, numbers, strict=True)],
                                      pa.list_(pa.string()))}
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

        found = found.mapInArrow(mark, found.schema)
    return found


def _merged(spans: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    out: list[tuple[int, int, int, int]] = []
    for span in sorted(spans):
        if out and span[0] <= out[-1][1]:
            last = out.pop()
            span = last if last[1] >= span[1] else (last[0], span[1], last[2], span[3])
        out.append(span)
    return out


def hit_words() -> Column:
    """Words inside the ``spans`` of a row."""
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x.after_word - x.first_word)


def remove_passages(docs: DataFrame, items: DataFrame, text: str = "text", window: int = WINDOW,
                    most_coverage: float = 0.5, **options) -> DataFrame:
    """``docs`` without passages of test items.

    Found spans are cut out of the text; a row of whose words more than ``most_coverage``
    lie in such spans goes as a whole.  Rows without a span, null and empty texts among
    them, are returned as they are.
    """
    columns = docs.columns
    found = find_passages(docs.select(F.struct(*columns).alias("row"), F.col(text).alias("text")), items,
                          window=window, **options)
    kept = found.filter((F.size("spans") == 0) | (hit_words() <= most_coverage * F.col("n_words")))
    data = F.encode("text", "UTF-8")
    # The bytes between one span and the next, each span ending at a word's last byte.
    edges = F.concat(F.array(F.lit(0).cast("long")), F.transform("spans", lambda x: x.after_byte))
    starts = F.concat(F.transform("spans", lambda x: x.first_byte), F.array(F.octet_length("text").cast("long")))
    pieces = F.zip_with(edges, starts, lambda a, b: F.decode(
        F.substring(data, (a + 1).cast("int"), (b - a).cast("int")), "UTF-8"))
    cut = F.when(F.size("spans") == 0, F.col("text")).otherwise(F.array_join(pieces, ""))
    return kept.select(*[(cut if name == text else F.col("row")[name]).alias(name) for name in columns])


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, those inside test-item windows, and the items they are from."""
    found = find_passages(read(spark, tables_dir, "documents").select("doc_id", "text"),
                          read(spark, tables_dir, "benchmark"))
    items = F.array_sort(F.array_distinct("items"))
    return found.select(
        "doc_id", "n_words", hit_words().alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (hit_words() > 0).alias("contaminated"))
