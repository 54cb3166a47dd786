"""Scoring texts with a log-bilinear language model.

The model predicts a word in two steps from the words before it: first its class, then which
word of the class it is.  The commonest words and the end of a text are classes of their own;
other words share a class with those of the same ending.  A context is a weighted sum of its
classes' vectors; its products with the vectors of classes, and of the common words within a
class, are their scores, and noise-contrastive estimation trains them all without normalising.
For scoring, matrix products give the scores of all classes, and of all words of a class, and so
normalised log-probabilities.  Words too rare for a vector share one in their class and are as
likely within it as their add-one counts say, so the probabilities of all words, with one place
for unseen ones in every class, sum to one.

Counts cover every training text.  Common words' counts are broadcast up to a fixed number;
occurrences of other words are joined with theirs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.language import held_out
from rillet.llm.tables import read, saved, with_python
from rillet.llm.words import LOWER, SPACES, coded, slices, split, text_bytes

COMMON_WORDS = 200_000
OWN_CLASSES, ENDINGS = 192, 64
CLASSES = OWN_CLASSES + ENDINGS
#: Words with a vector in each class of an ending; the first of them stands for all rarer words.
MEMBERS = 128
CONTEXT, WIDTH, NOISE, MEMBER_NOISE, BATCH = 5, 24, 32, 8, 4096
#: Stands for the end of a text among the hashes of words.
END = -(2**63)


class Vocabulary(NamedTuple):
    """What a task needs to know about words: the common ones' hashes in order, counts, own classes and places in a class."""

    hashes: np.ndarray
    counts: np.ndarray
    own: np.ndarray
    member: np.ndarray
    #: For each class, the log10 of the add-one total of its rarer words; 0 for a word's own class.
    totals: np.ndarray
    #: Shares of the classes, and of the members of each ending's class.
    noise: np.ndarray
    member_noise: np.ndarray
    tokens: int
    distinct: int


class Tokens(NamedTuple):
    """Distinct words by hash and ending, each token's place among them, and where texts begin and end."""

    hashes: np.ndarray
    endings: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray


def tokens(texts: pa.Array) -> Tokens:
    """The words of all texts, each text followed by its end."""
    data, offsets = text_bytes(texts)
    words = split(LOWER[data], offsets, SPACES)
    codes, distinct = coded(words.values)
    hashes, endings = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if len(distinct):
        hashes = pd.util.hash_array(distinct.to_numpy(zero_copy_only=False), categorize=False).view(np.int64)
        raw, ends = text_bytes(distinct)
        endings = (raw[ends[1:] - 1].astype(np.int64) * 31 + raw[np.maximum(ends[1:] - 2, ends[:-1])]) % ENDINGS
    return Tokens(np.append(hashes, END), np.append(endings, 0), np.insert(codes, words.bounds[1:], len(hashes)),
                  words.bounds + np.arange(len(words.bounds)))


def count_words(docs: DataFrame, text: str) -> DataFrame:
    """``word`` (its hash), ``ending`` and ``times`` over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            found = tokens(batch.column(text))
            yield pa.RecordBatch.from_pydict({"word": found.hashes, "ending": found.endings,
                                              "times": np.bincount(found.codes, minlength=len(found.hashes))})

    return with_python(docs).select(text).mapInArrow(count, "word long, ending long, times long").groupBy("word").agg(
        F.first("ending").alias("ending"), F.sum("times").alias("times"))


def vocabulary(words: DataFrame, most: int = COMMON_WORDS) -> Vocabulary:
    """Totals over all of ``words``, and the counts of as many of the commonest as fit in ``most``."""
    numbers = sorted(words.groupBy("times").count().collect(), reverse=True)
    least, fitting = None, 0
    for times, number in numbers:
        fitting += number
        if fitting > most:
            break
        least = times
    common = words.filter(F.col("times") >= (2**62 if least is None else least)).toPandas().sort_values(["times", "word"], ascending=[False, True])
    own = np.full(len(common), -1)
    own[:OWN_CLASSES] = np.arange(min(OWN_CLASSES, len(common)))
    by_ending = {ending: (times, number) for ending, times, number in
                 words.groupBy("ending").agg(F.sum("times"), F.count("*")).collect()}
    sums = np.array([by_ending.get(ending, (0, 0)) for ending in range(ENDINGS)], float)
    top = common[own >= 0]
    np.subtract.at(sums, top["ending"].to_numpy(int), np.stack([top["times"], np.ones(len(top))], axis=1).astype(float))
    seen = np.concatenate([np.zeros(OWN_CLASSES), sums[:, 0]])
    seen[:len(top)] = top["times"]
    member = np.zeros(len(common), int)
    member[own < 0] = common[own < 0].groupby("ending").cumcount() + 1
    member[member >= MEMBERS] = 0
    chosen = common[member > 0]
    shares = np.zeros((ENDINGS, MEMBERS))
    shares[chosen["ending"].to_numpy(int), member[member > 0]] = chosen["times"]
    sums -= np.stack([shares.sum(axis=1), (shares > 0).sum(axis=1)], axis=1)
    shares[:, 0] = sums[:, 0] + 1
    order = np.argsort(common["word"].to_numpy(), kind="stable")
    return Vocabulary(
        common["word"].to_numpy()[order], common["times"].to_numpy()[order], own[order], member[order],
        np.concatenate([np.zeros(OWN_CLASSES), np.log10(sums.sum(axis=1) + 1)]), (seen + 1) / (seen + 1).sum(), shares / shares.sum(axis=1, keepdims=True),
        int(sum(times * number for times, number in numbers)), int(sum(number for _, number in numbers)))


def classes(found: Tokens, known: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The class, the place in it and the count of each distinct word; -1 for a count that is not broadcast."""
    own, member, counts = np.full(len(found.hashes), -1), np.zeros(len(found.hashes), int), np.full(len(found.hashes), -1)
    if len(known.hashes):
        at = np.minimum(np.searchsorted(known.hashes, found.hashes), len(known.hashes) - 1)
        same = known.hashes[at] == found.hashes
        own, member, counts = np.where(same, known.own[at], -1), np.where(same, known.member[at], 0), np.where(same, known.counts[at], -1)
    return np.where(own >= 0, own, OWN_CLASSES + found.endings), member, counts


def _summed(rows: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of the ascending ``groups``, and the sum of the rows of each."""
    first = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
    return groups[first], np.add.reduceat(rows, first, axis=0)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _log_softmax(scores: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The natural logarithm of each row's share of its ``right`` column."""
    scores -= scores.max(axis=1, keepdims=True)
    return scores[np.arange(len(right)), right] - np.log(np.exp(scores).sum(axis=1))


class LogBilinear:
    """Class vectors for contexts and targets, weights of context positions, class biases, and vectors and biases of members."""

    shapes = ((CLASSES, WIDTH), (CLASSES, WIDTH), (CONTEXT, WIDTH), (CLASSES,), (ENDINGS * MEMBERS, WIDTH), (ENDINGS * MEMBERS,))

    def __init__(self, known: Vocabulary, weights: np.ndarray | None = None):
        self.noise = known.noise
        self.member_sums = known.member_noise.cumsum(axis=1)[:, None, :-1].astype(np.float32)
        # A class with fewer words leaves places empty; none is ever drawn, and their share stays next to nothing.
        member_noise = np.log(np.maximum(known.member_noise.ravel(), 1e-30))
        self.member_expected = (member_noise + np.log(MEMBER_NOISE)).astype(np.float32)
        if weights is None:
            draw = np.random.default_rng(7)
            weights = np.concatenate([draw.normal(0, 0.1, 2 * CLASSES * WIDTH), np.full(CONTEXT * WIDTH, 1 / CONTEXT), np.log(self.noise),
                                      np.zeros(ENDINGS * MEMBERS * WIDTH), member_noise])
        self.weights = weights.astype(np.float32)
        self.context, self.target, self.position, self.bias, self.member, self.member_bias = self._views(self.weights)

    def _views(self, flat: np.ndarray) -> list[np.ndarray]:
        cuts = np.cumsum([int(np.prod(shape)) for shape in self.shapes])[:-1]
        return [part.reshape(shape) for part, shape in zip(np.split(flat, cuts), self.shapes, strict=True)]

    def contexts(self, classes: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The context vector of each token, and the vectors of the tokens before it by distance.

        ``place`` is a token's position in its own text, so contexts never cross texts.
        """
        vectors = self.context[classes]
        before = []
        for back in range(1, CONTEXT + 1):
            shifted = np.empty_like(vectors)
            shifted[:back], shifted[back:] = 0, vectors[:-back]
            shifted[place < back] = 0
            before.append(shifted)
        total = before[0] * self.position[0]
        for vectors, weight in zip(before[1:], self.position[1:], strict=True):
            total += vectors * weight
        return total, before

    def train(self, classes: np.ndarray, members: np.ndarray, place: np.ndarray, draw: np.random.Generator, squares: np.ndarray,
              rate: float = 0.1) -> None:
        """One step of noise-contrastive estimation per batch of neighbouring tokens (AdaGrad)."""
        for start in range(0, len(classes), BATCH):
            own, at = classes[start:start + BATCH], np.minimum(place[start:start + BATCH], np.arange(len(classes[start:start + BATCH])))
            context, before = self.contexts(own, at)
            noise = draw.choice(CLASSES, NOISE, p=self.noise)
            expected = np.log(NOISE * self.noise).astype(np.float32)
            true = _sigmoid((context * self.target[own]).sum(axis=1) + self.bias[own] - expected[own]) - 1
            false = _sigmoid(context @ self.target[noise].T + self.bias[noise] - expected[noise])
            gradient = np.zeros_like(self.weights)
            to_context, to_target, to_position, to_bias, to_member, to_member_bias = self._views(gradient)
            np.add.at(to_target, noise, false.T @ context)
            np.add.at(to_bias, noise, false.sum(axis=0))
            back = false @ self.target[noise] + true[:, None] * self.target[own]
            self._train_members(own, members[start:start + BATCH], context, back, draw, to_member, to_member_bias)
            to_vectors = np.zeros_like(back)
            for distance, (weight, vectors) in enumerate(zip(self.position, before, strict=True), 1):
                to_position[distance - 1] = (back * vectors).sum(axis=0)
                to_vectors[:-distance] += back[distance:] * weight * (at[distance:] >= distance)[:, None]
            order = np.argsort(own, kind="stable")
            for gathered, rows in ((to_context, to_vectors), (to_target, true[:, None] * context), (to_bias, true)):
                present, total = _summed(rows[order], own[order])
                gathered[present] += total
            gradient /= len(own)
            squares += gradient * gradient
            step = np.sqrt(squares + 1e-8)
            np.divide(gradient, step, out=step)
            step *= rate
            self.weights -= step

    def _train_members(self, own: np.ndarray, members: np.ndarray, context: np.ndarray, back: np.ndarray, draw: np.random.Generator,
                       to_member: np.ndarray, to_bias: np.ndarray) -> None:
        """The same for the words within endings' classes: tokens of one class share its noise words."""
        right = (own - OWN_CLASSES) * MEMBERS + members
        chosen = np.flatnonzero(own >= OWN_CLASSES)
        if not len(chosen):
            return
        chosen = chosen[np.argsort(right[chosen], kind="stable")]
        right, context = right[chosen], context[chosen]
        noise = (draw.random((ENDINGS, MEMBER_NOISE, 1), np.float32) > self.member_sums).sum(axis=2) + np.arange(ENDINGS)[:, None] * MEMBERS
        true = _sigmoid((context * self.member[right]).sum(axis=1) + self.member_bias[right] - self.member_expected[right]) - 1
        for gathered, rows in ((to_member, true[:, None] * context), (to_bias, true)):
            present, total = _summed(rows, right)
            gathered[present] += total
        change = true[:, None] * self.member[right]
        bounds = np.searchsorted(right, np.arange(ENDINGS + 1) * MEMBERS).tolist()
        vectors, offset = self.member[noise], self.member_bias[noise] - self.member_expected[noise]
        false = np.empty((len(right), MEMBER_NOISE), np.float32)
        parts = [(ending, slice(first, last)) for ending, (first, last) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)) if first < last]
        for ending, part in parts:
            np.matmul(context[part], vectors[ending].T, out=false[part])
            false[part] += offset[ending]
        false = _sigmoid(false)
        of_noise = np.zeros_like(vectors)
        for ending, part in parts:
            change[part] += false[part] @ vectors[ending]
            np.matmul(false[part].T, context[part], out=of_noise[ending])
        np.add.at(to_member, noise, of_noise)
        present, total = _summed(false, right // MEMBERS)
        np.add.at(to_bias, noise[present], total)
        back[chosen] += change

    def log_probabilities(self, classes: np.ndarray, members: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The log10 probability of each token's class, and of its place in that class, after the tokens before it."""
        out = np.zeros(len(classes))
        for start in range(0, len(classes), 16 * BATCH):
            lead = min(start, CONTEXT)
            part = slice(start - lead, start + 16 * BATCH)
            context = self.contexts(classes[part], place[part])[0][lead:]
            own, member = classes[start:start + 16 * BATCH], members[start:start + 16 * BATCH]
            found = np.concatenate([_log_softmax(context[i:i + BATCH] @ self.target.T + self.bias, own[i:i + BATCH])
                                    for i in range(0, len(own), BATCH)])
            order = np.argsort(own, kind="stable")
            bounds = np.searchsorted(own[order], np.arange(OWN_CLASSES, CLASSES + 1))
            for ending, (first, last) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                words = slice(ending * MEMBERS, (ending + 1) * MEMBERS)
                for i in range(first, last, BATCH):
                    some = order[i:min(i + BATCH, last)]
                    found[some] += _log_softmax(context[some] @ self.member[words].T + self.member_bias[words], member[some])
            out[start:start + 16 * BATCH] = found / np.log(10)
        return out


def _places(bounds: np.ndarray) -> np.ndarray:
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def train(docs: DataFrame, known: Vocabulary, text: str = "text", first_texts: int = 2000) -> np.ndarray:
    """Weights learned from all texts of ``docs``, or the first ones if it has none.

    One task learns from about ``first_texts`` of them.  From these weights each task then
    goes on over its own texts, and the results are averaged by the number of tokens.
    """
    spark = docs.sparkSession

    def learn(rows: DataFrame, start: np.ndarray | None) -> np.ndarray:
        shared = spark.sparkContext.broadcast((known, start))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            words, state = shared.value
            weights, squares = (None, None) if state is None else np.split(state, 2)
            model, draw, seen = LogBilinear(words, weights), np.random.default_rng(11), 0
            squares = np.zeros_like(model.weights) if squares is None else squares.copy()
            for batch in slices(batches, text, 2 << 20):
                found = tokens(batch.column(text))
                kind, member, _ = classes(found, words)
                model.train(kind[found.codes], member[found.codes], _places(found.bounds), draw, squares)
                seen += len(found.codes)
            if seen:
                yield pa.RecordBatch.from_pydict({"seen": pa.array([seen], pa.int64()), "weights": pa.array(
                    [np.append(model.weights, squares).astype(float)], pa.list_(pa.float64()))})

        sums = rows.select(text).mapInArrow(run, "seen long, weights array<double>").select(
            "seen", F.posexplode("weights").alias("place", "weight")).groupBy("place").agg(
            (F.sum(F.col("weight") * F.col("seen")) / F.sum("seen")).alias("weight")).toPandas().sort_values("place")
        return sums["weight"].to_numpy(np.float32) if len(sums) else start

    with_python(docs)
    number = docs.count()
    some = F.pmod(F.xxhash64(F.col(text)), F.lit(1 << 30)) < int(min(1.0, first_texts / max(1, number)) * (1 << 30))
    state = learn(docs, learn(docs.select(text).filter(some).distinct().coalesce(1), None))
    return LogBilinear(known).weights if state is None else np.split(state, 2)[0]


def score_texts(docs: DataFrame, training: DataFrame, text: str = "text", common_words: int = COMMON_WORDS) -> DataFrame:
    """``docs`` without their text, with ``n_tokens, n_known, train_tokens, base_score, score``.

    A text's tokens are its lower-cased words and its end; a null or empty text is its end
    alone.  ``n_known`` counts tokens that the training texts hold, ``base_score`` is the log10
    probability under their add-one word counts, ``score`` that under the model.  Without
    training texts every probability comes from the untrained model.  Columns of ``docs``
    with these names are replaced.
    """
    words = saved(count_words(training, text), "word-counts")
    known = vocabulary(words, common_words)
    shared = docs.sparkSession.sparkContext.broadcast((known, train(training, known, text)))
    new = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    # A row's own columns stay in one struct, so they cannot clash with those of the steps below.
    rows = with_python(docs).select(F.col(text).alias("text"), F.struct(*[c for c in docs.columns if c not in new and c != text]).alias("row"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, weights = shared.value
        model = LogBilinear(words, weights)
        for batch in slices(batches, "text", 2 << 20):
            found = tokens(batch.column("text"))
            kind, member, count = classes(found, words)
            text_of = np.repeat(np.arange(batch.num_rows), np.diff(found.bounds))
            total = lambda values, text_of=text_of, n=batch.num_rows: np.bincount(text_of, values, minlength=n)
            counted = np.log10(np.maximum(count, 0) + 1)
            own = model.log_probabilities(kind[found.codes], member[found.codes], _places(found.bounds))
            inside = np.where((kind < OWN_CLASSES) | (member > 0), 0, counted - words.totals[kind])
            rare = found.codes[count[found.codes] < 0]
            bounds = np.append(0, np.cumsum(total(count[found.codes] < 0))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("row"), pa.array(np.diff(found.bounds).astype(np.int64)),
                pa.array(total(count[found.codes] > 0).astype(np.int64)),
                pa.array(total(counted[found.codes]) - np.diff(found.bounds) * np.log10(words.tokens + words.distinct + 1)),
                pa.array(total(own + inside[found.codes])),
                pa.ListArray.from_arrays(bounds, pa.array(found.hashes[rare]))],
                names=["row", "n_tokens", "n_known", "base_score", "score", "rare"])

    empty = {"n_tokens": "long", "n_known": "long", "base_score": "double", "score": "double", "rare": "array<long>"}
    schema = rows.drop("text").withColumns({name: F.lit(None).cast(kind) for name, kind in empty.items()}).schema
    scored = saved(rows.mapInArrow(score, schema).withColumn("at", F.monotonically_increasing_id()), "scored-texts")
    rare = scored.select("at", F.explode("rare").alias("word")).join(words.select("word", "times"), "word").groupBy("at").agg(
        F.count("*").alias("more_known"), F.sum(F.log10(F.col("times") + 1)).alias("more"))
    more, more_known = F.coalesce("more", F.lit(0.0)), F.coalesce("more_known", F.lit(0))
    return scored.join(rare, "at", "left").select(
        "row.*", "n_tokens", (F.col("n_known") + more_known).alias("n_known"),
        F.lit(known.tokens).cast("long").alias("train_tokens"), (F.col("base_score") + more).alias("base_score"),
        (F.col("score") + more).alias("score"))


def language_model_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The score of every document under a model learned from six of seven parts."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", held_out("doc_id", 7, 2).alias("held_out"))
    return score_texts(docs, docs.filter(~F.col("held_out")))
