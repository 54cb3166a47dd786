"""Language identification by nearest centroid.

A text is a normalised TF-IDF vector of hashed character trigrams.  Each language has several
centroids, clustered from its labelled texts so that its different kinds of text keep their
own; a text gets the language of the centroid with the largest cosine, and is rejected if it
lies farther from that centroid than almost all texts the centroid was made from.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.tables import read, saved, with_python
from rillet.llm.words import LOWER, PUNCTUATION, slices, text_bytes

BUCKETS = 4096
UNDETERMINED = "und"
CASELESS = np.where(PUNCTUATION, np.uint8(0x20), LOWER)
CASELESS[0x30:0x3A] = 0x20


class Centroids(NamedTuple):
    """One row per centroid: its language, its vector and the least cosine it accepts."""

    languages: np.ndarray
    vectors: np.ndarray
    least: np.ndarray
    rarity: np.ndarray


def trigram_counts(texts: pa.Array, buckets: int = BUCKETS) -> np.ndarray:
    """Hashed character trigrams per text; digits and ASCII punctuation count as spaces."""
    data, offsets = text_bytes(pc.binary_join_element_wise(" ", pc.fill_null(texts, ""), " ", ""))
    data = CASELESS[data].astype(np.uint32)
    text = np.repeat(np.arange(len(texts), dtype=np.int64), np.diff(offsets))
    code = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761) >> np.uint32(16)
    whole = (text[:-2] == text[2:]) & ((data[:-2] != 0x20) | (data[1:-1] != 0x20))
    cells = text[:-2][whole] * buckets + code[whole] % buckets
    return np.bincount(cells, minlength=len(texts) * buckets).reshape(len(texts), buckets)


def _vectors(texts: pa.Array, rarity: np.ndarray) -> np.ndarray:
    weighted = np.log1p(trigram_counts(texts, len(rarity)).astype(np.float32)) * rarity
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-12)


def _rarity(docs: DataFrame, text: str) -> np.ndarray:
    """The inverse document frequency of each bucket over all of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, rows = np.zeros(BUCKETS, np.int64), 0
        for batch in slices(batches, text, most_rows=1000):
            holding += (trigram_counts(batch.column(text)) > 0).sum(axis=0)
            rows += batch.num_rows
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(-1, BUCKETS), "texts": np.append(rows, holding)})

    sums = with_python(docs).select(text).mapInArrow(count, "bucket long, texts long").groupBy("bucket").agg(F.sum("texts"))
    found = np.zeros(BUCKETS + 1)
    for bucket, texts in sums.collect():
        found[bucket + 1] = texts
    return np.log((1 + found[0]) / (1 + found[1:])).astype(np.float32) + 1


def _clusters(vectors: np.ndarray, most: int, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means from far-apart starts: unit centroids, and each vector's centroid."""
    centres = vectors[[0]]
    while len(centres) < min(most, len(vectors)):
        nearest = (vectors @ centres.T).max(axis=1)
        if nearest.min() > 1 - 1e-6:
            break
        # The farthest but for a few outliers, which would hold a centroid of their own.
        centres = np.vstack([centres, vectors[np.argsort(nearest, kind="stable")[len(nearest) // 50]]])
    for _ in range(rounds):
        own = (vectors @ centres.T).argmax(axis=1)
        sums = np.vstack([vectors[own == i].sum(axis=0) if (own == i).any() else centres[i] for i in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centres, (vectors @ centres.T).argmax(axis=1)


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 1000,
                    clusters: int = 4, accepted: float = 0.995) -> Centroids:
    """Centroids from labelled texts; rows without a language or without a letter are ignored.

    Document frequencies count every row.  The centroids of a language are clustered from
    about ``per_language`` of its texts, chosen by hash, so each fits one task; each accepts
    the cosines that the share ``accepted`` of its own texts reaches.
    """
    usable = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    rarity = _rarity(usable, "text")
    sizes = saved(usable.groupBy("lang").count(), "language-sizes")
    share = (F.pmod(F.xxhash64("text", "lang"), F.lit(1 << 30)) / F.lit(float(1 << 30))) * F.col("count") < per_language
    chosen = usable.join(sizes, "lang").filter(share).select("lang", "text").distinct()

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", most_rows=1000):
            rows = _vectors(batch.column("text"), rarity)
            yield pa.RecordBatch.from_pydict({"lang": batch.column("lang"), "vector": [row.tobytes() for row in rows]})

    def cluster(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vector")
        own = np.frombuffer(b"".join(rows["vector"]), np.float32).reshape(len(rows), -1)
        centres, nearest = _clusters(own, clusters)
        least = [np.quantile(own[nearest == i] @ c, 1 - accepted) if (nearest == i).any() else 1.0 for i, c in enumerate(centres)]
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "vector": [c.astype(np.float32).tobytes() for c in centres],
                             "least": np.asarray(least, float)})

    found = (chosen.mapInArrow(vectors, "lang string, vector binary").groupBy("lang")
             .applyInPandas(cluster, "lang string, vector binary, least double").toPandas().sort_values(["lang", "vector"]))
    return Centroids(found["lang"].to_numpy(), np.frombuffer(b"".join(found["vector"]), np.float32).reshape(-1, BUCKETS),
                     found["least"].to_numpy(), rarity)


def identify_language(docs: DataFrame, centroids: Centroids, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (the cosine, 0 to 1) and ``accepted``.

    A null text or one without a letter is ``und`` with score 0, as is every text if no
    language was learned.  Ties go to the first language by name.  Existing columns with
    these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(centroids)
    out = with_python(docs).withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0), "accepted": F.lit(True)})

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in slices(batches, text, most_rows=1000):
            texts = batch.column(text)
            usable = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            usable &= len(known.languages) > 0
            names, score, accepted = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts)), np.zeros(len(texts), bool)
            if usable.any():
                cosines = _vectors(texts, known.rarity) @ known.vectors.T
                best = cosines.argmax(axis=1)
                top = np.clip(cosines[np.arange(len(texts)), best], 0, 1)
                names = np.where(usable, known.languages[best], UNDETERMINED)
                score, accepted = np.where(usable, top, 0.0), usable & (top >= known.least[best])
            columns = dict(zip(batch.schema.names, batch.columns, strict=True)) | {
                "lang_pred": pa.array(names, pa.string()), "score": pa.array(score.astype(float)), "accepted": pa.array(accepted)}
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return out.mapInArrow(identify, out.schema)


def held_out(doc_id: str, parts: int, part: int) -> Column:
    """Whether a document belongs to the part kept from training: crc32 of its id, modulo ``parts``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % parts == part, F.lit(False))


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from two of three parts."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "lang", held_out("doc_id", 3, 1).alias("held_out"))
    centroids = learn_languages(docs.filter(~F.col("held_out")))
    return identify_language(docs.drop("lang"), centroids).select("doc_id", "held_out", "lang_pred", "score", "accepted")
