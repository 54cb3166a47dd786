"""Hard negatives by exact inner-product search over lists that clusters of anchors share.

Anchors are clustered by direction.  For a cluster whose members lie within an angle ``b`` of its
centre, no member's product with a row ``x`` exceeds ``|member| |x| cos(max(0, angle(x, centre) - b))``.
The rows are sorted by this bound once per cluster.  Every member walks the list from the top, and
stops where the bound falls below the lowest score it can still use: from there on no row counts.

Rows and anchors are dealt to shards and blocks of bounded size, and each shard meets each block in
a task of its own; only their best few rows per anchor are compared after that.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.tables import saved, with_python

#: Larger components would overflow 64-bit scores.
LARGEST = 2**27
CHUNK = 2048


def points(rows: DataFrame, vec_id: str, vector: str, label: str, scale: float) -> DataFrame:
    """``vec_id, label, vector`` of the usable rows, their components scaled and rounded down to integers."""
    chosen = with_python(rows).select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), F.col(vector).alias("vector")).dropna()

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [np.floor(scale * np.asarray(x, np.float64)) for x in batch.column("vector").to_pylist()]
            usable = [bool(np.isfinite(x).all() and (np.abs(x) < LARGEST).all()) for x in vectors]
            packed = [x.astype("<i4").tobytes() if ok else None for x, ok in zip(vectors, usable, strict=True)]
            yield pa.RecordBatch.from_pydict({"vec_id": batch.column("vec_id"), "label": batch.column("label"),
                                              "vector": pa.array(packed, pa.binary())}).filter(pa.array(usable, pa.bool_()))

    return chosen.mapInArrow(convert, f"vec_id {chosen.schema['vec_id'].dataType.simpleString()}, "
                                      f"label {chosen.schema['label'].dataType.simpleString()}, vector binary")


def matrix(vectors: list[bytes], width: int = 0) -> np.ndarray:
    """One row per vector; shorter ones end in zeros."""
    out = np.zeros((len(vectors), max([width, *(len(x) // 4 for x in vectors)])), np.int64)
    for row, packed in zip(out, vectors, strict=True):
        row[:len(packed) // 4] = np.frombuffer(packed, "<i4")
    return out


def directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors and lengths; a zero vector has no direction and stays zero."""
    lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
    return vectors / np.maximum(lengths, 1e-300)[:, None], lengths


def centres(sample: np.ndarray, clusters: int, rounds: int = 8) -> np.ndarray:
    """Spherical k-means over a sample of anchors."""
    units = directions(sample)[0]
    found = units[np.linspace(0, len(units) - 1, min(clusters, len(units))).astype(int)]
    for _ in range(rounds):
        nearest = (units @ found.T).argmax(axis=1)
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, units)
        lengths = np.linalg.norm(sums, axis=1)
        found = np.where(lengths[:, None] > 0, sums / np.maximum(lengths, 1e-300)[:, None], found)
    return found


def products(rows: np.ndarray, anchors: np.ndarray, largest: float) -> np.ndarray:
    """Exact inner products, in the narrowest number type that holds every partial sum below ``largest``."""
    kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
    return (rows.astype(kind) @ anchors.astype(kind).T).astype(np.int64)


def walk(ids: np.ndarray, rows: np.ndarray, anchor_ids: np.ndarray, anchors: np.ndarray, centre: np.ndarray,
         floors: np.ndarray, few: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``anchor, row, score`` of every row that scores ``floors`` or more, as positions.

    With ``few``, an anchor's floor rises to the ``few``-th best score it has met so far; rows
    that tie with it are returned too.  An anchor never meets the row of its own id.
    """
    units, lengths = directions(rows)
    anchor_units, anchor_lengths = directions(anchors)
    widest = np.arccos(np.clip(anchor_units @ centre, -1, 1)).max()
    cosines = np.cos(np.maximum(0, np.arccos(np.clip(units @ centre, -1, 1)) - widest))
    # Zero rows have no angle, but their product is 0; the last factor covers rounding.
    bounds = lengths * cosines + 1e-7 * lengths
    order = np.argsort(-bounds, kind="stable")
    largest = float(lengths.max(initial=0)) * float(anchor_lengths.max(initial=0)) + 1
    floors, left = floors.astype(np.float64), np.arange(len(anchors))
    best = np.full((len(anchors), few or 0), -np.inf)
    found = []
    for start in range(0, len(order), CHUNK):
        # A negative bound is at its highest for the shortest anchor, so such lists are walked to their end.
        bound = bounds[order[start]]
        left = left[(bound < 0) | (bound * anchor_lengths[left] >= floors[left])]
        if not len(left):
            break
        part = order[start:start + CHUNK]
        scores = products(rows[part], anchors[left], largest)
        other = ids[part][:, None] != anchor_ids[left]
        if few:
            met = np.concatenate([best[left], np.where(other, scores, -np.inf).T], axis=1)
            best[left] = np.partition(met, met.shape[1] - few, axis=1)[:, -few:]
            floors[left] = np.maximum(floors[left], best[left].min(axis=1))
        row, anchor = np.nonzero((scores >= floors[left]) & other)
        found.append((left[anchor], part[row], scores[row, anchor]))
    if not found:
        return (np.zeros(0, np.int64),) * 3
    anchor, row, score = (np.concatenate(x) for x in zip(*found, strict=True))
    return anchor, row, score


def first_per_group(group: np.ndarray, score: np.ndarray, ids: np.ndarray, few: int) -> np.ndarray:
    """Positions of each group's ``few`` highest scores, ties to smaller ids."""
    order = np.lexsort((ids, -score, group))
    heads = np.flatnonzero(np.append(True, group[order][1:] != group[order][:-1])) if len(order) else np.zeros(0, np.int64)
    place = np.arange(len(order)) - np.repeat(heads, np.diff(np.append(heads, len(order))))
    return order[place < few]


def hard_negatives(rows: DataFrame, anchors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                   positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: float = 256.0,
                   clusters: int = 8, sampled: int = 10_000, shard_rows: int = 8192) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Scores are inner products of the vectors' components times ``scale``, rounded down.  An
    anchor's positives are its ``positives`` best other rows of its label.  The negatives of each
    are the ``negatives`` best rows of other labels that score at least ``least_percent`` of the
    positive and not more than it.  Ties go to the smaller id.

    ``rows`` and ``anchors`` share their columns; others are ignored.  Ids are integers.  Rows with
    a null id, label, vector or component, or a component that is not finite or reaches 2**27
    once scaled, take no part.  Shorter vectors count as ended by zeros.  Rows that repeat an id and a label
    count once.  Empty tables give an empty result.  The cluster centres are fitted on up to
    ``sampled`` anchors; they decide how early lists end, never what is found.
    """
    spark = rows.sparkSession
    usable = saved(points(rows, vec_id, vector, label, scale).dropDuplicates(["vec_id", "label"]), "points")
    queries = saved(points(anchors, vec_id, vector, label, scale).dropDuplicates(["vec_id"]), "anchor-points")
    id_type, label_type = (usable.schema[c].dataType.simpleString() for c in ("vec_id", "label"))
    shards, blocks = (max(1, math.ceil(x.count() / shard_rows)) for x in (usable, queries))
    sample = matrix([r.vector for r in queries.orderBy(F.xxhash64("vec_id")).limit(sampled).select("vector").collect()])
    middle = spark.sparkContext.broadcast(centres(sample, clusters * blocks) if len(sample) else sample.astype(float))
    dealt = usable.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def clustered(table: pa.Table, width: int) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
        vectors = matrix(table.column("vector").to_pylist(), width)
        middles = np.zeros((len(middle.value), vectors.shape[1]))
        shared = min(middles.shape[1], middle.value.shape[1])
        middles[:, :shared] = middle.value[:, :shared]
        nearest = (directions(vectors)[0] @ middles.T).argmax(axis=1)
        return vectors, ((middles[c], np.flatnonzero(nearest == c)) for c in np.unique(nearest))

    def meet(search, anchor_rows: DataFrame, schema: str) -> DataFrame:
        """The results of every shard of rows with every block of anchors."""
        blocked = anchor_rows.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int")).withColumn(
            "shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
        names = [field.split()[0] for field in schema.split(", ")]

        def run(left: pa.Table, right: pa.Table) -> pa.Table:
            parts = list(search(left, right)) if len(left) and len(right) else []
            columns = [np.concatenate(x) for x in zip(*parts, strict=True)] if parts else [np.zeros(0, np.int64)] * len(names)
            return pa.table(dict(zip(names, columns, strict=True)))

        return dealt.groupBy("shard", "block").cogroup(blocked.groupBy("shard", "block")).applyInArrow(run, schema)

    def both(left: pa.Table, right: pa.Table):
        ids, labels = (left.column(c).to_numpy() for c in ("vec_id", "label"))
        width = max(len(x) for side in (left, right) for x in side.column("vector").to_pylist()) // 4
        vectors = matrix(left.column("vector").to_pylist(), width)
        anchor_vectors, parts = clustered(right, width)
        return ids, labels, vectors, right.column("vec_id").to_numpy(), right.column("label").to_numpy(), anchor_vectors, parts

    def same_label(left: pa.Table, right: pa.Table):
        ids, labels, vectors, anchor_ids, anchor_labels, anchor_vectors, parts = both(left, right)
        for centre, members in parts:
            for value in np.unique(anchor_labels[members]):
                own, listed = members[anchor_labels[members] == value], np.flatnonzero(labels == value)
                anchor, row, score = walk(ids[listed], vectors[listed], anchor_ids[own], anchor_vectors[own], centre,
                                          np.full(len(own), -np.inf), positives)
                best = first_per_group(anchor, score, ids[listed][row], positives)
                yield anchor_ids[own][anchor[best]], ids[listed][row[best]], score[best]

    def best_of_all(found: DataFrame, group: list[str], other: str, score: str, few: int) -> DataFrame:
        order = Window.partitionBy(*group).orderBy(F.col(score).desc(), F.col(other).asc())
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= few)

    paired = saved(best_of_all(meet(same_label, queries, f"anchor_id {id_type}, positive_id {id_type}, positive_score long"),
                               ["anchor_id"], "positive_id", "positive_score", positives), "positives")
    wanted = paired.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("found")).select(
        "vec_id", F.col("found.positive_id").alias("positive_ids"), F.col("found.positive_score").alias("positive_scores"))

    def other_labels(left: pa.Table, right: pa.Table):
        ids, labels, vectors, anchor_ids, anchor_labels, anchor_vectors, parts = both(left, right)
        known, scores = (right.column(c).to_pylist() for c in ("positive_ids", "positive_scores"))
        numbers = np.array([len(x) for x in known])
        partner, height = np.zeros((len(known), positives), np.int64), np.full((len(known), positives), -1)
        for i, n in enumerate(numbers.tolist()):
            partner[i, :n], height[i, :n] = known[i], scores[i]
        for centre, members in parts:
            # Below the range of its lowest positive of 0 or more an anchor needs no rows; a negative one has no range.
            high = height[members]
            floors = np.where(high >= 0, high * (least_percent / 100), np.inf).min(axis=1) - 1e-6 * np.abs(high).max(axis=1)
            anchor, row, score = walk(ids, vectors, anchor_ids[members], anchor_vectors[members], centre, floors, None)
            differs = labels[row] != anchor_labels[members][anchor]
            anchor, row, score = anchor[differs], row[differs], score[differs]
            for place in range(positives):
                top = high[anchor, place]
                fits = np.flatnonzero((top >= 0) & (least_percent * top <= 100 * score) & (score <= top))
                best = fits[first_per_group(anchor[fits], score[fits], ids[row[fits]], negatives)]
                chosen = members[anchor[best]]
                yield anchor_ids[chosen], partner[chosen, place], ids[row[best]], high[anchor[best], place], score[best]

    schema = f"anchor_id {id_type}, positive_id {id_type}, negative_id {id_type}, positive_score long, negative_score long"
    found = best_of_all(meet(other_labels, queries.join(wanted, "vec_id"), schema), ["anchor_id", "positive_id"],
                        "negative_id", "negative_score", negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
