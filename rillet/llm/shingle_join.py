"""Similarity join of texts by their word shingles, with an R-tree of count vectors.

Each text is a set of shingles.  Hashing the shingles into groups turns it into a point, the number
of its shingles per group.  Two texts share at most the sum of the smaller of their counts, and a
text shares at most as much with any point inside a box as with the box's upper corner.  An R-tree
of such boxes leaves the pairs that may be similar enough; those are verified on their full sets.

Unrelated texts of one length have nearly equal counts, so boxes over a whole corpus would exclude
little.  Trees are therefore built for texts that have something in common:

1. Equal sets are one node.  Sets that are similar enough differ in few shingles.  Dealt by hash into
   more bundles than that, some bundles are equal in both, so nodes that share no bundle never meet.
2. The nodes of a bundle are first compared with one of them, its pivot: bound, then full sets.  In a
   large group of copies this links nearly all members at linear cost.
3. The nodes that share bundles of one pivot form a group, as near copies share many bundles.  Where a
   group is still not connected, an R-tree of it finds the nodes that may have further links.  Their
   full sets then meet in one task, which gives only links between nodes that no other link connects,
   so fewer links than nodes.  Large groups are cut into blocks of bounded size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.components import components
from rillet.llm.near_duplicates import shingle_hashes
from rillet.llm.tables import read, saved, with_python
from rillet.llm.words import slices

GROUPS = 64
LEAF, FANOUT = 16, 8
ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


def text_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    hashes, bounds = shingle_hashes(texts, size)
    return [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]


def set_names(sets: list[np.ndarray]) -> list[bytes | None]:
    return [hashlib.blake2b(x.tobytes(), digest_size=16).digest() if len(x) else None for x in sets]


def count_vectors(sets: list[np.ndarray]) -> np.ndarray:
    """How many of each set's shingles fall into each group."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    groups = (np.concatenate([*sets, np.zeros(0, np.uint64)]) % np.uint64(GROUPS)).astype(np.int64)
    return np.bincount(owner * GROUPS + groups, minlength=len(sets) * GROUPS).reshape(len(sets), GROUPS).astype(np.int32)


def bundle_keys(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which any two different sets that are similar enough share one, and the set of each key.

    Similar sets differ in at most ``d`` shingles, so of ``d + s`` bundles they have ``s`` in common.
    Of these, the fullest is among the ``d + 1`` fullest bundles of both, which become the keys: a
    bundle of one or two shingles says little, and most such are left out.  ``d`` and ``s`` depend on
    the larger set's size class; a set has keys for its own class and those of larger partners.  A set
    with fewer than ``d + 1`` bundles that aren't empty gets further keys: its least hashes, so many
    that similar sets have one in common.
    """
    sizes = np.array([len(x) for x in sets], np.int64)
    hashes = np.concatenate([*sets, np.zeros(0, np.uint64)])
    edges = [1]
    while edges[-1] <= sizes.max(initial=0) * 100 // percent:
        edges.append(max(edges[-1] + 1, edges[-1] * 3 // 2))
    edges = np.array([*edges, max(edges[-1] + 1, edges[-1] * 3 // 2)])
    differing = 2 * (edges[1:] - 1) * (100 - percent) // (100 + percent)
    mixed = (hashes ^ hashes >> np.uint64(31)) * ODD[0]
    low, high, turn = (mixed & np.uint64(0xFFFFFFFF)).astype(float), (mixed >> np.uint64(32)).astype(float), (mixed >> np.uint64(20)).astype(np.int64)
    own = np.searchsorted(edges, sizes, side="right") - 1
    thin = np.zeros(len(sets), bool)
    keys, owners = [], []
    for above in range(len(edges)):
        reach = np.minimum(own + above, len(differing) - 1)
        used = (sizes > 0) & (own + above < len(differing)) & ((above == 0) | (edges[reach] <= sizes * 100 // percent))
        if not used.any():
            break
        wanted = np.where(used & (differing[reach] > 0), differing[reach] + 1, 0)
        bundles = np.where(wanted > 0, wanted + wanted // 3 + 1, 0)
        starts = np.cumsum(bundles) - bundles
        chosen = np.repeat(bundles > 0, sizes)
        slot = np.repeat(starts, sizes)[chosen] + turn[chosen] % np.repeat(bundles, sizes)[chosen]
        total = int(bundles.sum())
        held = np.bincount(slot, minlength=total)
        key = np.bincount(slot, low[chosen], total).astype(np.uint64) * ODD[1] + np.bincount(slot, high[chosen], total).astype(np.uint64) * ODD[2]
        owner = np.repeat(np.arange(len(sets)), bundles)
        fullest = np.lexsort((key, -held, owner))
        kept = fullest[np.arange(total) - np.repeat(starts, bundles) < np.repeat(wanted, bundles)]
        thin |= np.bincount(owner[kept[held[kept] == 0]], minlength=len(sets)) > 0
        kept = kept[held[kept] > 0]
        keys.append(key[kept] + np.repeat(reach, bundles)[kept].astype(np.uint64) * ODD[3])
        owners.append(owner[kept])
    for i in np.flatnonzero(thin).tolist():
        least = sets[i][:sizes[i] - (-(-percent * sizes[i] // 100)) + 1]
        keys.append(least * ODD[3] + np.uint64(1))
        owners.append(np.full(len(least), i))
    return np.concatenate([*keys, np.zeros(0, np.uint64)]), np.concatenate([*owners, np.zeros(0, np.int64)])


def may_link(shared, one, other, percent: int):
    """Whether sets of these sizes are similar enough if they share so many shingles."""
    return shared * (100 + percent) >= percent * (one + other)


class CountTree:
    """A packed R-tree over count vectors; every box keeps its upper corner and its smallest set."""

    def __init__(self, vectors: np.ndarray, sizes: np.ndarray, members: np.ndarray, percent: int):
        self.vectors, self.sizes, self.members, self.percent = vectors, sizes, members, percent
        self.corner, self.least = vectors[members].max(axis=0), sizes[members].min()
        self.children = []
        if len(members) > LEAF:
            own = vectors[members]
            widest = (own.max(axis=0) - own.min(axis=0)).argmax()
            ordered = members[np.argsort(own[:, widest], kind="stable")]
            self.children = [CountTree(vectors, sizes, part, percent) for part in np.array_split(ordered, min(FANOUT, -(-len(members) // LEAF)))]

    def candidates(self, asking: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs ``asking, member`` whose summed smaller counts allow a link, leaf by leaf."""
        least = np.maximum(self.least, -(-self.percent * self.sizes[asking] // 100))
        bound = np.minimum(self.vectors[asking], self.corner).sum(axis=1)
        asking = asking[may_link(bound, self.sizes[asking], least, self.percent)]
        if not len(asking):
            return
        if self.children:
            for child in self.children:
                yield from child.candidates(asking)
            return
        for start in range(0, len(asking), 1024):
            part = asking[start:start + 1024]
            bound = np.minimum(self.vectors[part][:, None], self.vectors[self.members]).sum(axis=2)
            one, other = np.nonzero(may_link(bound, self.sizes[part][:, None], self.sizes[self.members], self.percent))
            yield part[one], self.members[other]


def linked(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    return bool(may_link(len(np.intersect1d(one, other, assume_unique=True)), len(one), len(other), percent))


def tree_pairs(vectors: np.ndarray, sizes: np.ndarray, label: np.ndarray, block: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs with different labels that the bound allows to be linked, a few asking sets at a time.

    If ``block`` names two blocks, those of one ask the tree of the other.  Labels may change between the steps.
    """
    names = np.unique(block)
    inside = np.flatnonzero(block == names[0])
    across = len(names) > 1
    tree = CountTree(vectors, sizes, inside, percent)
    asking = np.flatnonzero(block != names[0]) if across else inside
    for start in range(0, len(asking), 256):
        pairs = list(tree.candidates(asking[start:start + 256]))
        one, other = (np.concatenate([pair[side] for pair in pairs] + [np.zeros(0, np.int64)]) for side in (0, 1))
        open_ones = (label[one] != label[other]) & (across | (one < other))
        yield one[open_ones], other[open_ones]


def connecting_links(sets: list[np.ndarray], vectors: np.ndarray, label: np.ndarray, block: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of labels of similar sets, each joining labels that the pairs before it leave apart."""
    sizes = np.array([len(x) for x in sets])
    distinct, places = np.unique(np.concatenate(sets), return_inverse=True)
    places = np.split(places, np.cumsum(sizes)[:-1])
    marked = np.zeros(len(distinct), bool)
    joined, found = label.copy(), []
    for one, other in tree_pairs(vectors, sizes, joined, block, percent):
        order = np.argsort(one, kind="stable")
        asking, starts = np.unique(one[order], return_index=True)
        for i, partners in zip(asking.tolist(), np.split(other[order], starts[1:]), strict=False):
            partners = partners[joined[partners] != joined[i]]
            if not len(partners):
                continue
            marked[places[i]] = True
            shared = np.add.reduceat(marked[np.concatenate([places[j] for j in partners.tolist()])], np.cumsum(sizes[partners]) - sizes[partners], dtype=np.int64)
            marked[places[i]] = False
            for j in partners[may_link(shared, sizes[i], sizes[partners], percent)].tolist():
                if joined[i] != joined[j]:
                    found.append((int(label[i]), int(label[j])))
                    joined[joined == joined[j]] = joined[i]
    return found


def similar_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 85, size: int = 4,
                  block_members: int = 4096, block_shingles: int = 4_000_000) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs``.

    Texts are linked if ``percent`` or more of the shingles of either are in both; a row's
    component is the smallest id reachable over links.  A text of fewer than ``size`` words is one
    shingle.  Null texts and texts without words have none and are linked with nothing.  Rows that
    repeat an id are judged by their own texts; very long texts count whole; other columns are
    ignored; an empty table stays empty.
    """
    rows = with_python(docs).select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            sets = text_sets(batch.column("text"), size)
            keys, owner = bundle_keys(sets, percent)
            ends = np.append(0, np.cumsum(np.bincount(owner, minlength=len(sets)))).astype(np.int32)
            keys = pa.array(keys[np.argsort(owner, kind="stable")].view(np.int64))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "text_hash": batch.column("text_hash"), "n_shingles": pa.array([len(x) for x in sets], pa.int64()),
                "name": pa.array(set_names(sets), pa.binary()), "keys": pa.ListArray.from_arrays(pa.array(ends), keys),
                "counts": pa.array([row.tobytes() for row in count_vectors(sets)], pa.binary())})

    sketched = saved(rows.mapInArrow(sketch, f"doc_id {id_type}, text_hash long, n_shingles long, name binary, keys array<long>, counts binary"), "shingle-sketches")
    nodes = saved(sketched.filter("name is not null").groupBy("name").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("first"), F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys"),
        F.first("counts").alias("counts")).select("name", "first.*", "n_shingles", "keys", "counts").withColumn(
        "node", F.monotonically_increasing_id()), "shingle-nodes")

    entries = nodes.select("node", F.explode("keys").alias("bundle"))
    shared = entries.groupBy("bundle").agg(F.min("node").alias("pivot"), F.count("*").alias("members")).filter("members > 1")
    groups = saved(entries.join(shared, "bundle").select("pivot", "node").distinct(), "pivot-groups")

    # Every node against the first one of each of its bundles.
    vectors = nodes.select("node", "n_shingles", "counts")
    sided = groups.filter("node != pivot").join(vectors.toDF("pivot", "pivot_size", "pivot_counts"), "pivot").join(vectors, "node")

    def within_bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.int32).reshape(-1, GROUPS) for c in ("pivot_counts", "counts"))
            sizes = (batch.column(c).to_numpy() for c in ("pivot_size", "n_shingles"))
            yield batch.select(["pivot", "node"]).filter(pa.array(may_link(np.minimum(one, other).sum(axis=1), *sizes, percent)))

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            sets = text_sets(batch.column("text"), size)
            same = pa.array([a == b for a, b in zip(set_names(sets), batch.column("name").to_pylist(), strict=True)])
            yield pa.RecordBatch.from_pydict({"node": batch.column("node"), "shingles": pa.array([x.tobytes() for x in sets], pa.binary())}).filter(same)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (batch.column(c).to_pylist() for c in ("pivot_shingles", "shingles"))
            yield batch.select(["pivot", "node"]).filter(pa.array([
                linked(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), percent) for a, b in zip(one, other, strict=True)], pa.bool_()))

    def full_sets(asked: DataFrame) -> DataFrame:
        """``node, shingles`` of the asked nodes, made anew from the texts that they stand for."""
        firsts = nodes.join(asked.distinct(), "node", "left_semi").select("node", "name", F.col("doc_id").alias("first_id"), F.col("text_hash").alias("first_hash"))
        found = rows.join(firsts, F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("text_hash") == F.col("first_hash")))
        return saved(found.select("node", "name", "text").mapInArrow(shingle, "node long, shingles binary").dropDuplicates(["node"]), "shingle-sets")

    possible = saved(sided.mapInArrow(within_bound, "pivot long, node long"), "possible-links")
    sets = full_sets(possible.select("node").unionByName(possible.select(F.col("pivot").alias("node"))))
    stars = possible.join(sets.toDF("pivot", "pivot_shingles"), "pivot").join(sets, "node").mapInArrow(verify, "pivot long, node long")
    stars_of = saved(components(stars, "pivot", "node"), "stars")

    # Groups of more than two nodes, as the pair of a smaller one has been compared.
    labelled = groups.join(stars_of, "node", "left").withColumn("label", F.coalesce("root", "node")).drop("root").join(vectors, "node")
    unsettled = labelled.groupBy("pivot").agg(
        F.min("label").alias("least"), F.max("label").alias("most"), F.count("*").alias("members"), F.sum("n_shingles").alias("volume")).filter(
        "members > 2 and least != most").select("pivot", F.greatest(
            F.ceil(F.col("members") / block_members), F.ceil(F.col("volume") / block_shingles)).cast("int").alias("blocks"))
    dealt = labelled.join(unsettled, "pivot").withColumns(
        {"block": F.pmod(F.xxhash64("node"), "blocks").cast("int"), "other": F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))}).select(
        "pivot", "node", "label", "n_shingles", "counts", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def group_vectors(group: pa.Table) -> np.ndarray:
        return np.frombuffer(b"".join(group.column("counts").to_pylist()), np.int32).reshape(-1, GROUPS)

    def search(group: pa.Table) -> pa.Table:
        sizes, label, block = (group.column(c).to_numpy() for c in ("n_shingles", "label", "block"))
        paired = np.zeros(len(label), bool)
        for one, other in tree_pairs(group_vectors(group), sizes, label, block, percent):
            paired[one] = paired[other] = True
        return group.filter(pa.array(paired))

    def connect(group: pa.Table) -> pa.Table:
        own = [np.frombuffer(x, np.uint64) for x in group.column("shingles").to_pylist()]
        label, block = (group.column(c).to_numpy() for c in ("label", "block"))
        found = np.array(connecting_links(own, group_vectors(group), label, block, percent), np.int64).reshape(-1, 2)
        return pa.table({"one": found[:, 0], "other": found[:, 1]})

    searched = saved(dealt.groupBy("pivot", "low", "high").applyInArrow(search, dealt.schema), "searched-groups")
    left = searched.join(full_sets(searched.select("node")), "node").groupBy("pivot", "low", "high").applyInArrow(connect, "one long, other long")
    later = components(left, "one", "other")
    roots = nodes.select("node", "name", "doc_id").join(stars_of, "node", "left").withColumn("label", F.coalesce("root", "node")).drop("root").join(
        later.select(F.col("node").alias("label"), "root"), "label", "left").select("name", "doc_id", F.coalesce("root", "label").alias("root"))
    roots = saved(roots, "shingle-roots")
    smallest = roots.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = roots.join(smallest, "root").select("name", "component_id")
    return sketched.select("doc_id", "n_shingles", "name").join(named, "name", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the smallest id among the documents that share 85 % of its four-word shingles, and theirs."""
    return similar_texts(read(spark, tables_dir, "documents"))
