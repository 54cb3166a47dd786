import random
import re

import numpy as np
import pytest

from rillet.llm.shingle_join import CountTree, bundle_keys, connecting_links, count_vectors, similar_text_report, similar_texts


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def brute(rows, percent=85):
    """Component and set size per row, by comparing all pairs."""
    sets = [shingles(text) for _, text in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root[find(i)] = find(j)
    first = {}
    for i, (doc_id, _) in enumerate(rows):
        first[find(i)] = min(doc_id, first.get(find(i), doc_id))
    return sorted((doc_id, len(sets[i]), first[find(i)]) for i, (doc_id, _) in enumerate(rows))


def got(frame):
    return sorted((r.doc_id, r.n_shingles, r.component_id) for r in frame.collect())


# Texts made up for the tests: chains of near copies with more and more words replaced.
def made_up(seed):
    draw = random.Random(seed)
    rows = [(900, None), (901, ""), (902, " \n"), (903, "one two"), (904, "One  two"), (905, "two one"), (906, "word " * 30_000)]
    for family in range(10):
        words = [f"w{draw.randint(0, 5000)}" for _ in range(draw.choice([9, 14, 40, 150, 400]))]
        for copy in range(15):
            rows.append((family * 50 + copy, " ".join(words)))
            for _ in range(draw.choice([0, 1, 1, 2]) * (1 + len(words) // 120)):
                words[draw.randrange(len(words))] = f"x{draw.randint(0, 5000)}"
    draw.shuffle(rows)
    return rows


@pytest.mark.parametrize("block_members", [4096, 3])
def test_equals_all_pairs(spark, block_members):
    rows = made_up(4)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, node string")
    assert got(similar_texts(docs, block_members=block_members)) == brute(rows)


def test_given_documents(spark, odd, sf001):
    for folder in (odd, sf001):
        rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
        assert got(similar_text_report(spark, folder)) == brute(rows)


def test_empty_table_and_repeated_ids(spark):
    assert similar_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (1, "g h i j k l"), (2, "g h i j k l")]
    assert got(similar_texts(spark.createDataFrame(rows, "doc_id long, text string"))) == [(1, 3, 1)] * 3 + [(2, 3, 1)]


def altered(draw, own, changes):
    """A copy of a set with elements removed and others added."""
    kept = draw.permutation(own)[changes // 2:]
    return np.unique(np.append(kept, draw.integers(0, 2**64, changes - changes // 2, dtype=np.uint64)))


def test_similar_sets_share_a_key():
    draw = np.random.default_rng(1)
    for size in [*range(5, 60), 100, 333, 1000] * 12:
        one = np.unique(draw.integers(0, 2**64, size, dtype=np.uint64))
        other = altered(draw, one, int(draw.integers(1, 2 + size * 16 // 100)))
        common = len(np.intersect1d(one, other))
        if common < len(one) + len(other) - common and 100 * common >= 85 * (len(one) + len(other) - common):
            keys, owner = bundle_keys([one, other], 85)
            assert len(np.intersect1d(keys[owner == 0], keys[owner == 1]))


def test_tree_finds_all_pairs_within_the_bound_and_skips_others():
    draw = np.random.default_rng(2)
    middles = [np.unique(draw.integers(0, 2**64, size, dtype=np.uint64)) for size in (30, 90, 91, 300, 900)]
    sets = [altered(draw, own, int(draw.integers(0, len(own) // 8))) for own in middles * 30]
    vectors, sizes = count_vectors(sets), np.array([len(x) for x in sets])
    tree = CountTree(vectors, sizes, np.arange(len(sets)), 85)
    found = {(i, j) for one, other in tree.candidates(np.arange(len(sets))) for i, j in zip(one.tolist(), other.tolist(), strict=True)}
    bound = np.minimum(vectors[:, None], vectors).sum(axis=2)
    assert found == {(i, j) for i in range(len(sets)) for j in range(len(sets)) if 185 * bound[i, j] >= 85 * (sizes[i] + sizes[j])}
    assert len(found) < len(sets) ** 2 / 3


def test_a_group_gives_fewer_links_than_sets():
    draw = np.random.default_rng(3)
    middles = [np.unique(draw.integers(0, 2**64, size, dtype=np.uint64)) for size in (60, 200)]
    sets = [altered(draw, own, len(own) // 12) for own in middles * 150]
    found = connecting_links(sets, count_vectors(sets), np.arange(len(sets)), np.zeros(len(sets), int), 85)
    root = list(range(len(sets)))
    for one, other in found:
        root = [root[one] if r == root[other] else r for r in root]
    linked = [(i, j) for i in range(len(sets)) for j in range(i)
              if 185 * len(np.intersect1d(sets[i], sets[j])) >= 85 * (len(sets[i]) + len(sets[j]))]
    assert len(linked) > 10 * len(sets)
    assert all(root[i] == root[j] for i, j in linked)
    assert len(found) == len(sets) - len(set(root))
