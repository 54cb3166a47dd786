import random
import re

import pytest

from rillet.llm.components import components
from rillet.llm.near_duplicates import near_duplicate_report, near_duplicates


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(rows):
    """Component and set size per row, by comparing all pairs."""
    sets = [shingles(text) for _, text in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                root[find(i)] = find(j)
    first = {}
    for i, (doc_id, _) in enumerate(rows):
        first[find(i)] = min(doc_id, first.get(find(i), doc_id))
    return sorted((doc_id, len(sets[i]), first[find(i)]) for i, (doc_id, _) in enumerate(rows))


def got(frame):
    rows = frame.collect()
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    return sorted((r.doc_id, r.n_shingles, r.component_id) for r in rows)


# Texts made up for the tests: chains of near copies with more and more words replaced.
def made_up(seed):
    draw = random.Random(seed)
    rows = [(900, None), (901, ""), (902, " \n"), (903, "one two"), (904, "One  two"), (905, "two one"), (906, "word " * 30_000)]
    for family in range(8):
        words = [f"w{draw.randint(0, 5000)}" for _ in range(draw.choice([6, 40, 150]))]
        for copy in range(12):
            rows.append((family * 50 + copy, " ".join(words)))
            for _ in range(draw.choice([0, 0, 1, 1, 2])):
                words[draw.randrange(len(words))] = f"x{draw.randint(0, 5000)}"
    draw.shuffle(rows)
    return rows


@pytest.mark.parametrize("block_shingles", [4_000_000, 300])
def test_equals_all_pairs(spark, block_shingles):
    rows = made_up(4)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, node string")
    assert got(near_duplicates(docs, block_shingles=block_shingles)) == brute(rows)


def test_odd_documents(spark, odd):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    assert got(near_duplicate_report(spark, odd)) == brute(rows)


def test_empty_table_and_repeated_ids(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (1, "g h i j k l"), (2, "g h i j k l")]
    assert got(near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))) == [(1, 2, 1)] * 3 + [(2, 2, 1)]


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(1, 30)] + [(5, 5)]
    rows = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {(r.node, r.root) for r in rows} == {(i, 100) for i in range(100, 141)} | {(i, 1) for i in range(1, 30)}
