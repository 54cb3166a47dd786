import hashlib
import random
import re

import pytest

from rillet.llm.decontaminate import contamination_report, find_passages, remove_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items, window=10):
    """Hit words and items by comparing every window with every position."""
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        theirs = words(passage)
        size = min(window, len(theirs))
        windows = {tuple(theirs[i:i + size]) for i in range(len(theirs) - size + 1)} if size else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(item))
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("per_pass", [500_000, 20])
def test_equals_brute_force(spark, per_pass):
    draw = random.Random(5)
    text = lambda n, letters: " ".join(draw.choice(letters) for _ in range(n))
    items = [(i, text(draw.choice([0, 1, 2, 3, 5, 8, 14]), "abcé")) for i in range(3, 15)] + [(99, None), (98, "B; a!B,c")]
    docs = [(i, text(draw.randint(0, 60), "abcdé")) for i in range(80)] + [(100, None), (101, ""), (102, "x" * 50_000)]
    found = find_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                          spark.createDataFrame(items, "item_id long, text string"), window=4, words_per_pass=per_pass)
    for row in found.collect():
        hit = set().union(*[range(s.first_word, s.after_word) for s in row["spans"]], set())
        assert (row.n_words, len(hit), sorted(set(row["items"]))) == brute(row.text, items, 4)


def test_report_on_odd_documents(spark, odd):
    items = [tuple(r) for r in spark.read.parquet(f"{odd}/benchmark.parquet").select("item_id", "text").collect()]
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    for row in contamination_report(spark, odd).collect():
        n_words, n_hit, found = brute(texts[row.doc_id], items)
        digest = hashlib.sha256(",".join(found).encode()).hexdigest()
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256, row.contaminated) == (
            n_words, n_hit, len(found), digest, n_hit > 0)


def test_removal_cuts_passages_and_drops_covered_texts(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    around = " ".join(f"w{i}é" for i in range(30))
    docs = spark.createDataFrame(
        [(1, f"{around} {passage.upper()}! {around}", 7), (2, passage, 8), (3, around, 9), (4, None, 1), (5, "", None)],
        "doc_id long, text string, spans int")
    left = remove_passages(docs, spark.createDataFrame([(1, passage)], "item_id long, text string"))
    assert left.columns == docs.columns
    assert {tuple(r) for r in left.collect()} == {(1, f"{around} ! {around}", 7), (3, around, 9), (4, None, 1), (5, "", None)}


def test_no_items_and_no_texts(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert [r.n_words for r in find_passages(docs, none).collect()] == [2]
    assert find_passages(docs.limit(0), none).count() == 0
