import hashlib
import random

import numpy as np

from rillet.llm.repeated_passages import remove_repeats, repeated_passage_report, sorted_suffixes


def brute_rows(rows, length=50):
    """What each row keeps, by looking up every 50-byte string among all documents."""
    holders = {}
    for doc_id, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            holders[data[i:i + length]] = min(doc_id, holders.get(data[i:i + length], doc_id))
    out = []
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if holders[data[i:i + length]] < doc_id:
                gone[i:i + length] = b"\1" * length
        spans = sum(1 for i, x in enumerate(gone) if x and not (i and gone[i - 1]))
        out.append((len(data), sum(gone), spans, bytes(x for x, g in zip(data, gone, strict=True) if not g)))
    return out


def brute(rows):
    return dict(zip((doc_id for doc_id, _ in rows), brute_rows(rows), strict=True))


def test_suffix_order(tmp_path):
    draw = np.random.default_rng(3)
    for letters, size in [(2, 3000), (1, 200), (200, 2000), (3, 1), (4, 5000)]:
        text = draw.integers(0, letters, size).astype(np.uint8)
        data = text.tobytes()
        order = sorted_suffixes(text, str(tmp_path)).tolist()
        assert sorted(order) == list(range(size))
        prefixes = [data[i:i + 50] for i in order if i + 50 <= size]
        assert prefixes == sorted(prefixes)


def test_equals_brute_force(spark):
    draw = random.Random(8)
    words = ["the", "of", "añb", "x", "\0", "漢字", "lorem", "zz"]
    passages = [" ".join(draw.choice(words) for _ in range(draw.randint(10, 60))) for _ in range(12)]
    # Texts made up for the test: shared passages, cut and joined at random places.
    rows = [(1000, None), (1001, ""), (1002, "a" * 5000), (1003, "a" * 300 + "b"), (1004, passages[0][:70])]
    for i in range(150):
        parts = [draw.choice(passages)[draw.randint(0, 9):][:draw.randint(20, 400)] for _ in range(draw.randint(0, 4))]
        rows.append((i * 7 % 151, "|".join([str(draw.random()), *parts])))
    got = remove_repeats(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, kept string").repartition(5)).collect()
    want = brute(rows)
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == want[r.doc_id], r.doc_id


def test_odd_documents(spark, odd):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    want = brute(rows)
    got = repeated_passage_report(spark, odd).collect()
    assert len(got) == len(rows)
    for r in got:
        n_bytes, removed, spans, kept = want[r.doc_id]
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (n_bytes, removed, spans, hashlib.sha256(kept).hexdigest())


def test_passages_repeated_within_a_later_document(spark):
    draw = random.Random(9)

    def letters(size):
        return "".join(draw.choice("abcdefghij ") for _ in range(size))

    # Made-up texts: a later document holds a passage of a smaller one several times, in surroundings of its own.
    rows = []
    for i in range(0, 60, 2):
        shared, before, after = letters(50 + i), letters(40), letters(40)
        rows += [(i, letters(60) + shared + letters(60)), (i + 1, letters(i) + (before + shared + after) * (2 + i % 3))]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    want = brute(rows)
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == want[r.doc_id], r.doc_id


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_rows_with_one_id_are_one_document(spark):
    text = "made up words " * 20
    rows = [(1, text), (2, text), (2, text + "!"), (None, text), (3, text)]
    got = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == [(0, 0), (1, 0), (2, 280), (2, 280), (3, 280)]

    draw = random.Random(10)
    passages = ["".join(draw.choice("abcdefghij ") for _ in range(draw.randint(50, 200))) for _ in range(10)]
    # Made-up texts, several for most ids, and some rows twice.
    rows = [(i % 25, "|".join([str(draw.random()), *draw.choices(passages, k=draw.randint(0, 3))])) for i in range(60)]
    rows += rows[::4]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    want = [(doc_id, *found) for (doc_id, _), found in zip(rows, brute_rows(rows), strict=True)]
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == sorted(want)


def test_short_texts_in_separate_tasks(spark):
    # Made-up texts whose anchors lie near their ends, each in a task of its own.
    rows = [(i, f"{'abcdefgh'[i]} the same forty letters and a few more of them to repeat {'ijklmnop'[i] * i}") for i in range(8)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(8, "doc_id")).collect()
    want = brute(rows)
    assert all((r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == want[r.doc_id] for r in got)
