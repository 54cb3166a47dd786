import hashlib
import random

from rillet.llm.exact_duplicates import drop_exact_duplicates, exact_duplicate_report, exact_duplicates

# Texts made up for the tests: copies, nulls, a shared prefix and a very long text.
LONG = "word " * 60_000
ROWS = [(1, "a copy"), (2, "a copy"), (9, "a copy"), (3, "single"), (4, None), (5, ""), (6, LONG), (7, LONG + "x"),
        (8, LONG), (10, "same id"), (10, "same id"), (11, "single "), (12, "twice"), (12, "other")]


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(text or "", []).append(doc_id)
    return sorted((d, max(groups[t or ""]), len(groups[t or ""])) for d, t in rows)


def test_groups_of_equal_texts(spark):
    docs = spark.createDataFrame([(*r, "x") for r in ROWS], "doc_id long, text string, kept string")
    got = exact_duplicates(docs).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in got) == expected(ROWS)
    assert sum(r.kept for r in got) == len({t or "" for _, t in ROWS})
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_dropping_keeps_one_row_of_each_text(spark):
    docs = spark.createDataFrame([(*r, "x") for r in ROWS], "doc_id long, text string, kept string")
    left = drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id, r.text or "") for r in left.collect()) == sorted(
        {(max(d for d, u in ROWS if (u or "") == (t or "")), t or "") for _, t in ROWS})


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact_duplicates(docs).count() == 0
    assert drop_exact_duplicates(docs).count() == 0


def test_random_texts(spark):
    draw = random.Random(3)
    rows = [(i, draw.choice("ab") * draw.randint(0, 4)) for i in range(300)]
    got = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in got) == expected(rows)


def test_odd_documents(spark, odd):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    got = exact_duplicate_report(spark, odd).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in got) == expected(docs)
    texts = dict(docs)
    assert all(r.text_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest() for r in got)
