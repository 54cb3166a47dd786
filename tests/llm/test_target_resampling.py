import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from rillet.llm.target_resampling import resample_to_target, target_sample_report


def features(text, longest):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def brute(docs, target, longest=1, percent=10, least_words=20, buckets=10_000, seed=2024):
    """Every row's result, one text after the other."""
    counts = []
    for texts in (target, [text for _, text in docs]):
        counts.append(Counter(crc32(f.encode()) % buckets for text in texts for f in features(text, longest)[1]))
    t, s = counts
    of_t, of_s = sum(t.values()) + buckets, sum(s.values()) + buckets
    out, able = [], []
    for doc_id, text in docs:
        n_words, found = features(text, longest)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * of_s / ((s[b] + 1) * of_t))) for b in (crc32(f.encode()) % buckets for f in found))
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([doc_id, len(found), weight, score, None])
        if n_words >= least_words:
            able.append(out[-1])
    for rank, row in enumerate(sorted(able, key=lambda r: (-r[3], r[0]))[:len(able) * percent // 100], 1):
        row[4] = rank
    return sorted(out, key=str)


def got(frame):
    assert frame.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    return sorted(([*r] for r in frame.collect()), key=str)


@pytest.mark.parametrize("longest", [1, 3])
def test_equals_plain_counting(spark, longest):
    # Made-up texts: words with signs, other scripts, separators at the ends, and one very long text.
    draw = random.Random(5)
    words = ["Alpha", "beta-2", "été", "gamma", "ÉTÉ", "x", "漢字", "delta,", "\x00nul", "1234"]
    rows = [(i, draw.choice(["", " ", "--"]) + " ".join(draw.choices(words, k=draw.randint(0, 60)))) for i in range(300)]
    rows += [(900, None), (901, ""), (902, " ,. "), (903, "word " * 200_000), (904, rows[7][1]), (904, rows[7][1])]
    target = ["alpha beta gamma alpha", None, "", "x x x été"]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, rank int")
    result = resample_to_target(docs, spark.createDataFrame([(x,) for x in target], "text string"), longest=longest, percent=30)
    assert got(result) == brute(rows, target, longest, percent=30)


def test_given_documents(spark, sf001, odd):
    for folder in (sf001, odd):
        docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
        target = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
        assert got(target_sample_report(spark, folder)) == brute(docs, target)


def test_empty_tables_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (3, "c")], "doc_id long, text string")
    assert resample_to_target(docs.limit(0), docs).count() == 0
    rows = resample_to_target(docs, docs.limit(0), percent=100, least_words=1).collect()
    assert sorted(r["rank"] for r in rows) == [1, 2, 3] and all(r.score is not None for r in rows)
