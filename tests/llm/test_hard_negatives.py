import math
import random

import pytest

from rillet.llm.hard_negatives import hard_negatives


def brute(rows, is_anchor, scale=256.0):
    """Every anchor against every row, one product after the other."""
    usable = {}
    for vec_id, vector, label in rows:
        if None in (vec_id, vector, label) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        usable[vec_id, label] = [math.floor(scale * x) for x in vector]
    out = []
    for (anchor, label), own in usable.items():
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(own, other, strict=False)), i, kind) for (i, kind), other in usable.items() if i != anchor)
        for minus, positive, _ in [x for x in scored if x[2] == label][:5]:
            top = -minus
            fits = [(i, -s) for s, i, kind in scored if kind != label and 80 * top <= -100 * s <= 100 * top]
            out += [(anchor, positive, rank, i, top, s) for rank, (i, s) in enumerate(fits[:5], 1)]
    return sorted(out)


# Vectors made up for the tests: near copies around a few directions, and odd rows.
def made_up(seed, size, width=6):
    draw = random.Random(seed)
    middles = [[draw.gauss(0, 1) for _ in range(width)] for _ in range(5)]
    rows = [(i, [x + draw.gauss(0, 0.3) for x in draw.choice(middles)], draw.randrange(4)) for i in range(size)]
    rows += [(1000, rows[3][1], 2), (1001, rows[3][1], 1), (1002, [0.0] * width, 1), (1010, [0.0] * width, 2), (1003, None, 1), (1004, [1.0] * width, None),
             (1005, [float("nan")] * width, 1), (1006, [None] * width, 1), (1007, [float("inf")] * width, 1), (1008, [], 3),
             (1009, [2.0], 3), (None, [1.0] * width, 3), (1020, [1.0] * width, 77), (5, rows[5][1], rows[5][2])]
    draw.shuffle(rows)
    return rows


@pytest.mark.parametrize("shard_rows", [8192, 40])
def test_equals_all_products(spark, shard_rows):
    rows = made_up(3, 300)
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, label int, rank int")
    found = hard_negatives(table, table.filter("vec_id % 10 = 0"), shard_rows=shard_rows)
    got = sorted(tuple(r) for r in found.collect())
    assert got == brute(rows, lambda i: i % 10 == 0) and len(got) > 300


def test_large_components_and_empty_tables(spark):
    rows = [(i, [float(2**18 + i), -1.0 * i], i % 2) for i in range(20)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert sorted(tuple(r) for r in hard_negatives(table, table).collect()) == brute(rows, lambda i: True)
    assert hard_negatives(table.limit(0), table.limit(0)).count() == 0
    assert hard_negatives(table, table.limit(0)).count() == 0
