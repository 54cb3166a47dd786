import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute
from rillet.operators import lines, sequences
from rillet.plans import markers
from rillet.sources.tables import LINES, PAYMENTS, load

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
T0_US = brute.us(T0)


def pay_frame(spark, rows):
    """rows: (account, seconds, amount); seq is the position."""
    return spark.createDataFrame(
        [(i, a, T0 + dt.timedelta(seconds=t), float(m)) for i, (a, t, m) in enumerate(rows)], PAYMENTS)


FRAUD_CASES = {
    1: ([(0, 0.5), (30, 600)], [30], [30]),
    2: ([(0, 0.5), (10, 20), (20, 600)], [], []),
    3: ([(0, 1.0), (10, 600)], [], []),
    4: ([(0, 0.99), (10, 500)], [], []),
    5: ([(0, 0.5), (61, 600)], [61], []),
    6: ([(0, 0.5), (50, 0.2), (100, 600)], [100], [100]),
    7: ([(0, 0.5), (60, 600), (70, 700)], [60], [60]),
    8: ([(0, -5), (5, 501)], [5], [5]),
}


@pytest.mark.parametrize("rows_per_bucket", [1, 1000])
def test_fraud_golden(spark, rows_per_bucket):
    rows = sorted(((a, t, m) for a, (seq, _, _) in FRAUD_CASES.items() for t, m in seq), key=lambda r: r[1])
    df = pay_frame(spark, rows)
    plain = sequences.fraud_alerts(df, rows_per_bucket=rows_per_bucket).collect()
    timed = sequences.timed_fraud_alerts(df, rows_per_bucket=rows_per_bucket).collect()
    for a, (_, w2, w3) in FRAUD_CASES.items():
        assert sorted(int((r.ts.replace(tzinfo=dt.timezone.utc) - T0).total_seconds()) for r in plain if r.account_id == a) == w2
        assert sorted(int((r.ts.replace(tzinfo=dt.timezone.utc) - T0).total_seconds()) for r in timed if r.account_id == a) == w3


def marker_frame(spark, rows):
    """rows: (key, seconds, marker)."""
    return spark.createDataFrame(
        [(i, T0 + dt.timedelta(seconds=t), f"{k},{m}") for i, (k, t, m) in enumerate(rows)], LINES)


DURATION_CASES = {
    "a": ([(0, "START"), (5, "END")], [5000], [5000]),
    "b": ([(0, "START"), (3, "START"), (10, "END")], [7000], [7000]),
    "c": ([(0, "END")], [], []),
    "d": ([(0, "START"), (1, "PING"), (2, "END"), (3, "END")], [2000], [2000]),
    "e": ([(0, "start"), (1, "END")], [], []),
    "f": ([(0, "START"), (14401, "END")], [14401000], []),
    "g": ([(0, "START"), (14400, "END")], [14400000], [14400000]),
    "h": ([(0, "START"), (0, "END")], [0], [0]),
}


@pytest.mark.parametrize("rows_per_bucket", [1, 1000])
def test_durations_golden(spark, rows_per_bucket):
    rows = sorted(((k, t, m) for k, (seq, _, _) in DURATION_CASES.items() for t, m in seq), key=lambda r: r[1])
    parsed = lines.parse_markers(marker_frame(spark, rows))
    plain = sequences.durations(parsed, rows_per_bucket=rows_per_bucket).collect()
    timed = sequences.durations(parsed, timeout="4 hours", rows_per_bucket=rows_per_bucket).collect()
    for k, (_, w4, w5) in DURATION_CASES.items():
        assert sorted(r.duration_ms for r in plain if r.key == k) == w4
        assert sorted(r.duration_ms for r in timed if r.key == k) == w5


@pytest.mark.parametrize("rows_per_bucket", [50, 1_000_000])
@pytest.mark.parametrize("table", ["odd", "sf001"])
def test_payments_match_brute(spark, request, table, rows_per_bucket):
    d = request.getfixturevalue(table)
    pay = brute.rows(d, "payments")
    p = load(spark, d, "payments")
    got = sequences.fraud_alerts(p, rows_per_bucket=rows_per_bucket)
    assert brute.same(brute.collect(got), brute.fraud(pay))
    got = sequences.timed_fraud_alerts(p, rows_per_bucket=rows_per_bucket)
    assert brute.same(brute.collect(got), brute.fraud(pay, within_us=60_000_000))
    got = sequences.running_sum(p.select("seq", "ts", "amount"), "amount", ["ts", "seq"], rows_per_bucket=rows_per_bucket)
    assert brute.same(brute.collect(got.select("seq", "ts", "amount", "running_total")), brute.running_sum(pay))
    got = sequences.running_sum(p, "amount", ["ts", "seq"], keys=["account_id"], rows_per_bucket=rows_per_bucket)
    assert brute.same(brute.collect(got.select("account_id", "seq", "ts", "amount", "running_total")),
                      brute.running_sum_by_account(pay))


@pytest.mark.parametrize("rows_per_bucket", [20, 1_000_000])
@pytest.mark.parametrize("table", ["odd", "sf001"])
def test_markers_match_brute(spark, request, table, rows_per_bucket):
    d = request.getfixturevalue(table)
    ml = brute.rows(d, "marker_lines")
    assert brute.same(brute.collect(markers.parse_markers(spark, d)), brute.parse_markers(ml))
    parsed = lines.parse_markers(load(spark, d, "marker_lines"))
    assert brute.same(brute.collect(sequences.durations(parsed, rows_per_bucket=rows_per_bucket)), brute.durations(ml))
    got = sequences.durations(parsed, timeout="4 hours", rows_per_bucket=rows_per_bucket)
    assert brute.same(brute.collect(got), brute.durations(ml, timeout_us=14_400_000_000))


def test_myfloor_in_any_session_zone(spark):
    from rillet.functions.time import register_functions
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        register_functions(spark)
        got = spark.sql("SELECT unix_micros(MYFLOOR(timestamp'2024-01-01 10:59:59.999Z')) AS u").first().u
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == brute.us(dt.datetime(2024, 1, 1, 10, tzinfo=dt.timezone.utc))


events = st.lists(st.tuples(st.integers(0, 2), st.integers(0, 40), st.sampled_from([-1.0, 0.5, 1.0, 20.0, 500.0, 600.0])),
                  min_size=1, max_size=30)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events, st.sampled_from([1, 3, 1000]))
def test_fraud_property(spark, rows, rows_per_bucket):
    df = pay_frame(spark, rows)
    pay = [{"seq": i, "account_id": a, "ts": T0_US + t * 1_000_000, "amount": m} for i, (a, t, m) in enumerate(rows)]
    assert brute.same(brute.collect(sequences.fraud_alerts(df, rows_per_bucket=rows_per_bucket)), brute.fraud(pay))
    got = sequences.timed_fraud_alerts(df, within="10 seconds", rows_per_bucket=rows_per_bucket)
    assert brute.same(brute.collect(got), brute.fraud(pay, within_us=10_000_000))
    got = sequences.running_sum(df, "amount", ["ts", "seq"], keys=["account_id"], rows_per_bucket=rows_per_bucket)
    assert brute.same(brute.collect(got.select("account_id", "seq", "ts", "amount", "running_total")),
                      brute.running_sum_by_account(pay))


marks = st.lists(st.tuples(st.sampled_from(["k1", "k2"]), st.integers(0, 30), st.sampled_from(["START", "END", "PING"])),
                 min_size=1, max_size=30)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(marks, st.sampled_from([1, 4, 1000]))
def test_durations_property(spark, rows, rows_per_bucket):
    df = marker_frame(spark, rows)
    ml = [{"line_id": i, "arrival_ts": T0_US + t * 1_000_000, "value": f"{k},{m}"} for i, (k, t, m) in enumerate(rows)]
    parsed = lines.parse_markers(df)
    assert brute.same(brute.collect(sequences.durations(parsed, rows_per_bucket=rows_per_bucket)), brute.durations(ml))
    got = sequences.durations(parsed, timeout="10 seconds", rows_per_bucket=rows_per_bucket)
    assert brute.same(brute.collect(got), brute.durations(ml, timeout_us=10_000_000))


def test_window_is_split_for_hot_keys(spark, odd):
    p = load(spark, odd, "payments")
    plan = sequences.fraud_alerts(p, rows_per_bucket=100)._jdf.queryExecution().executedPlan().toString()
    assert "_bucket" in plan and "BroadcastHashJoin" in plan


def test_hot_key_buckets_bound_the_window_partitions(spark):
    # One account holds a third of the rows; with the split no window partition holds
    # much more than the bucket size.
    rows = [(0 if i % 3 == 0 else 1 + i % 50, i, 1.0) for i in range(3000)]
    df = pay_frame(spark, rows)
    from rillet.operators import ordered
    b = ordered.with_buckets(df, ["account_id"], "ts", rows_per_bucket=100)
    assert b.split
    biggest = b.df.groupBy("account_id", ordered.BUCKET).count().agg(F.max("count")).first()[0]
    assert biggest <= 200
    untouched = b.df.filter(F.col("account_id") != 0).select(ordered.BUCKET).distinct().collect()
    assert [r[0] for r in untouched] == [0]


def test_a_stray_date_and_a_burst_keep_buckets_small(spark):
    from rillet.operators import ordered

    # Made-up times in seconds: one from 1970, a burst of 1,000 within a second, the rest spread out.
    times = [0.0, *[1.7e9 + i / 1000 for i in range(1000)], *[1.7e9 + 60 * i for i in range(1, 2000)]]
    df = spark.createDataFrame([(1, t) for t in times], "k long, s double").select("k", F.timestamp_seconds("s").alias("ts"))
    for keys in (["k"], []):
        b = ordered.with_buckets(df, keys, "ts", rows_per_bucket=100)
        sizes = [r["count"] for r in b.df.groupBy(ordered.BUCKET).count().collect()]
        assert max(sizes) <= 200 and sum(sizes) == 3000
        spans = b.df.groupBy(ordered.BUCKET).agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")).orderBy(ordered.BUCKET).collect()
        assert all(x.hi < y.lo for x, y in zip(spans, spans[1:]))


def test_a_key_of_more_than_a_thousand_buckets_is_split_twice(spark):
    from rillet.operators import ordered

    df = pay_frame(spark, [(1, i * i // 50, 1.0 + i % 7) for i in range(12_000)] + [(2, i, 1.0) for i in range(4)])
    for keys in (["account_id"], []):
        b = ordered.with_buckets(df, keys, "ts", rows_per_bucket=5)
        sizes = [r["count"] for r in b.df.groupBy(*keys, ordered.BUCKET).count().collect()]
        # Early rows share few instants, and rows of one instant stay together.
        assert len(sizes) > 1500 and max(sizes) <= 15 and sum(sizes) == 12_004
        spans = b.df.filter("account_id = 1").groupBy(ordered.BUCKET).agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")).orderBy(ordered.BUCKET).collect()
        assert all(x.hi < y.lo for x, y in zip(spans, spans[1:]))


@pytest.mark.parametrize("keys", [["account_id"], []])
def test_splitting_twice_changes_no_result(spark, odd, monkeypatch, keys):
    from rillet.operators import ordered

    p = load(spark, odd, "payments").filter("account_id is not null and amount is not null").withColumn("amount", F.round(F.col("amount") * 100).cast("long"))
    steps = {
        "total": lambda n: ordered.running_total(p, keys, ["ts", "seq"], "amount", rows_per_bucket=n),
        "previous": lambda n: ordered.with_previous(p, keys, ["ts", "seq"], ["ts", "seq"], rows_per_bucket=n),
        "sessions": lambda n: ordered.sessions(p, keys, "ts", "10 minutes", rows_per_bucket=n),
    }
    whole = {name: step(10**6) for name, step in steps.items()}
    monkeypatch.setattr(ordered, "MOST_BUCKETS", 6)
    for name, step in steps.items():
        split = step(20).select(whole[name].columns)
        assert split.exceptAll(whole[name]).isEmpty() and whole[name].exceptAll(split).isEmpty(), name


def test_sessions_group_by_no_border_list(spark, odd):
    from rillet.operators import ordered

    plan = ordered.sessions(load(spark, odd, "payments"), ["account_id"], "ts", "10 minutes", rows_per_bucket=50)
    groupings = [line for line in plan._jdf.queryExecution().optimizedPlan().toString().splitlines() if "session_window" in line and "Aggregate" in line]
    assert groupings and not any("_cuts" in line for line in groupings)


def test_bucket_of_a_time_is_found_without_looking_at_every_border(spark):
    from bisect import bisect_right

    from pyspark.sql import functions as F

    from rillet.operators.ordered import MOST_BUCKETS, borders_passed

    for borders in ([], [5], [3 * i for i in range(MOST_BUCKETS - 1)]):
        found = spark.range(-2, 3 * MOST_BUCKETS).select("id", borders_passed(F.lit(borders).cast("array<bigint>"), F.col("id")).alias("n"))
        assert all(r.n == bisect_right(borders, r.id) for r in found.collect())
        assert "filter(" not in found._jdf.queryExecution().analyzed().toString()
