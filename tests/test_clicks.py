import datetime as dt

import pytest
from pyspark.sql import functions as F

import brute
from rillet.operators import lines, windows
from rillet.plans import clicks
from rillet.sources.tables import LINES, load

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def frame(spark, values):
    return spark.createDataFrame([(i, T0 + dt.timedelta(seconds=t), v) for i, (t, v) in enumerate(values)], LINES)


def test_parse_golden(spark):
    vals = ["a,b", "a,b,", "a, b", ",b", "a,", "a,b,c", "START", "", ","]
    df = frame(spark, [(0, v) for v in vals])
    got = sorted((r.line_id, r.user_id, r.article_id) for r in lines.parse_clicks(df).collect())
    assert got == [(0, "a", "b"), (1, "a", "b"), (2, "a", " b"), (3, "", "b")]
    markers = sorted((r.line_id, r.key, r.marker) for r in lines.parse_markers(df).collect())
    assert markers == [(0, "a", "b"), (1, "a", "b"), (2, "a", " b"), (3, "", "b"), (4, "-1", "a"),
                       (5, "-1", "a"), (6, "-1", "START"), (7, "-1", "")]


def test_click_windows_golden(spark):
    df = frame(spark, [(0, "u1,x"), (4, "u1,y"), (5, "u2,x"), (10, "u1,x")])
    c = lines.parse_clicks(df)
    def s(r):
        return int(r.window_start.timestamp() - T0.timestamp())

    assert sorted((s(r), r.user_id, r["count"]) for r in windows.clicks_by_user(c).collect()) == [
        (0, "u1", 2), (5, "u2", 1), (10, "u1", 1)]
    assert sorted((s(r), r.article_id, r["count"]) for r in windows.clicks_by_article(c).collect()) == [
        (0, "x", 1), (0, "y", 1), (5, "x", 1), (10, "x", 1)]
    assert sorted((s(r), r["count"]) for r in windows.clicks_total(c).collect()) == [(0, 3), (10, 1)]


@pytest.mark.parametrize("rows_per_bucket", [2, 1000])
def test_sessions_golden(spark, rows_per_bucket):
    df = frame(spark, [(0, "k,a"), (10, "k,a"), (21, "k,a"), (21.0005, "j,a")])
    c = lines.parse_clicks(df)
    got = sorted((r.user_id, r.session_start.second, r.session_end.second, r["count"])
                 for r in windows.session_counts(c, ["user_id"], rows_per_bucket=rows_per_bucket).collect())
    assert got == [("j", 21, 31, 1), ("k", 0, 20, 2), ("k", 21, 31, 1)]


@pytest.mark.parametrize("table", ["odd", "sf001"])
def test_parsing_and_counts_match_brute(spark, request, table):
    d = request.getfixturevalue(table)
    rows = brute.rows(d, "click_lines")
    parsed = brute.parse_clicks(rows)
    assert brute.same(brute.collect(clicks.parse_clicks(spark, d)), parsed)
    assert brute.same(brute.collect(clicks.click_rejects(spark, d)), brute.click_rejects(rows))
    assert clicks.parse_clicks(spark, d).count() + clicks.click_rejects(spark, d).count() == len(rows)
    exp_fields = [(r["line_id"], brute.fields(r["value"]), len(brute.fields(r["value"])))
                  for r in rows if r["value"] is not None]
    assert brute.same([(a, tuple(b), c) for a, b, c in brute.collect(clicks.split_fields(spark, d))],
                      [(a, tuple(b), c) for a, b, c in exp_fields])
    report = brute.click_report(rows)
    assert brute.same(brute.collect(clicks.click_report(spark, d)), report)
    by_user = [(k, s, e, n) for m, k, s, e, n in report if m == "user"]
    assert brute.same(brute.collect(clicks.clicks_by_user(spark, d)), by_user)
    by_article = [(k, s, e, n) for m, k, s, e, n in report if m == "article"]
    assert brute.same(brute.collect(clicks.clicks_by_article(spark, d)), by_article)
    total = [(k, s, e, n) for m, k, s, e, n in report if m == "total"]
    assert brute.same(brute.collect(clicks.clicks_total(spark, d)), total)


@pytest.mark.parametrize("rows_per_bucket", [37, 1_000_000])
@pytest.mark.parametrize("keys,idx", [(["article_id"], 3), (["user_id"], 2), ([], None)])
def test_sessions_match_brute(spark, odd, keys, idx, rows_per_bucket):
    parsed = brute.parse_clicks(brute.rows(odd, "click_lines"))
    exp = brute.sessions(parsed, idx)
    c = lines.parse_clicks(load(spark, odd, "click_lines"))
    got = windows.session_counts(c, keys, rows_per_bucket=rows_per_bucket)
    assert brute.same(brute.collect(got), exp)


def test_global_sessions_do_not_overlap(spark, odd):
    s = clicks.session_counts_global(spark, odd).orderBy("session_start").collect()
    assert all(a.session_end < b.session_start for a, b in zip(s, s[1:]))
    assert sum(r["count"] for r in s) == clicks.parse_clicks(spark, odd).count()


def test_report_lines_format(spark):
    df = spark.createDataFrame([("u1", 3)], "key string, count long")
    assert clicks.report_lines(df).first().line == "(u1,3)"


def test_click_report_is_one_aggregation(spark, odd):
    plan = clicks.click_report(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "FileScan parquet" in plan and plan.count("FileScan") == 1


def test_click_lines_only_read_needed_columns(spark, odd):
    plan = clicks.clicks_by_user(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<arrival_ts:timestamp,value:string>" in plan


def test_counts_sum_to_parsed_rows(spark, odd):
    total = clicks.clicks_total(spark, odd).agg(F.sum("count")).first()[0]
    assert total == clicks.parse_clicks(spark, odd).count()
