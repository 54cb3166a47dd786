import datetime as dt

import pytest
from pyspark.sql import functions as F

import brute
from rillet.functions.text import split_commas, split_words
from rillet.operators import keywords, lines, windows
from rillet.plans import text
from rillet.sources.tables import LINES

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(s):
    return T0 + dt.timedelta(seconds=s)


def frame(spark, values):
    return spark.createDataFrame([(i, at(t), v) for i, (t, v) in enumerate(values)], LINES)


@pytest.mark.parametrize("line,expected", [
    ("a b", ["a", "b"]), ("a  b", ["a", "", "b"]), (" a", ["", "a"]), ("a  ", ["a"]), ("", [""]),
    ("  ", []), ("a\tb\rc\x0bd\x0ce\nf", ["a", "b", "c", "d", "e", "f"]),
    ("a　b", ["a　b"]), ("a b", ["a b"]), ("x\n", ["x"]),
])
def test_split_words_is_java_split(spark, line, expected):
    got = spark.createDataFrame([(line,)], "v string").select(split_words("v")).first()[0]
    assert got == expected == brute.tokens(line)


@pytest.mark.parametrize("line,expected", [
    ("a,b", ["a", "b"]), ("a,b,", ["a", "b"]), ("a, b", ["a", " b"]), (",b", ["", "b"]), ("a,", ["a"]),
    ("a,b,c", ["a", "b", "c"]), ("", [""]), (",", []), (",,,", []), ("a,,b", ["a", "", "b"]), ("a,,", ["a"]),
])
def test_split_commas_is_java_split(spark, line, expected):
    got = spark.createDataFrame([(line,)], "v string").select(split_commas("v")).first()[0]
    assert got == expected == brute.fields(line)


def test_comma_lines_are_parsed_without_regular_expressions(spark):
    marks = lines.parse_markers(frame(spark, [(0, "k,START,,"), (1, "k,END")])).filter("key = 'k' and marker = 'END'")
    assert "regexp" not in marks._jdf.queryExecution().optimizedPlan().toString()
    assert [r.line_id for r in marks.collect()] == [1]


def test_null_line_splits_to_null(spark):
    assert spark.createDataFrame([(None,)], "v string").select(split_words("v")).first()[0] is None


def test_word_count_golden(spark):
    df = frame(spark, [(0, "a b a"), (4, "A a"), (5, "a")])
    got = {(r.window_start.second, r.word): r["count"] for r in windows.word_count(df).collect()}
    assert got == {(0, "a"): 3, (0, "b"): 1, (0, "A"): 1, (5, "a"): 1}


def test_guard_quarantines_whole_tokens_only(spark):
    df = frame(spark, [(0, "x GG y"), (1, "egg gg!"), (2, "ggg Gg"), (3, "gg　x"), (4, None)])
    got = [(r.line_id, r.token) for r in keywords.guard_tokens(df).collect()]
    assert sorted(got) == [(0, "GG"), (2, "Gg")]


def test_guard_fail_mode_raises(spark):
    df = frame(spark, [(0, "fine"), (1, "x gg")])
    with pytest.raises(Exception, match="forbidden token"):
        keywords.guard_tokens(df, on_match="fail").collect()
    assert keywords.guard_tokens(frame(spark, [(0, "egg")]), on_match="fail").count() == 1


@pytest.mark.parametrize("table", ["odd", "sf001"])
def test_tokens_counts_guard_and_filter_match_brute(spark, request, table):
    d = request.getfixturevalue(table)
    rows = brute.rows(d, "text_lines")
    assert brute.same(brute.collect(text.tokenize(spark, d)), brute.tokenize(rows))
    assert brute.same(brute.collect(text.word_count(spark, d)), brute.word_count(rows))
    assert brute.same(brute.collect(text.guard_tokens(spark, d)), brute.guard(rows))
    assert brute.same(brute.collect(text.keyword_filter(spark, d)), brute.keyword_filter(rows))


def test_word_counts_sum_to_tokens(spark, odd):
    wc = text.word_count(spark, odd).agg(F.sum("count")).first()[0]
    assert wc == text.tokenize(spark, odd).count()


def test_dynamic_keyword_golden(spark):
    lines_df = frame(spark, [(1, "javascript"), (2, "Java"), (10, "spark java"), (11, "java only"), (21, "anything")])
    updates = spark.createDataFrame(
        [(1, at(10), 1, "spark"), (2, at(20), 2, "")], "update_id long, arrival_ts timestamp, seq long, keyword string"
    )
    got = sorted((r.value, r.keyword) for r in keywords.dynamic_keyword_filter(lines_df, updates).collect())
    assert got == [("anything", ""), ("javascript", "java"), ("spark java", "spark")]


def test_dynamic_keyword_ties_repeats_and_null(spark):
    lines_df = frame(spark, [(5, "aXb"), (5, "aYb"), (7, "anything"), (8, "zz")])
    updates = spark.createDataFrame(
        [(1, at(5), 1, "X"), (2, at(5), 2, "Y"), (2, at(5), 2, "Y"), (3, at(7), 3, None), (4, at(8), 4, "z")],
        "update_id long, arrival_ts timestamp, seq long, keyword string",
    )
    got = sorted((r.value, r.keyword) for r in keywords.dynamic_keyword_filter(lines_df, updates).collect())
    assert got == [("aYb", "Y"), ("zz", "z")]


@pytest.mark.parametrize("table", ["odd", "sf001"])
def test_dynamic_keyword_matches_brute(spark, request, table):
    d = request.getfixturevalue(table)
    exp = brute.dynamic_keyword(brute.rows(d, "text_lines"), brute.rows(d, "keyword_updates"))
    assert brute.same(brute.collect(text.dynamic_keyword_filter(spark, d)), exp)


def test_dynamic_keyword_with_more_updates_than_borders(spark, odd, monkeypatch):
    from rillet.sources.tables import load
    monkeypatch.setattr(keywords, "MOST_BUCKETS", 8)
    got = keywords.dynamic_keyword_filter(load(spark, odd, "text_lines"), load(spark, odd, "keyword_updates"))
    exp = brute.dynamic_keyword(brute.rows(odd, "text_lines"), brute.rows(odd, "keyword_updates"))
    assert brute.same(brute.collect(got), exp)


def test_read_lines_keeps_every_row(spark, odd):
    df = text.read_lines(spark, odd)
    assert brute.same(brute.collect(df), [tuple(r.values()) for r in brute.rows(odd, "text_lines")])


def test_word_lines_format(spark):
    counts = spark.createDataFrame([("a", 3)], "word string, count long")
    assert text.word_lines(counts).first().line == "a : 3"
    assert text.word_lines(counts, "result").first().line == "result> a : 3"


def test_tokenize_positions(spark):
    got = [tuple(r) for r in lines.tokenize(frame(spark, [(0, " a  b ")])).orderBy("pos").collect()]
    assert got == [(0, 0, ""), (0, 1, "a"), (0, 2, ""), (0, 3, "b")]
