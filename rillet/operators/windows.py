"""Windowed counts and sums: tumbling windows, word and click counts, sessions.

Every aggregation here is a ``groupBy`` on built-in expressions, so Spark aggregates
partially before the shuffle: a hot word, user or article is combined map-side and never
lands whole in one task.  The same functions accept streaming DataFrames; windows carry
``window_start`` and ``window_end`` and empty windows give no row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions.text import split_commas, split_words
from rillet.functions.time import duration_micros
from rillet.operators import ordered

ALL_LABEL = "全部"  # the constant key of the total-clicks report; it means "all"


def tumble(df: DataFrame, time: str, size: str, keys: list[str], *aggs: Column) -> DataFrame:
    """Group by ``keys`` and an epoch-aligned ``[start, end)`` tumbling window of ``size``.

    Returns ``*keys, window_start, window_end, *aggs``.
    """
    grouped = df.groupBy(*keys, F.window(time, size).alias("_w")).agg(*aggs)
    values = [c for c in grouped.columns if c not in keys and c != "_w"]
    return grouped.select(*keys, F.col("_w.start").alias("window_start"),
                          F.col("_w.end").alias("window_end"), *values)


def word_count(df: DataFrame, text: str = "value", time: str = "arrival_ts", size: str = "5 seconds") -> DataFrame:
    """Occurrences of each token per tumbling window: ``window_start, window_end, word, count``."""
    # No filter before the aggregation: a null text explodes to nothing, and on a stream a
    # filter would be pushed below the watermark and hide rows from it.
    words = df.select(time, F.explode(split_words(text)).alias("word"))
    return (
        words.groupBy(F.window(time, size).alias("_w"), "word")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "word", "count")
    )


def _count_by(clicks: DataFrame, key: str, time: str, size: str) -> DataFrame:
    return (
        clicks.groupBy(key, F.window(time, size).alias("_w"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select(key, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "count")
    )


def clicks_by_user(clicks: DataFrame, time: str = "arrival_ts", size: str = "5 seconds") -> DataFrame:
    """Parsed clicks per user per window: ``user_id, window_start, window_end, count``."""
    return _count_by(clicks, "user_id", time, size)


def clicks_by_article(clicks: DataFrame, time: str = "arrival_ts", size: str = "5 seconds") -> DataFrame:
    """Parsed clicks per article per window: ``article_id, window_start, window_end, count``."""
    return _count_by(clicks, "article_id", time, size)


def clicks_total(clicks: DataFrame, time: str = "arrival_ts", size: str = "10 seconds",
                 label: str = ALL_LABEL) -> DataFrame:
    """All parsed clicks per window under one label: ``label, window_start, window_end, count``."""
    return (
        clicks.groupBy(F.window(time, size).alias("_w"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.lit(label).alias("label"), F.col("_w.start").alias("window_start"),
                F.col("_w.end").alias("window_end"), "count")
    )


def click_report(lines: DataFrame, text: str = "value", time: str = "arrival_ts",
                 user_size: str = "5 seconds", article_size: str = "5 seconds",
                 total_size: str = "10 seconds", label: str = ALL_LABEL) -> DataFrame:
    """Per-user, per-article and total click counts from one parse of the lines.

    Each parsed click is expanded into three ``(metric, key, bucket)`` entries and counted
    in one aggregation.  The group also holds the enclosing window of the largest size,
    so on a stream with a watermark the whole report is one stateful operator, one state
    store and one checkpoint; each smaller window is emitted when that window closes.
    Returns ``metric, key, window_start, window_end, count``.
    """
    sizes = {"user": duration_micros(user_size), "article": duration_micros(article_size),
             "total": duration_micros(total_size)}
    outer = max(sizes.values())
    if any(outer % s for s in sizes.values()):
        raise ValueError("every window size must divide the largest one")
    fields = split_commas(text)
    us = F.unix_micros(F.col(time))

    def entry(metric: str, key: Column) -> Column:
        size = sizes[metric]
        start = us - F.pmod(us, F.lit(size))
        return F.struct(F.lit(metric).alias("metric"), key.alias("key"), start.alias("start"),
                        F.lit(size).cast("long").alias("size"))

    # A line without exactly two fields expands to no entry (rather than being filtered,
    # which on a stream would be pushed below the watermark).
    is_click = F.size(fields) == 2
    all_entries = F.array(entry("user", F.get(fields, 0)), entry("article", F.get(fields, 1)), entry("total", F.lit(label)))
    entries = lines.select(time, F.inline(F.filter(all_entries, lambda _: is_click)))
    return (
        entries.groupBy(F.window(time, f"{outer} microseconds").alias("_w"), "metric", "key", "start", "size")
        .agg(F.count(F.lit(1)).alias("count"))
        .select("metric", "key", F.timestamp_micros("start").alias("window_start"),
                F.timestamp_micros(F.col("start") + F.col("size")).alias("window_end"), "count")
    )


def session_counts(clicks: DataFrame, keys: list[str], time: str = "arrival_ts", gap: str = "10 seconds",
                   rows_per_bucket: int = ordered.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Clicks per event-time session of each key (no keys: one global sequence).

    Returns ``*keys, session_start, session_end, count``; a session ends ``gap`` after its
    last click, and a click exactly ``gap`` after the previous one joins its session.
    """
    return ordered.sessions(clicks, keys, time, gap, rows_per_bucket)
