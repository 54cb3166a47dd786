"""Keyword filters over text lines: static, as-of a changing keyword, and a token guard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.functions.text import first_token_equal_ignore_case, split_words
from rillet.operators.ordered import MOST_BUCKETS, borders_passed

# Message text of a matching line: "matched phrase:<line>, keyword：<keyword>"; the second
# colon is the full-width '：'.
MESSAGE_HEAD = "触发短句:"
MESSAGE_KEYWORD = ", 关键字："

DEFAULT_KEYWORD = "java"


def message(value: Column, keyword: Column) -> Column:
    return F.concat(F.lit(MESSAGE_HEAD), value, F.lit(MESSAGE_KEYWORD), keyword)


def keyword_filter(df: DataFrame, text: str = "value", keyword: str = DEFAULT_KEYWORD,
                   keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Lines whose text contains ``keyword`` (case-sensitive substring; '' matches all).

    Returns ``*keep, value, keyword, message``.
    """
    kw = F.lit(keyword)
    return df.filter(F.col(text).isNotNull() & F.col(text).contains(kw)).select(
        *keep, F.col(text).alias("value"), kw.alias("keyword"), message(F.col(text), kw).alias("message")
    )


def guard_tokens(df: DataFrame, text: str = "value", forbidden: str = "gg", on_match: str = "quarantine",
                 keep: tuple[str, ...] = ("line_id", "arrival_ts")) -> DataFrame:
    """Lines holding a whole token equal to ``forbidden`` ignoring case.

    ``on_match="quarantine"`` returns those lines as ``*keep, value, token`` (the first
    such token as written).  ``on_match="fail"`` returns the input unchanged but makes the
    job fail with an error when it reaches such a line.
    """
    token = first_token_equal_ignore_case(split_words(text), forbidden)
    if on_match == "quarantine":
        return df.filter(F.col(text).isNotNull()).select(*keep, F.col(text).alias("value"), token.alias("token")).filter(
            F.col("token").isNotNull()
        )
    if on_match == "fail":
        checked = F.when(token.isNotNull(), F.raise_error(F.concat(F.lit("forbidden token in line: "), F.col(text))))
        return df.withColumn(text, F.coalesce(checked.cast("string"), F.col(text)))
    raise ValueError("on_match must be 'quarantine' or 'fail'")


def without_forbidden(df: DataFrame, text: str = "value", forbidden: str = "gg") -> DataFrame:
    """The lines that ``guard_tokens`` would not quarantine (null lines kept)."""
    token = first_token_equal_ignore_case(split_words(text), forbidden)
    return df.filter(F.col(text).isNull() | token.isNull())


def keyword_ranges(updates: DataFrame, time: str = "arrival_ts", seq: str = "seq", keyword: str = "keyword",
                   update_id: str = "update_id", default: str = DEFAULT_KEYWORD) -> DataFrame:
    """Turn keyword updates into ``valid_from, valid_to, keyword`` ranges, ``[from, to)``.

    Updates apply in ``(time, seq)`` order, each from its time on; a repeated update
    (same ``update_id``) counts once, and of two updates at one time the later by ``seq``
    and id wins (the earlier one gets an empty range).  Before the first update ``default``
    holds (``valid_from`` null); the last range is open (``valid_to`` null).  The table
    has one row per update plus one: a control stream is small by nature.
    """
    distinct = updates.dropDuplicates([update_id]).select(time, seq, update_id, keyword)
    w = Window.partitionBy(F.lit(0)).orderBy(time, seq, update_id)
    ranges = distinct.select(
        F.col(time).alias("valid_from"),
        F.lead(time).over(w).alias("valid_to"),
        F.col(keyword).alias("keyword"),
    )
    # A global aggregate always gives one row; with no updates valid_to is null.
    first = distinct.agg(F.min(time).alias("valid_to")).select(
        F.lit(None).cast("timestamp").alias("valid_from"), "valid_to", F.lit(default).alias("keyword")
    )
    return ranges.unionByName(first)


def in_force(lines: DataFrame, ranges: DataFrame, time: str = "arrival_ts",
             max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Each line with the columns of the range ``[valid_from, valid_to)`` that holds at its time.

    The as-of lookup is an equi-join on the number of borders a time has passed.  Up to 1,024
    range starts are all borders, so a line meets one range; of more, quantiles are, so it
    meets a 1,024th of them.  The ranges are counted, and broadcast within ``max_broadcast_rows``.
    """
    number = ranges.count()
    start = F.unix_micros("valid_from")
    if number <= MOST_BUCKETS:
        borders = sorted({r[0] for r in ranges.select(start).collect()} - {None})
    else:
        borders = sorted(set(ranges.agg(F.percentile_approx(start, [i / MOST_BUCKETS for i in range(1, MOST_BUCKETS)])).first()[0]))
    cuts = F.lit(borders).cast("array<bigint>")
    held = ranges.filter(F.col("valid_from").isNull() | F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to")))
    last = F.when(F.col("valid_to").isNull(), F.lit(len(borders))).otherwise(borders_passed(cuts, F.unix_micros("valid_to") - 1))
    placed = held.withColumn("_b", F.explode(F.sequence(borders_passed(cuts, start), last)))
    if number <= max_broadcast_rows:
        placed = F.broadcast(placed)
    t = F.col(time)
    return lines.withColumn("_b", borders_passed(cuts, F.unix_micros(time))).join(placed, "_b").filter(
        (F.col("valid_from").isNull() | (t >= F.col("valid_from"))) & (F.col("valid_to").isNull() | (t < F.col("valid_to")))).drop("_b")


def dynamic_keyword_filter(lines: DataFrame, updates: DataFrame, text: str = "value", time: str = "arrival_ts",
                           default: str = DEFAULT_KEYWORD, keep: tuple[str, ...] = ("line_id", "arrival_ts"),
                           max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Match each line against the keyword current at its time (an as-of join).

    A line at time t uses the keyword of the last update at or before t (at equal times
    the larger ``seq`` wins), else ``default``.  The empty keyword matches every line; a
    null keyword matches none.  Returns ``*keep, value, keyword, message``.
    """
    kept = lines.filter(F.col(text).isNotNull()).select(*dict.fromkeys([*keep, time, text]))
    found = in_force(kept, keyword_ranges(updates, default=default), time, max_broadcast_rows).filter(
        F.col(text).contains(F.col("keyword")))
    return found.select(*keep, F.col(text).alias("value"), "keyword",
                        message(F.col(text), F.col("keyword")).alias("message"))


def current_keyword(updates: DataFrame, default: str = DEFAULT_KEYWORD) -> DataFrame:
    """One row, ``keyword, update_id, since``: what the last update by time, ``seq`` and id set.

    The keyword is as written, null included; without an update it is ``default``.
    """
    last = updates.agg(F.max(F.struct("arrival_ts", "seq", "update_id", "keyword")).alias("last"))
    return last.select(F.when(F.col("last").isNull(), F.lit(default)).otherwise(F.col("last.keyword")).alias("keyword"),
                       "last.update_id", F.col("last.arrival_ts").alias("since"))


def keyword_effects(lines: DataFrame, updates: DataFrame, default: str = DEFAULT_KEYWORD) -> DataFrame:
    """Per keyword period: ``period, update_id, keyword, valid_from, valid_to, lines, matches``.

    Period 0 has ``default`` and ends with the first update; each update starts the next.
    ``lines`` arrived in the period with a text, ``matches`` of them hold its keyword.
    """
    order = Window.partitionBy(F.lit(0)).orderBy("arrival_ts", "seq", "update_id")
    distinct = updates.dropDuplicates(["update_id"])
    ranges = distinct.select(
        F.row_number().over(order).alias("period"), "update_id", "keyword", F.col("arrival_ts").alias("valid_from"),
        F.lead("arrival_ts").over(order).alias("valid_to")).unionByName(
        distinct.agg(F.min("arrival_ts").alias("valid_to")).select(
            F.lit(0).alias("period"), F.lit(None).cast("long").alias("update_id"), F.lit(default).alias("keyword"),
            F.lit(None).cast("timestamp").alias("valid_from"), "valid_to"))
    met = in_force(lines.filter(F.col("value").isNotNull()).select("arrival_ts", "value"), ranges)
    counts = met.groupBy("period").agg(
        F.count("*").alias("lines"), F.count_if(F.col("value").contains(F.col("keyword"))).alias("matches"))
    return ranges.join(counts, "period", "left").select(
        "period", "update_id", "keyword", "valid_from", "valid_to",
        F.coalesce("lines", F.lit(0)).alias("lines"), F.coalesce("matches", F.lit(0)).alias("matches"))
