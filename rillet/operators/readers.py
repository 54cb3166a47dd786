"""What readers do over time: the order in which they open articles, and whether they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions.time import duration_micros
from rillet.operators import ordered


def reading_paths(clicks: DataFrame, gap: str = "30 minutes",
                  rows_per_bucket: int = ordered.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """How often readers went from one article to the next within a visit.

    ``from_article, to_article, moves, users``.  A click at most ``gap`` after the reader's last one
    continues the visit.  Clicks equal in ``line_id`` are one.  Moves are counted per reader first, so
    a common pair is never gathered whole.
    """
    once = clicks.dropDuplicates(["line_id"])
    before = ordered.with_previous(once, ["user_id"], ["arrival_ts", "line_id"], ["arrival_ts", "article_id"], "from_", rows_per_bucket)
    moves = before.filter(F.unix_micros("arrival_ts") - F.unix_micros("from_arrival_ts") <= duration_micros(gap)).select(
        F.col("from_article_id").alias("from_article"), F.col("article_id").alias("to_article"), "user_id")
    per_user = moves.groupBy("from_article", "to_article", "user_id").agg(F.count("*").alias("moves"))
    return per_user.groupBy("from_article", "to_article").agg(F.sum("moves").alias("moves"), F.count("*").alias("users"))


def retention(clicks: DataFrame) -> DataFrame:
    """How many of the readers who first came in a week read in each later one.

    ``first_week, weeks_later, readers, share``; weeks begin on Monday, ``share`` is of the first week's readers.
    """
    weeks = clicks.select("user_id", F.to_date(F.date_trunc("week", "arrival_ts")).alias("week")).distinct()
    first = weeks.groupBy("user_id").agg(F.min("week").alias("first_week"))
    counts = weeks.join(first, "user_id").groupBy("first_week", (F.datediff("week", "first_week") / 7).cast("int").alias("weeks_later")).agg(
        F.count("*").alias("readers"))
    started = counts.filter("weeks_later = 0").select("first_week", F.col("readers").alias("started"))
    return counts.join(started, "first_week").select("first_week", "weeks_later", "readers", (F.col("readers") / F.col("started")).alias("share"))
