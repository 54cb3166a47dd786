"""Jobs over click lines: parsing, windowed counts, the combined report and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import lines, readers, windows
from rillet.session import use_utc
from rillet.sources.tables import load


def _clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return lines.parse_clicks(load(spark, tables_dir, "click_lines"))


def split_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comma fields of each click line: ``line_id, fields, n_fields``."""
    use_utc(spark)
    return lines.split_fields(load(spark, tables_dir, "click_lines"))


def parse_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click lines with exactly two fields: ``line_id, arrival_ts, user_id, article_id``."""
    return _clicks(spark, tables_dir)


def click_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click lines the parser drops: ``line_id, value, n_fields``."""
    use_utc(spark)
    return lines.click_rejects(load(spark, tables_dir, "click_lines"))


def clicks_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per user per 5-second window."""
    return windows.clicks_by_user(_clicks(spark, tables_dir))


def clicks_by_article(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per article per 5-second window."""
    return windows.clicks_by_article(_clicks(spark, tables_dir))


def clicks_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All clicks per 10-second window, labelled as the total."""
    return windows.clicks_total(_clicks(spark, tables_dir))


def click_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user, per-article (5 s) and total (10 s) click counts from one parse."""
    use_utc(spark)
    return windows.click_report(load(spark, tables_dir, "click_lines"))


def report_lines(report: DataFrame) -> DataFrame:
    """The printed form of a click report row: ``(key,count)``."""
    return report.withColumn("line", F.concat(F.lit("("), F.col("key"), F.lit(","), F.col("count").cast("string"),
                                              F.lit(")")))


def session_counts(spark: SparkSession, tables_dir: str, gap: str = "10 seconds") -> DataFrame:
    """Clicks per article per event-time session with a 10-second gap."""
    return windows.session_counts(_clicks(spark, tables_dir), ["article_id"], gap=gap)


def session_counts_by_user(spark: SparkSession, tables_dir: str, gap: str = "10 seconds") -> DataFrame:
    """Clicks per user per event-time session with a 10-second gap."""
    return windows.session_counts(_clicks(spark, tables_dir), ["user_id"], gap=gap)


def session_counts_global(spark: SparkSession, tables_dir: str, gap: str = "10 seconds") -> DataFrame:
    """All clicks per event-time session with a 10-second gap, as one sequence."""
    return windows.session_counts(_clicks(spark, tables_dir), [], gap=gap)


def reading_paths_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which article readers open after which within a visit, to suggest what to read next."""
    return readers.reading_paths(_clicks(spark, tables_dir))


def reader_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the readers who first came in a week still read in each later week."""
    return readers.retention(_clicks(spark, tables_dir))


# DuckDB SQL, over views named as the tables, stating what the queries return.
CLICKS_PER_TEN_SECONDS_SQL = """
WITH fields AS (
  SELECT arrival_ts, regexp_replace(value, ',+$', '') AS stripped, value FROM click_lines WHERE value IS NOT NULL),
clicks AS (
  SELECT arrival_ts FROM fields
  WHERE value <> '' AND stripped <> '' AND len(string_split(stripped, ',')) = 2)
SELECT '全部' AS label,
       to_timestamp((epoch_us(arrival_ts) // 10000000) * 10) AS window_start,
       to_timestamp((epoch_us(arrival_ts) // 10000000) * 10 + 10) AS window_end,
       count(*) AS count
FROM clicks GROUP BY ALL
"""

CLICKS_SQL = """
WITH stripped AS (
  SELECT line_id, arrival_ts, value, regexp_replace(value, ',+$', '') AS s FROM click_lines WHERE value IS NOT NULL),
fields AS (
  SELECT line_id, arrival_ts,
         CASE WHEN value = '' THEN [''] WHEN s = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(s, ',') END AS f
  FROM stripped)
SELECT line_id, arrival_ts, f[1] AS user_id, f[2] AS article_id FROM fields WHERE len(f) = 2
"""

CLICK_REJECTS_SQL = """
WITH stripped AS (SELECT line_id, value, regexp_replace(value, ',+$', '') AS s FROM click_lines),
counted AS (
  SELECT line_id, value,
         CASE WHEN value IS NULL THEN NULL WHEN value = '' THEN 1 WHEN s = '' THEN 0
              ELSE len(string_split(s, ',')) END AS n_fields
  FROM stripped)
SELECT line_id, value, CAST(n_fields AS INTEGER) AS n_fields FROM counted WHERE n_fields IS NULL OR n_fields <> 2
"""

CLICKS_PER_USER_SQL = """
WITH clicks AS (""" + CLICKS_SQL + """)
SELECT user_id, to_timestamp((epoch_us(arrival_ts) // 5000000) * 5) AS window_start,
       to_timestamp((epoch_us(arrival_ts) // 5000000) * 5 + 5) AS window_end, count(*) AS count
FROM clicks GROUP BY ALL
"""

CLICKS_PER_ARTICLE_SQL = """
WITH clicks AS (""" + CLICKS_SQL + """)
SELECT article_id, to_timestamp((epoch_us(arrival_ts) // 5000000) * 5) AS window_start,
       to_timestamp((epoch_us(arrival_ts) // 5000000) * 5 + 5) AS window_end, count(*) AS count
FROM clicks GROUP BY ALL
"""


def _sessions_sql(key: str | None) -> str:
    part = f"PARTITION BY {key} " if key else ""
    cols = f"{key}, " if key else ""
    return f"""
WITH clicks AS ({CLICKS_SQL}),
gaps AS (
  SELECT {cols}arrival_ts,
         CASE WHEN lag(arrival_ts) OVER w IS NULL OR arrival_ts - lag(arrival_ts) OVER w > INTERVAL 10 SECOND
              THEN 1 ELSE 0 END AS starts
  FROM clicks WINDOW w AS ({part}ORDER BY arrival_ts)),
islands AS (
  SELECT *, sum(starts) OVER ({part}ORDER BY arrival_ts ROWS UNBOUNDED PRECEDING) AS island FROM gaps)
SELECT {cols}min(arrival_ts) AS session_start, max(arrival_ts) + INTERVAL 10 SECOND AS session_end, count(*) AS count
FROM islands GROUP BY {cols}island
"""


SESSIONS_PER_ARTICLE_SQL = _sessions_sql("article_id")
SESSIONS_PER_USER_SQL = _sessions_sql("user_id")
SESSIONS_SQL = _sessions_sql(None)

COMMA_FIELDS_SQL = """
WITH stripped AS (
  SELECT line_id, value, regexp_replace(value, ',+$', '') AS s FROM click_lines WHERE value IS NOT NULL),
fields AS (
  SELECT line_id, CASE WHEN value = '' THEN [''] WHEN s = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(s, ',') END AS f
  FROM stripped)
SELECT line_id, f AS fields, CAST(len(f) AS INTEGER) AS n_fields FROM fields
"""
