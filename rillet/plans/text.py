"""Jobs over text lines: tokens, word counts, keyword filters and the token guard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import keywords, lines, windows
from rillet.session import use_utc
from rillet.sources.tables import load


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each token of each text line: ``line_id, pos, word``."""
    use_utc(spark)
    return lines.tokenize(load(spark, tables_dir, "text_lines"))


def word_count(spark: SparkSession, tables_dir: str, size: str = "5 seconds") -> DataFrame:
    """Token counts per 5-second window of arrival time."""
    use_utc(spark)
    return windows.word_count(load(spark, tables_dir, "text_lines"), size=size)


def guard_tokens(spark: SparkSession, tables_dir: str, forbidden: str = "gg") -> DataFrame:
    """Text lines holding the forbidden token ``gg`` in any case, quarantined."""
    use_utc(spark)
    return keywords.guard_tokens(load(spark, tables_dir, "text_lines"), forbidden=forbidden)


def keyword_filter(spark: SparkSession, tables_dir: str, keyword: str = keywords.DEFAULT_KEYWORD) -> DataFrame:
    """Text lines containing ``java`` (case-sensitive), with an alert message."""
    use_utc(spark)
    return keywords.keyword_filter(load(spark, tables_dir, "text_lines"), keyword=keyword)


def dynamic_keyword_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text lines matched against the keyword current at their arrival time."""
    use_utc(spark)
    return keywords.dynamic_keyword_filter(load(spark, tables_dir, "text_lines"),
                                           load(spark, tables_dir, "keyword_updates"))


def keyword_updates_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert keyword in force after all updates, as a restarted job starts with it."""
    use_utc(spark)
    return keywords.current_keyword(load(spark, tables_dir, "keyword_updates"))


def keyword_effect_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each alert keyword was in force, and how many lines it was tested on and matched."""
    use_utc(spark)
    return keywords.keyword_effects(load(spark, tables_dir, "text_lines"), load(spark, tables_dir, "keyword_updates"))


def read_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw text lines under the declared line schema, unchanged."""
    use_utc(spark)
    return load(spark, tables_dir, "text_lines")


def word_lines(counts: DataFrame, prefix: str | None = None) -> DataFrame:
    """Word counts as text lines ``[prefix> ]word : count``."""
    line = F.concat(F.col("word"), F.lit(" : "), F.col("count").cast("string"))
    if prefix is not None:
        line = F.concat(F.lit(prefix + "> "), line)
    return counts.select(line.alias("line"))


# DuckDB SQL, over views named as the tables, stating what the queries return.
JAVA_LINES_SQL = """
SELECT line_id, value, 'java' AS keyword, '触发短句:' || value || ', 关键字：' || 'java' AS message
FROM text_lines WHERE value IS NOT NULL AND contains(value, 'java')
"""

TOKENS_SQL = r"""
WITH stripped AS (
  SELECT line_id, arrival_ts, value, regexp_replace(value, '[ \t\n\v\f\r]+$', '') AS t
  FROM text_lines WHERE value IS NOT NULL),
split AS (
  SELECT line_id, arrival_ts,
         CASE WHEN value = '' THEN [''] WHEN t = '' THEN CAST([] AS VARCHAR[])
              ELSE regexp_split_to_array(t, '[ \t\n\v\f\r]') END AS f
  FROM stripped)
SELECT line_id, arrival_ts, CAST(generate_subscripts(f, 1) - 1 AS INTEGER) AS pos, unnest(f) AS word FROM split
"""

WORDS_SQL = "SELECT line_id, pos, word FROM (" + TOKENS_SQL + ")"

WORD_COUNT_SQL = """
SELECT to_timestamp((epoch_us(arrival_ts) // 5000000) * 5) AS window_start,
       to_timestamp((epoch_us(arrival_ts) // 5000000) * 5 + 5) AS window_end, word, count(*) AS count
FROM (""" + TOKENS_SQL + """) GROUP BY ALL
"""

FORBIDDEN_TOKEN_LINES_SQL = r"""
WITH stripped AS (
  SELECT line_id, arrival_ts, value, regexp_replace(value, '[ \t\n\v\f\r]+$', '') AS t
  FROM text_lines WHERE value IS NOT NULL),
split AS (
  SELECT line_id, arrival_ts, value,
         CASE WHEN value = '' THEN [''] WHEN t = '' THEN CAST([] AS VARCHAR[])
              ELSE regexp_split_to_array(t, '[ \t\n\v\f\r]') END AS f
  FROM stripped)
SELECT line_id, arrival_ts, value, list_filter(f, lambda x: lower(x) = 'gg')[1] AS token
FROM split WHERE len(list_filter(f, lambda x: lower(x) = 'gg')) > 0
"""
