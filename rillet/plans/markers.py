"""Jobs over marker lines: parsing and START-to-END durations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import lines, sequences
from rillet.session import use_utc
from rillet.sources.tables import load


def parse_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``key,marker`` lines: ``line_id, arrival_ts, key, marker``."""
    use_utc(spark)
    return lines.parse_markers(load(spark, tables_dir, "marker_lines"))


def durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key, milliseconds from the latest START to the next END."""
    return sequences.durations(parse_markers(spark, tables_dir))


def durations_timeout(spark: SparkSession, tables_dir: str, timeout: str = sequences.DURATION_TIMEOUT) -> DataFrame:
    """START-to-END durations where an open START expires after four hours."""
    return sequences.durations(parse_markers(spark, tables_dir), timeout=timeout)


def duration_lines(found: DataFrame) -> DataFrame:
    """The printed form of a duration: ``(key,duration_ms)``."""
    return found.select("key", "end_line_id", "duration_ms",
                        F.concat(F.lit("("), F.col("key"), F.lit(","), F.col("duration_ms").cast("string"),
                                 F.lit(")")).alias("line"))


def run_times_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key, how many runs ended, how long they usually and at worst took, and how many never ended."""
    marks = parse_markers(spark, tables_dir)
    return sequences.run_times(marks.filter("marker = 'START'").dropDuplicates(["line_id"]), sequences.durations(marks))


# DuckDB SQL, over views named as the tables, stating what the queries return.

MARKERS_SQL = """
WITH stripped AS (
  SELECT line_id, arrival_ts, value, regexp_replace(value, ',+$', '') AS s FROM marker_lines WHERE value IS NOT NULL),
fields AS (
  SELECT line_id, arrival_ts,
         CASE WHEN value = '' THEN [''] WHEN s = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(s, ',') END AS f
  FROM stripped)
SELECT line_id, arrival_ts,
       CASE WHEN len(f) = 2 THEN f[1] ELSE '-1' END AS key,
       CASE WHEN len(f) = 2 THEN f[2] ELSE f[1] END AS marker
FROM fields WHERE len(f) >= 1
"""

START_TO_END_SQL = """
WITH markers AS (""" + MARKERS_SQL + """),
kept AS (SELECT * FROM markers WHERE marker IN ('START', 'END')),
paired AS (
  SELECT *, lag(marker) OVER w AS prev_marker, lag(line_id) OVER w AS prev_line, lag(arrival_ts) OVER w AS prev_ts
  FROM kept WINDOW w AS (PARTITION BY key ORDER BY arrival_ts, line_id))
SELECT key, prev_line AS start_line_id, line_id AS end_line_id,
       CAST(epoch_ms(arrival_ts) - epoch_ms(prev_ts) AS BIGINT) AS duration_ms
FROM paired WHERE marker = 'END' AND prev_marker = 'START'
"""

START_TO_END_WITHIN_FOUR_HOURS_SQL = START_TO_END_SQL.rstrip() + " AND arrival_ts - prev_ts <= INTERVAL 4 HOUR\n"
