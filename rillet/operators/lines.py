"""Row-wise parsing of raw lines: tokens, comma fields, clicks and markers.

All of these are narrow transformations (no shuffle) built from Column expressions, so
Spark fuses them into the scan's generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions.text import split_commas, split_words


def tokenize(df: DataFrame, text: str = "value", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per token of ``text``: ``*keep, pos, word``.

    Tokens come from splitting on each single white-space character with trailing empty
    tokens dropped; rows with a null text give nothing.
    """
    return df.filter(F.col(text).isNotNull()).select(
        *keep, F.posexplode(split_words(text)).alias("pos", "word")
    )


def split_fields(df: DataFrame, text: str = "value", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Comma fields of each non-null line: ``*keep, fields, n_fields``."""
    fields = split_commas(text)
    return df.filter(F.col(text).isNotNull()).select(
        *keep, fields.alias("fields"), F.size(fields).alias("n_fields")
    )


def parse_clicks(df: DataFrame, text: str = "value",
                 keep: tuple[str, ...] = ("line_id", "arrival_ts")) -> DataFrame:
    """``user,article`` lines with exactly two comma fields: ``*keep, user_id, article_id``.

    Fields are not trimmed; lines with any other field count are dropped.
    """
    fields = split_commas(text)
    return (
        df.select(*keep, fields.alias("_f"))
        .filter(F.size("_f") == 2)
        .select(*keep, F.get("_f", 0).alias("user_id"), F.get("_f", 1).alias("article_id"))
    )


def click_rejects(df: DataFrame, text: str = "value", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Lines ``parse_clicks`` drops: ``*keep, value, n_fields`` (n_fields null for null)."""
    n = F.size(split_commas(text))
    return df.select(*keep, F.col(text).alias("value"), F.when(F.col(text).isNotNull(), n).alias("n_fields")).filter(
        F.col("n_fields").isNull() | (F.col("n_fields") != 2)
    )


def parse_markers(df: DataFrame, text: str = "value", fallback_key: str = "-1",
                  keep: tuple[str, ...] = ("line_id", "arrival_ts")) -> DataFrame:
    """``key,marker`` lines: ``*keep, key, marker``.

    Two fields give (key, marker); any other count gives (``fallback_key``, first field).
    A line of only commas has no field and is dropped; so is a null line.
    """
    f = F.col("_f")
    return (
        df.select(*keep, split_commas(text).alias("_f"))
        .filter(F.size(f) >= 1)
        .select(
            *keep,
            F.when(F.size(f) == 2, f[0]).otherwise(F.lit(fallback_key)).alias("key"),
            F.when(F.size(f) == 2, f[1]).otherwise(f[0]).alias("marker"),
        )
    )


def map_project(df: DataFrame, value: str = "amount", key: str = "account_id",
                keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Double a value and pair each row's key with 1: ``*keep, key, doubled, one``."""
    return df.select(
        *keep,
        F.col(key),
        (F.col(value) * F.lit(2)).alias("doubled"),
        F.lit(1).cast("bigint").alias("one"),
    )
