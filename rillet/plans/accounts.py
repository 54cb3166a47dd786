"""Jobs over the account master table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.functions import json_codec
from rillet.session import use_utc
from rillet.sources.tables import load


def encode_accounts(accounts: DataFrame, key: str = "account_id") -> DataFrame:
    """``key, body``: all columns, the key included, encoded as one flat JSON object.

    Raises ``TypeError`` when a column has a type the encoder cannot write.
    """
    return accounts.select(key, json_codec.encode(accounts).alias("body"))


def encode_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account as a JSON object by the HTTP sink's rules (``tags`` left out first)."""
    use_utc(spark)
    return encode_accounts(load(spark, tables_dir, "accounts").drop("tags"))
