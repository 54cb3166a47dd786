"""Declared tables: a name bound to a schema, a source and an optional watermark.

Table definitions live in Python and are exposed as temporary views, so SQL text can
scan them by name; the streaming form of the same definition carries the watermark.
Sink tables are insertable temporary views over a Parquet folder; a primary key is
declared with them and is not enforced.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class DeclaredTable:
    name: str
    schema: T.StructType
    source: Callable[[SparkSession, bool], DataFrame]  # (spark, streaming) -> rows
    watermark: tuple[str, str] | None = None  # (time column, delay)

    def scan(self, spark: SparkSession, streaming: bool = False) -> DataFrame:
        """The table's rows in the declared column order and types."""
        rows = self.source(spark, streaming).select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])
        if self.watermark is not None:
            rows = rows.withWatermark(*self.watermark)
        return rows


def declare_table(spark: SparkSession, table: DeclaredTable) -> DeclaredTable:
    """Register ``table.name`` as a temporary view over its batch scan."""
    table.scan(spark).createOrReplaceTempView(table.name)
    return table


@dataclass(frozen=True)
class SinkTable:
    name: str
    schema: T.StructType
    path: str
    primary_key: tuple[str, ...] = ()
    by_batch: bool = False  # rows lie in one folder per micro-batch below ``path``


def declare_sink(spark: SparkSession, sink: SinkTable) -> SinkTable:
    """Declare ``sink.name`` in the session as an insertable Parquet table at ``sink.path``.

    It is a temporary view over the folder (which must exist), so declaring it never
    touches a catalog table of the same name; the key stays in ``sink.primary_key`` and is
    not enforced.
    """
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in sink.schema.fields)
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {sink.name} ({cols}) USING parquet OPTIONS (path '{sink.path}', "
              f"recursiveFileLookup '{str(sink.by_batch).lower()}')")
    return sink


def insert_into(df: DataFrame, sink: SinkTable) -> None:
    """Append ``df`` to the sink by column position, cast to the sink's column types."""
    if len(df.columns) != len(sink.schema.fields):
        raise ValueError(f"{sink.name} has {len(sink.schema.fields)} columns, the query {len(df.columns)}")
    positional = df.select(*[F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(df.columns, sink.schema.fields)])
    positional.write.insertInto(sink.name)
