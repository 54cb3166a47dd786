"""Reading the corpus tables and keeping intermediate ones on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.session import checkpoint_root, fresh_name, ship_package


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def saved(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written below the shared checkpoint folder and read again.

    The written table cuts the lineage, survives lost executors, and has a known size, so
    Spark broadcasts it in later joins only when it is below the broadcast threshold.
    """
    spark = frame.sparkSession
    path = f"{checkpoint_root(spark)}/rillet/{fresh_name(name)}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def with_python(frame: DataFrame) -> DataFrame:
    """``frame``, with this package importable in the Python workers that will read it."""
    ship_package(frame.sparkSession)
    return frame


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most_rows: int, doc_id: str = "doc_id") -> DataFrame:
    """``docs`` joined with their value of ``label``, for about ``most_rows`` labels at most.

    The labels are chosen by a hash of their id; being so few, Spark can broadcast them and
    leave the documents where they are.
    """
    known = labels.filter(F.col(label).isNotNull()).select(F.col(doc_id), F.col(label))
    share = most_rows / max(1, known.count())
    part = F.pmod(F.xxhash64(F.col(doc_id), F.lit("sample")), F.lit(1 << 30)) < int(min(1.0, share) * (1 << 30))
    chosen = known.filter(part).dropDuplicates([doc_id])
    return docs.join(F.broadcast(saved(chosen, "labels")), doc_id)
