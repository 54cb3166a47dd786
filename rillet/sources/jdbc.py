"""Relational databases as Spark catalogs (``JDBCTableCatalog``).

Once registered, ``spark.table("<catalog>.<schema>.<table>")`` reads a database table by
name; large tables are read in parallel ranges of a numeric column.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

CATALOG_CLASS = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"
log = logging.getLogger(__name__)


def register_jdbc_catalog(spark: SparkSession, name: str, url: str, driver: str | None = None,
                          user: str | None = None, password: str | None = None, **options: str) -> bool:
    """Register catalog ``name`` over the database at ``url`` with the caller's credentials.

    Returns False (and logs why) when the catalog cannot be reached; the session goes on.
    """
    prefix = f"spark.sql.catalog.{name}"
    settings = {"": CATALOG_CLASS, ".url": url}
    if driver:
        settings[".driver"] = driver
    if user is not None:
        settings[".user"] = user
    if password is not None:
        settings[".password"] = password
    settings.update({f".{k}": str(v) for k, v in options.items()})
    for k, v in settings.items():
        spark.conf.set(prefix + k, v)
    try:
        spark.sql(f"SHOW NAMESPACES IN {name}").collect()
        return True
    except Exception as err:
        log.warning("could not register JDBC catalog %s: %s", name, err)
        return False


def read_partitioned(spark: SparkSession, table: str, column: str, lower: int, upper: int,
                     partitions: int) -> DataFrame:
    """Read a catalog table in ``partitions`` ranges of ``column``.

    The first and last ranges are open-ended, so every row is read exactly once whatever
    the bounds.
    """
    return (spark.read.option("partitionColumn", column).option("lowerBound", str(lower))
            .option("upperBound", str(upper)).option("numPartitions", str(partitions)).table(table))
