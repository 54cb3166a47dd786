"""rillet: event-table and stream analytics as plain PySpark DataFrame functions.

The operators take and return DataFrames, so they compose with ``df.transform`` and run
unchanged on batch tables and, where noted, on Structured Streaming inputs.  Planning,
shuffles, state and recovery are left to Spark.

Subpackages
-----------
functions   column expressions: string splitting, time flooring, JSON decode/encode
operators   DataFrame -> DataFrame operators: parsing, windows, ordered per-key logic
sources     line, table, HTTP and JDBC inputs
sinks       text-line, alert, HTTP and upsert outputs
streaming   stateful stream forms of the ordered operators and stream runners
plans       end-to-end jobs over a folder of tables
"""

__all__ = ["functions", "operators", "sources", "sinks", "streaming", "plans"]
