"""File sinks: plain text lines and append-only Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_text(lines: DataFrame, path: str) -> None:
    """Write a one-column DataFrame as text files, one line per row, into ``path``."""
    if len(lines.columns) != 1:
        raise ValueError("write_text takes exactly one (string) column")
    lines.write.mode("overwrite").text(path)


def append_table(df: DataFrame, path: str, batch_id: int | None = None) -> None:
    """Append ``df`` to the Parquet table at ``path``.

    With ``batch_id`` the rows go to their own ``<path>/<batch_id>`` folder, rewritten if
    the same micro-batch runs again, so a restarted stream never appends a batch twice.
    """
    if batch_id is None:
        df.write.mode("append").parquet(path)
    else:
        df.write.mode("overwrite").parquet(f"{path}/{batch_id:010d}")


def write_lines(df: DataFrame, line, path: str, prefix: str | None = None, checkpoint: str | None = None):
    """Write one text line per row: ``line`` (a column or name), optionally as
    ``prefix> line``.  A streaming ``df`` is started as a text file sink with ``checkpoint``
    and the query is returned."""
    from pyspark.sql import functions as F

    text = F.col(line) if isinstance(line, str) else line
    if prefix is not None:
        text = F.concat(F.lit(prefix + "> "), text)
    out = df.select(text.cast("string").alias("value"))
    if df.isStreaming:
        if checkpoint is None:
            raise ValueError("a streaming write needs a checkpoint folder")
        return (out.writeStream.format("text").option("path", path).option("checkpointLocation", checkpoint)
                .outputMode("append").start())
    out.write.mode("overwrite").text(path)
    return None
