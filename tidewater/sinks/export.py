"""Bulk-load payloads for a primary-key warehouse.

Each row becomes one line: fields as plain text joined by byte 0x01, null as
``\\N``, a trailing ``__op`` flag (0 upsert, 1 delete), and byte 0x02 as the row
delimiter.  Files are cut at ``max_rows`` lines so each load stays within the
warehouse's per-load limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELD_SEP = "\x01"
ROW_SEP = "\x02"
NULL_TOKEN = "\\N"


def render(value: Column, token: str = NULL_TOKEN) -> Column:
    """A value as text; null becomes ``token``."""
    return F.coalesce(value.cast("string"), F.lit(token))


def load_line(fields: list[Column]) -> Column:
    return F.concat(F.concat_ws(FIELD_SEP, *[render(f) for f in fields]), F.lit(ROW_SEP))


def write_load_files(lines: DataFrame, path: str, max_rows: int = 1_000_000) -> None:
    """Write a ``line`` column as payload files of at most ``max_rows`` rows.

    The row delimiter is written by the text writer as its line separator.
    Overwriting the folder makes a retried export idempotent.
    """
    body = F.expr(f"substring(line, 1, length(line) - {len(ROW_SEP)})").alias("line")
    (lines.select(body).write.mode("overwrite").option("maxRecordsPerFile", max_rows)
     .option("lineSep", ROW_SEP).text(path))


def on_one_line(value: Column) -> Column:
    """Text without line breaks: a break becomes ESC and ``n``, an ESC itself ESC and ``e``.  Other text stays as it is."""
    return F.replace(F.replace(value, F.lit("\x1b"), F.lit("\x1be")), F.lit("\n"), F.lit("\x1bn"))


def as_written(line: Column) -> Column:
    """Undo :func:`on_one_line`."""
    return F.replace(F.replace(line, F.lit("\x1bn"), F.lit("\n")), F.lit("\x1be"), F.lit("\x1b"))


def write_bucketed_text(df: DataFrame, path: str, bucket: str = "bucket", value: str = "value",
                        max_rows: int = 1_000_000, batch: int = 0) -> None:
    """Write ``value`` as text lines in one folder per ``bucket`` and, below it, per ``batch``.

    Files roll at ``max_rows`` lines.  A later batch adds to a bucket; re-running a
    batch replaces exactly the folders it wrote, so a retried run does not duplicate
    lines.  A null value is written as an empty line, and line breaks are escaped
    (see :func:`as_written`).
    """
    (df.select(F.coalesce(on_one_line(F.col(value)), F.lit("")).alias("value"), F.col(bucket), F.lit(batch).alias("batch"))
     .hint("rebalance", bucket).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", max_rows).partitionBy(bucket, "batch").text(path))


def write_routes(tagged: DataFrame, path: str, route: str = "route") -> None:
    """One output table per route, written from the same input in one job."""
    tagged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(route).parquet(path)
