"""Landed text files: lines to typed rows, token splitting, word counts.

A landed file is read as lines tagged with their file and line number (from a
table of lines, or from files with ``_metadata.file_path``).  Parsing is done
with column expressions: comment and empty lines are dropped, trailing notes cut
off, fields split and checked, and every line that does not give a valid row is
kept in a quarantine instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER = r"^[+-]?[0-9]+$"


def strip_note(line: Column, marker: str = "//") -> Column:
    """Text before the first ``marker`` (the whole line without one)."""
    pos = F.instr(line, marker)
    return F.when(pos > 0, F.substring(line, F.lit(1), pos - 1)).otherwise(line)


def parse_delimited(lines: DataFrame, fields: dict[str, str], sep: str = ",", skip_prefix: str = "-",
                    line: str = "line", keep: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Split lines into typed rows by position.

    Empty lines and lines starting with ``skip_prefix`` are dropped.  A line
    gives a row when it has exactly ``len(fields)`` fields which, trimmed of
    spaces, convert to their types (``string`` must be non-empty; integral
    types must be plain integers).  Returns ``(rows, quarantine)``.
    """
    keep = keep or []
    raw = F.col(line)
    kept = lines.where((F.length(raw) > 0) & ~raw.startswith(skip_prefix))
    parts = F.split(strip_note(raw), sep if sep != "|" else r"\|", -1)
    staged = kept.withColumn("_parts", parts)
    typed, checks = [], [F.size("_parts") == len(fields)]
    for i, (name, dtype) in enumerate(fields.items()):
        text = F.trim(F.try_element_at("_parts", F.lit(i + 1)))
        if dtype == "string":
            value = text
            checks.append(F.length(text) > 0)
        else:
            value = text.try_cast(dtype)
            checks.append(value.isNotNull())
            if dtype in ("int", "bigint", "smallint", "tinyint"):
                checks.append(text.rlike(INTEGER))
        typed.append(value.alias(name))
    ok = checks[0]
    for c in checks[1:]:
        ok = ok & F.coalesce(c, F.lit(False))
    staged = staged.withColumn("_ok", ok)
    rows = staged.where("_ok").select(*keep, *typed)
    quarantine = staged.where(~F.col("_ok")).select(*keep, raw.alias(line))
    return rows, quarantine


def split_tokens(text: Column, sep: str) -> Column:
    """Split at every ``sep`` and drop trailing empty tokens; an empty text gives one empty token."""
    pattern = "\\" + sep if sep in r".|()[]{}^$*+?\\" else sep
    stripped = F.regexp_replace(text, f"(?:{pattern})+$", "")
    return F.when(text == "", F.array(F.lit(""))).when(stripped == "", F.array().cast("array<string>")) \
        .otherwise(F.split(stripped, pattern, -1))


def words(text: Column, sep: str = " ") -> Column:
    """Pieces between single ``sep`` characters, empty pieces removed."""
    return F.filter(F.split(text, sep, -1), lambda w: w != "")


def read_csv_table(spark, path: str, schema: str, sep: str = ",") -> DataFrame:
    """CSV files as a typed table with a declared schema (no inference)."""
    return spark.read.schema(schema).option("sep", sep).option("mode", "PERMISSIVE").csv(path)
