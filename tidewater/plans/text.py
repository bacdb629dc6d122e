"""Jobs over landed text files (held as a table of lines)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import shared_dir
from tidewater.sources.tables import read_table
from tidewater.sources.text import parse_delimited, split_tokens, words

SCORE_FIELDS = {"user_id": "string", "score": "int", "ts_ms": "bigint"}


def _files(spark: SparkSession, folder: str, prefix: str) -> DataFrame:
    return read_table(spark, folder, "text_lines").where(F.col("file_name").startswith(prefix))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Words of the free-text note files, split on single spaces, counted as exact text."""
    lines = _files(spark, folder, "landing/notes/")
    return lines.select(F.explode(words(F.col("line"))).alias("word")).groupBy("word").count()


WORD_COUNT_SQL = """
WITH w AS (SELECT unnest(string_split(line, ' ')) AS word FROM text_lines WHERE starts_with(file_name, 'landing/notes/'))
SELECT word, count(*) AS count FROM w WHERE word <> '' GROUP BY word
"""


def split_to_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Roster lines split on '|' into one row per token, trailing empty tokens dropped."""
    lines = _files(spark, folder, "landing/rosters/")
    return lines.select("file_name", "line_no", F.posexplode(split_tokens(F.col("line"), "|")).alias("pos", "token")) \
        .withColumn("pos", (F.col("pos") + 1).cast("int")).select("file_name", "line_no", "pos", "token")


SPLIT_TO_ROWS_SQL = """
WITH t AS (SELECT file_name, line_no, line, regexp_replace(line, '\\|+$', '') AS s FROM text_lines
           WHERE starts_with(file_name, 'landing/rosters/')),
a AS (SELECT file_name, line_no, CASE WHEN line = '' THEN [''] WHEN s = '' THEN []::VARCHAR[]
                                      ELSE string_split(s, '|') END AS toks FROM t)
SELECT file_name, line_no, CAST(i AS INT) AS pos, toks[i] AS token
FROM (SELECT *, unnest(range(1, len(toks) + 1)) AS i FROM a)
"""


def parse_score_lines(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Score file lines as ``(rows, quarantine)``, both tagged with file and line."""
    lines = _files(spark, folder, "landing/scores/")
    return parse_delimited(lines, SCORE_FIELDS, keep=["file_name", "line_no"])


def landed_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the landed score files, as stored; bad lines are stored in a quarantine beside them."""
    rows, bad = parse_score_lines(spark, folder)
    path = shared_dir(spark, "scores")
    rows.write.parquet(f"{path}/rows")
    bad.write.parquet(f"{path}/quarantine")
    return spark.read.schema(rows.schema).parquet(f"{path}/rows")


LANDED_FILE_INGEST_SQL = """
WITH l AS (SELECT file_name, line_no, line FROM text_lines WHERE starts_with(file_name, 'landing/scores/')
           AND line <> '' AND NOT starts_with(line, '-')),
c AS (SELECT file_name, line_no, CASE WHEN strpos(line, '//') > 0 THEN substr(line, 1, strpos(line, '//') - 1)
                                      ELSE line END AS body FROM l),
p AS (SELECT file_name, line_no, string_split(body, ',') AS f FROM c),
t AS (SELECT file_name, line_no, trim(f[1], ' ') AS u, trim(f[2], ' ') AS s, trim(f[3], ' ') AS t FROM p WHERE len(f) = 3)
SELECT file_name, line_no, u AS user_id, CAST(s AS INT) AS score, CAST(t AS BIGINT) AS ts_ms FROM t
WHERE u <> '' AND regexp_full_match(s, '[+-]?[0-9]+') AND regexp_full_match(t, '[+-]?[0-9]+')
  AND TRY_CAST(s AS INT) IS NOT NULL AND TRY_CAST(t AS BIGINT) IS NOT NULL
"""
