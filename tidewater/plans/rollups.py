"""Reports from small stored summaries that add up, without going back to the events: percentiles and audiences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import shared_dir
from tidewater.sources.tables import actions_of, read_table

#: Values a percentile sketch keeps: the error in rank is below 0.5 %.  An audience sketch keeps 2 to the power of AUDIENCE_BITS users: its error is below 3 %, and smaller audiences are exact.
PERCENTILE_VALUES, AUDIENCE_BITS = 1000, 14
WEEKS = (("2026-03-02", "2026-03-08"), ("2026-03-09", "2026-03-15"))


def write_reading_minutes(readings: DataFrame, path: str) -> None:
    """One summary for each minute of arrival: count, least, greatest and a sketch of the readings ``apm``."""
    minute = F.timestamp_seconds(F.floor(F.unix_seconds("arrival_ts") / 60) * 60)
    readings.groupBy(minute.alias("minute")).agg(
        F.count("*").alias("readings"), F.min("apm").alias("min_apm"), F.max("apm").alias("max_apm"),
        F.kll_sketch_agg_bigint(F.col("apm").cast("long"), PERCENTILE_VALUES).alias("sketch")).write.mode("overwrite").parquet(path)


def reading_percentiles(minutes: DataFrame, grain: str) -> DataFrame:
    """Median and 95th percentile for each ``hour``, ``day`` or longer span, from the summaries of its minutes."""
    merged = minutes.groupBy(F.date_trunc(grain, "minute").alias("period_start")).agg(
        F.sum("readings").alias("readings"), F.min("min_apm").alias("min_apm"), F.max("max_apm").alias("max_apm"), F.kll_merge_agg_bigint("sketch", PERCENTILE_VALUES).alias("sketch"))
    percentiles = [F.kll_sketch_get_quantile_bigint("sketch", F.lit(p)).cast("int").alias(name) for p, name in ((0.5, "p50_apm"), (0.95, "p95_apm"))]
    return merged.select(F.lit(grain).alias("grain"), "period_start", "readings", "min_apm", "max_apm", *percentiles)


def reading_percentile_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Percentiles of players' actions per minute for every hour and day, from stored minutes alone."""
    path = f"{shared_dir(spark, 'reading_minutes')}/minutes"
    write_reading_minutes(actions_of(spark, folder, "heartbeat", cols=["seq", "apm", "arrival_ts"]).where("apm is not null"), path)
    minutes = spark.read.parquet(path)
    return reading_percentiles(minutes, "hour").unionByName(reading_percentiles(minutes, "day"))


def write_audience_days(events: DataFrame, path: str) -> None:
    """One summary for each day and action: a sketch of the users who did it."""
    # Sketches skip empty text, so each id gets a letter in front.
    events.groupBy(F.to_date(F.timestamp_millis("ts_ms")).alias("day"), "action").agg(
        F.theta_sketch_agg(F.concat(F.lit("u"), "user_id"), AUDIENCE_BITS).alias("users")).write.mode("overwrite").parquet(path)


def compared_audiences(days: DataFrame, a: tuple[str, str], b: tuple[str, str]) -> DataFrame:
    """Per action, how many users came in period ``a`` only, in both, and in ``b`` only; the periods include their last days."""
    within = lambda period: F.col("day").between(*[F.lit(day).cast("date") for day in period])
    users = days.where(within(a) | within(b)).groupBy("action").agg(
        *[F.theta_union_agg(F.when(within(p), F.col("users")), AUDIENCE_BITS).alias(name) for p, name in ((a, "a"), (b, "b"))])
    size = lambda sketch: F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("long")
    return users.select("action", size(F.theta_difference("a", "b")).alias("only_a"), size(F.theta_intersection("a", "b")).alias("both"), size(F.theta_difference("b", "a")).alias("only_b"))


def audience_overlap(spark: SparkSession, folder: str, a: tuple[str, str] = WEEKS[0], b: tuple[str, str] = WEEKS[1]) -> DataFrame:
    """Which users of each action came in both of two periods, stayed away in the second, or were new, from stored days alone."""
    path = f"{shared_dir(spark, 'audience_days')}/days"
    write_audience_days(read_table(spark, folder, "actions").select("ts_ms", "action", "user_id"), path)
    return compared_audiences(spark.read.parquet(path), a, b)


AUDIENCE_OVERLAP_SQL = """
WITH u AS (SELECT action, user_id, bool_or(d <= DATE '2026-03-08') AS a, bool_or(d > DATE '2026-03-08') AS b
           FROM (SELECT action, user_id, CAST(epoch_ms(ts_ms) AS DATE) AS d FROM actions) WHERE d BETWEEN DATE '2026-03-02' AND DATE '2026-03-15' GROUP BY 1, 2)
SELECT action, count(*) FILTER (a AND NOT b) AS only_a, count(*) FILTER (a AND b) AS both, count(*) FILTER (b AND NOT a) AS only_b FROM u GROUP BY 1
"""
