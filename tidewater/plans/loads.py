"""Table loads: time-partitioned writes published by watermark, catalog
partitions, rolling retention, exactly-once batch publication, backfill then
live, and keyed counts.

Outputs go under the shared folder named by ``spark.checkpoint.dir`` (a new
folder per run), so a job never writes to a machine-local path on a cluster.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidewater.session import shared_dir
from tidewater.sinks.catalog import (
    DATABASE,
    add_partitions,
    create_external_table,
    drop_partitions,
    ensure_database,
    marker_exists,
    unique_name,
    write_marker,
    write_markers,
    write_partitioned,
)
from tidewater.sources.messages import extract_fields, is_json_object
from tidewater.sources.tables import actions, actions_of, log_records, read_table

ORDER_LOG_TS = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}$"
ONCE = "(SELECT DISTINCT * FROM actions)"


def parse_order_log(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Order-log records to ``(rows, quarantine)``.

    A row needs a JSON object value with ``log_ts`` as ``yyyy-MM-dd
    HH:mm:ss.SSS`` UTC text; ``user_id`` and ``order_amount`` may be missing
    (null), and a non-numeric amount is null.  The top-level fields are read
    with one ``json_tuple`` pass.
    """
    fields = extract_fields(records.withColumn("_ok", is_json_object(F.col("value"))),
                            {"user_id": "string", "order_amount": "double", "log_ts": "string"})
    ts_text = F.col("log_ts")
    ts = F.try_to_timestamp(ts_text, F.lit("yyyy-MM-dd HH:mm:ss.SSS"))
    ok = F.col("_ok") & F.coalesce(ts_text.rlike(ORDER_LOG_TS), F.lit(False)) & ts.isNotNull()
    staged = fields.withColumn("_ts", ts).withColumn("_ok", ok)
    rows = staged.where("_ok").select(
        "topic", "partition", "offset", "user_id", "order_amount", F.col("_ts").alias("log_ts"),
        F.date_format("_ts", "yyyy-MM-dd").alias("dt"), F.date_format("_ts", "HH").alias("hr"),
    )
    quarantine = staged.where(~F.col("_ok")).select("topic", "partition", "offset", "value")
    return rows, quarantine


def ready_partitions(rows: DataFrame, delay_s: int = 5, commit_delay_s: int = 60, seen_ms: int | None = None) -> list[dict[str, str]]:
    """Hour partitions whose start plus ``commit_delay_s`` the watermark (greatest
    ``log_ts`` minus ``delay_s``) has passed.  Returns at most one entry per hour.
    ``seen_ms`` gives the greatest time if it is already known."""
    wm = rows.agg(F.unix_millis(F.max("log_ts")).alias("m")).first()["m"] if seen_ms is None else seen_ms
    if wm is None:
        return []
    hours = rows.select("dt", "hr").distinct().collect()
    limit = wm - delay_s * 1000
    out = []
    for r in hours:
        start = dt.datetime.strptime(f"{r.dt} {r.hr}", "%Y-%m-%d %H").replace(tzinfo=dt.timezone.utc)
        if start.timestamp() * 1000 + commit_delay_s * 1000 <= limit:
            out.append({"dt": r.dt, "hr": r.hr})
    return out


def load_order_log(spark: SparkSession, records: DataFrame, path: str, table: str) -> tuple[str, list]:
    """Write order-log rows into ``dt``/``hr`` partitions, quarantine bad records,
    and publish ready partitions (catalog entry and success marker)."""
    rows, quarantine = parse_order_log(records)
    # The greatest time is noted while the rows are written, so they are not read again for it.
    greatest = Observation()
    write_partitioned(rows.observe(greatest, F.unix_millis(F.max("log_ts")).alias("ms")), f"{path}/data", ["dt", "hr"])
    quarantine.write.mode("overwrite").parquet(f"{path}/quarantine")
    ensure_database(spark)
    create_external_table(spark, table, rows, f"{path}/data", ["dt", "hr"])
    written = spark.read.schema(rows.schema).parquet(f"{path}/data")
    ready = ready_partitions(written, seen_ms=greatest.get["ms"])
    add_partitions(spark, table, ready)
    write_markers(spark, [f"{path}/data/dt={p['dt']}/hr={p['hr']}" for p in ready])
    return table, ready


def order_log_hourly_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Order-log rows written to day and hour partitions, of which those that the watermark has passed are published, and read back."""
    records, path = log_records(spark, folder, topic="order_log"), shared_dir(spark, "order_log")
    load_order_log(spark, records, path, f"{DATABASE}.{unique_name('order_log')}")
    return spark.read.schema(parse_order_log(records)[0].schema).parquet(f"{path}/data")


ORDER_LOG_HOURLY_PARTITIONS_SQL = r"""
WITH r AS (SELECT topic, "partition", "offset", value FROM log_records WHERE topic = 'order_log'),
j AS (SELECT *, CASE WHEN CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END THEN value END AS v FROM r),
p AS (SELECT *, json_extract_string(v, '$.log_ts') AS t FROM j WHERE v IS NOT NULL)
SELECT topic, "partition", "offset", json_extract_string(v, '$.user_id') AS user_id,
       TRY_CAST(json_extract_string(v, '$.order_amount') AS DOUBLE) AS order_amount,
       strptime(t, '%Y-%m-%d %H:%M:%S.%g') AS log_ts, substr(t, 1, 10) AS dt, substr(t, 12, 2) AS hr
FROM p WHERE regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}')
  AND TRY_STRPTIME(t, '%Y-%m-%d %H:%M:%S.%g') IS NOT NULL
"""


def catalog_partition_scan(spark: SparkSession, folder: str, day: str = "2026-03-05",
                           first_hour: str = "08", last_hour: str = "11") -> DataFrame:
    """Load the hourly order-log table, then read a range of its partitions
    through the catalog; only the selected partition folders are scanned."""
    path = shared_dir(spark, "order_log")
    table = f"{DATABASE}.{unique_name('order_log')}"
    load_order_log(spark, log_records(spark, folder, topic="order_log"), path, table)
    names = {d.name for d in spark.catalog.listDatabases()}
    if DATABASE not in names or not spark.catalog.tableExists(table):
        raise RuntimeError(f"{table} is not in the catalog")
    return spark.table(table).where((F.col("dt") == day) & F.col("hr").between(first_hour, last_hour))


CATALOG_PARTITION_SCAN_SQL = (
    f"SELECT * FROM ({ORDER_LOG_HOURLY_PARTITIONS_SQL}) WHERE dt = '2026-03-05' AND hr BETWEEN '08' AND '11'"
)


def insert_catalog_partition(spark: SparkSession, folder: str, day: str = "2026-03-05") -> DataFrame:
    """Append one UTC day of payments into a static partition of a new catalog
    table (Parquet, snappy) and read the partition back."""
    start = int(dt.datetime.fromisoformat(f"{day}T00:00:00+00:00").timestamp() * 1000)
    # Bounds on the stored column reach the Parquet scan, which a date worked out from it would not.
    pays = read_table(spark, folder, "actions").where(
        (F.col("action") == "pay") & (F.col("ts_ms") >= start) & (F.col("ts_ms") < start + 86_400_000))
    ensure_database(spark)
    table = f"{DATABASE}.{unique_name('pay_events')}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (seq bigint, user_id string, item_id string, "
              f"amount decimal(12,2), ts_ms bigint) USING parquet PARTITIONED BY (dt string) "
              f"OPTIONS ('compression' = 'snappy')")
    view = unique_name("pay_day")
    pays.select("seq", "user_id", "item_id", "amount", "ts_ms").createOrReplaceTempView(view)
    spark.sql(f"INSERT INTO {table} PARTITION (dt = '{day}') SELECT seq, user_id, item_id, amount, ts_ms FROM {view}")
    spark.catalog.dropTempView(view)
    return spark.table(table).where(F.col("dt") == day)


INSERT_CATALOG_PARTITION_SQL = """
SELECT seq, user_id, item_id, amount, ts_ms, '2026-03-05' AS dt FROM actions
WHERE action = 'pay' AND CAST(epoch_ms(ts_ms) AS DATE) = DATE '2026-03-05'
"""


def retain_partitions(spark: SparkSession, df: DataFrame, path: str, table: str, as_of: str,
                      back_days: int = 31, ahead_days: int = 3) -> None:
    """Keep daily partitions from ``as_of - back_days`` to ``as_of + ahead_days``.

    In-range rows are written partitioned by ``dt`` and registered; rows outside
    the range go to a separate table; registered partitions that fell out of
    the range are dropped from the catalog (their files are not deleted).
    """
    lo = F.date_sub(F.lit(as_of).cast("date"), back_days)
    hi = F.date_add(F.lit(as_of).cast("date"), ahead_days)
    inside = (F.col("dt") >= lo) & (F.col("dt") <= hi)
    kept = df.where(inside).withColumn("dt", F.col("dt").cast("string"))
    write_partitioned(kept, f"{path}/kept", ["dt"])
    df.where(~inside).write.mode("overwrite").parquet(f"{path}/out_of_range")
    ensure_database(spark)
    create_external_table(spark, table, kept, f"{path}/kept", ["dt"])
    days = [r.dt for r in kept.select("dt").distinct().collect()]
    add_partitions(spark, table, [{"dt": d} for d in days])
    lo_s = (dt.date.fromisoformat(as_of) - dt.timedelta(days=back_days)).isoformat()
    hi_s = (dt.date.fromisoformat(as_of) + dt.timedelta(days=ahead_days)).isoformat()
    registered = [r[0].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    drop_partitions(spark, table, [{"dt": d} for d in registered if not lo_s <= d <= hi_s])


def partition_retention(spark: SparkSession, folder: str, as_of: str = "2026-03-16") -> DataFrame:
    """Keep the partitions of 31 days back to 3 ahead, set other rows apart, and count both tables by UTC event day."""
    df = actions(spark, folder, cols=["seq", "ts_ms"]).withColumn("dt", F.to_date(F.timestamp_millis("ts_ms")))
    path, table = shared_dir(spark, "retention"), f"{DATABASE}.{unique_name('daily_events')}"
    retain_partitions(spark, df, path, table, as_of)
    kept = spark.table(table).select(F.col("dt").cast("date").alias("dt"), F.lit(True).alias("kept"))
    apart = spark.read.schema(df.schema).parquet(f"{path}/out_of_range").select("dt", F.lit(False).alias("kept"))
    return kept.unionByName(apart).groupBy("dt", "kept").agg(F.count(F.lit(1)).alias("rows")).select("dt", "rows", "kept")


PARTITION_RETENTION_SQL = f"""
SELECT CAST(epoch_ms(ts_ms) AS DATE) AS dt, count(*) AS rows,
       CAST(epoch_ms(ts_ms) AS DATE) BETWEEN DATE '2026-02-13' AND DATE '2026-03-19' AS kept
FROM {ONCE} GROUP BY 1
"""


def publish_batch(spark: SparkSession, batch: DataFrame, target: str, batch_id: int) -> bool:
    """Publish one batch exactly once.

    The batch is written whole into its own ``batch_id=`` folder (replacing any
    partial attempt), then a commit marker is written.  Readers only see
    committed batches, so a failed attempt leaves no visible rows and a retried
    batch whose marker exists is skipped.  Returns False when skipped.
    """
    commit_dir = f"{target}/_commits/{batch_id}"
    if marker_exists(spark, commit_dir, "_COMMITTED"):
        return False
    batch.write.mode("overwrite").parquet(f"{target}/data/batch_id={batch_id}")
    write_marker(spark, commit_dir, "_COMMITTED")
    return True


def read_committed(spark: SparkSession, target: str, ids: list[int]) -> DataFrame:
    """Rows of the committed batches among ``ids``."""
    committed = [i for i in ids if marker_exists(spark, f"{target}/_commits/{i}", "_COMMITTED")]
    paths = [f"{target}/data/batch_id={i}" for i in committed]
    return spark.read.option("basePath", f"{target}/data").parquet(*paths)


def publish_batches(spark: SparkSession, rows: DataFrame, target: str, batch_col: str) -> list[int]:
    """Publish every batch of ``rows`` (by ``batch_col``) not yet committed.

    All uncommitted batches are staged in one job into their own folders by
    dynamic partition overwrite, then committed one marker each; a batch that
    fails before its marker stays invisible and is rewritten by the next run.
    Returns the ids of all batches in ``rows``.
    """
    ids = sorted(r[0] for r in rows.select(batch_col).distinct().collect())
    pending = [i for i in ids if not marker_exists(spark, f"{target}/_commits/{i}", "_COMMITTED")]
    if pending:
        staged = rows.where(F.col(batch_col).isin(pending)).withColumnRenamed(batch_col, "batch_id")
        write_partitioned(staged, f"{target}/data", ["batch_id"])
        write_markers(spark, [f"{target}/_commits/{i}" for i in pending], "_COMMITTED")
    return ids


def exactly_once_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Payments published in arrival-day batches, each exactly once."""
    pays = actions_of(spark, folder, "pay", cols=["event_id", "seq", "user_id", "item_id", "amount", "ts_ms",
                                                  "arrival_ts"]).select(
        "event_id", "seq", "user_id", "item_id", "amount", "ts_ms",
        F.datediff(F.to_date("arrival_ts"), F.lit("1970-01-01").cast("date")).alias("_batch"))
    target = shared_dir(spark, "exactly_once")
    ids = publish_batches(spark, pays, target, "_batch")
    if not ids:
        return pays.drop("_batch")
    return read_committed(spark, target, ids).drop("batch_id")


EXACTLY_ONCE_BATCHES_SQL = f"""
SELECT event_id, seq, user_id, item_id, amount, ts_ms FROM {ONCE} WHERE action = 'pay'
"""


def backfill_then_live(spark: SparkSession, folder: str, switch: str = "2026-03-09 00:00:00") -> DataFrame:
    """History rows up to the switch time, then all later ones; the log counts whole milliseconds, so the next one starts the live rows."""
    df = read_table(spark, folder, "actions")
    after = F.to_timestamp(F.lit(switch)) + F.expr("INTERVAL 1 MILLISECOND")
    history = df.where(F.col("arrival_ts") < after).withColumn("source", F.lit("history"))
    live = df.where(F.col("arrival_ts") >= after).withColumn("source", F.lit("live"))
    return history.unionByName(live)


BACKFILL_THEN_LIVE_SQL = """
SELECT *, 'history' AS source FROM actions WHERE epoch_ms(arrival_ts) <= 1773014400000
UNION ALL
SELECT *, 'live' FROM actions WHERE epoch_ms(arrival_ts) > 1773014400000
"""


def resumable_keyed_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events per (user, action); the streaming form keeps these counts across restarts."""
    return actions(spark, folder, cols=["seq", "user_id", "action"]).groupBy("user_id", "action").agg(F.count(F.lit(1)).alias("events"))


RESUMABLE_KEYED_COUNTS_SQL = f"SELECT user_id, action, count(*) AS events FROM {ONCE} GROUP BY 1, 2"
