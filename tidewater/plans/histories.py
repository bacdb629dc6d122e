"""Histories rebuilt from change streams, full dumps and status messages: row
versions with their validity, changes between dumps, and how far orders got."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.changelog import keyed_events
from tidewater.plans.changes import APPLY_COLS, IMAGE
from tidewater.sources.tables import read_table, row_changes

PROFILE_COLUMNS = ["age", "club", "gender", "nationality", "region", "user_name"]
ORDER_STAGES = ["created", "paid", "shipped", "done", "closed"]


def row_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every row of the sharded user tables with its period of validity.

    A write opens a version; the next event of the same row, a write or a removal,
    closes it.  The window runs over the events of one row of one table.
    """
    ev = keyed_events(row_changes(spark, folder, APPLY_COLS), "id", extra_keys=["database", "table"], carry=["seq", "ts_ms"])
    of_row = Window.partitionBy("database", "table", "_key").orderBy("seq")
    return ev.withColumn("valid_to_ms", F.lead("ts_ms").over(of_row)).where(~F.col("_delete")).select(
        "database", "table", "seq", *[F.col(f"_image.{c}").alias(c) for c in IMAGE],
        F.col("ts_ms").alias("valid_from_ms"), "valid_to_ms")


ROW_VERSION_HISTORY_SQL = """
WITH ch AS (SELECT DISTINCT * FROM row_changes),
ev AS (
  SELECT database, "table", after.id AS id, seq, ts_ms, after AS img FROM ch WHERE op <> 'DELETE' AND after.id IS NOT NULL
  UNION ALL
  SELECT database, "table", before.id, seq, ts_ms, NULL FROM ch
  WHERE before.id IS NOT NULL AND (op = 'DELETE' OR (op = 'UPDATE' AND after.id <> before.id)))
SELECT v.database, v."table", v.seq, v.id, img.name, img.age, img.phone, img.email, img.address, v.ts_ms AS valid_from_ms,
       (SELECT arg_min(n.ts_ms, n.seq) FROM ev n
        WHERE n.database = v.database AND n."table" = v."table" AND n.id = v.id AND n.seq > v.seq) AS valid_to_ms
FROM ev v WHERE img IS NOT NULL
"""


def profile_dump_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Who joined, who left and which columns changed between consecutive full dumps.

    Each row stands once for its own dump and once, as the earlier state, for the
    dump after it, so a single grouping by dump and user compares the two.
    """
    rows = read_table(spark, folder, "profile_snapshots")
    in_time = Window.orderBy("snapshot_ts")  # over the dump times alone, one row a dump
    dumps = rows.select("snapshot_ts").distinct().select(
        "snapshot_ts", F.lag("snapshot_ts").over(in_time).isNull().alias("_first"), F.lead("snapshot_ts").over(in_time).alias("_next"))
    sides = rows.join(dumps, "snapshot_ts").select("user_id", F.struct(*PROFILE_COLUMNS).alias("_row"), F.explode(F.array(
        F.struct(F.when(~F.col("_first"), F.col("snapshot_ts")).alias("at"), F.lit(True).alias("later")),
        F.struct(F.col("_next").alias("at"), F.lit(False).alias("later")))).alias("_side")).where("_side.at IS NOT NULL")
    both = sides.groupBy(F.col("_side.at").alias("snapshot_ts"), "user_id").agg(
        F.max(F.when(F.col("_side.later"), F.col("_row"))).alias("new"), F.max(F.when(~F.col("_side.later"), F.col("_row"))).alias("old"))
    differing = F.array_compact(F.array(*[F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in PROFILE_COLUMNS]))
    change = F.when(F.col("old").isNull(), "joined").when(F.col("new").isNull(), "left").otherwise("changed")
    return both.select("snapshot_ts", "user_id", change.alias("change"),
                       F.when(change == "changed", differing).otherwise(F.array().cast("array<string>")).alias("changed_columns")) \
        .where((F.col("change") != "changed") | (F.size("changed_columns") > 0))


PROFILE_DUMP_CHANGES_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM profile_snapshots),
d AS (SELECT snapshot_ts AS at, lag(snapshot_ts) OVER (ORDER BY snapshot_ts) AS before FROM (SELECT DISTINCT snapshot_ts FROM p)),
n AS (SELECT d.at, p.* FROM p JOIN d ON p.snapshot_ts = d.at WHERE d.before IS NOT NULL),
o AS (SELECT d.at, p.* FROM p JOIN d ON p.snapshot_ts = d.before),
c AS (SELECT coalesce(n.at, o.at) AS snapshot_ts, coalesce(n.user_id, o.user_id) AS user_id,
             CASE WHEN o.at IS NULL THEN 'joined' WHEN n.at IS NULL THEN 'left' ELSE 'changed' END AS change,
             list_filter([{", ".join(f"CASE WHEN n.{c} IS DISTINCT FROM o.{c} THEN '{c}' END" for c in PROFILE_COLUMNS)}],
                         lambda x: x IS NOT NULL) AS cols
      FROM n FULL JOIN o ON n.at = o.at AND n.user_id = o.user_id)
SELECT snapshot_ts, user_id, change, CASE WHEN change = 'changed' THEN cols ELSE [] END AS changed_columns
FROM c WHERE change <> 'changed' OR len(cols) > 0
"""


def order_fulfilment_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per day of creation, how many orders got how far and how long payment took.

    An order reaches a status at the earliest message that gives it, so messages
    delivered twice change nothing and need no removal.
    """
    messages = read_table(spark, folder, "binlog_batches").where("NOT is_ddl AND type <> 'DELETE'")
    rows = messages.select("database", "table", "es", F.explode("data").alias("row")).select(
        "database", "table", "es", F.col("row")["order_id"].alias("order_id"), F.col("row")["status"].alias("status"))
    reached = rows.where("order_id IS NOT NULL").groupBy("database", "table", "order_id").agg(
        *[F.min(F.when(F.col("status") == s.upper(), F.col("es"))).alias(s) for s in ORDER_STAGES])
    return reached.where("created IS NOT NULL").groupBy(F.to_date(F.timestamp_millis("created")).alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), *[F.count(s).alias(s) for s in ORDER_STAGES[1:]],
        (F.avg(F.col("paid") - F.col("created")) / 1000).alias("pay_seconds"))


ORDER_FULFILMENT_DAILY_SQL = """
WITH m AS (SELECT DISTINCT ON (id) * FROM binlog_batches WHERE NOT is_ddl AND type <> 'DELETE' AND data IS NOT NULL),
r AS (SELECT database, "table", es, unnest(data) AS row FROM m),
f AS (SELECT database, "table", row['order_id'] AS order_id, row['status'] AS status, min(es) AS es FROM r
      WHERE row['order_id'] IS NOT NULL GROUP BY ALL),
c AS (SELECT * FROM f WHERE status = 'CREATED'),
j AS (SELECT c.*, (SELECT es FROM f WHERE f.database = c.database AND f."table" = c."table" AND f.order_id = c.order_id AND f.status = 'PAID') AS paid,
             EXISTS (FROM f WHERE f.database = c.database AND f."table" = c."table" AND f.order_id = c.order_id AND f.status = 'SHIPPED') AS shipped,
             EXISTS (FROM f WHERE f.database = c.database AND f."table" = c."table" AND f.order_id = c.order_id AND f.status = 'DONE') AS done,
             EXISTS (FROM f WHERE f.database = c.database AND f."table" = c."table" AND f.order_id = c.order_id AND f.status = 'CLOSED') AS closed
      FROM c)
SELECT CAST(epoch_ms(es) AS DATE) AS day, count(*) AS orders, count(paid) AS paid, count(*) FILTER (shipped) AS shipped,
       count(*) FILTER (done) AS done, count(*) FILTER (closed) AS closed, avg(paid - es) / 1000 AS pay_seconds
FROM j GROUP BY 1
"""
