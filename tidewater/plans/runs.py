"""Jobs in daily runs that publish each run once: bills that read on from committed positions,
a report that rebuilds only the days that change, and an order store of three tables."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.changelog import last_state
from tidewater.session import shared_dir
from tidewater.sinks.commits import commit, commits, read_published, stage
from tidewater.sources.messages import is_json_object
from tidewater.sources.tables import log_records, once_by, read_table

DAY_MS = 86_400_000


def _ends_ms(day: date) -> int:
    return int(datetime(day.year, day.month, day.day, tzinfo=timezone.utc).timestamp() * 1000) + DAY_MS


def _days(rows: DataFrame, at: str) -> list[date]:
    """Every UTC day from the first to the last row."""
    first, last = rows.agg(*[F.to_date(F.timestamp_millis(f(at))) for f in (F.min, F.max)]).first()
    return [first + timedelta(i) for i in range((last - first).days + 1)] if first else []


# ---------------------------------------------------------------- bills

BILLS = "partition int, first_offset long, last_offset long, records long, amount double"


def stage_bills(spark: SparkSession, records: DataFrame, root: str, day: date) -> tuple[dict[str, str], dict[str, int]]:
    """Write the bills for what a topic holds by the end of ``day`` and no published run has billed; nothing is published yet.

    Returns the folders written and the positions reached, one for each partition of the
    topic.  The first run only takes its positions, and a partition that was empty then is
    billed from its first record.
    """
    known = commits(spark, root)
    done = known[-1]["positions"] if known else None
    reached = {str(r.partition): r.offset for r in records.where(F.col("ts_ms") < _ends_ms(day)).groupBy("partition").agg(F.max("offset").alias("offset")).collect()}
    reached = {**(done or {}), **reached}
    if done is None:
        return {}, reached
    after = F.lit(False)
    for partition, to in reached.items():
        if to > done.get(partition, -1):
            after = after | ((F.col("partition") == int(partition)) & (F.col("offset") > done.get(partition, -1)) & (F.col("offset") <= to))
    amount = F.coalesce(F.when(is_json_object(F.col("value")), F.get_json_object("value", "$.amount").try_cast("double")), F.lit(0.0))
    bills = records.where(after).groupBy("partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.count("*").alias("records"), F.sum(amount).alias("amount"))
    return stage(root, f"{day}", {"bills": bills}), reached


def bill_day(spark: SparkSession, records: DataFrame, root: str, day: date) -> bool:
    """Bill a day and store the positions in the same commit; a day that was billed before stays as it is (False)."""
    if any(c["batch"] == f"{day}" for c in commits(spark, root)):
        return False
    folders, positions = stage_bills(spark, records, root, day)
    return commit(spark, root, f"{day}", folders, positions=positions)


def recharge_billing_runs(spark: SparkSession, folder: str, lost: date = date(2026, 3, 9)) -> DataFrame:
    """Recharges billed in daily runs; the run of the day ``lost`` dies before it commits, so the next one bills its records."""
    records = log_records(spark, folder, topic="user_recharge").select("partition", "offset", "value", "ts_ms")
    root = shared_dir(spark, "recharge_bills")
    for day in _days(records, "ts_ms"):
        if day == lost:
            stage_bills(spark, records, root, day)
        else:
            bill_day(spark, records, root, day)
    runs = [c for c in commits(spark, root) if c["folders"]]
    bills = read_published(spark, runs, "bills", BILLS).withColumn("run_day", F.to_date(F.regexp_extract(F.col("_metadata.file_path"), r"bills/([\d-]{10})-", 1)))
    return bills.select("run_day", "partition", "first_offset", "last_offset", "records", "amount")


RECHARGE_BILLING_RUNS_SQL = """
WITH r AS (SELECT "partition", "offset", ts_ms, CASE WHEN json_valid(value) THEN TRY_CAST(json_extract_string(value, '$.amount') AS DOUBLE) END AS amount FROM log_records WHERE topic = 'user_recharge'),
d AS (SELECT unnest(generate_series(min(ts_ms) // 86400000, max(ts_ms) // 86400000)) AS d FROM r),
s AS (SELECT d, p."partition", (SELECT max("offset") FROM r WHERE r."partition" = p."partition" AND ts_ms < (d + 1) * 86400000) AS upto
      FROM d, (SELECT DISTINCT "partition" FROM r) p WHERE d <> 20521),
w AS (SELECT *, coalesce(lag(upto) OVER (PARTITION BY "partition" ORDER BY d), -1) AS since, d = min(d) OVER () AS first FROM s)
SELECT DATE '1970-01-01' + w.d::INT AS run_day, w."partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS records, sum(coalesce(amount, 0)) AS amount
FROM w JOIN r ON r."partition" = w."partition" AND r."offset" > since AND r."offset" <= upto WHERE NOT first GROUP BY 1, 2
"""


# ---------------------------------------------------------------- report of days that change

RECHARGES = "user_id string, amount double, report_day date, run_day date"


def rebuild_report(spark: SparkSession, records: DataFrame, root: str, day: date) -> None:
    """Take in the recharges recorded on ``day`` and rebuild the report of the days they were paid on; running a day again changes nothing.

    Recharges are stored by the day they were paid, so a run reads and replaces only the days
    that its records touch.  ``history`` keeps each of them as the run left it.
    """
    def replace(df: DataFrame, table: str, *by: str) -> None:
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(f"{root}/{table}")

    field = lambda name: F.get_json_object("value", f"$.{name}")
    of_day = records.where(F.col("ts_ms").between(_ends_ms(day) - DAY_MS, _ends_ms(day) - 1) & is_json_object(F.col("value")))
    new = of_day.select(field("user_id").alias("user_id"), field("amount").try_cast("double").alias("amount"), F.to_date(F.timestamp_millis(field("paid_ms").try_cast("long"))).alias("report_day"), F.lit(day).alias("run_day"))
    replace(new.where("user_id is not null and report_day is not null"), "recharges", "report_day", "run_day")
    taken = spark.read.schema(RECHARGES).parquet(f"{root}/recharges").where(F.col("run_day") <= F.lit(day))
    touched = [r.report_day for r in taken.where(F.col("run_day") == F.lit(day)).select("report_day").distinct().collect()]
    report = taken.where(F.col("report_day").isin(touched)).groupBy("report_day").agg(
        F.count_if(F.col("run_day") == F.lit(day)).alias("new_records"), F.count("*").alias("records"), F.countDistinct("user_id").alias("payers"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount"))
    replace(report, "report", "report_day")
    rebuilt = spark.read.schema(report.schema).parquet(f"{root}/report").where(F.col("report_day").isin(touched))
    replace(rebuilt.withColumn("run_day", F.lit(day)), "history", "run_day")


def recharge_report_rebuilds(spark: SparkSession, folder: str) -> DataFrame:
    """The daily recharge report as each daily run has rebuilt it, for the days that late records touch."""
    records = log_records(spark, folder, topic="user_recharge").select("value", "ts_ms")
    root = shared_dir(spark, "recharge_report")
    for day in _days(records, "ts_ms"):
        rebuild_report(spark, records, root, day)
    columns = "run_day date, report_day date, new_records long, records long, payers long, amount double"
    return spark.read.schema(columns).parquet(f"{root}/history").select("run_day", "report_day", "new_records", "records", "payers", "amount")


RECHARGE_REPORT_REBUILDS_SQL = """
WITH j AS (SELECT ts_ms // 86400000 AS run, value FROM log_records WHERE topic = 'user_recharge' AND CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END),
r AS (SELECT run, json_extract_string(value, '$.user_id') AS u, TRY_CAST(json_extract_string(value, '$.paid_ms') AS BIGINT) // 86400000 AS rep, TRY_CAST(json_extract_string(value, '$.amount') AS DOUBLE) AS amount FROM j),
g AS (SELECT * FROM r WHERE u IS NOT NULL AND rep IS NOT NULL)
SELECT DATE '1970-01-01' + t.run::INT AS run_day, DATE '1970-01-01' + t.rep::INT AS report_day, count(*) FILTER (g.run = t.run) AS new_records, count(*) AS records, count(DISTINCT u) AS payers, coalesce(sum(amount), 0) AS amount
FROM (SELECT DISTINCT run, rep FROM g) t JOIN g ON g.rep = t.rep AND g.run <= t.run GROUP BY 1, 2, t.run
"""


# ---------------------------------------------------------------- order store

ORDER = ["database", "table", "order_id"]
MONEY = "decimal(22,2)"
ORDERS = f"database string, table string, order_id string, user_id string, status string, amount {MONEY}, deleted boolean, position struct<es:long,id:long,i:int>"
CHANGES = "database string, table string, order_id string, type string, es long"
CUSTOMERS = f"user_id string, orders long, amount {MONEY}"


def _last(orders: DataFrame) -> DataFrame:
    """The last change of each order."""
    return orders.groupBy(*ORDER).agg(F.max_by(F.struct("user_id", "status", "amount", "deleted", "position"), "position").alias("r")).select(*ORDER, "r.*")


def order_tables(spark: SparkSession, elements: DataFrame, known: list[dict]) -> dict[str, DataFrame]:
    """What one batch of binlog ``elements`` adds to the three tables, given the batches published before.

    ``orders`` gets the last change of each order in the batch, and ``changes`` every element.
    ``customers`` gets what the batch adds to or takes from each user, so nothing is rewritten:
    the tables are read by adding up.
    """
    row = F.col("row")
    new = elements.select("database", "table", row["order_id"].alias("order_id"), row["user_id"].alias("user_id"), row["status"].alias("status"),
                          row["amount"].try_cast("decimal(12,2)").cast(MONEY).alias("amount"), (F.col("type") == "DELETE").alias("deleted"), F.struct("es", "id", "i").alias("position"))
    # Stored and new changes meet in one grouping: a join would send the keys of a large batch through the driver to all tasks.
    both = read_published(spark, known, "orders", ORDERS).withColumn("new", F.lit(False)).unionByName(new.withColumn("new", F.lit(True)))
    state = F.struct("user_id", "amount", "deleted")
    touched = both.groupBy(*ORDER).agg(F.max_by(state, F.when(~F.col("new"), F.col("position"))).alias("before"), F.max_by(state, "position").alias("after"), F.bool_or("new").alias("new")).where("new")
    signed = lambda order, sign: F.struct(F.col(order).alias("order"), F.lit(sign).cast("long").alias("sign"))
    counted = touched.select(F.inline(F.array(signed("before", -1), signed("after", 1)))).where("not order.deleted")
    customers = counted.groupBy("order.user_id").agg(F.sum("sign").alias("orders"), F.sum((F.coalesce("order.amount", F.lit(0)) * F.col("sign")).cast(MONEY)).cast(MONEY).alias("amount"))
    return {"orders": _last(new), "changes": elements.select("database", "table", row["order_id"].alias("order_id"), "type", "es"), "customers": customers}


def published_orders(spark: SparkSession, known: list[dict]) -> dict[str, DataFrame]:
    """The three tables as they stood after the last of the batches ``known``."""
    customers = read_published(spark, known, "customers", CUSTOMERS).groupBy("user_id").agg(F.sum("orders").alias("orders"), F.sum("amount").cast(MONEY).alias("amount"))
    return {"orders": _last(read_published(spark, known, "orders", ORDERS)).where("not deleted"), "changes": read_published(spark, known, "changes", CHANGES), "customers": customers.where("orders > 0")}


def load_orders(spark: SparkSession, elements: DataFrame, root: str, day: date) -> bool:
    """Add a day to the three tables and publish them in one step; a day published before stays as it is (False)."""
    known = commits(spark, root)
    if any(c["batch"] == f"{day}" for c in known):
        return False
    return commit(spark, root, f"{day}", stage(root, f"{day}", order_tables(spark, elements, known)))


def order_store_commits(spark: SparkSession, folder: str, interrupted: date = date(2026, 3, 9)) -> DataFrame:
    """Orders, their changes and their customers, loaded day by day and read back as each commit left them.

    The first try of the day ``interrupted`` dies after one table; readers never see that table.
    """
    messages = once_by(read_table(spark, folder, "binlog_batches").where(~F.col("is_ddl")), "id")
    elements = messages.select("database", "table", "type", "es", "id", F.posexplode("data").alias("i", "row"), F.to_date(F.timestamp_millis("es")).alias("day"))
    root = shared_dir(spark, "order_store")
    elements.where("row['order_id'] is not null and type in ('INSERT', 'UPDATE', 'DELETE')").repartition("day").write.partitionBy("day").parquet(f"{root}/elements")
    elements = spark.read.parquet(f"{root}/elements")
    for day in sorted(r.day for r in elements.select("day").distinct().collect()):
        of_day = elements.where(F.col("day") == day)
        if day == interrupted:
            stage(root, f"{day}", {"orders": order_tables(spark, of_day, commits(spark, root))["orders"]})
        load_orders(spark, of_day, root, day)
    known, report = commits(spark, root), None
    for i, at in enumerate(known):
        tables = published_orders(spark, known[:i + 1])
        sizes = [tables[t].agg(F.count("*").alias(t)) for t in ("orders", "changes")]
        sums = tables["customers"].agg(F.count("*").alias("customers"), F.coalesce(F.sum("orders"), F.lit(0)).alias("customer_orders"), F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("customer_amount"))
        row = sizes[0].join(sizes[1]).join(sums).select(F.lit(at["batch"]).cast("date").alias("commit_day"), "orders", "changes", "customers", "customer_orders", "customer_amount")
        report = row if report is None else report.unionByName(row)
    return report if report is not None else spark.createDataFrame([], f"commit_day date, orders long, changes long, customers long, customer_orders long, customer_amount {MONEY}")


ORDER_STORE_COMMITS_SQL = """
WITH m AS (SELECT DISTINCT ON (id) * FROM binlog_batches WHERE NOT is_ddl AND data IS NOT NULL ORDER BY id),
r AS (SELECT database, "table", type, es, id, unnest(range(len(data))) AS i, data FROM m),
e AS (SELECT * EXCLUDE (data), data[i + 1] AS row, data[i + 1]['order_id'] AS order_id FROM r WHERE data[i + 1]['order_id'] IS NOT NULL),
d AS (SELECT DISTINCT es // 86400000 AS d FROM e),
o AS (SELECT d, arg_max({'t': type, 'u': row['user_id'], 'a': coalesce(TRY_CAST(row['amount'] AS DECIMAL(12,2)), 0)}, (es, id, i)) AS s FROM d JOIN e ON es // 86400000 <= d GROUP BY d, database, "table", order_id),
c AS (SELECT d, count(*) AS changes FROM d JOIN e ON es // 86400000 <= d GROUP BY d),
p AS (SELECT d, count(*) FILTER (s.t <> 'DELETE') AS orders, count(DISTINCT coalesce('u' || s.u, '')) FILTER (s.t <> 'DELETE') AS customers, coalesce(sum(s.a) FILTER (s.t <> 'DELETE'), 0) AS amount FROM o GROUP BY d)
SELECT DATE '1970-01-01' + d::INT AS commit_day, orders, changes, customers, orders AS customer_orders, amount::DECIMAL(22,2) AS customer_amount FROM p JOIN c USING (d)
"""
