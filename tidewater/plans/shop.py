"""Jobs on the shop's items and on the whole event log: reach of items through shared baskets, and evenly filled exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.reach import steps_from
from tidewater.operators.scan import ordering, prefix_scan, prepare, running_count, running_sum
from tidewater.session import shared_dir
from tidewater.sources.tables import actions_rows, read_table


def item_reach(spark: SparkSession, folder: str) -> DataFrame:
    """How many steps each item is from the bestseller, where items that a user paid for on one day are a step apart."""
    paid = read_table(spark, folder, "actions").where("action = 'pay' and item_id is not null")
    buyers = paid.groupBy("item_id").agg(F.countDistinct("user_id").alias("buyers"))
    best = buyers.orderBy(F.desc("buyers"), "item_id").limit(1).select(F.col("item_id").alias("node"))
    baskets = paid.select(F.col("item_id").alias("node"), F.struct("user_id", F.expr("floor(ts_ms / 86400000)").alias("day")).alias("team"))
    return buyers.join(steps_from(baskets, best).withColumnRenamed("node", "item_id"), "item_id", "left").select("item_id", "steps", "buyers")


ITEM_REACH_SQL = """
WITH RECURSIVE p AS (SELECT DISTINCT item_id, user_id, floor(ts_ms / 86400000) AS d FROM actions WHERE action = 'pay' AND item_id IS NOT NULL),
b AS (SELECT item_id, count(DISTINCT user_id) AS buyers FROM p GROUP BY 1),
l AS (SELECT DISTINCT x.item_id AS a, y.item_id AS b FROM p x JOIN p y USING (user_id, d)),
r AS (SELECT item_id, 0 AS steps FROM (SELECT * FROM b ORDER BY buyers DESC, item_id LIMIT 1)
      UNION SELECT l.b, steps + 1 FROM r JOIN l ON l.a = r.item_id WHERE steps < 30)
SELECT b.item_id, min(r.steps)::INT AS steps, buyers FROM b LEFT JOIN r USING (item_id) GROUP BY ALL
"""


def write_balanced(rows: DataFrame, key: str, order: str, path: str, files: int) -> None:
    """Write ``rows`` to ``files`` files of the same size, the rows of a ``key`` in one file or, where it ends, in the next too.

    Keys are put in a row, each as long as it has rows, and the row is cut into equal
    pieces.  So only ``files`` - 1 keys are cut besides those larger than a file.  ``order``
    makes the rows of a key unique; rows repeated whole are written once.
    """
    staged, by = prepare(rows, [key], [order], dedupe=True)
    placed = prefix_scan(staged, by, {"_place": running_count()}).drop(*by.part)
    sizes = rows.select(key, order).distinct().groupBy(key).agg(F.count("*").alias("_rows"))
    sizes = sizes.select(F.col(key).alias("_key"), "_rows", F.xxhash64(key).alias("_hash"))
    ends = prefix_scan(sizes, ordering(sizes, [], ["_hash", "_key"]), {"_end": running_sum("_rows")})
    total = sizes.agg(F.sum("_rows")).first()[0] or 1
    dealt = placed.join(ends, F.col(key).eqNullSafe(F.col("_key")))
    file = F.floor((F.col("_end") - F.col("_rows") + F.col("_place") - 1) * files / total).cast("int")
    dealt.select(*rows.columns, file.alias("file")).repartitionById(files, F.col("file")).write.mode("overwrite").partitionBy("file").parquet(path)


def balanced_event_files(spark: SparkSession, folder: str, files: int = 32) -> DataFrame:
    """The event log exported to files of the same size that keep users together, and what each file holds."""
    path = f"{shared_dir(spark, 'balanced_events')}/events"
    write_balanced(actions_rows(spark, folder), "user_id", "seq", path, files)
    return spark.read.parquet(path).groupBy("file").agg(F.count("*").alias("rows"), F.countDistinct("user_id").alias("users"))
