import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import check
from tidewater.plans import loads

CASES = [
    (loads.order_log_hourly_partitions, loads.ORDER_LOG_HOURLY_PARTITIONS_SQL),
    (loads.catalog_partition_scan, loads.CATALOG_PARTITION_SCAN_SQL),
    (loads.insert_catalog_partition, loads.INSERT_CATALOG_PARTITION_SQL),
    (loads.partition_retention, loads.PARTITION_RETENTION_SQL),
    (loads.exactly_once_batches, loads.EXACTLY_ONCE_BATCHES_SQL),
    (loads.backfill_then_live, loads.BACKFILL_THEN_LIVE_SQL),
    (loads.resumable_keyed_counts, loads.RESUMABLE_KEYED_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, folder, job, sql):
    check(job(spark, folder), folder, sql)


def test_order_log_publishes_ready_partitions(spark, folder, tmp_path):
    from tidewater.sources.tables import log_records

    table = "tidewater.order_log_test_" + os.path.basename(folder).replace(".", "_")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    path = str(tmp_path / "order_log")
    _, ready = loads.load_order_log(spark, log_records(spark, folder, topic="order_log"), path, table)
    registered = {r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    assert registered == {f"dt={p['dt']}/hr={p['hr']}" for p in ready}
    for p in ready:
        assert os.path.exists(f"{path}/data/dt={p['dt']}/hr={p['hr']}/_SUCCESS")
    rows, bad = loads.parse_order_log(log_records(spark, folder, topic="order_log"))
    assert spark.read.parquet(f"{path}/quarantine").count() == bad.count()
    # Loading again changes nothing: partitions are replaced, not appended to.
    loads.load_order_log(spark, log_records(spark, folder, topic="order_log"), path, table)
    assert spark.read.parquet(f"{path}/data").count() == rows.count()


def test_exactly_once_skips_published_and_hides_failed(spark, tmp_path):
    target = str(tmp_path / "target")
    a = spark.createDataFrame([(1, "x"), (2, "y")], "seq long, v string")
    b = spark.createDataFrame([(3, "z")], "seq long, v string")
    assert loads.publish_batch(spark, a, target, 0)
    assert not loads.publish_batch(spark, a, target, 0)
    # A batch whose data was written but whose commit never happened stays invisible.
    b.write.mode("overwrite").parquet(f"{target}/data/batch_id=1")
    got = loads.read_committed(spark, target, [0, 1])
    assert sorted(r.seq for r in got.collect()) == [1, 2]
    assert loads.publish_batch(spark, b, target, 1)
    assert sorted(r.seq for r in loads.read_committed(spark, target, [0, 1]).collect()) == [1, 2, 3]


def test_retention_writes_and_drops(spark, tmp_path):
    df = spark.createDataFrame([(1, "2026-01-01"), (2, "2026-03-01"), (3, "2026-03-18"), (4, "2027-03-01")],
                               "id int, d string").withColumn("dt", F.to_date("d")).drop("d")
    table = "tidewater.retention_test"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    path = str(tmp_path / "ret")
    loads.retain_partitions(spark, df, path, table, "2026-03-16")
    assert sorted(r.id for r in spark.table(table).collect()) == [2, 3]
    assert sorted(r.id for r in spark.read.parquet(f"{path}/out_of_range").collect()) == [1, 4]
    loads.retain_partitions(spark, df, path, table, "2026-04-30")
    assert sorted(r.id for r in spark.table(table).collect()) == []


def test_rows_within_a_millisecond_of_the_switch_are_kept(spark, tmp_path):
    rows = [(1, "2026-03-09 00:00:00"), (2, "2026-03-09 00:00:00.000999"), (3, "2026-03-09 00:00:00.001")]
    spark.createDataFrame(rows, "seq long, at string").selectExpr("seq", "cast(at as timestamp) as arrival_ts").write.parquet(str(tmp_path / "actions.parquet"))
    got = loads.backfill_then_live(spark, str(tmp_path)).collect()
    assert sorted((r.seq, r.source) for r in got) == [(1, "history"), (2, "history"), (3, "live")]
