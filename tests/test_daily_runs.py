"""Daily runs that publish once: what a failed or repeated run leaves."""

from datetime import date

import pytest

from tests.oracle import check
from tidewater.plans import runs
from tidewater.sinks.commits import commit, commits, read_published, stage

JOBS = [(runs.recharge_billing_runs, runs.RECHARGE_BILLING_RUNS_SQL), (runs.order_store_commits, runs.ORDER_STORE_COMMITS_SQL),
        (runs.recharge_report_rebuilds, runs.RECHARGE_REPORT_REBUILDS_SQL)]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_matches_oracle(spark, folder, job, sql):
    assert check(job(spark, folder), folder, sql) > 0


def test_readers_see_a_batch_whole_or_not_at_all(spark, tmp_path):
    root, df = str(tmp_path / "store"), lambda *v: spark.createDataFrame([(x,) for x in v], "v int")
    assert commits(spark, root) == []
    assert commit(spark, root, "1", stage(root, "1", {"a": df(1), "b": df(2)}))
    stage(root, "2", {"a": df(9)})
    assert not commit(spark, root, "1", stage(root, "1", {"a": df(7), "b": df(7)}))
    assert commit(spark, root, "2", stage(root, "2", {"a": df(3)}), positions={"0": 5})
    known = commits(spark, root)
    assert [c["batch"] for c in known] == ["1", "2"] and known[1]["positions"] == {"0": 5}
    assert sorted(r.v for r in read_published(spark, known, "a", "v int").collect()) == [1, 3]
    assert [r.v for r in read_published(spark, known, "b", "v int").collect()] == [2]


def test_a_reader_goes_on_where_it_has_committed(spark, tmp_path):
    day, ms = date(2026, 3, 3), 1_772_496_000_000
    rows = [(0, 5, '{"amount": 1}', ms), (0, 6, '{"amount": "2.5"}', ms + 86_400_000), (0, 7, "cut o", ms + 86_400_001), (1, 0, None, ms + 86_400_002), (0, 8, '{"amount": 4}', ms + 3 * 86_400_000)]
    records, root = spark.createDataFrame(rows, "partition int, offset long, value string, ts_ms long"), str(tmp_path / "bills")
    assert runs.bill_day(spark, records, root, day)
    runs.stage_bills(spark, records, root, date(2026, 3, 4))
    assert runs.bill_day(spark, records, root, date(2026, 3, 5))
    assert not runs.bill_day(spark, records, root, date(2026, 3, 5))
    assert runs.bill_day(spark, records, root, date(2026, 3, 6))
    bills = read_published(spark, commits(spark, root), "bills", runs.BILLS)
    assert sorted(tuple(r) for r in bills.collect()) == [(0, 6, 7, 2, 2.5), (0, 8, 8, 1, 4.0), (1, 0, 0, 1, 0.0)]


def test_an_order_that_changes_moves_its_customers_without_a_join(spark, tmp_path):
    def elements(id, *rows):
        rows = [(None, "orders", type, id, id, i, {"order_id": order, "user_id": user, "amount": amount}) for i, (type, order, user, amount) in enumerate(rows)]
        return spark.createDataFrame(rows, "database string, table string, type string, es long, id long, i int, row map<string,string>")

    root = str(tmp_path / "orders")
    assert runs.load_orders(spark, elements(1, ("INSERT", "1", "a", "5"), ("INSERT", "2", "a", "7"), ("INSERT", "3", "b", None)), root, date(2026, 3, 3))
    # One order goes to another user, one is deleted, and one change comes after a later one.
    changes = elements(2, ("UPDATE", "1", "c", "6"), ("DELETE", "2", "a", "7")).unionByName(elements(0, ("UPDATE", "3", "a", "9")))
    plan = runs.order_tables(spark, changes, commits(spark, root))["customers"]._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "BroadcastExchange" not in plan
    assert runs.load_orders(spark, changes, root, date(2026, 3, 4))
    tables = runs.published_orders(spark, commits(spark, root))
    assert sorted((r.user_id, r.orders, float(r.amount)) for r in tables["customers"].collect()) == [("b", 1, 0.0), ("c", 1, 6.0)]
    assert tables["orders"].count() == 2
