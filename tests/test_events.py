import pytest

from tests.oracle import check
from tidewater.plans import events

CASES = [
    (events.running_keyed_sum, events.RUNNING_KEYED_SUM_SQL),
    (events.group_aggregate_apm, events.GROUP_AGGREGATE_SQL),
    (events.global_totals, events.GLOBAL_TOTALS_SQL),
    (events.distinct_values, events.DISTINCT_VALUES_SQL),
    (events.salted_sum, events.SALTED_SUM_SQL),
    (events.running_min_record, events.RUNNING_MIN_RECORD_SQL),
    (events.running_max_record, events.RUNNING_MAX_RECORD_SQL),
    (events.running_history, events.RUNNING_HISTORY_SQL),
    (events.retract_log, events.RETRACT_LOG_SQL),
    (events.latest_event_per_user, events.LATEST_PER_KEY_SQL),
    (events.top_payers_per_day, events.TOP_N_PER_GROUP_SQL),
    (events.late_data_audit, events.LATE_DATA_AUDIT_SQL),
    (events.funnel_conversion, events.FUNNEL_CONVERSION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, folder, job, sql):
    check(job(spark, folder), folder, sql)


def test_limit_rows_are_real_rows(spark, folder):
    from tests.oracle import duck_rows, spark_rows

    got = spark_rows(events.limit_rows(spark, folder))
    assert len(got) == 10
    have = set(duck_rows(folder, "SELECT event_id, seq, user_id, action, ts_ms FROM actions"))
    assert all(r in have for r in got)
