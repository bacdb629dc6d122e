import pytest

from tests.oracle import check
from tidewater.plans import histories, reports

CASES = [
    (histories.row_version_history, histories.ROW_VERSION_HISTORY_SQL),
    (histories.profile_dump_changes, histories.PROFILE_DUMP_CHANGES_SQL),
    (histories.order_fulfilment_daily, histories.ORDER_FULFILMENT_DAILY_SQL),
    (reports.login_retention, reports.LOGIN_RETENTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    assert check(job(spark, folder), folder, sql) > 0
