import pytest

from tests.oracle import check
from tidewater.plans import reports

CASES = [
    (reports.recharge_kind_daily, reports.RECHARGE_KIND_DAILY_SQL),
    (reports.order_log_hourly_totals, reports.ORDER_LOG_HOURLY_TOTALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, folder, job, sql):
    check(job(spark, folder), folder, sql)
