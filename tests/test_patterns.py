import pytest

from tests.oracle import check
from tidewater.plans import patterns

CASES = [
    (patterns.login_fail_alerts, patterns.LOGIN_FAIL_ALERTS_SQL),
    (patterns.status_sequence_matches, patterns.STATUS_SEQUENCE_MATCHES_SQL),
    (patterns.repeated_runs, patterns.REPEATED_RUNS_SQL),
    (patterns.loop_contiguity, patterns.LOOP_CONTIGUITY_SQL),
    (patterns.followed_by_any, patterns.FOLLOWED_BY_ANY_SQL),
    (patterns.negation_patterns, patterns.NEGATION_PATTERNS_SQL),
    (patterns.until_segments, patterns.UNTIL_SEGMENTS_SQL),
    (patterns.purchase_journeys, patterns.PURCHASE_JOURNEYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, folder, job, sql):
    check(job(spark, folder), folder, sql)


def test_runs_of_one_three_one_give_eight_matches(spark):
    from pyspark.sql import functions as F

    from tidewater.operators.patterns import run_numbers

    acts = ["f", "x", "f", "f", "f", "x", "f"]
    df = spark.createDataFrame([("u", i * 10, i, a) for i, a in enumerate(acts)], "user_id string, ts_ms long, seq long, a string")
    runs = run_numbers(df, ["user_id"], ["ts_ms", "seq"], F.col("a") == "f").where("_member")
    sizes = [r["count"] for r in runs.groupBy("_run").count().collect()]
    assert sum(k * (k + 1) // 2 for k in sizes) == 8
