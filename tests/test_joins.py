import pytest

from tests.oracle import check
from tidewater.plans import joins

CASES = [
    (joins.window_inner_join, joins.WINDOW_INNER_JOIN_SQL),
    (joins.window_left_join, joins.WINDOW_LEFT_JOIN_SQL),
    (joins.interval_join_views_clicks, joins.INTERVAL_JOIN_SQL),
    (joins.stream_join_ttl, joins.STREAM_JOIN_TTL_SQL),
    (joins.window_aggregate_join, joins.WINDOW_AGGREGATE_JOIN_SQL),
    (joins.join_static_profiles, joins.JOIN_STATIC_PROFILES_SQL),
    (joins.full_join_lifetime_totals, joins.FULL_JOIN_LIFETIME_TOTALS_SQL),
    (joins.refreshing_dimension_lookup, joins.REFRESHING_DIMENSION_LOOKUP_SQL),
    (joins.region_revenue_rank, joins.REGION_REVENUE_RANK_SQL),
    (joins.sessionized_engagement, joins.SESSIONIZED_ENGAGEMENT_SQL),
    (joins.attach_side_file, joins.ATTACH_SIDE_FILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, folder, job, sql):
    check(job(spark, folder), folder, sql)


def test_interval_join_edges(spark):
    from tidewater.operators.joins import interval_join

    left = spark.createDataFrame([("u", 1, 10_000), ("u", 2, 10_999), ("v", 3, 5)], "k string, l_id long, l_ms long")
    right = spark.createDataFrame([("u", 10, 9_000), ("u", 11, 11_000), ("u", 12, 12_000), ("v", 13, 1_006)],
                                  "k string, r_id long, r_ms long")
    got = sorted((r.l_id, r.r_id) for r in interval_join(left, right, ["k"], "l_ms", "r_ms", -1000, 1000).collect())
    assert got == [(1, 10), (1, 11), (2, 11)]
