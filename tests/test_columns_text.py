import pytest

from tests.oracle import check
from tidewater.plans import columns, text

CASES = [
    (text.word_count, text.WORD_COUNT_SQL),
    (text.split_to_rows, text.SPLIT_TO_ROWS_SQL),
    (text.landed_file_ingest, text.LANDED_FILE_INGEST_SQL),
    (columns.string_columns, columns.STRING_COLUMNS_SQL),
    (columns.time_columns, columns.TIME_COLUMNS_SQL),
    (columns.split_stream_routes, columns.SPLIT_STREAM_ROUTES_SQL),
    (columns.rule_tier_discount, columns.RULE_TIER_DISCOUNT_SQL),
    (columns.dynamic_rule_labels, columns.DYNAMIC_RULE_LABELS_SQL),
    (columns.iterate_until, columns.ITERATE_UNTIL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, folder, job, sql):
    check(job(spark, folder), folder, sql)


def test_iterate_seeds_give_eighteen_rows(spark):
    from tidewater.operators.rules import iterate

    seeds = spark.createDataFrame([(i, v) for i, v in enumerate([26, 22, 20, 20, 21])], "seq long, value int")
    assert iterate(seeds, "value + 1", "value < 25", "seq").count() == 18


def test_discount_of_160_is_20(spark):
    from tidewater.operators.rules import apply_rule_table

    df = spark.createDataFrame([(160.0,), (None,)], "amount double")
    got = [r.discount for r in apply_rule_table(df, columns.DISCOUNT_RULES, "discount", "double").collect()]
    assert got == [20.0, None]


def test_split_tokens_edges(spark):
    from pyspark.sql import functions as F

    from tidewater.sources.text import split_tokens

    df = spark.createDataFrame([("a|b||",), ("",), ("|x",), ("|||",), ("a,|b",)], "line string")
    got = [r.t for r in df.select(split_tokens(F.col("line"), "|").alias("t")).collect()]
    assert got == [["a", "b"], [""], ["", "x"], [], ["a,", "b"]]


def test_quarantine_keeps_bad_lines(spark):
    from tidewater.sources.text import parse_delimited

    # Made-up score lines: a header, a note, a short line and padded fields.
    lines = spark.createDataFrame([(1, "user_id,score,ts_ms"), (2, " u1 , 5 ,10 // late"), (3, "u2,x,1"),
                                   (4, "-- comment"), (5, ""), (6, "u3,7"), (7, "u4,8,9,")], "line_no int, line string")
    rows, bad = parse_delimited(lines, text.SCORE_FIELDS, keep=["line_no"])
    assert [tuple(r) for r in rows.collect()] == [(2, "u1", 5, 10)]
    assert sorted(r.line_no for r in bad.collect()) == [1, 3, 6, 7]
