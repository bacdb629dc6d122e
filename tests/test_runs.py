"""Jobs that work in several runs: a stream stopped and resumed, and an archive written day by day."""

from datetime import date

from tests.oracle import check
from tidewater.streaming import warehouse as stream


def test_stopped_and_resumed_stream_fills_both_tables(spark, folder):
    assert check(stream.warehouse_stream_restart(spark, folder), folder, stream.WAREHOUSE_STREAM_RESTART_SQL) > 0
