"""Intermediate tables."""

import time

from tidewater.llm.tables import saved


def _shuffled(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_") and name.endswith(".data")}


def test_a_saved_table_leaves_no_shuffled_rows_behind(spark):
    before = _shuffled(spark)
    table = saved(spark.range(1000).repartition(3, "id"), "numbers")
    # Files are removed in the background.
    for _ in range(50):
        if not (left := _shuffled(spark) - before):
            break
        time.sleep(0.1)
    assert not left
    assert table.count() == 1000
