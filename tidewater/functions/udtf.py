"""A SQL table function that splits text into one row per token.

Jobs split with built-in expressions (``split`` and ``posexplode``); this
registers the same behaviour as a table function for SQL users, called with
``LATERAL split_rows(text, sep)``.  Like the string split it mirrors, trailing
empty tokens are dropped and an empty text gives one empty token.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.functions import udtf


@udtf(returnType="pos int, token string")
class SplitRows:
    def eval(self, text: str, sep: str):
        if text is None:
            return
        tokens = text.split(sep)
        while len(tokens) > 1 and tokens[-1] == "":
            tokens.pop()
        if tokens == [""] and text != "":
            return
        for i, token in enumerate(tokens, 1):
            yield i, token


def register_split_rows(spark: SparkSession, name: str = "split_rows") -> None:
    spark.udtf.register(name, SplitRows)
