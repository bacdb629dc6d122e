"""Keyed messages for a log topic, and upsert logs of updating results.

A message row is ``topic, key, value, partition`` as the Kafka sink expects.
The Kafka connector is not bundled with Spark; :func:`write_topic` uses it when
it is on the class path.  Its sink is at-least-once, so consumers of an upsert
log must treat a repeated record for a key as a replacement, which is what an
upsert log means anyway.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_messages(df: DataFrame, topic: str, key: Column, value: Column, partition: Column | None = None,
                keep: list[str] | None = None) -> DataFrame:
    """Project rows to messages; ``partition`` null lets the producer hash the key."""
    part = partition if partition is not None else F.lit(None).cast("int")
    return df.select(*(keep or []), F.lit(topic).alias("topic"), key.cast("string").alias("key"),
                     value.cast("string").alias("value"), part.cast("int").alias("partition"))


def to_upsert_log(df: DataFrame, keys: list[str], values: list[str], include_key: bool = False) -> DataFrame:
    """Rows as upsert records: JSON key of ``keys``, JSON value of ``values``.

    A row with every value null (a delete) becomes a null value.
    """
    key = F.to_json(F.struct(*[F.col(k) for k in keys]))
    cols = ([*keys] if include_key else []) + values
    is_delete = F.lit(True)
    for v in values:
        is_delete = is_delete & F.col(v).isNull()
    value = F.when(~is_delete, F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"}))
    return df.select(key.alias("key"), value.alias("value"))


def write_topic(messages: DataFrame, bootstrap_servers: str) -> None:
    """Publish messages with explicit partitions through the Kafka connector."""
    (messages.select("topic", "key", "value", "partition").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).save())


def write_topic_files(messages: DataFrame, path: str) -> None:
    """The same messages kept as files, one folder per topic partition."""
    messages.write.mode("overwrite").partitionBy("topic", "partition").parquet(path)
