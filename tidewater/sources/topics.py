"""Reading a topic kept as a table of records, from a chosen start.

An archived log is a table of ``topic, partition, offset, key, value, ts_ms``.
Starting positions map to filters: ``earliest`` reads everything, ``latest``
nothing that is already there, ``timestamp`` each partition from its first
record at or after a time, and ``offsets`` each partition from a given offset
(``"p:o,p:o"`` for one topic, ``"t:p:o,..."`` for several).  Only the chosen
partitions are read.  A live stream reads the same positions through the Kafka
source options of :func:`tidewater.streaming.events.kafka_positions`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parse_offsets(spec: str, topic: str | None = None) -> list[tuple[str, int, int]]:
    """``"p:o,..."`` (with ``topic``) or ``"t:p:o,..."`` to (topic, partition, offset) triples."""
    out = []
    for part in filter(None, (p.strip() for p in spec.split(","))):
        fields = part.split(":")
        if len(fields) == 2 and topic is not None:
            out.append((topic, int(fields[0]), int(fields[1])))
        elif len(fields) == 3:
            out.append((fields[0], int(fields[1]), int(fields[2])))
        else:
            raise ValueError(f"bad offset entry {part!r}")
    return out


def read_topic(records: DataFrame, topics: list[str], start: str = "earliest", partitions: list[int] | None = None,
               start_ms: int | None = None, offsets: str | None = None) -> DataFrame:
    """Records of ``topics`` (and ``partitions``) from the ``start`` position."""
    df = records.where(F.col("topic").isin(*topics))
    if partitions is not None:
        df = df.where(F.col("partition").isin(*partitions))
    if start == "earliest":
        return df
    if start == "latest":
        return df.limit(0)
    if start == "timestamp":
        firsts = df.where(F.col("ts_ms") >= start_ms).groupBy("topic", "partition").agg(F.min("offset").alias("_from"))
        return df.join(firsts, ["topic", "partition"]).where(F.col("offset") >= F.col("_from")).drop("_from")
    if start == "offsets":
        triples = parse_offsets(offsets or "", topics[0] if len(topics) == 1 else None)
        cond = F.lit(False)
        for t, p, o in triples:
            cond = cond | ((F.col("topic") == t) & (F.col("partition") == p) & (F.col("offset") >= o))
        return df.where(cond)
    raise ValueError(f"unknown start {start!r}")
