"""Tables that are published together, batch by batch.

A batch first writes each of its tables to a new folder, then one commit record that
names these folders and holds whatever else belongs to the batch, such as how far it has
read.  The record is created only if it does not exist, so a batch is published once and
as a whole, whichever step of it fails.  Folders that no record names are never read.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession


def _exists(spark: SparkSession, path: str) -> bool:
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(at)


def commits(spark: SparkSession, root: str) -> list[dict]:
    """The records of all published batches, by ``batch``; one small line each."""
    if not _exists(spark, f"{root}/commits"):
        return []
    return sorted((json.loads(r.value) for r in spark.read.option("pathGlobFilter", "*.json").text(f"{root}/commits").collect()), key=lambda c: c["batch"])


def stage(root: str, batch: str, tables: dict[str, DataFrame]) -> dict[str, str]:
    """Write each table of a batch to a new folder that nobody reads yet; returns the folders by table name."""
    folders = {}
    for name, df in tables.items():
        folders[name] = f"{root}/{name}/{batch}-{uuid.uuid4().hex}"
        df.write.parquet(folders[name])
    return folders


def commit(spark: SparkSession, root: str, batch: str, folders: dict[str, str], **facts) -> bool:
    """Publish the staged ``folders`` of a batch in one step; False if the batch was published before, which then stays as it is."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = lambda name: jvm.org.apache.hadoop.fs.Path(f"{root}/commits/{name}")
    files, draft = path("x").getFileSystem(conf), path(f".{batch}-{uuid.uuid4().hex}")
    out = files.create(draft)
    out.write(bytearray(json.dumps({"batch": batch, "folders": folders, **facts}), "utf-8"))
    out.close()
    draft, record = files.makeQualified(draft), files.makeQualified(path(f"{batch}.json"))
    # Without further options a rename never replaces a file.
    no_options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    try:
        jvm.org.apache.hadoop.fs.FileContext.getFileContext(draft.toUri(), conf).rename(draft, record, no_options)
    except Exception:
        files.delete(draft, False)
        if not files.exists(record):
            raise
        return False
    return True


def read_published(spark: SparkSession, known: list[dict], table: str, schema: str) -> DataFrame:
    """The rows that the batches ``known`` (some of :func:`commits`) have written to ``table``."""
    folders = [c["folders"][table] for c in known if table in c["folders"]]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
