"""How far everything is from a start, over links that members of a group have with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import shared_dir


def steps_from(members: DataFrame, start: DataFrame) -> DataFrame:
    """The least number of links from ``start`` (``node``) to each node: ``node``, ``steps``; unreachable ones are left out.

    Nodes are linked if ``members`` (``node``, ``team``) has them in one team.  The links are
    never listed.  Each round joins only the nodes found in the round before with their
    teams, and only teams not met before with their nodes, so every membership is used once
    whatever the length of the chains.  Rounds are written, so a lost executor costs one.
    """
    spark, root = members.sparkSession, shared_dir(members.sparkSession, "reach")
    members.where("node is not null and team is not null").distinct().write.parquet(f"{root}/members")
    members = spark.read.parquet(f"{root}/members")
    start.select("node").distinct().write.parquet(f"{root}/nodes/steps=0")
    steps = 0
    while True:
        seen = spark.read.parquet(f"{root}/nodes")
        teams = members.join(seen.where(F.col("steps") == steps), "node", "left_semi").select("team").distinct()
        if steps:
            teams = teams.join(spark.read.parquet(f"{root}/teams"), "team", "left_anti")
        teams.write.parquet(f"{root}/teams/steps={steps}")
        new = members.join(spark.read.parquet(f"{root}/teams/steps={steps}"), "team", "left_semi").select("node").distinct().join(seen, "node", "left_anti")
        steps += 1
        new.write.parquet(f"{root}/nodes/steps={steps}")
        if not spark.read.schema(new.schema).parquet(f"{root}/nodes/steps={steps}").take(1):
            return seen.select("node", F.col("steps").cast("int").alias("steps"))
