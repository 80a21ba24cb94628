"""Joins and groups that stay even when one key holds a third of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.files import scratch_root


def fixed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder."""
    scratch_root(df.sparkSession)
    return df.checkpoint()


def join_by_run(rows: DataFrame, table: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """``rows`` with the columns of ``table``, which has one row for each of its keys.

    ``rows`` has a column ``run``, the partition that it was read in. The table
    first meets one row for each run and key, then each run's rows meet theirs,
    so no task gets more rows of a key than one partition of the input held.
    """
    per_run = rows.select("run", *keys).distinct().join(table, keys, how)
    return rows.join(per_run, ["run", *keys])


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the links ``a, b``: one row ``node, root`` for each
    node that has a link, ``root`` being the same for all nodes of a component.

    Each round points every node to its smallest neighbour, follows the pointers
    one step further, and contracts the graph to the nodes pointed at, until no
    link is left. The links shrink in each round and never leave the executors.
    """
    edges = fixed(edges.where("a <> b").distinct())
    roots = fixed(edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().select("node", F.col("node").alias("root")))
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        to = both.groupBy("a").agg(F.least("a", F.min("b")).alias("to"))
        further = to.select(F.col("a").alias("to"), F.col("to").alias("further"))
        to = fixed(to.join(further, "to").select(F.col("a").alias("from"), F.col("further").alias("to")))
        roots = fixed(
            roots.join(to, roots["root"] == to["from"], "left").select("node", F.coalesce("to", "root").alias("root"))
        )
        edges = fixed(
            edges.join(to.toDF("a", "to_a"), "a")
            .join(to.toDF("b", "to_b"), "b")
            .select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
            .where("a <> b")
            .distinct()
        )
    return roots
