"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """`node, component` for every node of `edges (a, b)`; a component is named by its least node.

    Each pass gives a node the least name among itself and its neighbours, then follows that name to the
    name it has got itself, which halves the way left on long chains. Names only fall, so the passes end.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).where("a != b").distinct(), "edges")
    names = stored(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("name")).withColumnRenamed("a", "node"), "names")
    while True:
        near = (
            both.join(names, F.col("b") == F.col("node"))
            .groupBy("a")
            .agg(F.min("name").alias("near"))
        )
        joined = names.join(near, F.col("node") == F.col("a")).select("node", "name", F.least("name", "near").alias("next"))
        jump = names.select(F.col("node").alias("next"), F.col("name").alias("further"))
        renamed = stored(
            joined.join(jump, "next", "left").select(
                "node", F.least("next", "further").alias("name"), (F.col("name") != F.least("next", "further")).alias("moved")
            ),
            "names",
        )
        names = renamed.select("node", "name")
        if renamed.where("moved").isEmpty():
            return names.withColumnRenamed("name", "component")
