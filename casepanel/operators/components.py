"""Connected components of a link table, for any orderable node id.

Each round joins every node with its smallest neighbour: first the larger neighbours of a node
move to it (large star), then the smaller ones (small star).  The links end as stars around the
smallest node of each component.  The number of rounds grows with the logarithm of the number of
nodes, also for long chains.  Smallest neighbours are combined before each shuffle, so a node
with very many links is no hot group, and every round is checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casepanel.session import work_dir


def _star_round(links: DataFrame) -> DataFrame:
    both = (links.select(F.col("high").alias("node"), F.col("low").alias("other"))
            .unionByName(links.select(F.col("low").alias("node"), F.col("high").alias("other"))))
    centre = both.groupBy("node").agg(F.min("other").alias("centre"))
    large = (both.join(centre, "node").where(F.col("other") > F.col("node"))
             .select(F.col("other").alias("high"), F.least("node", "centre").alias("low")).distinct())
    least = large.groupBy("high").agg(F.min("low").alias("least"))
    return (large.join(least, "high")
            .select(F.explode(F.array(F.struct("high", F.col("least").alias("low")),
                                      F.struct(F.col("low").alias("high"), F.col("least").alias("low"))))
                    .alias("link"))
            .select("link.*").where(F.col("high") > F.col("low")).distinct())


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component): the smallest node each linked node can reach.

    ``links`` holds one undirected link per row in columns ``a`` and ``b``; repeated links,
    self-links and NULL ends are ignored.  Nodes without a link to another node are left out.
    """
    work_dir(links.sparkSession)
    fingerprint = F.struct(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low")))
    links = (links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("high") > F.col("low")))
             .distinct().checkpoint(eager=True))
    before = links.select(fingerprint).first()
    while True:
        links = _star_round(links).checkpoint(eager=True)
        after = links.select(fingerprint).first()
        if after == before:
            break
        before = after
    centres = links.select(F.col("low").alias("node")).distinct()
    return (links.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .unionByName(centres.select("node", F.col("node").alias("component"))))
