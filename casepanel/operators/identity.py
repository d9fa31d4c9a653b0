"""Country identities: connected components over names linked by codes and formal names.

Nodes are (source, name) pairs.  Instead of emitting an edge for every pair of nodes sharing a
code (a clique that grows quadratically with a popular code), each node joins *hubs*: one hub per
iso3 code it carries, and one per formal name it refers to.  A hub links each of its members to
its smallest one, and the groups are the connected components of these links.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casepanel.operators.components import connected_components


def name_memberships(lookup: DataFrame, countries: DataFrame, life: DataFrame,
                     economies: DataFrame, religions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (source, name, node) and memberships (node, hub)."""
    def nodes_of(df, source):
        return (df.where(F.col("country").isNotNull()).select(F.col("country").alias("name"))
                .distinct().select(F.lit(source).alias("source"), "name"))

    def node_key(source_col, name_col):
        return F.concat(source_col, F.lit("|"), name_col)

    sources = {"country_lookup": lookup, "countries": countries, "life_expectancy": life,
               "economies": economies, "religions": religions}
    nodes = reduce(DataFrame.unionByName, [nodes_of(df, s) for s, df in sources.items()])
    nodes = nodes.withColumn("node", node_key(F.col("source"), F.col("name")))

    by_code = reduce(DataFrame.unionByName, [
        df.where(F.col("country").isNotNull() & F.col("iso3").isNotNull())
        .select(node_key(F.lit(s), F.col("country")).alias("node"),
                F.concat(F.lit("code:"), F.col("iso3")).alias("hub"))
        for s, df in (("country_lookup", lookup), ("countries", countries), ("life_expectancy", life))
    ])
    formal = countries.where(F.col("country").isNotNull()).select(F.col("country").alias("name")).distinct()
    by_name = reduce(DataFrame.unionByName, [
        nodes_of(df, s).join(formal, "name", "left_semi")
        .select(node_key(F.lit(s), F.col("name")).alias("node"),
                F.concat(F.lit("name:"), F.col("name")).alias("hub"))
        for s, df in (("economies", economies), ("religions", religions))
    ])
    own = formal.select(node_key(F.lit("countries"), F.col("name")).alias("node"),
                        F.concat(F.lit("name:"), F.col("name")).alias("hub"))
    members = by_code.unionByName(by_name).unionByName(own).distinct()
    return nodes, members


def connected_labels(nodes: DataFrame, members: DataFrame) -> DataFrame:
    """(node, label): the smallest node key of each node's component."""
    first = members.groupBy("hub").agg(F.min("node").alias("first"))
    linked = connected_components(members.join(first, "hub"), "node", "first")
    return (nodes.join(linked, "node", "left")
            .select("node", F.coalesce("component", "node").alias("label")))


def name_identity_groups(lookup: DataFrame, countries: DataFrame, life: DataFrame,
                         economies: DataFrame, religions: DataFrame) -> DataFrame:
    nodes, members = name_memberships(lookup, countries, life, economies, religions)
    labels = connected_labels(nodes, members)
    sized = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return (nodes.join(labels, "node").join(sized, "label")
            .select("source", "name", F.col("label").alias("group_id"), "size"))
