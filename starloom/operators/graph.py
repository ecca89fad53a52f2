"""Connected components of a bipartite entity-attribute graph.

Used to cluster customer ids that share email addresses, directly or through chains.
The algorithm is distributed minimum-label propagation with shortcutting: every entity
starts labelled with itself, each attribute takes the smallest label of its entities,
each entity the smallest label of its attributes, and every entity also jumps to its
label's label. The links are saved once and the labels once per round, in the shared
checkpoint folder. No pairs of entities are ever materialised.

An attribute shared by very many entities is split: its links carry a part number, its
smallest label is found per part first, and each part receives the result on its own, so
no task handles more than a bounded number of links of one attribute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINKS_PER_PART = 100_000
HOT_ATTRIBUTES = 10_000


def split_hot_attributes(links: DataFrame, entity: str, attribute: str, links_per_part: int = LINKS_PER_PART) -> DataFrame:
    """``links`` with ``_parts``, how many parts their attribute has, and ``_part``, theirs.

    The attributes with more than one part number at most ``HOT_ATTRIBUTES``, because the
    size of a part rises with the number of links; that bound makes them fit a broadcast.
    """
    per_part = max(links_per_part, links.count() // HOT_ATTRIBUTES)
    hot = links.groupBy(attribute).agg(F.ceil(F.count("*") / per_part).cast("int").alias("_parts")).filter("_parts > 1")
    parts = F.coalesce("_parts", F.lit(1))
    return links.join(F.broadcast(hot), attribute, "left").select(
        entity, attribute, parts.alias("_parts"), F.pmod(F.xxhash64(entity), parts).cast("int").alias("_part"))


def connected_components(edges: DataFrame, entity: str, attribute: str, max_rounds: int = 100,
                         links_per_part: int = LINKS_PER_PART) -> DataFrame:
    """``entity`` with ``component``, the smallest entity id of its component.

    ``edges`` holds one row per (entity, attribute) link; NULL attributes link nothing.
    Entities that appear only with NULL attributes form components of their own. Each round
    at least halves the longest remaining chain; a graph that needs more than ``max_rounds``
    rounds raises instead of returning partial components.
    """
    edges = edges.filter(F.col(entity).isNotNull()).select(entity, attribute).distinct().checkpoint()
    links = split_hot_attributes(edges.filter(F.col(attribute).isNotNull()), entity, attribute, links_per_part).checkpoint()
    labels = edges.select(entity).distinct().withColumn("label", F.col(entity)).checkpoint()
    for _ in range(max_rounds):
        by_part = links.join(labels, entity).groupBy(attribute, "_parts", "_part").agg(F.min("label").alias("_via"))
        by_attribute = by_part.groupBy(attribute, "_parts").agg(F.min("_via").alias("_via"))
        every_part = by_attribute.withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
        via = links.join(every_part.drop("_parts"), [attribute, "_part"]).groupBy(entity).agg(F.min("_via").alias("_via"))
        jump = labels.select(F.col(entity).alias("label"), F.col("label").alias("_jump"))
        stepped = labels.join(jump, "label").join(via, entity, "left")
        labels = stepped.select(
            entity, F.col("label").alias("_old"), F.least("_jump", F.coalesce("_via", "_jump")).alias("label")).checkpoint()
        changed = labels.filter("label != _old").limit(1).count()
        labels = labels.drop("_old")
        if not changed:
            return labels.withColumnRenamed("label", "component")
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
