"""Connected components by alternating large-star and small-star steps.

Each step keeps only links towards the smallest neighbour, so a component ends
as a star around its smallest node. Every step groups and joins a table of
links; nothing but the number of changed links reaches the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martguard.llm.scratch import Scratch


def star_step(links: DataFrame, large: bool) -> DataFrame:
    """Point neighbours (``a`` > ``b`` in every link) at the smallest node around each centre.

    The large step moves the larger neighbours of a node, the small step the
    node itself and its smaller neighbours.
    """
    if large:
        around = links.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
            links.select(F.col("b").alias("u"), F.col("a").alias("v"))
        )
    else:
        around = links.select(F.col("a").alias("u"), F.col("b").alias("v"))
    least = around.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    moved = around.join(least, "u")
    if large:
        moved = moved.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
            least.select(F.col("u").alias("a"), F.col("m").alias("b"))
        )
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``node, component`` for every node with a link; the component is its smallest node.

    ``links`` has two columns of node ids in either order. Links of a node to
    itself and links with a NULL end are ignored; without links the result is empty.
    """
    a, b = links.columns
    current = scratch.keep(
        links.where(f"{a} <> {b}").select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    )
    mark = None
    while True:
        after = scratch.keep(star_step(star_step(current, large=True), large=False))
        found = after.agg(F.count("*"), F.sum(F.hash("a", "b").cast("decimal(38,0)"))).first()
        scratch.drop(current)
        current = after
        if found == mark:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        mark = found
