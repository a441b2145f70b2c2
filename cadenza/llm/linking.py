"""Groups of linked items that meet in lists, without comparing a list all with all."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.operators.components import connected_components
from cadenza.session import cut_lineage


def link_lists(lists: DataFrame, fits: Callable[[Column, Column], Column],
               confirm: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``node, component`` for all items that are linked with another.

    ``lists`` has distinct ``key, item, trait`` rows: two items can be linked
    only if they share a key and ``fits`` their traits.  ``confirm`` takes
    candidate pairs ``a, b`` and returns the linked ones.

    First every item is compared with one item of its list only, the one that
    meets most others in all lists: of a thousand near copies this is the text
    that the others were made from, and close to nearly all of them.  A list that
    is connected by then is done; otherwise the items that are still apart from
    its first one are compared with the rest.  No link between two groups is
    missed, and a thousand near copies cost a thousand comparisons per list.
    """
    lengths = lists.groupBy("key").agg(F.count("*").alias("length")).where("length > 1")
    met = lists.join(lengths, "key")
    company = met.groupBy("item").agg(F.sum("length").alias("company"))
    heads = cut_lineage(met.join(company, "item").groupBy("key")
                        .agg(F.max_by(F.struct("item", "trait"), F.struct("company", "item")).alias("head"))
                        .select("key", F.col("head.item").alias("head"), F.col("head.trait").alias("head_trait")))
    to_head = (lists.join(heads, "key").where((F.col("item") != F.col("head")) & fits(F.col("trait"), F.col("head_trait")))
               .select(F.least("head", "item").alias("a"), F.greatest("head", "item").alias("b")).distinct())
    found = cut_lineage(confirm(to_head))
    groups = connected_components(found)

    def component_of(rows: DataFrame, item: str, name: str) -> DataFrame:
        return (rows.join(groups, F.col(item) == F.col("node"), "left")
                .withColumn(name, F.coalesce("component", item)).drop("node", "component"))

    placed = cut_lineage(component_of(lists, "item", "group").join(component_of(heads, "head", "head_group"), "key")
                         .withColumn("apart", F.col("group") != F.col("head_group")).drop("head_trait", "head_group"))
    apart = placed.where("apart").select("key", F.col("item").alias("a"), F.col("trait").alias("a_trait"),
                                         F.col("group").alias("a_group"))
    others = placed.where("item != head").withColumnRenamed("item", "b")
    untried = (apart.join(others, "key")
               .where((F.col("a_group") != F.col("group")) & fits(F.col("a_trait"), F.col("trait"))
                      & (~F.col("apart") | (F.col("a") < F.col("b"))))
               .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    return connected_components(found.union(cut_lineage(confirm(untried))))
