"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected to appear ``target / source size``
times.  These expectations are summed along the documents of the source, one
random offset is added, and a document is emitted once for every whole number
its step crosses.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.positions import with_positions
from cadenza.llm.text import WORD, whole_text
from cadenza.session import cut_lineage
from cadenza.sources.tables import read_table


def cycled_weights(position: Column) -> Column:
    """Weights 1, 2, 3, 1, ... for sources numbered from 0."""
    return (position % 3 + 1).cast("double")


def source_targets(sizes: DataFrame, weight=cycled_weights, max_repeats: int = 3) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``.

    The sources share the sum of all sizes by weight; none gets more than
    ``max_repeats`` times its size, and what is above goes to the others by
    weight.  All sources below their cap then have the same target per weight,
    the level.  Taking sources by cap per weight, the level is the highest of
    "what is left divided by the weights left", so no loop is needed.

    Sources are numbered in code-point order, null last.
    """
    numbered = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    caps = (sizes.withColumn("_w", weight(numbered)).withColumn("_cap", F.lit(float(max_repeats)) * F.col("source_size"))
            .withColumn("_all", F.sum("source_size").over(Window.partitionBy()).cast("double")))
    by_cap = Window.orderBy(F.col("_cap") / F.col("_w"), F.col("source").asc_nulls_last())
    left = F.col("_all") - F.coalesce(F.sum("_cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights_left = F.sum("_w").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    return (caps.withColumn("_level", left / weights_left)
            .withColumn("_level", F.max("_level").over(Window.partitionBy()))
            .select("source", "source_size", F.least("_cap", F.col("_level") * F.col("_w")).alias("target")))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weight=cycled_weights, max_repeats: int = 3, seed: int = 0, n_offsets: int = 64) -> DataFrame:
    """One row per document: ``doc_id, source, size, source_size, target, copies``.

    ``size`` counts words; ``copies`` says how often the mix repeats the
    document, from 0 to ``max_repeats``.  Each source adds one offset, the one of
    ``n_offsets`` random draws that brings its words closest to the target: in a
    small source one long document more or less would show.  The draws follow
    from ``seed``, so a rerun gives the same mix.

    A null or empty text has size 0 and takes part like any other; null sources
    form one source, the last in order.  Rows that repeat an id are separate
    documents.  A source without words has target 0 and no copies; an empty
    table gives an empty result.  Other columns are ignored.
    """
    sized = cut_lineage(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        F.regexp_count(whole_text(text_col), F.lit(WORD)).cast("long").alias("size")))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weight, max_repeats)
    placed = with_positions(sized.withColumn("_shuffled", F.xxhash64("doc_id", F.lit(seed))),
                            ["source", "_shuffled", "doc_id", "size"])
    starts = placed.groupBy("source").agg(F.min("position").alias("_start"))
    per_source = (targets.join(starts.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))
                  .select(F.col("source").alias("_s"), "source_size", "target", "_start"))
    drawn = (placed.join(per_source, F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
             .withColumn("_rank", F.col("position") - F.col("_start"))
             .withColumn("_each", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)))

    def copies(offset: Column) -> Column:
        crossed = F.floor((F.col("_rank") + 1) * F.col("_each") + offset) - F.floor(F.col("_rank") * F.col("_each") + offset)
        return F.least(crossed, F.lit(max_repeats))

    offsets = [random.Random(f"{seed}/{k}").random() for k in range(n_offsets)]
    missed = [F.struct(F.abs(F.sum(copies(F.lit(u)) * F.col("size")) - F.first("target")), F.lit(u).alias("offset"))
              for u in offsets]
    chosen = (drawn.groupBy(F.col("source").alias("_s")).agg(F.array_min(F.array(*missed))["offset"].alias("_offset")))
    return (drawn.join(chosen, F.col("source").eqNullSafe(F.col("_s")))
            .select("doc_id", "source", "size", "source_size", "target", copies(F.col("_offset")).cast("int").alias("copies")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as the mix takes it.

    Rows with the same id and source share the smallest of their draws.
    """
    id_col, source_col = options.get("id_col", "doc_id"), options.get("source_col", "source")
    draws = (mix_sources(docs, **options).groupBy("doc_id", "source").agg(F.min("copies").alias("_copies"))
             .where("_copies > 0"))
    same = (docs[id_col] == draws["doc_id"]) & docs[source_col].eqNullSafe(draws["source"])
    number = F.explode(F.sequence(F.lit(1), draws["_copies"])).alias("mix copy number")
    return docs.join(draws, same).select(*[docs[c] for c in docs.columns], number).drop("mix copy number")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that the mix of all ``documents`` takes from each of them."""
    return (mix_sources(read_table(spark, tables_dir, "documents"))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")))
