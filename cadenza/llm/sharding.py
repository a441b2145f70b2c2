"""Sharding along a Hilbert curve, so that files can be skipped by any of
several metadata columns.

Each dimension (language, source, length) is cut into a few levels, a row's
levels are a cell of a cube, and the Hilbert curve visits the cells so that
neighbours on the curve are neighbours in the cube.  Rows sorted by curve index
are cut into runs of equal bytes: each run covers a compact part of the cube,
so the minimum and maximum of every dimension in its file are narrow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.positions import with_positions
from cadenza.llm.text import whole_text
from cadenza.session import cut_lineage
from cadenza.sources.tables import read_table

#: Levels per dimension, as a power of two.
LEVEL_BITS = 5


def hilbert_index(cells: DataFrame, dims: list[str], bits: int = LEVEL_BITS, out: str = "curve") -> DataFrame:
    """Add the index of each row's cell on the Hilbert curve through the cube of
    ``dims``, whole numbers below ``2 ** bits`` (Skilling, "Programming the
    Hilbert curve", 2004).
    """
    first, last = F.col("_x0"), F.col(f"_x{len(dims) - 1}")
    cells = cells.withColumns({f"_x{i}": F.col(d).cast("long") for i, d in enumerate(dims)})
    for level in reversed(range(1, bits)):  # undo the turns and mirrorings of each level
        low = (1 << level) - 1
        for i in range(len(dims)):
            here = F.col(f"_x{i}")
            mirrored = F.shiftright(here, level).bitwiseAND(1) == 1
            swap = first.bitwiseXOR(here).bitwiseAND(low)
            changed = {"_x0": F.when(mirrored, first.bitwiseXOR(low)).otherwise(first.bitwiseXOR(swap))}
            if i:
                changed[f"_x{i}"] = F.when(mirrored, here).otherwise(here.bitwiseXOR(swap))
            cells = cells.withColumns(changed)
    for i in range(1, len(dims)):  # Gray code
        cells = cells.withColumn(f"_x{i}", F.col(f"_x{i}").bitwiseXOR(F.col(f"_x{i - 1}")))
    flips = F.lit(0).cast("long")
    for level in range(1, bits):
        flips = flips.bitwiseXOR(F.when(F.shiftright(last, level).bitwiseAND(1) == 1, (1 << level) - 1).otherwise(0))
    cells = cells.withColumn("_flips", flips)
    index = F.lit(0).cast("long")
    for level in reversed(range(bits)):
        for i in range(len(dims)):
            bit = F.shiftright(F.col(f"_x{i}").bitwiseXOR(F.col("_flips")), level).bitwiseAND(1)
            index = index * 2 + bit
    return cells.withColumn(out, index).drop("_flips", *[f"_x{i}" for i in range(len(dims))])


def _value_levels(rows: DataFrame, dim: str) -> DataFrame:
    """``value, level``: the values of ``dim`` in order, cut into levels of about
    equal rows.  Such a dimension has few values next to the table's rows."""
    earlier = Window.orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(F.col(dim).alias("value")).agg(F.count("*").alias("_n"))
    return counts.select("value", F.floor(F.coalesce(F.sum("_n").over(earlier), F.lit(0)) * (1 << LEVEL_BITS)
                                          / F.sum("_n").over(Window.partitionBy())).alias("level"))


def _size_level(size: Column) -> Column:
    """The length's power of two: 32 levels reach past the longest string."""
    return F.least(F.floor(F.log2(size)), F.lit((1 << LEVEL_BITS) - 1))


def assign_shards(docs: DataFrame, n_shards: int = 8, id_col: str = "doc_id", text_col: str = "text",
                  dims: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """One row per document: ``doc_id, size, text_crc32, shard, slot, curve`` and
    the values of ``dims`` as ``dim_0``, ``dim_1``, ...

    ``size`` is the text's bytes plus 1.  The curve runs through ``dims`` and the
    length.  Rows in the order of ``curve`` and id are cut into ``n_shards`` runs
    whose bytes differ by at most about one document; ``slot`` counts from 0
    within a shard.

    A null text counts as empty and a null dimension is a value of its own.
    Ties on the curve go by id, then by text; rows that repeat an id are separate.
    With fewer rows than shards some shards stay empty; an empty table gives an
    empty result.  Other columns are ignored.
    """
    text = whole_text(text_col)
    named = {f"dim_{i}": F.col(d) for i, d in enumerate(dims)}
    rows = cut_lineage(docs.select(F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                                   F.crc32(text).alias("text_crc32"), *[c.alias(n) for n, c in named.items()]))
    levels = ["_length"]
    cells = rows.withColumn("_length", _size_level(F.col("size")))
    for dim in named:
        values = _value_levels(rows, dim).withColumnRenamed("level", f"_{dim}")
        cells = cells.join(values, F.col(dim).eqNullSafe(F.col("value"))).drop("value")
        levels.append(f"_{dim}")
    ordered = with_positions(hilbert_index(cells, levels[1:] + levels[:1]).drop(*levels),
                             ["curve", "doc_id", "text_crc32"], weight="size")
    middle = (2 * F.col("before") + F.col("size")) * n_shards
    sharded = ordered.withColumn("shard", F.floor(middle / (2 * F.col("total"))).cast("int"))
    starts = sharded.groupBy("shard").agg(F.min("position").alias("_start"))
    return (sharded.join(F.broadcast(starts), "shard")  # one row per shard
            .withColumn("slot", F.col("position") - F.col("_start"))
            .select("doc_id", "size", "text_crc32", "shard", "slot", "curve", *named))


def sharded_documents(docs: DataFrame, n_shards: int = 8, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` with ``shard`` and ``slot``, laid out in that order:
    written as Parquet, each file covers a short run of the curve.

    Rows that repeat an id each keep the place drawn for them.  A column of
    ``docs`` named ``shard`` or ``slot`` is replaced.
    """
    kept = docs.drop("shard", "slot")
    text, dims = whole_text(options.get("text_col", "text")), options.get("dims", ("lang", "source"))
    ties = [c for c, kind in kept.dtypes if "map<" not in kind and "variant" not in kind]  # these have an order
    rows = Window.partitionBy(id_col).orderBy(F.octet_length(text), F.crc32(text), *dims, *ties)
    same = Window.partitionBy("doc_id").orderBy("size", "text_crc32", *[f"dim_{i}" for i in range(len(dims))], "shard", "slot")
    number = "copy number"
    while number in (c.lower() for c in kept.columns):
        number += "_"
    numbered = kept.withColumn(number, F.row_number().over(rows))
    places = assign_shards(docs, n_shards, id_col, **options).withColumn(number, F.row_number().over(same))
    placed = (numbered.join(places, (numbered[id_col] == places["doc_id"]) & (numbered[number] == places[number]))
              .select(*[numbered[c] for c in kept.columns], places["shard"], places["slot"]))
    return placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` in eight shards of equal bytes along the curve.

    ``grown_shard`` is null: cutting one more run moves every boundary.
    """
    return (assign_shards(read_table(spark, tables_dir, "documents"))
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard"), "curve"))
