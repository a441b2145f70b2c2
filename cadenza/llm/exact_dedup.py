"""Exact duplicates: group by content hash, compare the bytes, keep one row.

Texts are grouped by a 128-bit hash together with the text itself, so a group
is formed by comparing bytes and two texts with equal hashes stay apart.  Each
task combines its copies before the shuffle: a text that fills a third of the
table crosses the network once per task.  Rows then find their group through
a narrow join on hashes, which Spark splits where one group is very large.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.text import ascii_lower, whole_text
from cadenza.sources.tables import read_table


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "smallest",
                     normalise: Callable[[Column], Column] = ascii_lower,
                     digest: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Two texts are equal when ``normalise`` makes them byte for byte the same.
    The row with the smallest (or largest) id of each group is kept.

    A null text counts as empty, so null and empty texts form one group.  Rows
    that repeat an id each count in ``group_size`` and share their decision.
    An empty table gives an empty result; other columns are ignored.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is 'smallest' or 'largest'")
    chosen = F.min("doc_id") if keep == "smallest" else F.max("doc_id")
    texts = (docs.select(F.col(id_col).alias("doc_id"), normalise(whole_text(text_col)).alias("content"))
             .withColumn("digest", digest("content")))
    groups = (texts.groupBy("digest", "content").agg(chosen.alias("keep_id"), F.count("*").alias("group_size"))
              .select("digest", F.sha2("content", 256).alias("text_sha256"), "keep_id", "group_size"))
    members = texts.select("doc_id", "digest", F.sha2("content", 256).alias("text_sha256"))
    return (members.join(groups, ["digest", "text_sha256"])
            .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def dedup_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate groups of all ``documents``; the newest id of each group stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"), keep="largest")


#: DuckDB: what ``dedup_documents`` returns.
DEDUP_DOCUMENTS_SQL = """
WITH d AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS t
  FROM documents)
SELECT doc_id, max(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = max(doc_id) OVER g AS kept, sha256(t) AS text_sha256
FROM d WINDOW g AS (PARTITION BY t)
"""
