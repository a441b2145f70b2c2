"""Keep page-derived tags per URL current while stored pages arrive as a stream.

Each batch computes the tags of its own pages (infobox items, cleaned, mapped
to taxonomy categories with unknown tags kept) and logs them with the fetch
time.  The current table keeps the latest fetch per URL (``fetched_at``, ties
to the larger page id), so batch sizes and restarts do not change it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import pages as P
from cadenza.streaming import batch_log as B

LOG_SCHEMA = "url string, page_id bigint, fetched_at timestamp, tags array<string>"


def start(pages: DataFrame, mapping: dict[str, str], out: str, checkpoint: str,
          available_now: bool = True):
    def step(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("url", "page_id", "fetched_at", "http_status", "html")
        ok = rows.where(F.col("http_status") == 200)
        tagged = P.page_tags(ok, mapping, ["url", "page_id", "fetched_at"])
        failed = (rows.where(F.col("http_status").isNull() | (F.col("http_status") != 200))
                  .select("url", "page_id", "fetched_at", F.array().cast("array<string>").alias("tags")))
        B.append_batch(tagged.unionByName(failed), f"{out}/page_log", batch_id)

    return B.run_stream(pages, step, checkpoint, available_now)


def current(spark: SparkSession, out: str) -> DataFrame:
    log = B.read_log(spark, f"{out}/page_log", LOG_SCHEMA)
    latest = log.groupBy("url").agg(
        F.max_by(F.struct("page_id", "tags"), F.struct("fetched_at", "page_id")).alias("p"))
    return latest.select("url", "p.page_id", "p.tags")
