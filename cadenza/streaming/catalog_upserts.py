"""Keep the current catalog up to date while the fetch log arrives as a stream.

Each micro-batch is validated as in batch ingestion; invalid rows go to the
quarantine log, each artist's best valid fetch of the batch to the catalog log,
and the ids of its valid fetches to the fetch log.  The current table keeps, per
artist, the fetch with the latest ``fetched_at`` (ties to the larger fetch id)
and counts the distinct ids.  Repeats may therefore arrive in any batch, however
late, and rows may arrive in any order: nothing is dropped for its age, and the
result does not depend on how the input was batched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.sources import catalog_log as log
from cadenza.streaming import batch_log as B

DELTA_SCHEMA = ("artist_id string, r struct<fetched_at:timestamp,fetch_id:bigint,name:string,"
                "tags:array<string>,popularity:int,followers:bigint>")
FETCH_SCHEMA = "artist_id string, fetch_id bigint"
QUARANTINE_SCHEMA = "fetch_id bigint, artist_id string, http_status int, reason string"


def start(records: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Run the merge over a streaming fetch log; logs are written under ``out``."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        parsed = log.parse_fetches(batch).persist()
        B.append_batch(parsed.where(~F.col("valid"))
                       .select("fetch_id", "artist_id", "http_status", "reason"),
                       f"{out}/quarantine_log", batch_id)
        rec = F.struct("fetched_at", "fetch_id", *log.RECORD_FIELDS)
        delta = (parsed.where("valid").groupBy("artist_id")
                 .agg(F.max_by(rec, F.struct("fetched_at", "fetch_id")).alias("r")))
        B.append_batch(parsed.where("valid").select("artist_id", "fetch_id").distinct(), f"{out}/fetch_log", batch_id)
        B.append_batch(delta, f"{out}/catalog_log", batch_id)
        parsed.unpersist()

    return B.run_stream(records, merge, checkpoint, available_now)


def current(spark: SparkSession, out: str) -> DataFrame:
    """The catalog as of the last committed batch."""
    deltas = B.read_log(spark, f"{out}/catalog_log", DELTA_SCHEMA)
    latest = deltas.groupBy("artist_id").agg(F.max_by("r", F.struct("r.fetched_at", "r.fetch_id")).alias("r"))
    fetches = (B.read_log(spark, f"{out}/fetch_log", FETCH_SCHEMA).select("artist_id", "fetch_id").distinct()
               .groupBy("artist_id").agg(F.count("*").alias("n_fetches")))
    return latest.join(fetches, "artist_id").select("artist_id", *[F.col(f"r.{c}").alias(c) for c in log.RECORD_FIELDS],
                         F.col("r.fetched_at").alias("fetched_at"), "n_fetches")


def quarantine(spark: SparkSession, out: str) -> DataFrame:
    rows = B.read_log(spark, f"{out}/quarantine_log", QUARANTINE_SCHEMA)
    return rows.drop("batch_id").dropDuplicates(["fetch_id"])
