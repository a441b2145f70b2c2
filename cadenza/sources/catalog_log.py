"""The catalog fetch log: validation, flattening and the current catalog.

A fetch is valid when its status is 200, its payload is a JSON object and the
payload's ``id`` is a string equal, byte for byte, to ``artist_id``.  Payloads
are parsed once into Spark's VARIANT type (``try_parse_json``) and every field
is read from it natively, so no Python runs in this path.  The payload is
dropped right after parsing: nothing downstream shuffles it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD_FIELDS = ["name", "tags", "popularity", "followers"]


def _popularity(v: Column) -> Column:
    # An integer, or a quoted string of digits; floats, words and others give NULL.
    kind = F.schema_of_variant(F.try_variant_get(v, "$.popularity", "variant"))
    text = F.try_variant_get(v, "$.popularity", "string")
    return F.when((kind == "BIGINT") | ((kind == "STRING") & text.rlike(r"^[0-9]+$")), text.try_cast("int"))


def parse_fetches(records: DataFrame) -> DataFrame:
    """Add ``valid``, ``reason`` and the record fields to each fetch row.

    ``reason`` is the first failed rule: 'status', 'unparsable' (no payload, or
    not a JSON object) or 'id_mismatch' (id absent, not a string, or unequal).
    """
    # A name that repeats in an object takes its last value, as JSON readers do.
    records.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark's parser stops after the first value; as an array's only item, the
    # payload cannot have anything behind it.
    listed = F.try_parse_json(F.concat(F.lit("["), F.col("payload"), F.lit("]")))
    parsed = records.select(
        "fetch_id", "artist_id", "fetched_at", "ingested_at", "http_status",
        F.when(F.col("payload").rlike(r"^\s*\{"), listed).alias("listed")).withColumn(
        "v", F.when(F.try_variant_get("listed", "$[1]", "variant").isNull(),
                    F.try_variant_get("listed", "$[0]", "variant"))).drop("listed")
    id_type = F.schema_of_variant(F.try_variant_get("v", "$.id", "variant"))
    id_text = F.try_variant_get("v", "$.id", "string")
    reason = (F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), F.lit("status"))
              .when(F.col("v").isNull(), F.lit("unparsable"))
              .when(F.coalesce(id_type != "STRING", F.lit(True))
                    | F.coalesce(id_text != F.col("artist_id"), F.lit(True)), F.lit("id_mismatch")))
    return parsed.select(
        "fetch_id", "artist_id", "fetched_at", "ingested_at", "http_status",
        reason.alias("reason"),
        F.try_variant_get("v", "$.name", "string").alias("name"),
        F.coalesce(F.try_variant_get("v", "$.genres", "array<string>"),
                   F.array().cast("array<string>")).alias("tags"),
        _popularity(F.col("v")).alias("popularity"),
        F.try_variant_get("v", "$.followers.total", "bigint").alias("followers"),
    ).withColumn("valid", F.col("reason").isNull())


def _status_ok(records: DataFrame) -> DataFrame:
    """Only status-200 fetches can be valid.  Stating it before parsing lets the
    filter reach the scan, and error bodies are never parsed."""
    return records.where(F.col("http_status") == 200)


def flatten_catalog_records(records: DataFrame) -> DataFrame:
    """One flat record row per distinct valid fetch_id."""
    return (parse_fetches(_status_ok(records)).where("valid")
            .select("fetch_id", "artist_id", "fetched_at", *RECORD_FIELDS)
            .dropDuplicates(["fetch_id"]))


def quarantine_catalog_records(records: DataFrame) -> DataFrame:
    """One row per distinct invalid fetch_id with the first reason it fails."""
    return (parse_fetches(records).where(~F.col("valid"))
            .select("fetch_id", "artist_id", "http_status", "reason")
            .dropDuplicates(["fetch_id"]))


def current_records(valid: DataFrame) -> DataFrame:
    """Reduce valid fetch rows to one current record per artist.

    The current record is the fetch with the latest ``fetched_at``, ties to the
    larger ``fetch_id``; ``ingested_at`` plays no part, so late rows never win.
    ``n_fetches`` counts distinct valid fetch ids.  The records are reduced by
    themselves, so each task sends at most one record per artist; the ids are
    counted from two narrow columns.
    """
    counts = (valid.select("artist_id", "fetch_id").distinct()
              .groupBy("artist_id").agg(F.count("*").alias("n_fetches")))
    return latest_records(valid).join(counts, "artist_id")


def latest_records(valid: DataFrame) -> DataFrame:
    """The current record of each artist, without the number of its fetches."""
    latest = valid.groupBy("artist_id").agg(
        F.max_by(F.struct("fetched_at", *RECORD_FIELDS), F.struct("fetched_at", "fetch_id")).alias("r"))
    return latest.select("artist_id", *[F.col(f"r.{c}").alias(c) for c in RECORD_FIELDS],
                         F.col("r.fetched_at").alias("fetched_at"))


def current_catalog(records: DataFrame) -> DataFrame:
    """The current catalog: one row per artist with a valid fetch."""
    valid = (parse_fetches(_status_ok(records)).where("valid")
             .select("fetch_id", "artist_id", "fetched_at", *RECORD_FIELDS))
    return latest_records(valid)
