"""Stored catalog name searches: flattening hits and choosing the response used.

A response counts when its status is 200 and its body parses as JSON with an
array at ``artists.items``.  For each exact query name the response used is the
latest such request (``searched_at``, ties to the larger ``request_id``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HIT_TYPE = ("array<struct<id:string,name:string,popularity:int,"
            "followers:struct<total:bigint>,genres:array<string>>>")


def parsed_responses(responses: DataFrame) -> DataFrame:
    """Usable responses as ``(request_id, query_name, searched_at, items)``."""
    v = F.try_parse_json("response")
    items = F.try_variant_get(v, "$.artists.items", HIT_TYPE)
    return (responses.where(F.col("http_status") == 200)
            .select("request_id", "query_name", "searched_at", items.alias("items"))
            .where(F.col("items").isNotNull()))


def _explode_hits(df: DataFrame) -> DataFrame:
    return (df.select("request_id", "query_name", F.posexplode("items").alias("p", "h"))
            .select("request_id", "query_name", (F.col("p") + 1).alias("pos"),
                    F.col("h.id").alias("id"), F.col("h.name").alias("name"),
                    F.col("h.popularity").alias("popularity"),
                    F.col("h.followers.total").alias("followers"),
                    F.coalesce(F.col("h.genres"), F.array().cast("array<string>")).alias("tags")))


def flatten_search_hits(responses: DataFrame) -> DataFrame:
    """One row per hit of every usable response, ``pos`` from 1."""
    return _explode_hits(parsed_responses(responses))


def latest_responses(responses: DataFrame) -> DataFrame:
    """The response used for each exact query name: ``(query_name, request_id, items)``.

    A map-side ``max_by`` per name, so a name searched very often is reduced
    in partial aggregates rather than in one task.
    """
    parsed = parsed_responses(responses)
    return (parsed.groupBy("query_name")
            .agg(F.max_by(F.struct("request_id", "items"),
                          F.struct("searched_at", "request_id")).alias("r"))
            .select("query_name", "r.request_id", "r.items"))


def latest_hits(responses: DataFrame) -> DataFrame:
    """The hits of each name's latest usable response (``pos`` from 1)."""
    return _explode_hits(latest_responses(responses))
