"""Resolution jobs: ranked seed names -> catalog artists, cache and rejects.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cadenza.functions.text import name_key
from cadenza.operators import candidates as cand
from cadenza.operators import catalog as cat
from cadenza.operators import resolve as res
from cadenza.plans.catalog import INGEST_SQL
from cadenza.session import run_dir
from cadenza.sources import catalog_log as log
from cadenza.sources import search_log as search
from cadenza.sources.seeds import ranked_seeds as clean_seeds
from cadenza.sources.tables import read_table, write_table


# DuckDB statement of ranked_seeds: one row per entry, names as typed, and
# usable unless NULL or only white space (ASCII white space; the stored names
# hold no other kind).
RANKED_SEEDS_SQL = """
SELECT DISTINCT entry_id, chart_id, ranking, query_name, listed_at,
       NOT coalesce(regexp_full_match(query_name, '\\s*'), true) AS usable
FROM seed_entries
"""

# DuckDB statement of flatten_search_hits: one row per hit of each usable response.
FLATTEN_SEARCH_HITS_SQL = """
WITH parsed AS (
  SELECT request_id, query_name,
         json_transform(response, '{"artists": {"items": [{"id": "VARCHAR", "name": "VARCHAR",
           "popularity": "INTEGER", "followers": {"total": "BIGINT"}, "genres": ["VARCHAR"]}]}}'
         ).artists.items AS items
  FROM search_responses
  WHERE http_status = 200 AND CASE WHEN json_valid(response)
        THEN json_type(response, '$.artists.items') = 'ARRAY' ELSE false END
)
SELECT request_id, query_name, CAST(i AS INTEGER) AS pos, items[i].id AS id, items[i].name AS name,
       items[i].popularity AS popularity, items[i].followers.total AS followers,
       coalesce(items[i].genres, []) AS tags
FROM parsed, range(1, len(items) + 1) AS r(i)
"""


# DuckDB statement of resolve_top_hit: each usable seed takes hit 1 of the
# latest usable response for exactly its name; a latest response with no hits
# drops the seed.
RESOLVE_TOP_HIT_SQL = """
WITH seeds AS (
  SELECT DISTINCT entry_id, chart_id, ranking, query_name FROM seed_entries
  WHERE NOT coalesce(regexp_full_match(query_name, '\\s*'), true)
), parsed AS (
  SELECT request_id, query_name, searched_at,
         json_transform(response, '{"artists": {"items": [{"id": "VARCHAR", "name": "VARCHAR"}]}}'
         ).artists.items AS items
  FROM search_responses
  WHERE http_status = 200 AND CASE WHEN json_valid(response)
        THEN json_type(response, '$.artists.items') = 'ARRAY' ELSE false END
), latest AS (
  SELECT query_name, items FROM parsed
  QUALIFY row_number() OVER (PARTITION BY query_name ORDER BY searched_at DESC, request_id DESC) = 1
)
SELECT s.entry_id, s.chart_id, s.ranking, s.query_name, l.items[1].id AS artist_id, l.items[1].name AS name
FROM seeds s JOIN latest l ON s.query_name = l.query_name
WHERE len(l.items) > 0
"""

# DuckDB statement of lookup_records: top-hit seeds joined to the current
# catalog record of their artist; seeds without one drop.
LOOKUP_RECORDS_SQL = f"""
SELECT r.entry_id, r.ranking, r.artist_id, c.name, c.tags, c.popularity, c.followers
FROM ({RESOLVE_TOP_HIT_SQL}) r JOIN ({INGEST_SQL}) c ON c.artist_id = r.artist_id
"""

# DuckDB statement of name_keys.  DuckDB's strip_accents removes the marks that
# NFD splits off Latin letters, which is all the stored names hold.
NAME_KEYS_SQL = """
SELECT DISTINCT query_name, coalesce(lower(strip_accents(query_name)), '') AS name_key
FROM seed_entries
"""

class Resolution:
    """Resolution of the stored charts, step by step on demand."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark, self.tables_dir = spark, tables_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def seeds(self) -> DataFrame:
        return clean_seeds(self.table("seed_entries"))

    @cached_property
    def responses(self) -> DataFrame:
        return search.latest_responses(self.table("search_responses"))

    @cached_property
    def hits(self) -> DataFrame:
        return search.latest_hits(self.table("search_responses"))

    @cached_property
    def cache(self) -> DataFrame:
        return self.table("record_cache")

    @cached_property
    def resolved(self) -> DataFrame:
        return res.resolve_with_cache(self.seeds, self.cache, self.hits)

    @cached_property
    def unresolved(self) -> DataFrame:
        return res.unresolved_seeds(self.seeds, self.resolved, self.responses)


def ranked_seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Resolution(spark, tables_dir).seeds


def flatten_search_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.flatten_search_hits(read_table(spark, tables_dir, "search_responses"))


def name_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = read_table(spark, tables_dir, "seed_entries").select("query_name").distinct()
    return names.withColumn("name_key", name_key("query_name"))


def score_name_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pyspark.sql import functions as F
    hits = flatten_search_hits(spark, tables_dir)
    return res.score_name_pairs(hits.select("query_name", F.col("name").alias("hit_name")))


def resolve_top_hit(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = Resolution(spark, tables_dir)
    return res.resolve_top_hit(r.seeds, r.hits)


def resolve_fuzzy(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = Resolution(spark, tables_dir)
    return res.resolve_fuzzy(r.seeds, r.hits)


def resolve_with_cache(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Resolution(spark, tables_dir).resolved


def unresolved_seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Resolution(spark, tables_dir).unresolved


def upsert_cache(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the new cache snapshot in a new folder; the input stays readable."""
    r = Resolution(spark, tables_dir)
    path = write_table(res.upsert_cache(r.cache, r.resolved), f"{run_dir(spark, 'upsert_cache')}/record_cache")
    return spark.read.parquet(path)


def compact_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return res.compact_ranks(Resolution(spark, tables_dir).resolved)


def chart_resolution_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = Resolution(spark, tables_dir)
    return res.chart_resolution_summary(r.seeds, r.resolved, r.unresolved)


def untagged_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return res.untagged_entities(Resolution(spark, tables_dir).resolved)


def lookup_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = Resolution(spark, tables_dir)
    catalog = log.current_catalog(r.table("artist_records"))
    return cat.lookup_records(res.resolve_top_hit(r.seeds, r.hits), catalog)


def search_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five closest catalog names for each usable seed name, exact over
    the whole current catalog."""
    r = Resolution(spark, tables_dir)
    catalog = log.current_catalog(r.table("artist_records"))
    return cand.search_candidates(r.seeds.where("usable"), catalog)


def remote_catalog_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = Resolution(spark, tables_dir)
    catalog = log.current_catalog(r.table("artist_records"))
    return cand.remote_style_search(r.seeds.where("usable"), catalog)
