"""Catalog jobs: ingest the fetch log, and join entities and caches to it.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.
Jobs that must persist tables write them into a fresh run folder under the
work folder (see :mod:`cadenza.session`).  The catalog is published there: readers
of ``catalog`` get the newest snapshot, and older ones stay readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.operators import catalog as cat
from cadenza.operators.history import state_periods, with_changes
from cadenza.plans.segmentation import READ_PROFILES_SQL
from cadenza.session import cut_lineage, run_dir
from cadenza.sources import catalog_log as log
from cadenza.sources import cache_json
from cadenza.sources.profiles import read_entity_profiles
from cadenza.sources.snapshots import publish
from cadenza.sources.tables import read_table, write_table


# DuckDB statement of quarantine_catalog_records: every distinct invalid fetch
# with the first rule it breaks.
QUARANTINE_SQL = """
WITH checked AS (
  SELECT DISTINCT fetch_id, artist_id, http_status,
    CASE WHEN http_status IS NULL OR http_status <> 200 THEN 'status'
         WHEN payload IS NULL OR NOT json_valid(payload) THEN 'unparsable'
         WHEN json_type(payload) <> 'OBJECT' THEN 'unparsable'
         WHEN coalesce(json_type(payload, '$.id'), '') <> 'VARCHAR' THEN 'id_mismatch'
         WHEN json_extract_string(payload, '$.id') <> artist_id THEN 'id_mismatch'
    END AS reason
  FROM artist_records
)
SELECT fetch_id, artist_id, http_status, reason FROM checked WHERE reason IS NOT NULL
"""


# DuckDB fragments: the validity rule of a fetch, and the record fields read
# from its payload (popularity counts only as digits, quoted or not).
VALID_FETCH_SQL = """http_status = 200 AND payload IS NOT NULL AND json_valid(payload)
    AND json_type(payload) = 'OBJECT'
    AND coalesce(json_type(payload, '$.id'), '') = 'VARCHAR'
    AND json_extract_string(payload, '$.id') = artist_id"""
RECORD_FIELDS_SQL = """json_extract_string(payload, '$.name') AS name,
       coalesce(CAST(json_extract(payload, '$.genres') AS VARCHAR[]), []) AS tags,
       CASE WHEN json_type(payload, '$.popularity') IN ('BIGINT', 'UBIGINT')
                 OR regexp_full_match(json_extract_string(payload, '$.popularity'), '[0-9]+')
            THEN TRY_CAST(json_extract_string(payload, '$.popularity') AS INTEGER) END AS popularity,
       TRY_CAST(json_extract(payload, '$.followers.total') AS BIGINT) AS followers"""

# DuckDB statement of flatten_catalog_records: one row per distinct valid fetch.
FLATTEN_CATALOG_SQL = f"""
SELECT DISTINCT fetch_id, artist_id, fetched_at, {RECORD_FIELDS_SQL}
FROM artist_records WHERE {VALID_FETCH_SQL}
"""

# DuckDB statement of ingest_catalog_records: per artist, the valid fetch with
# the latest fetched_at (ties to the larger fetch_id) and the number of
# distinct valid fetches.
INGEST_SQL = f"""
WITH valid AS (
  SELECT DISTINCT fetch_id, artist_id, fetched_at, payload FROM artist_records
  WHERE {VALID_FETCH_SQL}
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY fetched_at DESC, fetch_id DESC) AS r,
         count(*) OVER (PARTITION BY artist_id) AS n_fetches
  FROM valid
)
SELECT artist_id, {RECORD_FIELDS_SQL}, fetched_at, n_fetches
FROM ranked WHERE r = 1
"""


# DuckDB statement of lookup_tags: every distinct profile id with its current
# catalog tags, or [] and found = false when it has no valid record.
LOOKUP_TAGS_SQL = f"""
SELECT p.id, coalesce(c.tags, []) AS tags, c.artist_id IS NOT NULL AS found
FROM (SELECT DISTINCT id FROM artist_profiles) p
LEFT JOIN ({INGEST_SQL}) c ON c.artist_id = p.id
"""

# DuckDB statement of backfill_tags: NULL or empty tags take the current
# catalog tags of the id ([] without a record); measures are never touched.
BACKFILL_SQL = f"""
WITH p AS ({READ_PROFILES_SQL}), c AS ({INGEST_SQL})
SELECT p.ranking, p.id,
       CASE WHEN p.tags IS NULL OR len(p.tags) = 0 THEN coalesce(c.tags, []) ELSE p.tags END AS tags,
       p.popularity, p.followers,
       p.tags IS NULL OR len(p.tags) = 0 AS backfilled
FROM p LEFT JOIN c ON c.artist_id = p.id
"""

# DuckDB statement of cache_key_aliases: raw keys per id in code-point order,
# with the number of distinct accent- and case-free keys among them.
CACHE_KEY_ALIASES_SQL = """
SELECT id, list_sort(list(cache_key)) AS keys, count(*) AS n_keys,
       count(DISTINCT lower(strip_accents(cache_key))) AS n_name_keys
FROM record_cache GROUP BY id
"""

# DuckDB statement of load_record_cache_json: the round trip returns the cache
# value for value, without cached_at.
LOAD_RECORD_CACHE_SQL = """
SELECT cache_key, id, name, genres, popularity, followers, ranking FROM record_cache
"""

# DuckDB statement of refresh_record_cache: an entry whose id has a catalog
# record fetched after cached_at takes its name, measures and fetch time, and
# its tags unless they are empty; ranking is cleared everywhere.
REFRESH_RECORD_CACHE_SQL = f"""
WITH c AS ({INGEST_SQL}),
j AS (
  SELECT r.*, c.name AS c_name, c.tags AS c_tags, c.popularity AS c_pop, c.followers AS c_fol,
         c.fetched_at AS c_at, coalesce(c.fetched_at > r.cached_at, false) AS newer
  FROM record_cache r LEFT JOIN c ON c.artist_id = r.id
)
SELECT cache_key, id,
       CASE WHEN newer THEN c_name ELSE name END AS name,
       CASE WHEN newer AND len(c_tags) > 0 THEN c_tags ELSE genres END AS genres,
       CASE WHEN newer THEN c_pop ELSE popularity END AS popularity,
       CASE WHEN newer THEN c_fol ELSE followers END AS followers,
       CAST(NULL AS BIGINT) AS ranking,
       CASE WHEN newer THEN c_at ELSE cached_at END AS cached_at,
       newer AS refreshed
FROM j
"""

def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "artist_records")


def current_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current catalog computed from the fetch log (not persisted)."""
    return log.current_catalog(records(spark, tables_dir))


def ingest_catalog_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every fetch, write the quarantine and the current catalog
    snapshot, and return the snapshot as written."""
    out = run_dir(spark, "ingest_catalog_records")
    parsed = log.parse_fetches(records(spark, tables_dir)).persist()
    quarantine = (parsed.where("NOT valid").select("fetch_id", "artist_id", "http_status", "reason")
                  .dropDuplicates(["fetch_id"]))
    write_table(quarantine, f"{out}/quarantine")
    valid = parsed.where("valid").select("fetch_id", "artist_id", "fetched_at", *log.RECORD_FIELDS)
    path = write_table(log.current_records(valid), f"{out}/catalog")
    parsed.unpersist()
    publish(spark, "catalog", path)
    return spark.read.parquet(path)  # the newest version may be another run's


def quarantine_catalog_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "quarantine_catalog_records")
    write_table(log.quarantine_catalog_records(records(spark, tables_dir)), f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def flatten_catalog_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log.flatten_catalog_records(records(spark, tables_dir))


def artist_tag_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each artist's catalog tags changed: one row per period with the same set of
    tags, over the fetch log and the log of repeated checks.

    Order and repeats within a list of tags do not count as a change.
    """
    from pyspark.sql import functions as F
    logs = [log.flatten_catalog_records(read_table(spark, tables_dir, name)).withColumn("log", F.lit(i))
            for i, name in enumerate(("artist_records", "artist_rechecks"))]
    fetches = logs[0].unionByName(logs[1]).withColumn("tags", F.array_sort(F.array_distinct("tags")))
    periods = cut_lineage(state_periods(fetches, "artist_id", "tags", "fetched_at", ["log", "fetch_id"]))
    return with_changes(periods, "artist_id", "tags").select(
        "artist_id", "period", "tags", F.col("first_at").alias("first_fetched_at"), F.col("last_at").alias("last_fetched_at"),
        F.col("n").alias("n_fetches"), "added", "removed")


def approx_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    fetches = log.parse_fetches(records(spark, tables_dir).where("http_status = 200"))  # repeats do no harm
    return cat.approx_tag_counts(fetches.where("valid"))


def lookup_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    profiles = read_table(spark, tables_dir, "artist_profiles")
    return cat.lookup_tags(profiles, current_catalog(spark, tables_dir))


def backfill_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    entities = read_entity_profiles(read_table(spark, tables_dir, "artist_profiles"))
    return cat.backfill_tags(entities, current_catalog(spark, tables_dir))


def refresh_record_cache(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge newer catalog records into the cache and write it as a new snapshot."""
    cache = read_table(spark, tables_dir, "record_cache")
    merged = cat.refresh_record_cache(cache, current_catalog(spark, tables_dir))
    path = write_table(merged, f"{run_dir(spark, 'refresh_record_cache')}/record_cache")
    return spark.read.parquet(path)


def cache_staleness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which cached artists to refresh first: those whose measures moved most."""
    catalog = cut_lineage(current_catalog(spark, tables_dir).select("artist_id", "popularity", "followers", "fetched_at"))
    return cat.cache_staleness(read_table(spark, tables_dir, "record_cache"), catalog)


def cache_key_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.cache_key_aliases(read_table(spark, tables_dir, "record_cache"))


def export_record_cache_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cache as one JSON entry per line and return the lines read back."""
    from pyspark.sql import functions as F
    cache = read_table(spark, tables_dir, "record_cache")
    path = cache_json.write_cache_json(cache, f"{run_dir(spark, 'record_cache_json')}/snapshot")
    lines = spark.read.text(path)
    key = F.map_keys(F.from_json("value", "map<string,string>"))[0]
    return lines.select(key.alias("cache_key"), F.col("value").alias("line"))


def load_record_cache_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round trip: write a snapshot of the cache, then load it back as a table."""
    cache = read_table(spark, tables_dir, "record_cache")
    path = cache_json.write_cache_json(cache, f"{run_dir(spark, 'record_cache_json')}/snapshot")
    return cache_json.read_cache_json(spark, path)
