"""Page and tag jobs: infobox extraction, tag normalisation, taxonomy mapping,
vocabulary discovery and the end-to-end enrichment of resolved seeds.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import catalog as cat
from cadenza.operators import pages as P
from cadenza.operators import resolve as res
from cadenza.operators import tags as T
from cadenza.plans.catalog import INGEST_SQL
from cadenza.plans.resolution import Resolution
from cadenza.plans.segmentation import READ_PROFILES_SQL
from cadenza.session import cut_lineage, run_dir
from cadenza.sources import catalog_log as log
from cadenza.sources.profiles import read_entity_profiles
from cadenza.sources.tables import read_table, write_table


# DuckDB statement of taxonomy_categories.
TAXONOMY_CATEGORIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY category) - 1 AS INTEGER) AS position, category
FROM (SELECT DISTINCT category FROM genre_taxonomy)
"""


# DuckDB statement of lookup_pages: each catalog artist's name-derived URL and
# the latest fetch of exactly that URL; HTML only when that fetch returned 200.
LOOKUP_PAGES_SQL = f"""
WITH latest AS (
  SELECT url, page_id, CASE WHEN http_status = 200 THEN html END AS html FROM wiki_pages
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
), named AS (
  SELECT artist_id, name, '{P.BASE_URL}' || replace(name, ' ', '_') AS url FROM ({INGEST_SQL})
)
SELECT n.artist_id, n.name, n.url, l.page_id, l.html
FROM named n LEFT JOIN latest l ON l.url = n.url
"""

# DuckDB statements of map_tags and map_tags_strict: each tag replaced by its
# category when it is exactly a taxonomy tag; unknown tags pass through (or are
# dropped when strict); distinct results sorted, [] for none.
_MAP_TAGS_SQL = """
WITH p AS ({profiles}),
t AS (SELECT ranking, unnest(tags) AS tag FROM p WHERE len(tags) > 0),
m AS (
  SELECT t.ranking, list_sort(list_distinct(list({value}) FILTER (WHERE {value} IS NOT NULL))) AS mapped
  FROM t LEFT JOIN genre_taxonomy g ON g.tag = t.tag GROUP BY t.ranking
)
SELECT p.ranking, p.id, coalesce(m.mapped, []) AS mapped
FROM p LEFT JOIN m ON m.ranking = p.ranking
"""
MAP_TAGS_SQL = _MAP_TAGS_SQL.format(profiles=READ_PROFILES_SQL, value="coalesce(g.category, t.tag)")
MAP_TAGS_STRICT_SQL = _MAP_TAGS_SQL.format(profiles=READ_PROFILES_SQL, value="g.category")

def _ok_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "wiki_pages").where(F.col("http_status") == 200)


def _taxonomy(spark: SparkSession, tables_dir: str) -> dict[str, str]:
    return T.taxonomy_map(read_table(spark, tables_dir, "genre_taxonomy"))


def _terms(spark: SparkSession, tables_dir: str, name: str) -> list[str]:
    return T.lexicon(read_table(spark, tables_dir, "lexicon_terms"), name)


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log.current_catalog(read_table(spark, tables_dir, "artist_records"))


def _entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_entity_profiles(read_table(spark, tables_dir, "artist_profiles"))


def lookup_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.lookup_pages(_catalog(spark, tables_dir), read_table(spark, tables_dir, "wiki_pages"))


def infobox_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.infobox_items(_ok_pages(spark, tables_dir))


def infobox_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.infobox_text(_ok_pages(spark, tables_dir))


def clean_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    items = P.infobox_items(_ok_pages(spark, tables_dir))
    return items.select("page_id", T.clean_tags(F.col("items")).alias("tags"))


def segment_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    text = P.infobox_text(_ok_pages(spark, tables_dir))
    terms = _terms(spark, tables_dir, "split")
    return text.select("page_id", T.segment_tags(F.col("text"), terms).alias("tokens"))


def split_tag_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    text = P.infobox_text(_ok_pages(spark, tables_dir))
    return text.select("page_id", T.split_tag_text(F.col("text")).alias("tags"))


def element_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.element_texts(_ok_pages(spark, tables_dir))


def lexicon_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    texts = P.element_texts(_ok_pages(spark, tables_dir))
    return T.lexicon_matches(texts, _terms(spark, tables_dir, "scan"), ["page_id", "pos"])


def map_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    mapping = _taxonomy(spark, tables_dir)
    return _entities(spark, tables_dir).select(
        "ranking", "id", T.map_tags(F.col("tags"), mapping).alias("mapped"))


def map_tags_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    mapping = _taxonomy(spark, tables_dir)
    return _entities(spark, tables_dir).select(
        "ranking", "id", T.map_tags_strict(F.col("tags"), mapping).alias("mapped"))


def taxonomy_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.taxonomy_categories(read_table(spark, tables_dir, "genre_taxonomy"))


def page_tags_cached(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags for every catalog name, cache first; writes the new tag cache."""
    names = _catalog(spark, tables_dir).select("name").where(F.col("name").isNotNull())
    tags, new_cache = P.page_tags_cached(
        names, read_table(spark, tables_dir, "tag_cache"),
        read_table(spark, tables_dir, "wiki_pages"), _taxonomy(spark, tables_dir))
    out = run_dir(spark, "page_tags_cached")
    write_table(tags, f"{out}/tags")
    write_table(new_cache, f"{out}/tag_cache")
    return spark.read.parquet(f"{out}/tags")


def map_segmented_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    looked = lookup_pages(spark, tables_dir)
    return P.map_segmented_tags(looked, _terms(spark, tables_dir, "split"), _taxonomy(spark, tables_dir))


def phrase_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The taxonomy tags that each catalog artist's 'Genres' cell spells out, with
    genres of several words kept whole, and their categories."""
    terms = T.phrase_terms(read_table(spark, tables_dir, "genre_taxonomy"))
    text = P.infobox_text(lookup_pages(spark, tables_dir), ["artist_id", "name"])
    found, categories = T.phrases(F.col("text"), terms)
    return text.select("artist_id", "name", found.alias("phrases"), categories.alias("categories"))


def merge_tag_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entity tags united with tags split from the 'Genres' cell of its page."""
    entities = _entities(spark, tables_dir)
    looked = lookup_pages(spark, tables_dir)
    page = (P.infobox_text(looked, ["artist_id"])
            .select(F.col("artist_id").alias("id"), T.split_tag_text(F.col("text")).alias("page_tags")))
    return (entities.join(page, "id", "left")
            .select("ranking", "id", T.merge_tag_sources(F.col("tags"), F.col("page_tags")).alias("merged")))


def vocabularies(spark: SparkSession, tables_dir: str) -> DataFrame:
    profiles = read_table(spark, tables_dir, "artist_profiles")
    catalog_terms = (cat.lookup_tags(profiles, _catalog(spark, tables_dir))
                     .select(F.lit("catalog").alias("source"), F.explode("tags").alias("term")))
    page_terms = lexicon_matches(spark, tables_dir).select(F.lit("page").alias("source"), "term")
    categories = (read_table(spark, tables_dir, "genre_taxonomy")
                  .select(F.lit("category").alias("source"), F.col("category").alias("term")))
    return catalog_terms.unionByName(page_terms).unionByName(categories).distinct()


def discover_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three vocabularies, written as one table and returned."""
    path = write_table(vocabularies(spark, tables_dir), f"{run_dir(spark, 'discover_vocabulary')}/vocabulary")
    return spark.read.parquet(path)


def enrich_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked names -> resolved, tagged, categorised artists.

    Writes the enriched table, the new resolution cache snapshot, the
    unresolved seeds with reasons and the untagged entities.
    """
    r = Resolution(spark, tables_dir)
    catalog = _catalog(spark, tables_dir)
    r.resolved = cut_lineage(r.resolved)
    resolved = r.resolved
    looked = P.lookup_pages(catalog, read_table(spark, tables_dir, "wiki_pages"))
    text = P.infobox_text(looked, ["artist_id"])
    per_artist = text.select(
        "artist_id", F.col("text").alias("page_text"),
        T.map_tags_strict(T.segment_tags(F.col("text"), _terms(spark, tables_dir, "split")),
                          _taxonomy(spark, tables_dir)).alias("categories"))
    enriched = (cat.with_catalog_tags(resolved, catalog).join(per_artist, "artist_id", "left")
                .select("entry_id", "ranking", "query_name", "artist_id", "name", "tags",
                        "popularity", "followers", "page_text",
                        F.coalesce("categories", F.array().cast("array<string>")).alias("categories")))
    out = run_dir(spark, "enrich_entities")
    write_table(enriched, f"{out}/entities")
    write_table(res.upsert_cache(r.cache, resolved), f"{out}/record_cache")
    write_table(r.unresolved, f"{out}/unresolved")
    write_table(res.untagged_entities(resolved), f"{out}/untagged")
    return spark.read.parquet(f"{out}/entities")
