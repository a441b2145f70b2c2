"""Streaming jobs over the stored tables read as streams.

Each public function takes ``(spark, tables_dir)``, runs its stream until all
present input is processed (``availableNow``), writes a compacted snapshot
and returns it.  Checkpoints and logs live in a fresh run folder under the
work folder, so the same call on a cluster survives executor loss and a
restart with the same folder resumes without loss or repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.operators import tags as T
from cadenza.session import cut_lineage, run_dir
from cadenza.sources import search_log as search
from cadenza.sources.tables import read_table
from cadenza.streaming import batch_log as B
from cadenza.streaming import catalog_upserts, page_tags, seed_resolution


def stream_catalog_upserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "stream_catalog_upserts")
    catalog_upserts.start(B.stream_table(spark, tables_dir, "artist_records"), out, f"{out}/_checkpoint")
    B.compact(catalog_upserts.quarantine(spark, out), f"{out}/quarantine")
    return B.compact(catalog_upserts.current(spark, out), f"{out}/catalog")


def stream_seed_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "stream_seed_resolution")
    responses_table = read_table(spark, tables_dir, "search_responses")
    hits = cut_lineage(search.latest_hits(responses_table))
    responses = cut_lineage(search.latest_responses(responses_table).select("query_name"))
    cache = read_table(spark, tables_dir, "record_cache")
    seed_resolution.start(B.stream_table(spark, tables_dir, "seed_entries"), cache, hits, responses,
                          out, f"{out}/_checkpoint")
    B.compact(seed_resolution.final_cache(spark, cache, out), f"{out}/record_cache")
    B.compact(seed_resolution.rejected(spark, out), f"{out}/unresolved")
    resolved = seed_resolution.resolved(spark, out).select(
        "entry_id", "chart_id", "ranking", "artist_id", "name")
    return B.compact(resolved, f"{out}/resolved")


def stream_page_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "stream_page_tags")
    mapping = T.taxonomy_map(read_table(spark, tables_dir, "genre_taxonomy"))
    page_tags.start(B.stream_table(spark, tables_dir, "wiki_pages"), mapping, out, f"{out}/_checkpoint")
    return B.compact(page_tags.current(spark, out), f"{out}/page_tags")
