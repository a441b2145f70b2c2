"""Stored encyclopedia pages: lookup by URL, infobox extraction, page tags.

HTML is read in Python (``mapInPandas`` over partitions, Arrow batches);
only pages that pass a native pre-filter are sent there, and only the
columns the reader needs.  Everything else is native Spark.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions import html as H
from cadenza.operators import tags as T

BASE_URL = "https://wiki.example.org/wiki/"


def page_url(name_col: str = "name", base: str = BASE_URL):
    """The base plus the name with every space replaced by '_', nothing escaped."""
    return F.concat(F.lit(base), F.replace(F.col(name_col), F.lit(" "), F.lit("_")))


def latest_pages(pages: DataFrame) -> DataFrame:
    """The latest fetch of each URL (``fetched_at``, ties to the larger page_id);
    ``html`` is kept only when that fetch has status 200."""
    rec = F.struct("page_id", "http_status", "html")
    latest = pages.groupBy("url").agg(F.max_by(rec, F.struct("fetched_at", "page_id")).alias("p"))
    return latest.select("url", F.col("p.page_id").alias("page_id"),
                         F.when(F.col("p.http_status") == 200, F.col("p.html")).alias("html"))


def lookup_pages(catalog: DataFrame, pages: DataFrame, base: str = BASE_URL) -> DataFrame:
    """``(artist_id, name, url, page_id, html)``: one row per catalog artist."""
    named = catalog.select("artist_id", "name").withColumn("url", page_url("name", base))
    return named.join(latest_pages(pages), "url", "left").select(
        "artist_id", "name", "url", "page_id", "html")


def _extract(pages: DataFrame, keys: list[str], out_col: str, out_type: str, fn,
             must_contain: str | None, miss) -> DataFrame:
    """Run ``fn(html)`` over pages in Python; pages that cannot match (the
    native ``must_contain`` test fails, or no HTML) get ``miss`` directly."""
    cols = keys + ["html"]
    lowered = F.lower(F.col("html"))
    hit = F.col("html").isNotNull()
    if must_contain:
        hit = hit & (F.instr(lowered, must_contain) > 0)
    candidates = pages.where(hit).select(*cols)
    others = pages.where(~hit | F.col("html").isNull()).select(*keys, miss.alias(out_col))

    def run(batches):
        for pdf in batches:
            out = pdf[keys].copy()
            out[out_col] = [fn(h) for h in pdf["html"]]
            yield out

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}"
                       for f in pages.select(*keys).schema.fields) + f", {out_col} {out_type}"
    return candidates.mapInPandas(run, schema).unionByName(others)


def infobox_items(pages: DataFrame, keys: list[str] = ("page_id", "url")) -> DataFrame:
    """Genre items of the first infobox of each page; a miss gives []."""
    return _extract(pages, list(keys), "items", "array<string>", H.infobox_items, "infobox",
                    F.array().cast("array<string>"))


def infobox_text(pages: DataFrame, keys: list[str] = ("page_id", "url")) -> DataFrame:
    """Raw text of the infobox cell labelled exactly 'Genres'; a miss gives NULL."""
    return _extract(pages, list(keys), "text", "string", H.infobox_text, "infobox",
                    F.lit(None).cast("string"))


def element_texts(pages: DataFrame, key: str = "page_id") -> DataFrame:
    """``(page_id, pos, text)`` for every li and td, in document order."""
    texts = _extract(pages, [key], "texts", "array<string>", H.element_texts, None,
                     F.array().cast("array<string>"))
    return texts.select(key, F.posexplode("texts").alias("pos", "text"))


def page_tags(pages_with_html: DataFrame, mapping: dict[str, str], keys: list[str]) -> DataFrame:
    """Cleaned infobox items mapped to categories (unknown tags kept), sorted."""
    items = infobox_items(pages_with_html, keys)
    return items.select(*keys, T.map_tags(T.clean_tags(F.col("items")), mapping).alias("tags"))


def page_tags_cached(names: DataFrame, tag_cache: DataFrame, pages: DataFrame,
                     mapping: dict[str, str], base: str = BASE_URL) -> tuple[DataFrame, DataFrame]:
    """Tags for every distinct name: the cache first (even [], failures are
    never retried), else the page.  Returns ``(tags, new_cache)`` where the new
    cache adds every page-sourced name, failures as []."""
    distinct = names.select("name").distinct()
    cached = tag_cache.select("name", F.col("genres").alias("tags"))
    hits = distinct.join(cached, "name").withColumn("source", F.lit("cache"))
    misses = distinct.join(cached.select("name"), "name", "left_anti")
    with_page = (misses.withColumn("url", page_url("name", base))
                 .join(latest_pages(pages).select("url", "html"), "url", "left"))
    from_page = (page_tags(with_page, mapping, ["name"])
                 .withColumn("source", F.lit("page")))
    result = hits.unionByName(from_page.select("name", "tags", "source"))
    new_cache = (tag_cache.select("name", "genres", "cached_at")
                 .unionByName(from_page.select("name", F.col("tags").alias("genres"),
                                               F.current_timestamp().alias("cached_at"))))
    return result, new_cache


def map_segmented_tags(looked_up: DataFrame, split_terms: list[str],
                       mapping: dict[str, str]) -> DataFrame:
    """Segment each artist's 'Genres' cell text and keep the tokens that are
    taxonomy tags, as categories; [] when there is no page or no cell."""
    text = infobox_text(looked_up, ["artist_id", "name"])
    tokens = T.segment_tags(F.col("text"), split_terms)
    return text.select("artist_id", "name", T.map_tags_strict(tokens, mapping).alias("categories"))
