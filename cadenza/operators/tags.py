"""Tag normalisation, segmentation, taxonomy mapping and lexicon scans.

All of these are native Spark expressions.  Ordered term lists and the
taxonomy are small, fixed-size tables; they are collected once (behind a size
check) and compiled into the plan as regex and map literals, so no Python
runs per row and no shuffle is needed to apply them.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions.text import strip_text

MAX_TERMS = 10_000


def _empty() -> Column:
    return F.array().cast("array<string>")


def _quote(term: str) -> str:
    """A Java regex literal matching ``term`` exactly."""
    return "".join("\\" + c if not c.isalnum() and c not in " _" else c for c in term)


def _replacement(text: str) -> str:
    """A Java replacement string producing ``text`` literally."""
    return text.replace("\\", "\\\\").replace("$", "\\$")


def lexicon(terms: DataFrame, name: str, max_size: int = MAX_TERMS) -> list[str]:
    """The terms of one lexicon in ``pos`` order (copies collapse)."""
    rows = (terms.where(F.col("lexicon") == name).select("pos", "term").distinct()
            .orderBy("pos").limit(max_size + 1).collect())
    if len(rows) > max_size:
        raise ValueError(f"lexicon {name!r} exceeds {max_size} terms")
    return [r.term for r in rows]


def taxonomy_map(taxonomy: DataFrame, max_size: int = MAX_TERMS) -> dict[str, str]:
    rows = taxonomy.select("tag", "category").limit(max_size + 1).collect()
    if len(rows) > max_size:
        raise ValueError(f"taxonomy exceeds {max_size} entries")
    return {r.tag: r.category for r in rows}


def _map_literal(mapping: dict[str, str]) -> Column:
    if not mapping:
        return F.create_map().cast("map<string,string>")
    return F.create_map(*[F.lit(x) for kv in sorted(mapping.items()) for x in kv])


def map_tags(tags: Column, mapping: dict[str, str]) -> Column:
    """Replace taxonomy tags by their category, keep unknown tags, sort distinct."""
    m = _map_literal(mapping)
    mapped = F.transform(F.coalesce(tags, _empty()), lambda t: F.coalesce(F.try_element_at(m, t), t))
    return F.array_sort(F.array_distinct(mapped))


def map_tags_strict(tags: Column, mapping: dict[str, str]) -> Column:
    """Replace taxonomy tags by their category and drop the rest, sort distinct."""
    m = _map_literal(mapping)
    mapped = F.transform(F.coalesce(tags, _empty()), lambda t: F.try_element_at(m, t))
    return F.array_sort(F.array_distinct(F.filter(mapped, lambda c: c.isNotNull())))


def taxonomy_categories(taxonomy: DataFrame) -> DataFrame:
    """Distinct categories in code-point order with positions from 0.  The
    category set is tiny, so the global window runs over a handful of rows."""
    from pyspark.sql import Window
    cats = taxonomy.select("category").distinct()
    return cats.select((F.row_number().over(Window.orderBy("category")) - 1).alias("position"),
                       "category")


def clean_tags(items: Column) -> Column:
    """Lower-case, drop ``[digits]`` marks, strip, drop empties, sort distinct."""
    cleaned = F.transform(F.coalesce(items, _empty()),
                          lambda t: strip_text(F.regexp_replace(F.lower(t), r"(?U)\[\d+\]", "")))
    return F.array_sort(F.array_distinct(F.filter(cleaned, lambda t: t != "")))


def segment_tags(text: Column, terms: list[str]) -> Column:
    """Pad every occurrence of each term, in list order, ignoring case and word
    boundaries; lower-case; split on Unicode white space; drop empties."""
    out = text
    for term in terms:
        out = F.regexp_replace(out, "(?iu)" + _quote(term), _replacement(f" {term.lower()} "))
    pieces = F.split(F.lower(out), r"(?U)\s+")
    return F.when(text.isNull(), _empty()).otherwise(F.filter(pieces, lambda p: p != ""))


def split_tag_text(text: Column, separators: tuple = ("\n", ",", ";")) -> Column:
    """Split on only the first separator present; keep letters, spaces, '&' and '-'."""
    pieces = F.array(text)
    for sep in reversed(separators):
        pieces = F.when(F.instr(text, sep) > 0, F.split(text, re.escape(sep))).otherwise(pieces)
    kept = F.transform(pieces, lambda p: F.trim(F.regexp_replace(F.lower(p), r"[^\p{L} &-]", "")))
    return F.when(text.isNull(), _empty()).otherwise(F.filter(kept, lambda p: p != ""))


def phrase_pattern(terms: list[str]) -> str:
    """A pattern that matches the longest of ``terms`` that starts at a place.

    Terms that begin alike share a branch, so a place is left after as many steps as
    it agrees with any term, however many there are."""
    tree: dict = {}
    for term in terms:
        node = tree
        for char in term:
            node = node.setdefault(char, {})
        node[""] = {}

    def branch(node: dict) -> str:
        ways = "|".join(_quote(char) + branch(below) for char, below in node.items() if char)
        return f"(?:{ways})" + "?" * ("" in node) if ways else ""

    return branch(tree) or "(?!)"


def phrase_terms(taxonomy: DataFrame, max_size: int = MAX_TERMS) -> dict[str, tuple[str, str]]:
    """Lower-case taxonomy tags with ``(tag, category)``; of tags that differ only in
    case, the first one."""
    rows = (taxonomy.where("tag != ''").groupBy(F.lower("tag").alias("term"))
            .agg(F.min(F.struct("tag", "category")).alias("t")).select("term", "t.*").limit(max_size + 1).collect())
    if len(rows) > max_size:
        raise ValueError(f"taxonomy exceeds {max_size} entries")
    return {r.term: (r.tag, r.category) for r in rows}


def phrases(text: Column, terms: dict[str, tuple[str, str]]) -> tuple[Column, Column]:
    """The taxonomy tags that ``text`` spells out, read from left to right, the
    longest one at each place; and their distinct categories, sorted.

    Multi-word tags stay whole, and words may run together."""
    found = F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(phrase_pattern(list(terms))), 0), _empty())
    tag, category = (_map_literal({term: pair[i] for term, pair in terms.items()}) for i in (0, 1))
    return (F.transform(found, lambda t: F.try_element_at(tag, t)),
            F.array_sort(F.array_distinct(F.transform(found, lambda t: F.try_element_at(category, t)))))


def lexicon_pattern(terms: list[str]) -> str:
    """Whole-word alternation in list order: at a position, the earliest term wins."""
    letter = r"[\p{L}\p{Nd}_]"
    return f"(?<!{letter})(?:" + "|".join(_quote(t) for t in terms) + f")(?!{letter})"


def lexicon_matches(texts: DataFrame, terms: list[str], keys: list[str],
                    text_col: str = "text") -> DataFrame:
    """Every leftmost, non-overlapping whole-word term match, numbered from 0."""
    found = F.regexp_extract_all(F.col(text_col), F.lit(lexicon_pattern(terms)), 0)
    return texts.select(*keys, F.posexplode(found).alias("match_no", "term"))


def merge_tag_sources(primary: Column, secondary: Column) -> Column:
    """Sorted distinct union; a missing side counts as empty."""
    return F.array_sort(F.array_union(F.coalesce(primary, _empty()), F.coalesce(secondary, _empty())))
