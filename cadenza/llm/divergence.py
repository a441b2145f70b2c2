"""How the sources of a corpus differ in their words: which other sources of the
same language a source resembles least, and the terms that mark it.

Every source of a language is compared with every other one over the whole
vocabulary.  Most terms are rare, so their counts are the same in nearly all
sources.  The vocabulary is therefore put into an order in which equal counts stand
together, and each source becomes a short list of runs: a count and how many terms
have it.  Two sources are compared once for each stretch in which neither count
changes, and the difference is multiplied by the number of terms in it.

All arithmetic is on whole numbers, so the result does not depend on how Spark
deals out the rows.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.text import whole_text
from cadenza.session import cut_lineage
from cadenza.sources.tables import read_table

#: A term is a run of ASCII letters and of characters outside ASCII.
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
#: Shares are counted in parts of this, in three steps of a thousand.
UNIT = 1_000 ** 3
#: Entries that a task counts before it hands them on.
HELD = 400_000


def term_counts(texts: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs`` of ``lang, source, text``: occurrences, and
    rows that hold the term.  A task gives several rows for one term at times."""
    def rows_of(counts: dict, docs: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in counts.items():
            yield pa.record_batch([pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()), pa.array(terms.keys(), pa.string()),
                                   pa.array(terms.values(), pa.int64()),
                                   pa.array(map(docs[lang, source].__getitem__, terms), pa.int64())],
                                  names=["lang", "source", "term", "n", "docs"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, docs, held = defaultdict(Counter), defaultdict(Counter), 0
        for batch in batches:
            groups = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), strict=True)
            for group, text in zip(groups, pc.ascii_lower(batch.column("text")), strict=True):
                terms = TERM.findall(text.as_py())
                before = len(counts[group])
                counts[group].update(terms)
                docs[group].update(set(terms))
                held += len(counts[group]) - before
                if held > HELD:
                    yield from rows_of(counts, docs)
                    counts, docs, held = defaultdict(Counter), defaultdict(Counter), 0
        yield from rows_of(counts, docs)

    return texts.mapInArrow(count, "lang string, source string, term string, n long, docs long")


def _share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(UNIT * (count + 1) / total)``, without numbers that leave 64 bits."""
    share, rest = np.zeros_like(count), count + 1
    for _ in range(3):
        rest = rest * 1000
        share, rest = share * 1000 + rest // total, rest % total
    return share + 1


def _added_differences(counts: np.ndarray, terms: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The differences of each source (row) from each other one (column).

    ``counts`` has a row per source and a column per stretch of the vocabulary,
    ``terms`` the number of terms in each stretch."""
    before = np.concatenate((np.zeros(1, np.int64), np.cumsum(terms)))
    starts = [np.flatnonzero(np.append(True, c[1:] != c[:-1])) for c in counts]
    shares = [_share(c[s], t) for c, s, t in zip(counts, starts, totals, strict=True)]
    added = np.zeros((len(counts), len(counts)), np.int64)
    for i in range(len(counts)):
        for j in range(i):
            start = np.union1d(starts[i], starts[j])
            p = shares[i][np.searchsorted(starts[i], start, side="right") - 1]
            q = shares[j][np.searchsorted(starts[j], start, side="right") - 1]
            square, length = (p - q) * (p - q), np.diff(before[np.append(start, len(terms))])
            added[i, j], added[j, i] = (square // q * length).sum(), (square // p * length).sum()
    return added


def source_differences(vocabulary: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value`` for every two sources of a language.

    ``vocabulary`` has a row ``lang, counts`` per term and ``groups`` a row
    ``lang, source, total`` per source.  The latter is sent to every task: the
    result has a row for every two of its rows, so it is by far the smaller one.
    """
    by_lang = defaultdict(list)
    for row in groups.orderBy("lang", "source").collect():
        by_lang[row["lang"]].append((row["source"], row["total"]))
    sources = groups.sparkSession.sparkContext.broadcast(dict(by_lang))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        added: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in pc.unique(batch.column("lang")).to_pylist():
                part = batch.filter(pc.equal(batch.column("lang"), lang))
                names, totals = zip(*sources.value[lang], strict=True)
                flat = part.column("counts").flatten()
                row = np.repeat(np.arange(len(part)), pc.list_value_length(part.column("counts")).to_numpy())
                counts = np.zeros((len(names), len(part)), np.int64)
                counts[pc.index_in(flat.field("source"), pa.array(names)).to_numpy(), row] = flat.field("n").to_numpy()
                new = _added_differences(counts, part.column("terms").to_numpy(), np.array(totals, np.int64))
                added[lang] = added.get(lang, 0) + new
        for lang, values in added.items():
            names = pa.array([name for name, _ in sources.value[lang]])
            for i, name in enumerate(names):
                yield pa.record_batch([pa.array([lang] * len(names)), pa.array([name.as_py()] * len(names)), names, pa.array(values[i])],
                                      names=["lang", "source", "item", "value"])

    alike = vocabulary.groupBy("lang", "counts").agg(F.count("*").alias("terms")).orderBy("lang", "counts")
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang")
    return (alike.mapInArrow(compare, "lang string, source string, item string, value long")
            .union(pairs.select("lang", "source", "item", F.lit(0).cast("long"))).where("source != item")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      least_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language.

    Part ``pair`` ranks the other sources of the language, the most different one
    first; part ``term`` the terms that are more frequent in the source than in its
    language, the ``top_terms`` most telling ones.  Equal values are ranked by item.

    A term counts if at least ``least_docs`` rows of the language hold it; A-Z are
    read as a-z.  Its share ``p`` in a source, one occurrence added everywhere, is
    compared with its share ``q`` elsewhere by ``(p - q) ** 2 / q``, rounded down.

    Null texts, languages and sources count as empty ones.  A source without any
    term is still compared.  Repeated rows count each; an empty table gives an
    empty result; other columns are ignored.
    """
    texts = docs.select(whole_text(lang_col).alias("lang"), whole_text(source_col).alias("source"), whole_text(text_col).alias("text"))
    # One shuffle serves both steps: a task has all sources of its terms.
    by_source = (term_counts(texts).repartition("lang", "term").groupBy("lang", "term", "source")
                 .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    vocabulary = cut_lineage(by_source.groupBy("lang", "term")
                             .agg(F.sum("docs").alias("docs"), F.sum("n").alias("all"),
                                  F.sort_array(F.collect_list(F.struct("source", "n"))).alias("counts"))
                             .where(F.col("docs") >= least_docs).drop("docs"))
    in_source = vocabulary.select("lang", "term", "all", F.explode("counts").alias("c")).select("lang", "term", "all", "c.source", "c.n")
    langs = vocabulary.groupBy("lang").agg(F.count("*").alias("terms"), (F.sum("all") + F.count("*")).alias("lang_total"))
    groups = cut_lineage(texts.select("lang", "source").distinct().join(langs, "lang", "left")
                         .join(in_source.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left")
                         .select("lang", "source", "lang_total", (F.coalesce("n", F.lit(0)) + F.col("terms")).alias("total")))

    share = "1 + CAST({UNIT} AS DECIMAL(10, 0)) * ({n} + 1) DIV {total}"
    marks = (in_source.join(F.broadcast(groups), ["lang", "source"])  # a row per source, see source_differences
             .withColumn("p", F.expr(share.format(UNIT=UNIT, n="n", total="total")))
             .withColumn("q", F.expr(share.format(UNIT=UNIT, n="all", total="lang_total"))).where("p > q")
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) DIV q").alias("value")))
    best_first = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    pairs = source_differences(vocabulary, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    return marks.withColumn("rank", best_first).where(F.col("rank") <= top_terms).union(pairs.withColumn("rank", best_first))


def audit_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How all sources of ``documents`` differ within their language."""
    return source_divergence(read_table(spark, tables_dir, "documents"))


#: DuckDB: what ``audit_sources`` returns.
AUDIT_SOURCES_SQL = r"""
WITH d AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
  FROM documents
), w AS (SELECT doc, lang, source, unnest(terms) AS term FROM d),
kept AS (SELECT lang, term, count(*) AS n FROM w GROUP BY ALL HAVING count(DISTINCT doc) >= 3),
vocabulary AS (SELECT lang, count(*) AS v, sum(n) AS n FROM kept GROUP BY lang),
grid AS (
  SELECT g.lang, g.source, k.term, k.n AS n_all, count(w.doc) AS n
  FROM (SELECT DISTINCT lang, source FROM d) g JOIN kept k ON k.lang = g.lang
       LEFT JOIN w ON w.lang = g.lang AND w.source = g.source AND w.term = k.term
  GROUP BY ALL
), shares AS (
  SELECT lang, source, term, grid.n,
         1 + 1000000000 * (grid.n + 1)::HUGEINT // (sum(grid.n) OVER (PARTITION BY lang, source) + v) AS p,
         1 + 1000000000 * (n_all + 1)::HUGEINT // (vocabulary.n + v) AS q
  FROM grid JOIN vocabulary USING (lang)
), found AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(sum((x.p - y.p) * (x.p - y.p) // y.p), 0)::BIGINT AS value
  FROM (SELECT DISTINCT lang, source FROM d) a JOIN (SELECT DISTINCT lang, source FROM d) b ON a.lang = b.lang AND a.source <> b.source
       LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
       LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
  GROUP BY ALL
  UNION ALL
  SELECT lang, source, 'term', term, ((p - q) * (p - q) // q)::BIGINT FROM shares WHERE n > 0 AND p > q
)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank
FROM found QUALIFY part = 'pair' OR rank <= 200
"""
