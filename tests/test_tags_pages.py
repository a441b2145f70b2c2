"""Pages and tag text: HTML reading, cleaning, segmentation, splitting,
lexicon scans and taxonomy mapping, against plain Python versions."""

import re

import pytest
from pyspark.sql import functions as F

from cadenza.functions import html as H
from cadenza.operators import pages as P
from cadenza.operators import tags as T
from cadenza.plans import pages as jobs
from cadenza.sources.tables import read_table
from conftest import tables

TAXONOMY = {"pop": "Pop", "moss pop": "Pop", "hip-hop": "Hip Hop", "trap": "Hip Hop",
            "country": "Country", "folk": "Folk", "house": "Electronic"}


def test_infobox_header_variants():
    box = '<table class="infobox vcard"><tr><th>{h}</th><td>{c}</td></tr></table>'
    assert H.infobox_items(box.format(h="Genre", c="<a>Pop</a>")) == ["Pop"]
    assert H.infobox_text(box.format(h="Genre", c="<a>Pop</a>")) is None
    assert H.infobox_items(box.format(h="Genres", c="<a>Pop</a>folk")) == ["Pop"]
    assert H.infobox_text(box.format(h="Genres", c="<a>Pop</a>folk")) == "Popfolk"
    assert H.infobox_text(box.format(h="Genres ", c="<a>Pop</a>")) is None
    assert H.infobox_items(box.format(h="Musical genres", c="<span>a</span><a>b</a>")) == ["a", "b"]
    assert H.infobox_items('<table class="wikitable"><tr><th>Genres</th><td><a>x</a></td></tr></table>') == []


def test_unclosed_cell_and_script_decoy():
    page = ('<script>document.write("<table class=\'infobox\'><tr><th>Genres</th>'
            '<td><a>Fake</a></td></tr></table>")</script>'
            '<table class="infobox"><tr><th>Genres</th><td><a>Real</a>, soul[2]'
            '<tr><th>Born</th><td>1990</td></tr></table>')
    assert H.infobox_items(page) == ["Real"]
    assert H.infobox_text(page) == "Real, soul[2]"


def test_element_texts_nest():
    assert H.element_texts("<td><li>Jazz</li></td>") == ["jazz", "jazz"]
    assert H.element_texts("<ul><li> A &amp; B <li></ul>") == ["a & b", ""]


@pytest.fixture(scope="module")
def frame(spark):
    def make(values, col="t"):
        return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, {col} string")
    return make


def test_clean_tags(spark):
    df = spark.createDataFrame([(["Pop", "pop[2]", "[1]", " Soul "],), ([],), (None,)], "items array<string>")
    got = [r.t for r in df.select(T.clean_tags(F.col("items")).alias("t")).collect()]
    assert got == [["pop", "soul"], [], []]


def test_segment_tags_pads_terms_in_list_order(frame):
    terms = ["r&g", "soul", "pop", "rock", "moss pop", "sky-pop"]
    want = {"Popcountryfolk": ["pop", "countryfolk"],
            "MOSS POPsoul": ["moss", "pop", "soul"],  # 'pop' is padded before 'moss pop' is looked for
            "sky-pop rock": ["sky-", "pop", "rock"],
            None: [], "r&gsoul pop": ["r&g", "soul", "pop"], "": []}
    got = [r.s for r in frame(list(want)).orderBy("i").select(T.segment_tags(F.col("t"), terms).alias("s")).collect()]
    assert got == list(want.values())


def test_lexicon_terms_end_at_letters_digits_and_underscores(frame):
    texts = ["pop\u0301 pop_ pop9 épop pop", "(pop)-rock"]  # a combining accent is no word character
    rows = T.lexicon_matches(frame(texts), ["pop", "rock"], ["i"], "t").collect()
    assert [r.term for r in sorted(rows)] == ["pop", "pop", "pop", "rock"]


def test_stray_end_tags_leave_the_cell_open():
    """A made-up infobox whose genre cell holds end tags without a start."""
    for tag in ("div", "span", "p", "li"):
        page = (f"<div><table class='infobox'><tr><th>Genres</th><td><a>pop</a></{tag}>, <a>moss rock</a></td></tr>"
                "<tr><td>after</td></tr></table></div>")
        assert H.infobox_items(page) == ["pop", "moss rock"]
        assert H.infobox_text(page) == "pop, moss rock"
        assert H.element_texts(page) == ["pop, moss rock", "after"]


def test_genre_text_is_split_at_the_first_kind_of_separator(frame):
    want = {"Pop, [1] [2], Moss Pop [3]": ["pop", "moss pop"],
            "Pop, rock\nSoul[1]": ["pop rock", "soul"],
            "Pop [1]; R&B": ["pop", "r&b"],
            "Café-pop; 90s;;Hip  hop;": ["café-pop", "s", "hip  hop"],
            "single": ["single"], "": [], ",": [], " , 7 ": [], None: []}
    got = frame(list(want)).orderBy("i").select(T.split_tag_text(F.col("t")).alias("s")).collect()
    assert [r.s for r in got] == list(want.values())


def test_phrases_take_the_longest_tag_at_each_place(spark, frame):
    taxonomy = [("Moss Pop", "Pop"), ("moss pop", "Moss"), ("pop", "Pop"), ("velvet soul", "Soul"), ("soul", "Soul"),
                ("pop drift", "Drift"), ("po", "Po"), ("", "Nothing"), ("r&b (new)", "R&B")]
    terms = T.phrase_terms(spark.createDataFrame(taxonomy, "tag string, category string"))
    assert "" not in terms and terms["moss pop"] == ("Moss Pop", "Pop")
    texts = ["Moss popVelvet soul", "pop drifpop drift", "R&B (new)soulpoX", "mosspop", "", None, "ppoop"]
    found, categories = T.phrases(F.col("t"), terms)
    for row in frame(texts).select("t", found.alias("found"), categories.alias("categories")).collect():
        text, at, want = (row.t or "").lower(), 0, []
        while at < len(text):
            longest = max((t for t in terms if text.startswith(t, at)), key=len, default=None)
            want += [longest] if longest else []
            at += len(longest or "x")
        assert row.found == [terms[t][0] for t in want]
        assert row.categories == sorted({terms[t][1] for t in want})
    nothing, _ = T.phrases(F.col("t"), {})
    assert frame(["pop"]).select(nothing.alias("p")).first().p == []


def test_phrase_categories_lists_every_catalog_artist(spark, odd):
    rows = jobs.phrase_categories(spark, odd)
    looked_up = {r.artist_id: H.infobox_text(r.html) if r.html else None for r in jobs.lookup_pages(spark, odd).collect()}
    tags = {r.tag.lower() for r in read_table(spark, odd, "genre_taxonomy").collect()}
    got = {r.artist_id: r for r in rows.collect()}
    assert got.keys() == looked_up.keys()
    for artist, text in looked_up.items():
        assert bool(got[artist].phrases) == any(t in (text or "").lower() for t in tags)


def test_lexicon_matches_match_python(frame):
    terms = ["pop", "rock", "synth-pop", "dancehall", "tape hiss"]
    texts = ["k-pop, synth-pop, popular, dancehall", "redé pop_ pop", "tape hiss and pop-rock"]
    got = T.lexicon_matches(frame(texts), terms, ["i"], "t").orderBy("i", "match_no").collect()
    pattern = re.compile(r"\b(?:" + "|".join(re.escape(t) for t in terms) + r")\b")
    exp = [(i, n, m) for i, t in enumerate(texts) for n, m in enumerate(pattern.findall(t))]
    assert [(r.i, r.match_no, r.term) for r in got] == exp


def test_map_tags_examples(spark):
    df = spark.createDataFrame([(["pop", "moss pop", "tape hiss"],), (None,), (["Pop "],)], "tags array<string>")
    loose = [r.m for r in df.select(T.map_tags(F.col("tags"), TAXONOMY).alias("m")).collect()]
    strict = [r.m for r in df.select(T.map_tags_strict(F.col("tags"), TAXONOMY).alias("m")).collect()]
    assert loose == [["Pop", "tape hiss"], [], ["Pop "]]
    assert strict == [["Pop"], [], []]


def test_segment_then_strict_map(frame):
    terms = ["pop", "country", "folk", "house"]
    texts = ["Popcountryfolk", "Hip hop", "hip-hop", "trap"]
    col = T.map_tags_strict(T.segment_tags(F.col("t"), terms), TAXONOMY)
    got = [r.m for r in frame(texts).orderBy("i").select(col.alias("m")).collect()]
    assert got == [["Country", "Folk", "Pop"], [], ["Hip Hop"], ["Hip Hop"]]


def test_merge_sources():
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    df = spark.createDataFrame([(None, ["soul"]), (["b", "a"], None), (None, None)],
                               "p array<string>, s array<string>")
    got = [r.m for r in df.select(T.merge_tag_sources(F.col("p"), F.col("s")).alias("m")).collect()]
    assert got == [["soul"], ["a", "b"], []]


def test_page_jobs_match_python_reader(spark, odd):
    for base in (tables("sf0.01"), odd):
        raw = {r.page_id: r.html for r in read_table(spark, base, "wiki_pages")
               .where("http_status = 200").collect()}
        items = {r.page_id: r.items for r in jobs.infobox_items(spark, base).collect()}
        texts = {r.page_id: r.text for r in jobs.infobox_text(spark, base).collect()}
        assert set(items) == set(raw) == set(texts)
        for pid, h in raw.items():
            assert items[pid] == H.infobox_items(h)
            assert texts[pid] == H.infobox_text(h)
        el = jobs.element_texts(spark, base).groupBy("page_id").count().collect()
        assert sum(r["count"] for r in el) == sum(len(H.element_texts(h)) for h in raw.values())


def test_lookup_pages_takes_latest_fetch(spark, odd):
    pages = read_table(spark, odd, "wiki_pages").toPandas()
    got = jobs.lookup_pages(spark, odd).toPandas()
    latest = pages.sort_values(["fetched_at", "page_id"]).groupby("url").tail(1).set_index("url")
    for r in got.itertuples():
        if r.url in latest.index:
            p = latest.loc[r.url]
            assert r.page_id == p.page_id
            assert (r.html == p.html) if p.http_status == 200 else r.html is None
        else:
            assert r.page_id is None or r.page_id != r.page_id


def test_page_tags_cached_prefers_cache(spark):
    names = spark.createDataFrame([("A",), ("B",), ("C",)], "name string")
    cache = spark.createDataFrame([("A", [], None)], "name string, genres array<string>, cached_at timestamp")
    page = '<table class="infobox"><tr><th>Genres</th><td><a>Pop</a><a>Tape[1]</a></td></tr></table>'
    pages = spark.createDataFrame(
        [(1, P.BASE_URL + "A", 200, None, page), (2, P.BASE_URL + "B", 200, None, page)],
        "page_id long, url string, http_status int, fetched_at timestamp, html string")
    tags, new_cache = P.page_tags_cached(names, cache, pages, {"pop": "Pop"})
    got = {r.name: (r.tags, r.source) for r in tags.collect()}
    assert got == {"A": ([], "cache"), "B": (["Pop", "tape"], "page"), "C": ([], "page")}
    assert new_cache.count() == 3


def test_taxonomy_categories(spark, sf001):
    got = [(r.position, r.category) for r in jobs.taxonomy_categories(spark, sf001).orderBy("position").collect()]
    cats = sorted({r.category for r in read_table(spark, sf001, "genre_taxonomy").collect()})
    assert got == list(enumerate(cats))
