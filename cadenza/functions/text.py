"""Column functions for names and tag text.

Most are native Spark expressions.  Two need Python, because Spark has no
equivalent: Unicode NFD decomposition for match keys and the Ratcliff/Obershelp
similarity of two strings.  Both run as Arrow-batched pandas UDFs.
"""

from __future__ import annotations

import difflib
import functools
import sys
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Python's str.strip() removes Unicode white space; Spark's trim removes only ' '.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_text(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def is_blank(col: Column) -> Column:
    """True for NULL, '' and strings made only of white space."""
    return col.isNull() | col.rlike(r"(?U)^\s*$")


@functools.cache
def _without_marks() -> dict[int, None]:
    """A translation table that removes every nonspacing mark."""
    return {c: None for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c)) == "Mn"}


def name_key_py(text: str | None) -> str:
    """The match key of a name: lower case, accents removed; '' for none.  Plain
    ASCII names, the great majority, have no accents to look for."""
    if not text or text.isascii():
        return (text or "").lower()
    return unicodedata.normalize("NFD", text).translate(_without_marks()).lower()


@F.pandas_udf(T.StringType())
def name_key(names: pd.Series) -> pd.Series:
    """Accent- and case-insensitive match key; NULL gives ''."""
    return names.map(name_key_py)


def ratcliff_ratio_py(a: str, b: str) -> float:
    """2M / (|a| + |b|) with no junk heuristic; two empty strings give 1.0."""
    return difflib.SequenceMatcher(None, a, b, autojunk=False).ratio()


def ratios(a: list, b: list) -> list[float]:
    """Pairwise ratios; the matcher's index of ``b`` is built once per distinct ``b``."""
    out = [0.0] * len(a)
    matcher = difflib.SequenceMatcher(None, "", "", autojunk=False)
    current = None
    for i in sorted(range(len(a)), key=lambda j: b[j] or ""):
        y = b[i] or ""
        if y != current:
            matcher.set_seq2(y)
            current = y
        matcher.set_seq1(a[i] or "")
        out[i] = matcher.ratio()
    return out


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence, bit-parallel over ``a``.

    The matching blocks of Ratcliff/Obershelp keep their order in both
    strings, so their total M never exceeds this length."""
    masks: dict[str, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(a)) - 1
    v = full
    for ch in b:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return len(a) - bin(v).count("1")


@F.pandas_udf(T.DoubleType())
def name_similarity(a: pd.Series, b: pd.Series) -> pd.Series:
    """Ratcliff/Obershelp similarity of the match keys of two raw names."""
    return pd.Series([ratcliff_ratio_py(name_key_py(x), name_key_py(y)) for x, y in zip(a, b)],
                     dtype="float64")


def list_literal(tags: Column) -> Column:
    """Write a tag array as a list literal: ``['pop', "it's"]``.

    Each item is single-quoted, or double-quoted when it holds an apostrophe;
    items are joined by ', ' inside brackets.  NULL stays NULL.
    """
    quoted = F.transform(
        tags,
        lambda t: F.when(F.instr(t, "'") > 0, F.concat(F.lit('"'), t, F.lit('"')))
                   .otherwise(F.concat(F.lit("'"), t, F.lit("'"))))
    return F.when(tags.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]")))


def parse_list_literal(text: Column) -> Column:
    """Decode a list literal written by :func:`list_literal` into an array, items
    exactly as written: line breaks and backslashes mean themselves.  A text that
    is no list gives NULL."""
    items = F.regexp_extract_all(text, F.lit(r"""(?s)'[^']*'|"[^"]*\""""), 0)
    return F.when(text.rlike(r"(?s)^\s*\[.*\]\s*$"), F.transform(items, lambda i: F.substr(i, F.lit(2), F.length(i) - 2)))
