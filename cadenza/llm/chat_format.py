"""Chats of any layout as canonical turns, and as one training text with a mask.

Records come as prompts, instructions or lists of messages, under many names.
The names of a record's nested fields are hashed to a fingerprint, and the
fingerprint selects a declared layout that says where roles and texts are.

The training text marks every turn::

    <|im_start|>role
    text<|im_end|>

A text may itself hold such marks.  They are escaped by one more backslash
between ``<`` and ``|`` and so cannot end a turn; removing it again gives back
every text as it was.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, NEWLINE = "<|im_start|>", "<|im_end|>", "<|nl|>"
_TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """Where the turns of one kind of record are.

    ``fields`` names, in order, single fields and the role each speaks with:
    neighbours with one role form one turn, joined by a blank line.  Or
    ``messages`` names a list whose items hold ``role`` and ``text`` fields.
    Records may lack the ``optional`` fields; a turn of these alone is left out
    when it is empty.
    """

    fields: tuple[tuple[str, str], ...] = ()
    messages: str = ""
    role: str = ""
    text: str = ""
    optional: tuple[str, ...] = ()

    def field_paths(self) -> list[list[str]]:
        """The sorted field paths of every form that such a record can take."""
        paths = ([self.messages, f"{self.messages}[].{self.role}", f"{self.messages}[].{self.text}"] if self.messages
                 else [name for name, _ in self.fields])
        fixed = [p for p in paths if p not in self.optional]
        return [sorted(fixed + list(extra)) for n in range(len(self.optional) + 1)
                for extra in itertools.combinations(self.optional, n)]

    def turns(self, record: Column) -> Column:
        """The turns of a record (a variant) of this layout."""
        if self.messages:
            items = F.try_variant_get(record, f"$.{self.messages}", "array<variant>")
            return F.transform(items, lambda m: _turn(F.try_variant_get(m, f"$.{self.role}", "string"),
                                                      F.try_variant_get(m, f"$.{self.text}", "string")))
        turns = []
        for role, group in itertools.groupby(self.fields, key=lambda field: field[1]):
            texts = [F.nullif(F.try_variant_get(record, f"$.{name}", "string"), F.lit("")) for name, _ in group]
            turns.append(_turn(F.lit(role), F.concat_ws("\n\n", *texts)))
        needed = {role for name, role in self.fields if name not in self.optional}
        return F.filter(F.array(*turns), lambda t: (t["text"] != "") | t["role"].isin(*needed))


#: Common layouts of public chat and instruction sets.
LAYOUTS = (
    Layout(messages="messages", role="role", text="content"),
    Layout(messages="messages", role="role", text="text"),
    Layout(messages="conversations", role="from", text="value"),
    Layout(fields=(("prompt", "user"), ("completion", "assistant"))),
    Layout(fields=(("prompt", "user"), ("response", "assistant"))),
    Layout(fields=(("question", "user"), ("answer", "assistant"))),
    Layout(fields=(("system", "system"), ("instruction", "user"), ("input", "user"), ("output", "assistant")),
           optional=("system", "input")),
)

#: Other names of the speakers.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def _turn(role: Column, text: Column) -> Column:
    names = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])
    return F.struct(F.coalesce(names[role], role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def field_fingerprint(record: Column) -> Column:
    """A hash of the names and nesting of a record's fields, whatever their types.

    Spark states a variant's schema with its fields in order of name; without
    the types of plain values, only the nested names are left.
    """
    schema = F.schema_of_variant(record)
    return F.xxhash64(F.regexp_replace(schema, r": (?!OBJECT<|ARRAY<)[A-Z]+(\(\d+,\d+\))?|: ARRAY<(?!OBJECT)[A-Z]+>", ""))


def _declared_fingerprint(paths: list[str]) -> Column:
    """The fingerprint of records with exactly these field paths."""
    top = [p for p in paths if "[]." not in p]
    inner = {t: sorted(p.split("[].")[1] for p in paths if p.startswith(f"{t}[].")) for t in top}
    stated = ", ".join(t + (f": ARRAY<OBJECT<{', '.join(inner[t])}>>" if inner[t] else "") for t in top)
    return F.xxhash64(F.lit(f"OBJECT<{stated}>"))


def canonical_turns(records: DataFrame, record: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``records`` with ``turns``, an array of ``role`` and ``text``.

    ``record`` is a variant column (``parse_json``, ``to_variant_object``).  The
    first layout with the record's fingerprint is used; ``turns`` is null where
    none has it, so that unknown layouts can be counted and declared.  Missing
    roles and texts count as empty.  A column named ``turns`` is replaced.
    """
    fingerprint, turns = F.col("_fields"), F.lit(None).cast(_TURNS)
    for layout in reversed(layouts):
        known = fingerprint.isin(*[_declared_fingerprint(paths) for paths in layout.field_paths()])
        turns = F.when(known, layout.turns(F.col(record)).cast(_TURNS)).otherwise(turns)
    return records.withColumn("_fields", field_fingerprint(F.col(record))).withColumn("turns", turns).drop("_fields")


def escape(text: Column) -> Column:
    """``text`` without marks: ``<|`` becomes ``<\\|``, ``<\\|`` becomes ``<\\\\|``, ..."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_chats(chats: DataFrame, turns: str = "turns", learn: str = "assistant") -> DataFrame:
    """``chats`` with ``formatted``, the training text, and ``mask``.

    ``mask`` has three lengths per turn, in characters: ``skip``, then ``learn``
    (the escaped text if the role is ``learn``, else 0), then ``rest``.  They add
    up to the length of ``formatted``.  No turns give an empty text, null turns
    a null one.  Columns named ``formatted`` or ``mask`` are replaced.
    """
    parts = F.transform(turns, lambda t: F.struct(
        F.concat(F.lit(START), F.replace(escape(t["role"]), F.lit("\n"), F.lit(NEWLINE)), F.lit("\n")).alias("head"),
        escape(t["text"]).alias("text"), (t["role"] == learn).alias("learned")))
    tail = f"{END}\n"
    return (chats.withColumn("_parts", parts)
            .withColumn("formatted", F.when(F.col("_parts").isNotNull(), F.concat_ws("", F.transform(
                "_parts", lambda p: F.concat(p["head"], p["text"], F.lit(tail))))))
            .withColumn("mask", F.transform("_parts", lambda p: F.struct(
                F.length(p["head"]).alias("skip"),
                F.when(p["learned"], F.length(p["text"])).otherwise(0).alias("learn"),
                (F.lit(len(tail)) + F.when(p["learned"], 0).otherwise(F.length(p["text"]))).alias("rest"))))
            .drop("_parts"))


def read_turns(formatted: Column) -> Column:
    """The turns of a training text, as they were before formatting."""
    pieces = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda p: p != "")
    return F.transform(pieces, lambda p: F.struct(
        unescape(F.replace(F.substring_index(F.substr(p, F.lit(len(START) + 1)), "\n", 1), F.lit(NEWLINE), F.lit("\n")))
        .alias("role"),
        unescape(F.substr(p, F.locate("\n", p) + 1)).alias("text")))


def learned_texts(formatted: Column, mask: Column) -> Column:
    """The texts under the mask, unescaped, one per learned turn."""
    turns = F.arrays_zip(F.filter(F.split(formatted, r"(?<=<\|im_end\|>\n)"), lambda p: p != "").alias("p"), mask.alias("m"))
    texts = F.transform(turns, lambda t: unescape(F.substr(t["p"], t["m"]["skip"] + 1, t["m"]["learn"])))
    return F.filter(texts, lambda x: x != "")


def conversation_records(rows: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """``conv_id, record``: the rows of each conversation as one list of messages.

    Rows are ordered by ``turn``, a null turn last, then by role and text; rows
    that repeat a turn are turns of their own.  A conversation is gathered
    whole, as its text is one value.
    """
    empty = F.lit("")
    turn = F.struct(F.col("turn").isNull().alias("unplaced"), F.col("turn"), F.coalesce("role", empty).alias("role"),
                    F.coalesce("text", empty).alias("text"))
    messages = F.transform(F.array_sort(F.collect_list(turn)), lambda t: F.struct(t["role"], t["text"]))
    return (rows.groupBy(F.col(id_col).alias("conv_id")).agg(messages.alias("messages"))
            .select("conv_id", F.to_variant_object(F.struct("messages")).alias("record")))


def formatted_conversations(rows: DataFrame) -> DataFrame:
    """Format every conversation of a table of turns and read the result back.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars``; the digests are of what the training text and its mask
    hold once unescaped: all turns as role and text lines, and the learned texts
    alone.
    """
    chats = format_chats(canonical_turns(conversation_records(rows)))
    read = chats.select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
                        read_turns(F.col("formatted")).alias("turns"),
                        F.concat_ws("", learned_texts(F.col("formatted"), F.col("mask"))).alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.concat_ws("", lines), 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       "formatted_chars")
