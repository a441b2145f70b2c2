"""Exact token counts of whole texts with a tokenizer's own library.

Each Arrow batch of texts is split at places where no token can cross, every
distinct piece is encoded once, and a text's count is the sum over its pieces.
Pieces are encoded in batches of equal bytes, so a very long text costs no more
memory than many short ones.  Only lengths leave the task.

Where a text may be split depends on the tokenizer.  One that drops white space
before it looks for tokens is split into words at every space and line break.
Any other is split only in long texts, in front of a single space between two
ASCII letters, a place where tokenizers that split text into words start a new
word.  A tokenizer without such a step gets every text whole.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.text import whole_text
from cadenza.sources.tables import read_table

BATCH_BYTES = 1 << 18
LONG_TEXT = 1 << 14
#: Counts of pieces that a task remembers: about 100 MB of short words.
REMEMBERED = 1_000_000


class TokenCounter:
    """Counts tokens of texts: ``split`` cuts a text, ``lengths`` encodes pieces."""

    def __init__(self, split: Callable[[str], list[str]], lengths: Callable[[list[str]], Iterable[int]]):
        self.split, self.lengths, self.known = split, lengths, {}

    def count(self, texts: list[str]) -> list[int]:
        pieces = [self.split(t) for t in texts]
        new = set().union(*pieces).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {}
            new = set().union(*pieces)
        for batch in batches_of_equal_bytes(new):
            self.known.update(zip(batch, self.lengths(batch), strict=True))
        return [sum(map(self.known.__getitem__, p)) for p in pieces]


def batches_of_equal_bytes(pieces: Iterable[str], limit: int = BATCH_BYTES) -> Iterator[list[str]]:
    """``pieces`` in lists of about ``limit`` characters; a longer piece stands alone."""
    batch, held = [], 0
    for piece in pieces:
        if batch and held + len(piece) > limit:
            yield batch
            batch, held = [], 0
        batch.append(piece)
        held += len(piece)
    if batch:
        yield batch


def split_words(text: str) -> list[str]:
    return text.replace("\n", " ").split(" ")


def split_long(text: str, separator: str = r"(?<=[A-Za-z])(?= [A-Za-z])", size: int = LONG_TEXT) -> list[str]:
    """``text`` cut at ``separator`` into parts of at least ``size`` characters,
    the last one excepted."""
    if len(text) <= size:
        return [text]
    cut, parts, start = re.compile(separator), [], 0
    while (m := cut.search(text, start + size)) is not None:
        parts.append(text[start:m.start()])
        start = m.end()
    return [*parts, text[start:]]


@functools.lru_cache(maxsize=2)
def token_counter(model: bytes, kind: str) -> TokenCounter:
    """The counter for a tokenizer file's content; ``kind`` is its suffix."""
    if kind == ".model":
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        inner = any("▁" in pieces.id_to_piece(i)[1:].lstrip("▁") for i in range(len(pieces)))
        # The library puts a space in front of every text, so the one at the cut goes.
        split = (lambda t: [t]) if inner else functools.partial(split_long, separator=r"(?<=[A-Za-z]) (?=[A-Za-z])")
        return TokenCounter(split, lambda batch: map(len, pieces.encode(batch, num_threads=1)))
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    tokenizer = Tokenizer.from_str(model.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    words = [w for w, _ in tokenizer.pre_tokenizer.pre_tokenize_str("ab cd")] if tokenizer.pre_tokenizer else []
    split = split_words if words == ["ab", "cd"] else split_long if len(words) == 2 else lambda t: [t]
    return TokenCounter(split, lambda batch: map(len, tokenizer.encode_batch_fast(batch, add_special_tokens=False)))


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``docs``.

    ``tokenizer_file`` is a ``.json`` file of the tokenizers library or a
    ``.model`` file of sentencepiece.  Counts are those of the library for the
    whole text: no special tokens are added, nothing is cut or padded.

    A null text counts as empty, with 0 bytes and 0 tokens.  Repeated rows are
    counted each; an empty table gives an empty result.  Other columns are
    ignored.
    """
    with open(tokenizer_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())  # a vocabulary, a few MB
    kind = os.path.splitext(tokenizer_file)[1]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(model.value, kind)
        for batch in batches:
            counts = counter.count(batch.column("text").to_pylist())
            yield pa.record_batch([batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())],
                                  names=["doc_id", "n_bytes", "n_tokens"])

    text = whole_text(text_col)
    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
            .mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long"))


def count_document_tokens(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None,
                          limit: int = 2048) -> DataFrame:
    """Tokens of all ``documents``, and whether they exceed a context of ``limit``.

    The tokenizer is ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR`` names,
    unless another file is given.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return (count_tokens(read_table(spark, tables_dir, "documents"), path)
            .withColumn("over_limit", F.col("n_tokens") > limit))
