"""The encoded feature table as a headed CSV folder: one line per entity and one
column per tag, headed by the tag exactly as written.

Tags may equal each other but for case, or equal another header.  Spark allows no
such columns in one table, so the lines are written as text and read by position.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.sources.profiles import EMPTY

LEADING = ["entity", "ranking", "popularity", "followers"]


def _line(fields: list[str]) -> str:
    out = io.StringIO()
    csv.writer(out, lineterminator="", quoting=csv.QUOTE_ALL).writerow(fields)
    return out.getvalue()


def write_feature_csv(entities: DataFrame, vocabulary: list[str], path: str) -> str:
    """Write ``entity, z_ranking, z_popularity, z_followers, tags``; null is an empty
    field.  Every file begins with the header, so it must fit in a line anyway."""
    places = entities.sparkSession.sparkContext.broadcast({tag: i for i, tag in enumerate(vocabulary)})
    measures = F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in
                                  ("entity", "z_ranking", "z_popularity", "z_followers")])

    def lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"line": [_line(LEADING + list(places.value))]})
        for rows in batches:
            out = []
            for start, tags in zip(rows["start"], rows["tags"], strict=True):
                flags = bytearray(b",0" * len(places.value))
                for tag in () if tags is None else tags:
                    flags[2 * places.value[tag] + 1] = ord("1")
                out.append(start + flags.decode())
            yield pd.DataFrame({"line": out})

    rows = entities.select(measures.alias("start"), "tags").mapInPandas(lines, "line string")
    rows.write.option("maxRecordsPerFile", 0).text(path)
    return path


def read_feature_csv(spark: SparkSession, path: str, n_columns: int) -> DataFrame:
    """``entity, z_ranking, z_popularity, z_followers, tags, n_columns`` of a folder
    with ``n_columns`` columns; ``tags`` has the headers of those that hold 1."""
    schema = ", ".join(f"c{i} string" for i in range(n_columns))
    rows = (spark.read.schema(schema).option("multiLine", True).option("escape", '"').option("maxColumns", n_columns + 1)
            .option("maxCharsPerColumn", -1).option("emptyValue", EMPTY).csv(path))
    header = ["" if name == EMPTY else name for name in rows.where(F.col("c0") == LEADING[0]).first() or []]
    tags = [F.when(F.col(f"c{i}") == "1", F.lit(header[i])) for i in range(len(LEADING), len(header))]
    return rows.where(F.col("c0") != LEADING[0]).select(
        F.col("c0").cast("long").alias("entity"), *[F.col(f"c{i}").cast("double").alias(f"z_{LEADING[i]}") for i in (1, 2, 3)],
        F.array_compact(F.array(*tags).cast("array<string>")).alias("tags"), F.lit(n_columns).alias("n_columns"))
