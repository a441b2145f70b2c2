"""Column helpers shared by the text operators."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: A word is a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


@F.arrow_udf(StringType())
def ascii_lower(text: pa.Array) -> pa.Array:
    """``text`` with A-Z in lower case and every other character as it is.

    Spark's ``lower`` also changes letters outside ASCII, and its ``translate``
    is many times slower on such texts.
    """
    return pc.ascii_lower(text)


def whole_text(column: str) -> Column:
    """The text column, with null as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))
