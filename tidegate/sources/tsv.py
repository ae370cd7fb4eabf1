"""Read and write TSV files with a header, such that every value round-trips unchanged.

Null is written as an empty field and the empty string as ``""``. Values containing a tab, quote or
line break are quoted, with embedded quotes doubled. Whitespace and backslashes are literal.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_TSV_OPTIONS = {
    "sep": "\t",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_tsv(frame: DataFrame, path: str) -> None:
    """Write ``frame`` to ``path`` as TSV. Sort order is preserved across files ordered by name."""
    frame.write.mode("overwrite").csv(path, header=True, **_TSV_OPTIONS)


def read_tsv(
    spark: SparkSession, path: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read the output of :func:`write_tsv`, with one task per file, as when it was written."""
    # Spark reads every value equal to nullValue as null, so use a sentinel that no file contains.
    null_sentinel = uuid.uuid4().hex
    return spark.read.schema(schema).csv(
        path,
        header=True,
        multiLine=True,
        nullValue=null_sentinel,
        mode="FAILFAST",
        **_TSV_OPTIONS,
    )
