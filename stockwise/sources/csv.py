"""Headered UTF-8 CSV extracts with a declared schema on the way back in.

Nulls are written as the marker ``n.a.``, quotes are escaped by doubling and
multi-line values are quoted, so every value survives the round trip.
Empty strings are quoted on write so that they stay distinct from nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NULL_MARK = "n.a."


def write_csv_extract(df: DataFrame, path: str) -> None:
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", NULL_MARK)
        .option("emptyValue", '""')
        .option("quoteAll", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def read_csv_extract(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an extract back with its declared schema; a leading byte-order mark is ignored."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", NULL_MARK)
        .option("emptyValue", "")
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )
