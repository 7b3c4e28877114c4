"""Helpers shared by the training-data operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII space and the control characters tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Table ``table`` of ``data_dir`` with the columns it has."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def unused(df: DataFrame, name: str) -> str:
    """``name``, or with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def file_bytes(spark: SparkSession, path: str) -> bytes:
    """The whole of a small file, on the driver's disk or in any store that Spark reads."""
    if "://" not in path:
        with open(path, "rb") as f:
            return f.read()
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else as it is."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)
