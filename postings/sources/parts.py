"""Tables kept in parts by a hash of their key, for changes that touch few rows.

A change writes the new content of the parts it touches, or only rows to add to them, into a folder of its
own; the files of all other parts stay as they are. It counts once its commit record is there, so readers
see all of it or nothing. What a part holds follows from the records: its last replacement and what was added
since. One writer at a time may change a table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import versions

PARTS = 64
RECORD = "change BIGINT, parts INT, replaced ARRAY<INT>, added ARRAY<INT>"


def _records(spark: SparkSession, table_dir: str) -> list:
    """One record for every committed change, the newest first: as many as there were changes."""
    paths = versions.current_paths(spark, f"{table_dir}/commits", "change").values()
    return sorted(spark.read.schema(RECORD).json(list(paths)).collect(), key=lambda r: -r.change) if paths else []


def _write(rows: DataFrame, table_dir: str, key: Callable[[], Column], parts: int, replaced: list[int] | None) -> None:
    spark = rows.sparkSession
    started = versions.all_numbers(spark, f"{table_dir}/rows", "change")
    change = max(started, default=0) + 1
    path = f"{table_dir}/rows/change={change}"
    part = F.pmod(F.xxhash64(key()), F.lit(parts)).cast("int")
    rows.withColumn("_part", part).repartition("_part").write.partitionBy("_part").parquet(path)
    filled = versions.all_numbers(spark, path, "_part")
    ints = lambda numbers: F.array(*map(F.lit, numbers)).cast("array<int>")
    record = spark.range(1).select(F.lit(change).alias("change"), F.lit(parts).alias("parts"),
                                   ints(replaced or []).alias("replaced"), ints(filled).alias("added"))
    versions.write_version(record, f"{table_dir}/commits/change={change}", "json")


class PartedTable:
    """The table at ``table_dir``, with ``key`` as the expression that decides a row's part."""

    def __init__(self, spark: SparkSession, table_dir: str, schema: str, key: Callable[[], Column]):
        self.spark, self.dir, self.schema, self.key = spark, table_dir.rstrip("/"), schema, key

    def create(self, rows: DataFrame, parts: int = PARTS) -> None:
        """Fill the table if nothing was written to it yet. The number of parts stays."""
        if not _records(self.spark, self.dir):
            _write(rows, self.dir, self.key, parts, list(range(parts)))

    def read(self, only: list[int] | None = None) -> DataFrame:
        """The current rows, of the parts ``only`` if given."""
        paths, settled = [], set()
        for r in _records(self.spark, self.dir):
            paths += [f"{self.dir}/rows/change={r.change}/_part={p}" for p in r.added
                      if p not in settled and (only is None or p in only)]
            settled |= set(r.replaced)
        return (self.spark.read.schema(self.schema).parquet(*paths) if paths
                else self.spark.createDataFrame([], self.schema))

    def add(self, rows: DataFrame) -> None:
        """Add rows; no file that is there is read or written."""
        _write(rows, self.dir, self.key, _records(self.spark, self.dir)[0].parts, None)

    def change(self, touched: DataFrame, new_rows: Callable[[DataFrame], DataFrame]) -> None:
        """Replace the parts that hold the keys of ``touched`` by ``new_rows`` of what they hold now."""
        parts = _records(self.spark, self.dir)[0].parts
        part = F.pmod(F.xxhash64(self.key()), F.lit(parts)).cast("int")
        # at most one number for every part
        hit = [r[0] for r in touched.select(part).distinct().collect()]
        if hit:
            _write(new_rows(self.read(hit)), self.dir, self.key, parts, hit)
