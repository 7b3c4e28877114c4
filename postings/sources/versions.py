"""Versioned tables on plain files: each write makes a new ``v=<n>`` folder, and the current version
is the highest one whose write committed (its ``_SUCCESS`` marker exists). A failed or running
write is never visible to readers, and earlier versions stay readable. Paths go through Hadoop's
FileSystem API so they work on any cluster file system.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return fs.exists(p)


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    return [n for n, committed in all_versions(spark, table_dir) if committed]


def all_versions(spark: SparkSession, table_dir: str) -> list[tuple[int, bool]]:
    """Every version's number and whether its write committed."""
    fs, root, jvm = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v="):
            try:
                n = int(name[2:])
            except ValueError:
                continue
            out.append((n, fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))))
    return sorted(out)


def current_version(spark: SparkSession, table_dir: str) -> int | None:
    v = committed_versions(spark, table_dir)
    return v[-1] if v else None


def version_path(table_dir: str, n: int) -> str:
    return f"{table_dir.rstrip('/')}/v={n}"


def next_path(spark: SparkSession, table_dir: str) -> str:
    """Where the table's next version goes. A version that a failed write left unfinished keeps its
    number and is never read."""
    return version_path(table_dir, max((v for v, _ in all_versions(spark, table_dir)), default=0) + 1)


def all_numbers(spark: SparkSession, folder: str, key: str) -> list[int]:
    """The numbers of the folders ``<key>=<number>`` in ``folder``."""
    fs, root, _ = _fs(spark, folder)
    names = [st.getPath().getName() for st in fs.listStatus(root)] if fs.exists(root) else []
    return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith(f"{key}="))


def current_paths(spark: SparkSession, folder: str, key: str) -> dict[int, str]:
    """Current versions of the tables ``<key>=<number>`` in ``folder``, by number."""
    tables = {n: f"{folder}/{key}={n}" for n in all_numbers(spark, folder, key)}
    current = {n: current_version(spark, table) for n, table in tables.items()}
    return {n: version_path(tables[n], v) for n, v in current.items() if v is not None}


def write_version(df: DataFrame, table_dir: str, fmt: str = "parquet", partition_by=None, options: dict | None = None) -> int:
    """Write ``df`` as the next version of the table; returns its number."""
    path = next_path(df.sparkSession, table_dir)
    w = df.write.mode("errorifexists").format(fmt).options(**(options or {}))
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
    return int(path.rsplit("=", 1)[1])


def read_current(spark: SparkSession, table_dir: str, schema=None, fmt: str = "parquet",
                 options: dict | None = None) -> DataFrame | None:
    n = current_version(spark, table_dir)
    if n is None:
        return None
    r = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        r = r.schema(schema)
    return r.load(version_path(table_dir, n))
