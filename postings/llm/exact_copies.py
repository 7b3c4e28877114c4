"""Exact duplicate texts, with the frequent ones split off before the shuffle.

A text copied into a large share of all rows would send that share to one task. Misra-Gries counters
find every such digest in one pass; their exact sizes and winners are then computed with map-side
combining and broadcast, so rows of frequent texts are decided where they lie. Only the remaining
digests, each of which is provably rare, are shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postings.session import saved
from postings.session import ship_package


def misra_gries(batches: Iterator[pd.Series], counters: int) -> Counter:
    """Counts of the frequent values, each too low by at most rows / (counters + 1)."""
    kept: Counter = Counter()
    for values in batches:
        kept.update(values.value_counts().to_dict())
        if len(kept) > counters:
            cut = sorted(kept.values(), reverse=True)[counters]
            kept = Counter({v: n - cut for v, n in kept.items() if n > cut})
    return kept


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 counters: int = 4096) -> DataFrame:
    """One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical; a null text counts as empty. Of equal texts the row with
    the largest id stays (a null id loses to any other; of rows that repeat the largest id, one
    stays). ``counters`` bounds the broadcast: at most that many digests are treated as frequent, and
    a digest that is not among them has at most 2 / counters of all rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = saved(docs.select(F.col(id_col).alias("doc_id"),
                             F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)).alias("digest"))
                 .withColumn("row", F.monotonically_increasing_id()), "exact-copies")

    def summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = misra_gries((b["digest"] for b in batches), counters)
        yield pd.DataFrame({"digest": list(found), "n": list(found.values())})

    # summed summaries are too low by at most total / (counters + 1), so fewer than `counters` + 1
    # digests pass this bar, and every digest with twice that many rows does
    bar = rows.count() / (counters + 1)
    frequent = (rows.select("digest").mapInPandas(summaries, "digest binary, n long")
                .groupBy("digest").agg(F.sum("n").alias("n")).filter(F.col("n") > bar).select("digest"))
    winners = (rows.join(F.broadcast(frequent), "digest").groupBy("digest")
               .agg(F.max(F.struct("doc_id", "row")).alias("winner"), F.count("*").alias("group_size")))
    marked = rows.join(F.broadcast(winners), "digest", "left")
    hot = marked.filter("winner is not null").select(
        "doc_id", F.col("winner.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("winner.row")).alias("kept"), "digest")
    same = Window.partitionBy("digest")
    best_first = same.orderBy(F.col("doc_id").desc_nulls_last(), F.col("row").desc())
    cold = marked.filter("winner is null").select(
        "doc_id", F.max("doc_id").over(same).alias("keep_id"), F.count("*").over(same).alias("group_size"),
        (F.row_number().over(best_first) == 1).alias("kept"), "digest")
    return hot.unionByName(cold).select("doc_id", "keep_id", "group_size", "kept",
                                        F.lower(F.hex("digest")).alias("text_sha256"))
