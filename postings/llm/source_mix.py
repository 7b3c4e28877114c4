"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a sequence of slots of equal word counts. Slot ``t`` takes the golden-ratio point
``t * phi mod 1`` through the cumulative target shares, so at every prefix of the sequence each source
has close to its share. Each source's documents are shuffled (by a hash of their id), laid end to end
and cut into blocks of the same word count; the source's r-th slot takes its r-th block, starting over
when a source is used up. All of it is DataFrame operations; positions are running sums within
(source, hash range), so no source has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postings.llm.common import WORD
from postings.session import saved

GOLDEN = 0.6180339887498949
CELLS = 4096


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), cap: float = 3.0) -> DataFrame:
    """``source, source_size, target, pos`` from ``source, source_size``.

    Sources in code-point order (null last) weigh ``weights`` in turn and share all words. A target
    stops at ``cap`` times its source; what is cut goes to the others by weight until none is above.
    One row per source passes through a single task.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    w = F.array(*[F.lit(float(x)) for x in weights])
    s = (sizes.withColumn("pos", F.row_number().over(in_order))
         .withColumn("weight", w[(F.col("pos") - 1) % len(weights)])
         .withColumn("most", F.col("source_size") * F.lit(float(cap)))
         .withColumn("fill", F.col("most") / F.col("weight")))
    # sources reach their cap in the order of `fill`: below the first one that doesn't, all are capped
    by_fill = Window.orderBy("fill", "pos")
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    s = (s.withColumn("per_weight", (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
                      / F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing)))
         .withColumn("level", F.min(F.when(F.col("per_weight") < F.col("fill"), F.struct("fill", "pos", "per_weight")))
                     .over(everything)["per_weight"]))
    return s.select("source", "source_size", "pos",
                    F.least("most", F.coalesce(F.col("level"), F.lit(0.0)) * F.col("weight")).alias("target"))


def _running(df: DataFrame, group: str, part: str, order: list[Column], size: Column, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``size`` over earlier rows of ``group`` in the order (part, order)."""
    parts = df.groupBy(group, part).agg(F.sum(size).alias("_n"))
    earlier = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(group, part, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (df.withColumn("_within", F.coalesce(F.sum(size).over(within), F.lit(0)))
            .join(parts, [group, part]).withColumn(name, F.col("_before") + F.col("_within"))
            .drop("_before", "_within"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = (5, 2, 1), cap: float = 3.0,
                block_words: int = 1024) -> tuple[DataFrame, DataFrame]:
    """The sized documents and the mix.

    Documents: ``row, doc_id, source, size, source_size, target`` (size in words; null text: 0).
    Mix: ``slot, source, row, doc_id, copy, start, words``: slot by slot, which words of which document
    it takes. Every source's words add up to its target, rounded; no document is taken more than
    ``cap`` times over. The same input gives the same mix.
    """
    sized = saved(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                              F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
                  .withColumn("row", F.monotonically_increasing_id())
                  .withColumn("shuffled", F.xxhash64("doc_id")), "source-mix")
    targets = saved(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, cap)
                    .withColumn("words", F.least(F.round("target"), F.floor(F.col("source_size") * cap)).cast("long"))
                    .withColumn("blocks", F.ceil(F.col("words") / block_words).cast("long")), "source-mix-targets")
    known = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop(targets["source"])

    # documents end to end in shuffled order, once per use of the source, cut into blocks
    parts = max(64, sized.count() // 100_000)
    placed = _running(known.filter("size > 0").withColumn("part", F.pmod("shuffled", F.lit(parts))), "pos", "part",
                      [F.col("shuffled"), F.col("doc_id"), F.col("size"), F.col("row")], F.col("size"), "offset")
    copies = placed.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(int(cap))))).withColumn(
        "first", F.col("copy") * F.col("source_size") + F.col("offset")).withColumn(
        "last", F.least(F.col("first") + F.col("size"), F.col("words")) - 1).filter("first <= last")
    block_start = F.col("rank") * block_words
    pieces = copies.withColumn("rank", F.explode(F.sequence(
        F.floor(F.col("first") / block_words), F.floor(F.col("last") / block_words)))).select(
        "pos", "rank", "source", "row", "doc_id", "copy",
        (F.greatest("first", block_start) - F.col("first")).alias("start"),
        (F.least(F.col("last") + 1, block_start + block_words) - F.greatest("first", block_start)).alias("words"))

    # slots: each point falls into one source's interval of the cumulative shares
    spark = docs.sparkSession
    n_slots = targets.agg(F.coalesce(F.sum("blocks"), F.lit(0))).first()[0]
    upto = Window.orderBy("pos")
    shares = targets.filter("blocks > 0").select(
        "pos", "blocks", (F.sum("blocks").over(upto) / F.lit(float(max(n_slots, 1)))).alias("high"),
        ((F.sum("blocks").over(upto) - F.col("blocks")) / F.lit(float(max(n_slots, 1)))).alias("low"))
    cells = shares.withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("low") * CELLS), F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1)))))
    points = (spark.range(n_slots).withColumnRenamed("id", "slot")
              .withColumn("point", ((F.col("slot") + 1) * F.lit(GOLDEN)) % 1.0)
              .withColumn("cell", F.floor(F.col("point") * CELLS)))
    drawn = (points.join(cells, "cell").filter("point >= low and point < high")
             .withColumn("stretch", F.floor(F.col("slot") / 65536)).select("slot", "pos", "stretch", "blocks"))
    ranked = _running(drawn, "pos", "stretch", [F.col("slot")], F.lit(1), "rank").filter("rank < blocks")
    # a source may be a few slots short of its blocks: those follow at the end of the sequence
    short = (shares.join(ranked.groupBy("pos").agg(F.count("*").alias("got")), "pos", "left")
             .withColumn("got", F.coalesce("got", F.lit(0))).filter("got < blocks")
             .withColumn("rank", F.explode(F.sequence(F.col("got"), F.col("blocks") - 1)))
             .select((F.row_number().over(Window.orderBy("rank", "pos")) - 1 + n_slots).alias("slot"), "pos", "rank"))
    slots = ranked.select("slot", "pos", "rank").unionByName(short)
    mix = pieces.join(slots, ["pos", "rank"]).select("slot", "source", "row", "doc_id", "copy", "start", "words")
    return known.select("row", "doc_id", "source", "size", "source_size", "target"), mix
