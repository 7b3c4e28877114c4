"""Training-corpus preparation, from raw documents to token ids.

Stages, each a function ``(spark, docs, data_dir) -> DataFrame`` on what the one before it kept:

1. drop toxic documents (the classifier learns from the ``labels`` table);
2. delete later copies of repeated runs of lines;
3. keep one document of each group of near-copies;
4. mix the sources to their target weights, repeating or leaving out documents;
5. encode the texts as byte-level BPE ids.

All stages but the last return the columns of ``documents``. ``run`` writes every stage's rows to the shared
folder and reads them back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postings.llm import byte_bpe, line_runs, shingle_links, source_mix, toxicity
from postings.llm.common import read, unused
from postings.session import saved


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score is below 0.5; rows without a text stay."""
    labels = read(spark, data_dir, "labels").select(F.col("doc_id").alias("_labelled"), F.col("toxic").alias("_toxic"))
    known = docs.join(labels, F.col("doc_id") == F.col("_labelled"))
    model = toxicity.fit_toxicity(known, label_col="_toxic")
    return toxicity.score_toxicity(docs, model, score_col="_score").filter("_score < 0.5").drop("_score")


def dedup_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the runs of lines that stand earlier in the corpus. ``n_chars`` follows the text;
    a document of which nothing but blank lines is left goes."""
    out = line_runs.remove_repeated_lines(docs, removed_col="_removed")
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
                             .cast(docs.schema["n_chars"].dataType))
    return out.filter((F.col("_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")).drop("_removed").select(docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near-copies, one row: that with the smallest id, and the first of rows that repeat
    it. Rows are told apart by number, so other texts under the same id stay."""
    row = unused(docs, "_row")
    numbered = saved(docs.withColumn(row, F.monotonically_increasing_id()), "corpus-rows")
    groups = saved(shingle_links.near_copies(numbered, id_col=row).select(F.col("doc_id").alias("member"), "component_id"), "corpus-near-copies")
    linked = groups.join(groups.filter("member <> component_id").select("component_id").distinct(), "component_id")
    by_id = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("member"))
    stays = (linked.join(numbered.select(F.col(row).alias("member"), "doc_id"), "member")
             .groupBy("component_id").agg(F.min_by("member", by_id).alias("stays")))
    gone = linked.join(stays, "component_id").filter("member <> stays").select(F.col("member").alias(row))
    return numbered.join(gone, row, "left_anti").select(docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, rounded to whole ones; those without words are not taken."""
    sized, mix = source_mix.mix_sources(docs)
    taken = mix.groupBy("row").agg(F.sum("words").alias("taken"))
    # rows that repeat an id share what is taken of it
    times = (sized.join(taken, "row").groupBy("doc_id").agg(F.round(F.sum("taken") / F.sum("size")).cast("int").alias("_times"))
             .filter("_times > 0").withColumnRenamed("doc_id", "_id"))
    return (docs.join(times, docs["doc_id"].eqNullSafe(times["_id"])).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times"))))
            .select(docs.columns))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id, n_tokens, ids``: token ids as little-endian 32-bit integers."""
    return byte_bpe.encode_documents(docs, byte_bpe.read_ranks(spark))


STAGES = [("toxicity", drop_toxic), ("line_dedup", dedup_lines), ("near_copies", one_of_near_copies),
          ("source_mix", mix_to_targets), ("byte_bpe", encode)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
