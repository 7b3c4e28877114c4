"""Jobs over whole tables, ``f(spark, data_dir) -> DataFrame``: each applies one operator of this
subpackage and derives compact columns (counts, digests) from the operator's output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postings.llm import (byte_bpe, chat_format, cover_tree, exact_copies, language, licenses, line_runs, repeated_bytes,
                          shingle_links, source_mix, token_links, toxicity)
from postings.llm.common import read


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the equal document that stays, and how many documents share its text."""
    return exact_copies.exact_copies(read(spark, data_dir, "documents"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: token count, digest of its token ids and digest of the bytes they decode to."""
    coded = byte_bpe.encode_documents(read(spark, data_dir, "documents"), byte_bpe.read_ranks(spark), decoded=True)
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def source_mix_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes from it."""
    docs, mix = source_mix.mix_sources(read(spark, data_dir, "documents"))
    taken = mix.groupBy("row").agg(F.sum("words").alias("taken"))
    return docs.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source")


def _share_of_ids(parts: int, rest: int):
    """Whether the crc32 of the document id, as text, leaves ``rest`` when divided by ``parts``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == rest, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the ids (``held_out``) is never learned from."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text").withColumn("held_out", _share_of_ids(5, 0))
    labels = read(spark, data_dir, "labels").select(F.col("doc_id").alias("labelled"), "toxic")
    model = toxicity.fit_toxicity(docs.filter("not held_out").join(labels, F.col("doc_id") == F.col("labelled")))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the ids (``held_out``) is never learned from."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", _share_of_ids(3, 1))
    model = language.fit_languages(docs.filter("not held_out"))
    return language.identify_language(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def chat_turn_digests(turns: DataFrame) -> DataFrame:
    """Conversations given as a row per turn, formatted as chats: counts and digests of what reads back."""
    return chat_format.chat_digests(chat_format.format_chats(chat_format.turn_rows_as_records(turns)))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines that an earlier document (or line) already has."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return line_runs.remove_repeated_lines(docs, removed_col="lines_removed")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 best inner products of every fiftieth vector with all others."""
    return cover_tree.top_k(read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its number of distinct 5-word shingles and the component of near-copies it is in."""
    return shingle_links.near_copies(read(spark, data_dir, "documents"))


def repeated_byte_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: bytes, bytes removed as parts of repeated 200-byte strings, and a digest of the rest."""
    found = repeated_bytes.remove_repeats(read(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: places of license phrases and the labels of all licenses it names or quotes."""
    return licenses.license_marks(read(spark, data_dir, "documents"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how a byte-level BPE and a piece model cut it, and how usual its token pairs are."""
    return token_links.token_links(read(spark, data_dir, "documents"), token_links.read_models(spark))
