"""How two tokenizers cut the same texts, and how usual each pairing of their tokens is.

Tokens of a byte-level BPE (A) and of a piece model (B) are linked where their byte ranges overlap. An
inverted index holds, for every pair of ids, the documents that have it linked: a compressed bitmap, whose
bits are counted, and multiplicity planes for pairs that a document has more than once. Each block of
documents makes its own bitmaps; those of different blocks have no document in common, so the counts of
their bits add up over the corpus. The counts then go back along the same bitmaps to every document.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postings.llm.byte_bpe import SPLIT, pack, unpack
from postings.llm.common import file_bytes
from postings.session import saved, ship_package

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
BLOCK_CHARS, BLOCK_DOCS, SLICE_CHARS = 12_000_000, 1 << 16, 1_000_000
PLANE_BITS, OCTET_BITS = 5, 13  # a bitmap's key: row of the pair, plane, and which eight documents
ODD_BITS = np.unpackbits(np.arange(256, dtype="u1")[:, None], axis=1).sum(1)


def read_models(spark: SparkSession, folder: str | None = None) -> tuple[bytes, bytes]:
    """The files of both tokenizers, by default those in ``$TOKENIZER_DIR``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return file_bytes(spark, f"{folder}/{BYTE_FILE}"), file_bytes(spark, f"{folder}/{PIECE_FILE}")


def byte_tokens(model: bytes) -> dict[bytes, int]:
    """Ids by token bytes of a byte-level BPE file. An error if its merges aren't in the order of the ids."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
    hidden = [b for b in range(256) if b not in set(shown)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    said = json.loads(model)
    special = {t["content"] for t in said["added_tokens"]}
    vocab = said["model"]["vocab"]
    merged = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in said["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids of merged tokens must follow the order of the merges")
    return {bytes(map(byte_of.__getitem__, token)): i for token, i in vocab.items() if token not in special}


class Cutter:
    """Both tokenizers, and tables by id of their tokens' bytes, lengths and decimal forms."""

    def __init__(self, byte_model: bytes, piece_model: bytes):
        ranks = byte_tokens(byte_model)
        self.a = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        raw = {i: token for token, i in ranks.items()}
        a_bytes = [raw.get(i, b"") for i in range(max(raw) + 1)]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i in range(self.b.vocab_size()) for p in [self.b.id_to_piece(i)]]
        self.lengths = [np.array([len(x) for x in table]) for table in (a_bytes, self.b_bytes)]
        ids = range(max(len(a_bytes), len(self.b_bytes)))
        self.shown = np.array([[f"{i}{end}" for i in ids] for end in ",|;"], dtype=object)

    def cut(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids of both, or none if either doesn't give the text back."""
        if not text:
            return [], []
        raw, a, b = f" {text}".encode(), self.a.encode_ordinary(f" {text}"), self.b.encode(text, num_threads=1)
        same = self.a.decode_bytes(a) == raw and b"".join(map(self.b_bytes.__getitem__, b)) == raw
        return (a, b) if same else ([], [])


def align(cutter: Cutter, texts: list[str | None]) -> tuple[pd.DataFrame, np.ndarray, np.ndarray, np.ndarray]:
    """Counts and digest of the groups per text; and all links, as text number, A id and B id."""
    cuts = [cutter.cut(t) for t in texts]
    n = [np.array([len(c[side]) for c in cuts], "i8") for side in (0, 1)]
    ids = [np.fromiter(chain.from_iterable(c[side] for c in cuts), "i8", n[side].sum()) for side in (0, 1)]
    ends = [np.cumsum(cutter.lengths[side][ids[side]]) for side in (0, 1)]
    here = np.zeros(int(ends[0][-1]) + 1 if len(ends[0]) else 1, "u1")
    here[ends[0]] = 1
    here[ends[1]] += 2
    # between two neighbouring ends lies exactly one link, and one cut where both tokenizers end
    here = here[np.flatnonzero(here)]
    token = [np.cumsum(here & side > 0) - (here & side > 0) for side in (1, 2)]
    cut = here == 3
    group = np.cumsum(cut) - cut
    group_of = [group[here & side > 0] for side in (1, 2)]
    size = [np.bincount(g, minlength=int(cut.sum())) for g in group_of]
    before = [np.cumsum(s) - s for s in size]
    # in each group the A ids come first: its A ids follow all earlier B ids, its B ids all A ids up to here
    shown = np.empty(len(ids[0]) + len(ids[1]), object)
    for side, others in ((0, before[1]), (1, before[0] + size[0])):
        last = np.diff(group_of[side], append=-1) != 0
        shown[np.arange(len(ids[side])) + others[group_of[side]]] = cutter.shown[np.where(last, 1 + side, 0), ids[side]]
    stop = np.cumsum(n[0] + n[1])
    digests = [hashlib.sha256("".join(shown[e - k:e])[:-1].encode()).hexdigest() if k else ""
               for e, k in zip(stop.tolist(), (n[0] + n[1]).tolist())]
    text_of = np.repeat(np.arange(len(texts)), n[0])[token[0]]
    stats = pd.DataFrame({"n_a": n[0], "n_b": n[1], "n_groups": np.bincount(text_of[cut], minlength=len(texts)),
                          "n_links": np.bincount(text_of, minlength=len(texts)), "groups_sha256": digests})
    return stats, text_of, ids[0][token[0]], ids[1][token[1]]


def bitmaps(pairs: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-zero bytes of the bitmaps of ``pairs``, with their sorted keys.

    Plane 0 marks the documents that have the pair; the planes after it hold, bit by bit, how often more
    than once.
    """
    both = np.sort(pairs << OCTET_BITS + 3 | docs)
    first = np.flatnonzero(np.diff(both, prepend=-1))
    more, both = np.diff(first, append=len(both)) - 1, both[first]
    pair, octet, bit = both >> OCTET_BITS + 3, both >> 3 & (1 << OCTET_BITS) - 1, (1 << (both & 7)).astype("u1")
    planes = [(np.ones(len(both), bool), 0)] + [(more >> p & 1 > 0, p + 1) for p in range(int(more.max(initial=0)).bit_length())]
    return merge([((pair[at] << PLANE_BITS | p) << OCTET_BITS | octet[at], bit[at]) for at, p in planes])


def merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Bitmaps OR-ed into one set."""
    keys, bits = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(keys, kind="stable")
    keys, bits = keys[order], bits[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.bitwise_or.reduceat(bits, first) if len(first) else bits


def token_links(docs: DataFrame, models: tuple[bytes, bytes], id_col: str = "doc_id", text_col: str = "text",
                block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Per row of ``docs``: ``doc_id``; tokens ``n_a`` and ``n_b``; ``n_groups`` between common ends;
    ``n_links``; ``n_best``, links whose pair is in the most documents of all pairs of its A id;
    ``count_sum``, those document counts added up over the links; and ``groups_sha256``.

    Both tokenizers see the text behind one space. Texts that are null or empty, or that one of them does
    not give back byte by byte, have no tokens: zeros and an empty digest. Rows that repeat count each.
    """
    spark = docs.sparkSession
    ship_package(spark)
    key_type = docs.schema[id_col].dataType.simpleString()
    n_b = sentencepiece.SentencePieceProcessor(model_proto=models[1]).vocab_size()
    stats_type = {"n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "groups_sha256": "string"}

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cutter, task, n = Cutter(*models), TaskContext.get().partitionId(), 0
        keys, stats, maps, chars = [], [], [], 0

        def block() -> pd.DataFrame:
            at, bits = merge(maps)
            pairs, row = np.unique(at >> PLANE_BITS + OCTET_BITS, return_inverse=True)
            shared = at >> OCTET_BITS & (1 << PLANE_BITS) - 1 == 0
            n_docs = np.bincount(row[shared], ODD_BITS[bits[shared]], len(pairs)).astype("i4")
            at = row << PLANE_BITS + OCTET_BITS | at & (1 << PLANE_BITS + OCTET_BITS) - 1
            columns = pd.concat(stats)
            return pd.DataFrame({
                "block": [task << 24 | n], "ids": [keys], **{c: [columns[c].to_numpy()] for c in stats_type},
                "cells": [pack(np.diff(at, prepend=0))], "bits": [zstandard.compress(bits.tobytes(), 3)],
                "pairs": [pairs], "n_docs": [n_docs]})

        for batch in batches:
            texts = [t if isinstance(t, str) else None for t in batch["text"]]
            size = np.cumsum([len(t or "") for t in texts])
            starts = np.flatnonzero(np.diff(size // SLICE_CHARS, prepend=-1)).tolist()
            for a, b in zip(starts, [*starts[1:], len(texts)]):
                if keys and (chars >= block_chars or len(keys) + b - a > BLOCK_DOCS):
                    yield block()
                    keys, stats, maps, chars, n = [], [], [], 0, n + 1
                found, text_of, ids_a, ids_b = align(cutter, texts[a:b])
                maps.append(bitmaps(ids_a * n_b + ids_b, text_of + len(keys)))
                stats.append(found)
                keys += [None if pd.isna(k) else k for k in batch["key"].iloc[a:b].astype(object)]
                chars += sum(len(t or "") for t in texts[a:b])
        if keys:
            yield block()

    def score(block: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, r in block.iterrows():
            pairs = pairs.sort_values("pair")
            at = np.cumsum(unpack(r["cells"], 1)[0], dtype="i8")
            bits = np.frombuffer(zstandard.decompress(r["bits"]), "u1")
            plane, octet = at >> OCTET_BITS & (1 << PLANE_BITS) - 1, at & (1 << OCTET_BITS) - 1
            times, row = 1 << np.maximum(plane - 1, 0), at >> PLANE_BITS + OCTET_BITS
            sums = {"n_best": np.zeros(len(r["ids"]), "i8"), "count_sum": np.zeros(len(r["ids"]), "i8")}
            for name, each in (("n_best", pairs["best"]), ("count_sum", pairs["n"])):
                worth = each.to_numpy("i8")[row] * times
                for bit in range(8):
                    has = bits >> bit & 1 > 0
                    np.add.at(sums[name], octet[has] * 8 + bit, worth[has])
            out.append(pd.DataFrame({"doc_id": pd.Series(list(r["ids"]), dtype=object), **{c: r[c] for c in stats_type}, **sums}))
        return pd.concat(out)

    blocks = saved(docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text")).mapInPandas(
        index, f"block long, ids array<{key_type}>, {', '.join(f'{c} array<{t}>' for c, t in stats_type.items())}, "
               "cells binary, bits binary, pairs array<long>, n_docs array<int>"), "token-links")
    postings = blocks.select("block", F.inline(F.arrays_zip("pairs", "n_docs"))).withColumnRenamed("pairs", "pair")
    counts = postings.groupBy("pair").agg(F.sum("n_docs").alias("n"))
    # an A id has at most as many pairs as B has ids
    of_a = Window.partitionBy(F.floor(F.col("pair") / n_b))
    counts = counts.withColumn("best", F.col("n") == F.max("n").over(of_a))
    scored = postings.join(counts, "pair").select("block", "pair", "n", "best")
    return (blocks.drop("pairs", "n_docs").withColumnRenamed("block", "home").groupBy("home").cogroup(scored.groupBy("block")).applyInPandas(
        score, f"doc_id {key_type}, {', '.join(f'{c} {t}' for c, t in stats_type.items())}, n_best long, count_sum long")
        .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))
