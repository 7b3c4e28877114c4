"""Byte-level BPE encoding and decoding with each distinct word encoded once.

Documents are split into pre-tokens and every chunk of documents becomes a word list and the sequence
of word numbers that spells its texts. Word lists are dealt out by word, so that all occurrences of a
word, from any chunk, meet in one task and are encoded once; the ids go back to their chunk, where they
are put in the place of the word numbers. Lists and sequences travel as compressed arrays, not as a row
per position.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postings.llm.common import file_bytes
from postings.session import ship_package

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 9_000_000
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_ranks(spark: SparkSession, path: str | None = None) -> bytes:
    """The rank file (one base64 token and its id per line), by default that in ``$TOKENIZER_DIR``."""
    return file_bytes(spark, path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


def parse_ranks(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(i) for token, i in (line.split() for line in ranks.splitlines() if line)}


@lru_cache(maxsize=1)
def token_bytes(ranks: bytes) -> dict[int, bytes]:
    return {i: raw for raw, i in parse_ranks(ranks).items()}


def decode_ids(ids: bytes, ranks: bytes) -> bytes:
    return b"".join(map(token_bytes(ranks).__getitem__, np.frombuffer(ids, "<u4").tolist()))


class Numbering(dict):
    """Numbers keys in the order of their first use."""

    def __missing__(self, key):
        self[key] = n = len(self)
        return n


def pack(*arrays: np.ndarray) -> bytes:
    """uint32 arrays as one compressed blob, each stored byte plane by byte plane."""
    planes = [np.ascontiguousarray(a.astype("<u4").view("u1").reshape(-1, 4).T).tobytes() for a in arrays]
    return zstandard.compress(np.array([len(a) for a in arrays], "<u8").tobytes() + b"".join(planes), 3)


def unpack(blob: bytes, n: int) -> list[np.ndarray]:
    raw = np.frombuffer(zstandard.decompress(blob), "u1")
    out, at = [], 8 * n
    for size in raw[:at].view("<u8").tolist():
        out.append(np.ascontiguousarray(raw[at:at + 4 * size].reshape(4, -1).T).view("<u4").reshape(-1))
        at += 4 * size
    return out


def split_numbers(numbers: np.ndarray) -> tuple[np.ndarray, bytes]:
    """The numbers without their lowest bytes, and those bytes, compressed: sorted by the rest of their
    numbers, since words of similar frequency have similar low bytes."""
    high = numbers >> 8
    return high, zstandard.compress((numbers & 255).astype("u1")[np.argsort(high, kind="stable")].tobytes(), 3)


def join_numbers(high: np.ndarray, low: bytes) -> np.ndarray:
    numbers = high << 8
    numbers[np.argsort(high, kind="stable")] |= np.frombuffer(zstandard.decompress(low), "u1")
    return numbers


def _chunk_rows(chunk: int, keys: list, lengths: list[int], codes: list[np.ndarray], words: Numbering,
                buckets: int) -> pd.DataFrame:
    """One row with the word sequence of all texts and one row for each bucket of the word list."""
    raw = [w.encode() for w in words]
    bucket = np.fromiter((zlib.crc32(w) % buckets for w in raw), "i8", len(raw))
    order = np.array(sorted(range(len(raw)), key=raw.__getitem__), "i8")  # neighbours in a list look alike
    order = order[np.argsort(bucket[order], kind="stable")]
    place = np.empty(len(raw), "u4")
    place[order] = np.arange(len(raw), dtype="u4")
    # in the sequence, frequent words have small numbers, which compress better
    sequence = np.concatenate([np.empty(0, "u4"), *codes])
    frequent = np.lexsort((place, -np.bincount(sequence, minlength=len(raw))))
    number = np.empty(len(raw), "u4")
    number[frequent] = np.arange(len(raw), dtype="u4")
    high, low = split_numbers(number[sequence])
    rows = [(chunk, chunk % buckets, -1, keys, pack(np.array(lengths, "u4"), high, np.diff(place[frequent], prepend=place.dtype.type(0))), low)]
    ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for b in range(buckets):
        if own := [raw[i] for i in order[ends[b]:ends[b + 1]]]:
            rows.append((chunk, b, b, None, pack(np.array([len(w) for w in own], "u4")),
                         zstandard.compress(b"".join(own), 3)))
    return pd.DataFrame(rows, columns=["chunk", "part", "bucket", "keys", "numbers", "words"])


def encode_documents(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text",
                     chunk_chars: int = CHUNK_CHARS, decoded: bool = False) -> DataFrame:
    """``doc_id, n_tokens, ids`` per row: the ids of the whole text as little-endian uint32 values. With
    ``decoded``, also the bytes that these ids decode to, by the same tasks, which saves a second set of
    Python workers.

    Each match of the split pattern is encoded separately and no string is taken as a special token.
    A null text is empty and has no tokens.
    """
    spark = docs.sparkSession
    ship_package(spark)
    buckets = max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))
    key_type = docs.schema[id_col].dataType.simpleString()
    row_type = f"chunk long, part int, bucket int, keys array<{key_type}>, numbers binary, words binary"

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        find, task, n = regex.compile(SPLIT).findall, TaskContext.get().partitionId(), 0
        keys, lengths, codes, words, chars = [], [], [], Numbering(), 0
        for batch in batches:
            for key, text in zip(batch["key"].astype(object), batch["text"]):
                found = find(text) if isinstance(text, str) else []
                keys.append(None if pd.isna(key) else key)
                lengths.append(len(found))
                codes.append(np.fromiter(map(words.__getitem__, found), "u4", len(found)))
                chars += len(text) if found else 0
                if chars >= chunk_chars:
                    yield _chunk_rows(task << 24 | n, keys, lengths, codes, words, buckets)
                    keys, lengths, codes, words, chars, n = [], [], [], Numbering(), 0, n + 1
        if keys:
            yield _chunk_rows(task << 24 | n, keys, lengths, codes, words, buckets)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=parse_ranks(ranks), special_tokens={})
        seen: dict[bytes, bytes] = {}
        for batch in batches:
            for i in np.flatnonzero(batch["bucket"].to_numpy() >= 0):
                lengths, = unpack(batch["numbers"].iat[i], 1)
                raw, at, ids = zstandard.decompress(batch["words"].iat[i]), 0, []
                for size in lengths.tolist():
                    word = raw[at:at + size]
                    at += size
                    if word not in seen:
                        seen[word] = np.array(coder.encode_ordinary(word.decode()), "<u4").tobytes()
                    ids.append(seen[word])
                batch.iat[i, 4] = pack(np.array([len(x) // 4 for x in ids], "u4"), np.frombuffer(b"".join(ids), "<u4"))
            yield batch.assign(words=batch["words"].where(batch["bucket"] < 0, None))

    def reassemble(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("bucket")
        lengths, high, steps = unpack(rows["numbers"].iat[0], 3)
        sequence, place = join_numbers(high, rows["words"].iat[0]), np.cumsum(steps, dtype="u4")
        parts = [unpack(x, 2) for x in rows["numbers"].iloc[1:]]
        counts = np.concatenate([np.empty(0, "u4"), *(c for c, _ in parts)]).astype("i8")
        ids = np.concatenate([np.empty(0, "u4"), *(x for _, x in parts)])
        starts = np.cumsum(counts) - counts
        out, at = [], 0
        for n in lengths.tolist():
            own = place[sequence[at:at + n]]
            at += n
            size = counts[own]
            into = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            out.append(ids[np.repeat(starts[own], size) + into].astype("<u4").tobytes())
        back = {"decoded": [decode_ids(x, ranks) for x in out]} if decoded else {}
        return pd.DataFrame({"doc_id": pd.Series(list(rows["keys"].iat[0]), dtype=object),
                             "n_tokens": [len(x) // 4 for x in out], "ids": out, **back})

    pieces = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text")).mapInPandas(split, row_type)
    return (pieces.repartition(buckets, "part").mapInPandas(encode, row_type)
            .groupBy("chunk").applyInPandas(reassemble, f"doc_id {key_type}, n_tokens long, ids binary" + ", decoded binary" * decoded))


def decode_documents(encoded: DataFrame, ranks: bytes, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded``: the bytes of all tokens of ``ids_col``, looked up in the token table
    (its size is that of the vocabulary, so each task holds it)."""
    ship_package(encoded.sparkSession)

    @F.pandas_udf("binary")
    def decode(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: decode_ids(x, ranks))

    return encoded.withColumn("decoded", decode(ids_col))
