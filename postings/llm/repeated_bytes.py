"""Removal of every byte that lies in a repeated 200-byte string, anywhere in the corpus.

Equal strings have the same lowest-hashed 32-byte piece, so a text is cut into units: the stretches of
string starts that share that piece. Only units with a common piece can hold equal strings. Where all units
of a piece are the same, every string in them repeats. Where they differ, their texts are brought together
and a suffix array (see ``suffixes``) with the common prefixes of neighbours tells which strings repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postings.session import saved
from postings.llm.suffixes import repeated_starts
from postings.session import ship_package

PIECE = 32
CODES = np.random.default_rng(7).integers(0, 1 << 63, 256, "u8") * np.uint64(2) + np.uint64(1)
STEP = 0x9E3779B97F4A7C15
UNIT = np.dtype([("piece", "<u8"), ("content", "<u8"), ("start", "<u4"), ("text", "<u2"), ("count", "<u2")])
MIXED_BYTES = 2_000_000


def units(raw: bytes, length: int) -> np.ndarray:
    """The units of a text: hash of the lowest piece, hash of the unit's bytes, first start, number of starts."""
    if len(raw) < length:
        return np.empty(0, UNIT)
    h, size = CODES[np.frombuffer(raw, "u1")], 1
    while size < PIECE:
        h = h[:-size] * np.uint64(pow(STEP, size, 1 << 64)) + h[size:]
        size *= 2
    h ^= h >> np.uint64(29)
    h *= np.uint64(STEP)
    # the high half decides, then the position: the first of equal pieces
    low = h & np.uint64(0xFFFFFFFF00000000) | np.arange(len(h), dtype="u8")
    wide, size = length - PIECE + 1, 1
    while size * 2 <= wide:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    if size < wide:
        low = np.minimum(low[:size - wide], low[wide - size:])
    at = (low & np.uint64(0xFFFFFFFF)).astype("i8")
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    out = np.zeros(len(first), UNIT)
    out["piece"], out["start"], out["count"] = h[at[first]], first, np.diff(np.append(first, len(at)))
    view, digest = memoryview(raw), xxhash.xxh3_64_intdigest
    out["content"] = [digest(view[s:s + c + length - 1]) for s, c in zip(first.tolist(), out["count"].tolist())]
    return out


def shared_pieces(rows: pd.DataFrame) -> pd.DataFrame:
    """Units whose piece occurs more than once. ``mixed``: 0 if the whole unit repeats and nothing is left to
    compare, 1 if it has to be compared, 2 if it repeats and others have to be compared with it."""
    blobs = [np.frombuffer(b, UNIT) for b in rows["units"]]
    text = np.concatenate([np.frombuffer(t, "<i8")[u["text"]] for t, u in zip(rows["texts"], blobs)])
    all_units = np.concatenate(blobs)
    piece, content = all_units["piece"], all_units["content"]
    order = np.lexsort((content, piece))
    piece, content = piece[order], content[order]
    new_piece = np.concatenate([[True], piece[1:] != piece[:-1]])
    new_content = new_piece | np.concatenate([[True], content[1:] != content[:-1]])
    of_piece, of_content = np.cumsum(new_piece) - 1, np.cumsum(new_content) - 1
    copies, kinds = np.bincount(of_content)[of_content], np.bincount(of_piece[new_content])[of_piece]
    mixed = np.where(kinds == 1, 0, np.where(copies == 1, 1, np.where(new_content, 2, 0)))
    keep = (copies > 1) | (kinds > 1)
    at = order[keep]
    return pd.DataFrame({"text_id": text[at], "piece": piece[keep].view("i8"), "start": all_units["start"][at].astype("i8"),
                         "count": all_units["count"][at].astype("i4"), "mixed": mixed[keep].astype("i4")}).drop_duplicates(["text_id", "start"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """``doc_id, n_bytes, spans, kept`` per row: the removed byte ranges (maximal, ``end`` exclusive) and the
    remaining bytes joined together.

    A byte goes if a string of ``length`` bytes that covers it also starts at any other place, in this or
    another row; all copies go. A null text is empty. Matches never reach across rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    buckets = max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))
    id_type = docs.schema[id_col].dataType.simpleString()
    # rows with the same text have the same repeats, so a text is known by its hash
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")) \
        .withColumn("text_id", F.xxhash64("text"))

    def bucket_rows(names: list[int], found: list[np.ndarray]) -> Iterator[tuple[int, bytes, bytes]]:
        own = np.concatenate(found)
        own["text"] = np.repeat(np.arange(len(found)), [len(f) for f in found])
        bucket = (own["piece"] % np.uint64(buckets)).astype("i4")
        order = np.argsort(bucket, kind="stable")
        ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
        for b in range(buckets):
            some = own[order[ends[b]:ends[b + 1]]]
            if len(some):
                used, some["text"] = np.unique(some["text"], return_inverse=True)
                yield b, np.array(names, "<i8")[used].tobytes(), some.tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, found, size = [], [], 0
        for b in batches:
            for name, text in zip(b["text_id"], b["text"]):
                own = units(text.encode("utf-8", "replace"), length)
                if len(own):
                    names.append(name)
                    found.append(own)
                    size += len(own)
                if size > 1_000_000 or len(names) == 60_000:
                    yield pd.DataFrame(bucket_rows(names, found), columns=["bucket", "texts", "units"])
                    names, found, size = [], [], 0
        if names:
            yield pd.DataFrame(bucket_rows(names, found), columns=["bucket", "texts", "units"])

    shared = saved(texts.select("text_id", "text").filter(F.octet_length("text") >= length)
                   .mapInPandas(cut, "bucket int, texts binary, units binary").groupBy("bucket")
                   .applyInPandas(shared_pieces, "text_id long, piece long, start long, count int, mixed int"), "repeats")
    whole = shared.filter("mixed <> 1").select("text_id", "start", (F.col("start") + F.col("count") + length - 1).alias("end"))

    compare = shared.filter("mixed > 0")
    parts = max(1, int(compare.agg(F.coalesce(F.sum(F.col("count") + length), F.lit(0))).first()[0]) // MIXED_BYTES)

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for name, text, wanted in zip(b["text_id"], b["text"], b["wanted"]):
                raw = text.encode("utf-8", "replace")
                rows += [(w["piece"] % parts, name, w["start"], w["count"], w["mixed"], raw[w["start"]:w["start"] + w["count"] + length - 1]) for w in wanted]
            yield pd.DataFrame(rows, columns=["part", "text_id", "start", "count", "mixed", "bytes"])

    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["text_id", "start"])
        sizes = rows["bytes"].map(len).to_numpy() + 1
        # no byte of UTF-8 text is 255: one more leaves 0 as the mark between units
        text = np.frombuffer(b"\xff".join(rows["bytes"]) + b"\xff", "u1") + np.uint8(1)
        begin = np.cumsum(sizes) - sizes
        inside = np.arange(len(text)) - np.repeat(begin, sizes)
        starts = inside < np.repeat(rows["count"].to_numpy(), sizes)
        hit = repeated_starts(text, starts, length) & np.repeat(rows["mixed"].to_numpy() == 1, sizes)
        edge = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype("i1")))
        first, last = edge[::2], edge[1::2]
        of = np.searchsorted(begin, first, "right") - 1
        offset = rows["start"].to_numpy()[of] - begin[of]
        return pd.DataFrame({"text_id": rows["text_id"].to_numpy()[of], "start": first + offset, "end": last + offset + length - 1})

    wanted = compare.groupBy("text_id").agg(F.collect_list(F.struct("piece", "start", "count", "mixed")).alias("wanted"))
    partial = (texts.select("text_id", "text").join(wanted, "text_id")
               .mapInPandas(fetch, "part long, text_id long, start long, count int, mixed int, bytes binary")
               .groupBy("part").applyInPandas(compared, "text_id long, start long, end long"))
    ranges = whole.unionByName(partial).groupBy("text_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))

    def take_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for text, found in zip(b["text"], b["ranges"]):
                raw, spans = text.encode("utf-8", "replace"), []
                for start, end in sorted((r["start"], r["end"]) for r in found) if found is not None else ():
                    if spans and start <= spans[-1][1]:
                        spans[-1][1] = max(end, spans[-1][1])
                    else:
                        spans.append([start, end])
                edges = [0, *(e for s in spans for e in s), len(raw)]
                rows.append((len(raw), [{"start": s, "end": e} for s, e in spans], b"".join(raw[s:e] for s, e in zip(edges[::2], edges[1::2]))))
            out = pd.DataFrame(rows, columns=["n_bytes", "spans", "kept"])
            out.insert(0, "doc_id", b["doc_id"].to_numpy())
            yield out

    return texts.join(ranges, "text_id", "left").select("doc_id", "text", "ranges").mapInPandas(
        take_out, f"doc_id {id_type}, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")
