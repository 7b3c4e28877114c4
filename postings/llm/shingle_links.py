"""Near-copies by word shingles: a parity-sketch join.

Documents link when their sets of 5-word shingles have a Jaccard similarity of at least 0.8, so their
symmetric difference is at most a ninth of their sizes' sum. A parity sketch has one bit per cell, flipped
by every shingle that hashes there: two sketches differ in no more bits than the sets differ in shingles.

1. In each size band the cells form more blocks than shingles may differ, so two linked documents agree in
   at least one block (pigeonhole). Blocks are compared by the XOR of their shingles' hashes.
2. Documents that share a block are compared by their whole sketches, in as many words as they are long.
3. What passes forms clusters, within which the exact sets are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postings.session import saved
from postings.operators.components import connected_components
from postings.session import ship_package

WORDS = 5
PAIRWISE = 8  # groups up to this size are written as pairs, larger ones as member lists
BASE, JOIN = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
SEPARATOR = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def mix(h: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Shingler:
    """Sorted distinct 64-bit hashes of a text's word shingles; keeps its power tables between texts."""

    def __init__(self) -> None:
        self.powers = self.inverses = np.ones(1, "u8")

    def grow(self, n: int) -> None:
        if n > len(self.powers):
            inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
            size = 1 << n.bit_length()
            self.powers = np.concatenate([np.ones(1, "u8"), np.cumprod(np.full(size, BASE))])
            self.inverses = np.concatenate([np.ones(1, "u8"), np.cumprod(np.full(size, inverse))])

    def __call__(self, text: str | None) -> np.ndarray:
        raw = np.frombuffer(text.encode("utf-8", "replace").lower(), "u1") if isinstance(text, str) else np.empty(0, "u1")
        inside = np.concatenate([[False], ~SEPARATOR[raw], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        if not len(starts):
            return np.empty(0, "u8")
        self.grow(len(raw) + 1)
        sums = np.concatenate([np.zeros(1, "u8"), np.cumsum((raw + np.uint64(1)) * self.powers[:len(raw)])])
        words = mix((sums[ends] - sums[starts]) * self.inverses[starts])
        k = min(WORDS, len(words))
        out = np.full(len(words) - k + 1, k, "u8")
        for j in range(k):
            out = out * JOIN + words[j:len(words) - k + 1 + j]
        return np.unique(mix(out))


def set_id(shingles: np.ndarray) -> int:
    """Names a shingle set: equal sets have equal ids."""
    total = int(mix(shingles ^ BASE).sum(dtype="u8")) + len(shingles) * int(JOIN) & (1 << 64) - 1
    return int(mix(np.array([total], "u8"))[0].astype("i8"))


def sketch(shingles: np.ndarray) -> bytes:
    """Parity bits, two to four per shingle; halves can be XORed to compare with a shorter sketch."""
    bits = max(64, 1 << int(2 * len(shingles) - 1).bit_length())
    flips = np.bincount((mix(shingles + JOIN) & np.uint64(bits - 1)).astype("i8"), minlength=bits)
    return np.packbits((flips & 1).astype("u1")).tobytes()


def bands() -> np.ndarray:
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(max(starts[-1] + 1, starts[-1] * 3 // 2))
    return np.array(starts)


BANDS = bands()


def block_keys(shingles: np.ndarray) -> np.ndarray:
    """A key for every non-empty block, in the document's band and, if a partner may be there, the next."""
    n, out = len(shingles), []
    own = int(np.searchsorted(BANDS, n, "right")) - 1
    scrambled, high = mix(shingles ^ JOIN), shingles >> np.uint64(32)
    for band in (own, own + 1):
        if band > own and n * 5 // 4 < BANDS[band]:
            continue
        differ = 2 * (int(BANDS[band + 1]) - 1) // 9
        blocks = -(-differ * 11 // 10) + 3
        block = high * np.uint64(blocks) >> np.uint64(32)  # rises with the sorted shingles
        first = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]]))
        parity = np.bitwise_xor.reduceat(scrambled, first)
        out.append(mix(parity + mix(block[first] + np.uint64(band << 40))))
        if blocks - differ <= blocks - len(first):
            # so many empty blocks that they could be all that two such documents agree in: they then
            # share one of their first few shingles instead
            out.append(mix(mix(shingles[:n - -(-4 * n // 5) + 1]) + np.uint64(band)))
    return np.concatenate(out)


def close(a: np.ndarray, n_a: int, others: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Differing sketch bits of ``a`` and each of ``others`` (rows of equal width) as a share of what
    linked sets may have; over 1: not linked."""
    bits = np.bitwise_count(others ^ a).sum(1, dtype="i8")
    share = bits / np.maximum((n_a + n) // 9, 0.5)
    share[(5 * np.minimum(n_a, n) < 4 * np.maximum(n_a, n))] = 9
    return share


def folded(sketches: list[bytes]) -> np.ndarray:
    """Sketches as rows of 64-bit words, all folded to the width of the shortest."""
    width = min(map(len, sketches))
    return np.stack([np.bitwise_xor.reduce(np.frombuffer(s, "u1").reshape(-1, width), 0) for s in sketches]).view("u8")


def shared_blocks(rows: pd.DataFrame) -> pd.DataFrame:
    """Sets that share a key: pairs (``grp`` 0) from small groups, member lists from larger ones."""
    keys, sets = [], []
    for blob, names in zip(rows["blob"], rows["sets"]):
        n = len(blob) // 8
        high, low, at = np.frombuffer(blob, "<u4", n), np.frombuffer(blob, "<u2", n, 4 * n), np.frombuffer(blob, "<u2", n, 6 * n)
        keys.append(high.astype("u8") << np.uint64(16) | low)
        sets.append(np.frombuffer(names, "<i8")[at])
    key, name = np.concatenate(keys), np.concatenate(sets)
    order = np.lexsort((name, key))
    key, name = key[order], name[order]
    new = np.concatenate([[True], (key[1:] != key[:-1]) | (name[1:] != name[:-1])])
    key, name = key[new], name[new]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    size = np.diff(np.append(first, len(key)))
    of = np.repeat(np.arange(len(first)), size)
    small = np.flatnonzero((size[of] > 1) & (size[of] <= PAIRWISE))
    pairs = [np.empty((0, 2), "i8")]
    for step in range(1, PAIRWISE):
        at = small[small + step < len(key)]
        at = at[of[at + step] == of[at]]
        pairs.append(np.stack([name[at], name[at + step]], 1))
    pairs = pd.DataFrame(np.concatenate(pairs), columns=["a", "b"]).drop_duplicates()
    # lists with the same members are one group
    group = (np.add.reduceat(mix(name.view("u8")), first) ^ size.astype("u8")).view("i8") | 1
    large = np.flatnonzero(size > PAIRWISE)
    large = large[np.unique(group[large], return_index=True)[1]]
    members = np.isin(of, large)
    lists = pd.DataFrame({"grp": group[of[members]], "a": name[members], "b": 0})
    return pd.concat([pairs.assign(grp=0)[["grp", "a", "b"]], lists])


def spanning_pairs(group: pd.DataFrame) -> pd.DataFrame:
    """Pairs that connect what can be connected in a group by pairs whose sketches allow a link.

    Sketches are folded for two neighbouring lengths at most, since sets of more distant sizes cannot link:
    folded further, the sketches of large sets would fill up and all look alike.
    """
    group = group.sort_values("n")
    name, n, sketches, out = group["a"].to_numpy(), group["n"].to_numpy(), group["sketch"].to_list(), []
    width = np.array([len(s) for s in sketches])
    left = {w: np.flatnonzero(width == w) for w in np.unique(width).tolist()}
    offset = {w: at[0] for w, at in left.items()}
    whole = {w: folded(sketches[at[0]:at[-1] + 1]) for w, at in left.items()}
    half = {w: rows[:, :rows.shape[1] // 2] ^ rows[:, rows.shape[1] // 2:] for w, rows in whole.items()}
    reached, seen = [], np.zeros(len(name), bool)
    for seed in range(len(name)):
        if not seen[seed]:
            reached, seen[seed] = [seed], True
        while reached:
            i = reached.pop()
            w = int(width[i])
            for other in (w // 2, w, 2 * w):
                if other not in left:
                    continue
                at = left[other]
                first, last = np.searchsorted(n[at], [-(-4 * n[i] // 5), 5 * n[i] // 4 + 1])
                at = at[first:last]
                at = at[~seen[at]]
                if not len(at):
                    continue
                own = (half if other < w else whole)[w][i - offset[w]]
                rows = (half if other > w else whole)[other][at - offset[other]]
                near = at[close(own, n[i], rows, n[at]) <= 1]
                out += [(name[i], name[j]) for j in near]
                seen[near] = True
                reached += near.tolist()
    return pd.DataFrame(out, columns=["a", "b"], dtype="i8")


def exact_components(cluster: pd.DataFrame) -> pd.DataFrame:
    """Components of the links between the sets of a cluster, by shared shingles counted set by set."""
    name = cluster["name"].to_numpy()
    sets = [np.frombuffer(s, "u8") for s in cluster["shingles"]]
    size = np.array([len(s) for s in sets])
    shingle = np.unique(np.concatenate(sets), return_inverse=True)[1]
    at = np.cumsum(size) - size
    component, step, indexed, waiting = np.full(len(sets), -1), max(1, 4_000_000 // len(sets)), 2 * len(sets) + 1, len(sets)
    for seed in np.argsort(name):
        reached = [seed] if component[seed] < 0 else []
        component[reached] = seed
        waiting -= len(reached)
        while reached and waiting:
            if 2 * waiting < indexed:  # index anew only the sets that still wait for a component
                order = np.flatnonzero(np.repeat(component < 0, size))
                order = order[np.argsort(shingle[order], kind="stable")]
                holders = np.repeat(np.arange(len(sets)), size)[order]
                ends = np.cumsum(np.bincount(shingle[order], minlength=shingle.max() + 1))
                begins, indexed = ends - np.diff(ends, prepend=0), waiting
            i = reached.pop()
            shared = np.zeros(len(sets), "i8")
            for part in range(at[i], at[i] + size[i], step):
                own = shingle[part:min(part + step, at[i] + size[i])]
                count = ends[own] - begins[own]
                into = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                shared += np.bincount(holders[np.repeat(begins[own], count) + into], minlength=len(sets))
            linked = np.flatnonzero((100 * shared >= 80 * (size + size[i] - shared)) & (component < 0))
            component[linked] = seed
            waiting -= len(linked)
            reached += linked.tolist()
    return pd.DataFrame({"node": name, "component": name[component]})


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", broadcast_rows: int = 2_000_000) -> DataFrame:
    """``doc_id, n_shingles, component_id`` per row: the smallest id that links lead to, itself included.

    Words are runs of non-space characters, compared with A to Z in lower case; a text of fewer than five
    words is one shingle, a text without words has none and links with nothing. A row without an id links
    with nothing and has no component.
    """
    spark = docs.sparkSession
    ship_package(spark)
    buckets = max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler()
        for b in batches:
            sets = [shingler(t) for t in b["text"]]
            yield pd.DataFrame({"doc_id": b["doc_id"], "n": [len(s) for s in sets], "a": [set_id(s) for s in sets],
                                "sketch": [sketch(s) if len(s) else None for s in sets]})

    def block_rows(sets: list[int], keys: list[np.ndarray]) -> Iterator[tuple[int, bytes, bytes]]:
        key, at = np.concatenate(keys), np.repeat(np.arange(len(keys)), [len(k) for k in keys])
        bucket = ((key & np.uint64(0xFFFF)) * np.uint64(buckets) >> np.uint64(16)).astype("i4")
        order = np.argsort(bucket, kind="stable")
        ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
        for b in range(buckets):
            if len(own := order[ends[b]:ends[b + 1]]):
                used, short = np.unique(at[own], return_inverse=True)
                blob = (key[own] >> np.uint64(32)).astype("<u4").tobytes() + (key[own] >> np.uint64(16)).astype("<u2").tobytes() + short.astype("<u2").tobytes()
                yield b, np.array(sets, "<i8")[used].tobytes(), blob

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler, seen, sets, keys, size = Shingler(), set(), [], [], 0
        for b in batches:
            for text in b["text"]:
                own = shingler(text)
                name = set_id(own)
                if not len(own) or name in seen:
                    continue
                seen.add(name)
                sets.append(name)
                keys.append(block_keys(own))
                size += len(keys[-1])
                if size > 1_000_000 or len(sets) == 60_000:
                    yield pd.DataFrame(block_rows(sets, keys), columns=["bucket", "sets", "blob"])
                    sets, keys, size = [], [], 0
        if sets:
            yield pd.DataFrame(block_rows(sets, keys), columns=["bucket", "sets", "blob"])

    @F.pandas_udf("boolean")
    def may_link(a: pd.Series, n_a: pd.Series, b: pd.Series, n_b: pd.Series) -> pd.Series:
        out = []
        for x, n, y, m in zip(a, n_a, b, n_b):
            two = folded([x, y])
            out.append(close(two[0], n, two[1:], np.array([m]))[0] <= 1)
        return pd.Series(out, dtype=bool)

    def exact_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler()
        for b in batches:
            sets = [shingler(t) for t in b["text"]]
            yield pd.DataFrame({"name": [set_id(s) for s in sets], "shingles": [s.tobytes() for s in sets]})

    info = saved(texts.mapInPandas(describe, f"doc_id {id_type}, n long, a long, sketch binary"), "near-copies")
    with_id = texts.filter("doc_id is not null")
    shared = saved(with_id.select("text").mapInPandas(blocks, "bucket int, sets binary, blob binary")
                   .groupBy("bucket").applyInPandas(shared_blocks, "grp long, a long, b long"), "near-copies-blocks")
    sets = saved(info.filter("n > 0 and doc_id is not null").groupBy("a").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("sketch").alias("sketch")), "near-copies-sets")
    other = sets.select(F.col("a").alias("b"), F.col("n").alias("n_b"), F.col("sketch").alias("sketch_b"))

    pairs = shared.filter("grp = 0").select("a", "b").distinct().join(sets.drop("doc_id"), "a").join(other, "b")
    pairs = pairs.filter("5 * least(n, n_b) >= 4 * greatest(n, n_b)").filter(may_link("sketch", "n", "sketch_b", "n_b")).select("a", "b")
    lists = shared.filter("grp <> 0").select("grp", "a").distinct().join(sets.drop("doc_id"), "a")
    lists = lists.groupBy("grp").applyInPandas(spanning_pairs, "a long, b long")
    # linked sets are in the same cluster; each set goes to its cluster once and is compared exactly there
    clusters = connected_components(pairs.unionByName(lists))
    wanted = saved(sets.join(clusters, F.col("a") == F.col("node")).select(F.col("doc_id").alias("_id"), "node", F.col("component").alias("cluster")), "near-copies-clusters")
    ids = wanted.select("_id")
    ids = F.broadcast(ids) if ids.count() <= broadcast_rows else ids
    found = (with_id.join(ids, F.col("doc_id") == F.col("_id"), "left_semi").select("text")
             .mapInPandas(exact_sets, "name long, shingles binary")
             .join(wanted.select("node", "cluster"), F.col("name") == F.col("node")))
    components = found.groupBy("cluster").applyInPandas(exact_components, "node long, component long").distinct()
    placed = info.join(components, F.col("a") == F.col("node"), "left").select(
        "doc_id", "n", F.when((F.col("n") > 0) & F.col("doc_id").isNotNull(), F.coalesce("component", "a")).alias("of"))
    smallest = placed.filter("of is not null").groupBy("of").agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, "of", "left").select("doc_id", F.col("n").alias("n_shingles"),
                                                      F.coalesce("component_id", "doc_id").alias("component_id"))
