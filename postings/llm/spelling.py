"""Spelling variants: rare words one edit away from a much more frequent word.

Words are vectors of letter counts. One inserted, deleted or replaced letter changes the squared distance
of two vectors by at most two, so the product of two blocks of vectors (a Gram matrix) leaves few pairs
to compare letter by letter. Blocks hold words of one length with the same number of letters of each of
a few groups; one edit leads only to blocks next to them, and only those are multiplied.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postings.llm.common import lower_ascii
from postings.session import saved, ship_package

LETTERS = "[A-Za-zÀ-ÿ]+"
GROUPS = ("aou", "ei", "nrl", "stdc")  # letters that are about equally frequent together; the rest is a fifth group
BASE = 1 << 11  # a block's number has one digit per group and one for the length
OWN_ROWS, BUCKET_ROWS, TILE = 20_000, 100_000, 2048


def letter_runs(docs: DataFrame, text_col: str = "text", run_col: str = "run") -> DataFrame:
    """A row for every maximal run of Latin letters of every text, lower-cased in ASCII, with the other columns
    of ``docs``; null texts have none."""
    runs = F.explode(F.regexp_extract_all(lower_ascii(F.col(text_col)), F.lit(LETTERS), F.lit(0))).alias(run_col)
    return docs.select(*[c for c in docs.columns if c != text_col], runs)


def _block(word: Column) -> Column:
    """The block's number: differences of counts are differences of numbers."""
    total = F.length(word).cast("long")
    for i, letters in enumerate(GROUPS, 1):
        total = total + (F.length(word) - F.length(F.translate(word, letters, ""))).cast("long") * BASE ** i
    return total


def neighbour_steps() -> list[int]:
    """What one edit adds to a block's number, of each step and its reverse only one."""
    digit = [BASE ** i for i in range(1, len(GROUPS) + 1)] + [0]
    return [0, *(1 + d for d in digit), *(a - b for a, b in combinations(digit, 2))]


def near_pairs(own: list[str], other: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Which words of ``own`` and ``other`` differ by exactly one inserted, deleted or replaced letter."""
    sides = []
    for words in (own, other):
        size = np.array([len(w) for w in words], "i8")
        codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype("i8")
        row = np.repeat(np.arange(len(words)), size)
        # letters that share a column make a distance smaller, never larger
        counts = np.bincount(row * 32 + (codes & 31), minlength=32 * len(words)).reshape(-1, 32).astype("f4")
        sides.append((codes, np.cumsum(size) - size, size, counts, (counts ** 2).sum(1)))
    (codes_a, start_a, size_a, a, norm_a), (codes_b, start_b, size_b, b, norm_b) = sides
    found = []
    for i in range(0, len(own), TILE):
        for j in range(0, len(other), TILE):
            gram = a[i:i + TILE] @ b[j:j + TILE].T
            at, to = np.nonzero(norm_a[i:i + TILE, None] + norm_b[None, j:j + TILE] - 2 * gram <= 2)
            at, to = at + i, to + j
            keep = np.abs(size_a[at] - size_b[to]) < 2
            at, to = at[keep], to[keep]
            short, long = np.minimum(size_a[at], size_b[to]), np.maximum(size_a[at], size_b[to])
            same = []
            for first_a, first_b, step in ((start_a[at], start_b[to], 1),
                                           (start_a[at] + size_a[at] - 1, start_b[to] + size_b[to] - 1, -1)):
                alike, going, k = np.zeros(len(at), "i8"), np.flatnonzero(short > 0), 0
                while len(going):  # letters in common from this end
                    going = going[codes_a[first_a[going] + k * step] == codes_b[first_b[going] + k * step]]
                    k += 1
                    alike[going] = k
                    going = going[short[going] > k]
                same.append(alike)
            one = (same[0] + same[1] >= long - 1) & ((same[0] < short) | (long > short))
            found.append((at[one], to[one]))
    return tuple(np.concatenate([np.empty(0, "i8"), *x]) for x in zip(*found)) if found else (np.empty(0, "i8"),) * 2


def _best_near(rows: pd.DataFrame) -> pd.DataFrame:
    """Per word of a bucket of blocks: near words within it, and the most frequent of them."""
    rows = rows.sort_values("word", key=lambda s: s.map(lambda w: w.encode("utf-32-be")))  # ties: code points
    word, n = rows["word"].to_numpy(object), rows["n"].to_numpy("i8")
    pairs = []
    for at in rows.reset_index(drop=True).groupby(["block", "part"]).indices.values():
        mine = rows["own"].to_numpy(bool)[at]
        own, guests = at[mine], at[~mine]
        if len(own):
            i, j = near_pairs(word[own].tolist(), word[own].tolist())
            pairs.append((own[i], own[j]))
            i, j = near_pairs(word[own].tolist(), word[guests].tolist())
            pairs += [(own[i], guests[j]), (guests[j], own[i])]
    if not pairs:
        return pd.DataFrame({"word": [], "n_near": [], "near_n": [], "near": []}).astype({"n_near": "i8", "near_n": "i8"})
    i, j = (np.concatenate(x).astype("i8") for x in zip(*pairs))
    order = np.lexsort((j, -n[j], i))
    i, j = i[order], j[order]
    first = np.flatnonzero(np.diff(i, prepend=-1))
    return pd.DataFrame({"word": word[i[first]], "n_near": np.diff(first, append=len(i)), "near_n": n[j[first]], "near": word[j[first]]})


def spelling_variants(words: DataFrame, word_col: str = "word", least_letters: int = 6, least_count: int = 5,
                      factor: int = 5) -> DataFrame:
    """``words`` has a row for every occurrence. Per distinct word with ``least_letters`` and ``least_count``
    occurrences: ``word``; ``form``, the most frequent word one edit away (ties: first in code-point order)
    if it is ``factor`` times as frequent, else null; ``root``, where following the forms ends; ``n`` and
    ``form_n``, their occurrences; ``n_near``, how many words are one edit away.

    Null words are left out. Upper and lower case differ, as do letters with and without accents.
    """
    ship_package(words.sparkSession)
    counted = saved(words.select(F.col(word_col).alias("word")).filter(F.length("word") >= least_letters)
                    .groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least_count)
                    .withColumn("block", _block(F.col("word"))), "spelling-words")
    # blocks with many words are dealt over several tasks, each with a part of them and all their neighbours
    blocks = counted.groupBy("block").agg(F.ceil(F.count("*") / OWN_ROWS).cast("int").alias("parts"))
    step = F.explode(F.array(*[F.lit(s).cast("long") for s in neighbour_steps()]))
    dealt = (counted.withColumn("step", step).withColumn("block", F.col("block") - F.col("step")).join(blocks, "block")
             .withColumn("home", F.pmod(F.xxhash64("word"), F.col("parts")))
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .filter((F.col("step") != 0) | (F.col("part") >= F.col("home")))
             .withColumn("own", (F.col("step") == 0) & (F.col("part") == F.col("home"))))
    buckets = 1 + counted.count() * len(neighbour_steps()) // BUCKET_ROWS
    near = (dealt.select("block", "part", "own", "word", "n").groupBy(F.pmod(F.xxhash64("block", "part"), F.lit(buckets)).alias("bucket"))
            .applyInPandas(lambda rows: _best_near(rows), "word string, n_near long, near_n long, near string")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best")))
    most = -F.col("best.col1")
    known = saved(counted.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(most >= factor * F.col("n"), F.col("best.near")).alias("form"),
        F.when(most >= factor * F.col("n"), most).alias("form_n")), "spelling-forms")

    # a form is more frequent by the factor each time, so a few doublings reach every root
    roots = known.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = saved(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                  F.col("next").isNotNull().alias("moved")), "spelling-roots")
        roots = stepped.select("word", "root")
        if not stepped.filter("moved").limit(1).count():
            break
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
