"""Numbering within ordered groups, spread over buckets, against a plain sort in Python: positions,
group totals, the last flagged position and the running maximum, with one group holding most rows
and buckets small enough that every group spans many of them."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from postings.operators.ordered import first_n, number_within, seq_bucket


def _rows(seed: int, n: int = 3000):
    rnd = random.Random(seed)
    out = []
    for seq in rnd.sample(range(1, 50 * n), n):
        group = "hot" if rnd.random() < 0.6 else f"g{rnd.randint(1, 12)}"
        out.append((seq, group, rnd.random() < 0.3, rnd.randint(-50, 50)))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_number_within_matches_sorted_python(spark, seed):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "seq bigint, g string, flag boolean, v int").repartition(7)
    out = number_within(df, ["seq"], group_cols=["g"], bucket=seq_bucket("seq", 97), name="pos", total="n",
                        flag=F.col("flag"), last_flag="last", running_max=F.col("v"))
    got = {r.seq: (r.pos, r.n, r.last, r.max_before) for r in out.collect()}

    want = {}
    by_group: dict = {}
    for r in sorted(rows):
        by_group.setdefault(r[1], []).append(r)
    for members in by_group.values():
        last, best = None, None
        for pos, (seq, _, flag, v) in enumerate(members, start=1):
            if flag:
                last = pos
            want[seq] = (pos, len(members), last, best)
            best = v if best is None else max(best, v)
    assert got == want


def test_first_n_is_the_smallest_seqs(spark):
    rows = _rows(3, 500)
    df = spark.createDataFrame(rows, "seq bigint, g string, flag boolean, v int").repartition(5)
    got = sorted(r.seq for r in first_n(df, 37).collect())
    assert got == sorted(r[0] for r in rows)[:37]
    assert first_n(df, None).count() == len(rows)
