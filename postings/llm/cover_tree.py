"""Exact top-k search by integer inner product with a dual-tree walk over cover trees.

Vectors are dealt to blocks by their nearest pivot. Every query first searches its own block, which gives
it k scores to beat; then it visits only the blocks whose centre and covering radius allow a better
score. Within a task the block and the queries each form a cover tree, and a pair of nodes is left out
when even its best possible inner product is below the worst k-th score of the query node.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postings.session import saved
from postings.session import ship_package

LEAF, FANOUT = 128, 16


def quantised(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) for every component; null if the vector is null or has a null or non-finite one."""
    ok = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.when(ok, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


@dataclass
class Node:
    """A ball around ``centre`` that covers ``rows``."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    norm: float
    children: list["Node"] = field(default_factory=list)


def cover_tree(x: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """Children are centred on points far from each other and take the rows nearest to them; centres are
    added until they cover at half the parent's radius, or there are ``FANOUT``."""
    rows = np.arange(len(x)) if rows is None else rows
    own = x[rows]
    centre = own[0] if len(own) else np.zeros(x.shape[1])
    away = np.sqrt(((own - centre) ** 2).sum(1))
    node = Node(rows, centre, float(away.max(initial=0)), float(np.sqrt((centre ** 2).sum())))
    if len(rows) > LEAF and node.radius > 0:
        nearest, to = away, np.zeros(len(rows), int)
        for child in range(1, FANOUT):
            if nearest.max() <= node.radius / 2:
                break
            distance = np.sqrt(((own - own[nearest.argmax()]) ** 2).sum(1))
            to = np.where(distance < nearest, child, to)
            nearest = np.minimum(nearest, distance)
        parts = [rows[to == c] for c in range(to.max() + 1)]
        node.children = [cover_tree(x, p) for p in parts if len(p)]
    return node


def highest(a: Node, b: Node) -> float:
    """No pair of points of the two balls has a larger inner product; one is added for rounding."""
    return float(a.centre @ b.centre) + a.radius * b.norm + b.radius * a.norm + a.radius * b.radius + 1


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * max(1, a.shape[1]) < 2 ** 53:
        return (a @ b.T).astype("i8")
    return a.astype("i8") @ b.astype("i8").T


def search(queries: np.ndarray, query_ids: np.ndarray, known: np.ndarray, x: np.ndarray, ids: np.ndarray,
           k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and row numbers in ``x`` (-1: none) of each query's k best; only scores of at least
    ``known`` matter. A query doesn't meet its own id; ties go to the smaller id."""
    none = np.iinfo("i8").min
    best, who = np.full((len(queries), k), none), np.full((len(queries), k), -1)
    bar = known.copy()

    def walk(q: Node, n: Node) -> None:
        if highest(q, n) < bar[q.rows].min():
            return
        if n.children:
            for child in sorted(n.children, key=lambda c: -highest(q, c)):
                walk(q, child)
        elif q.children:
            for child in q.children:
                walk(child, n)
        else:
            score = products(queries[q.rows], x[n.rows])
            score[query_ids[q.rows][:, None] == ids[n.rows][None]] = none
            for at in np.flatnonzero((score >= bar[q.rows][:, None]).any(1)):
                row = q.rows[at]
                take = np.flatnonzero((score[at] >= bar[row]) & (score[at] > none))
                s, w = np.concatenate([best[row], score[at, take]]), np.concatenate([who[row], n.rows[take]])
                order = np.lexsort((np.where(w < 0, 0, ids[w]), -s.astype("f8") if np.abs(s[s > none]).max(initial=0) < 2 ** 53 else -(s + 1)))[:k]
                best[row], who[row] = s[order], w[order]
                bar[row] = max(bar[row], best[row, -1])

    if len(queries) and len(x):
        walk(cover_tree(queries), cover_tree(x))
    return best, who


def top_k(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 5,
          pivots: int = 64, block_rows: int = 20_000) -> DataFrame:
    """``query_id, rank, vec_id, score``: for every row that ``is_query`` marks, the k other rows with the
    highest inner product (fewer if there are fewer), ties to the smaller id.

    Vectors that are null or hold null or non-finite components take no part, nor do rows without an id;
    vectors of different lengths don't meet. Where rows repeat an id, each is asked and found by itself, but
    rows of one id are not each other's neighbours.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = saved(vectors.select(F.col(id_col).cast("long").alias("id"), quantised(F.col(vector_col)).alias("v"),
                                F.coalesce(is_query, F.lit(False)).alias("asks"), F.monotonically_increasing_id().alias("row"))
                 .filter("v is not null and id is not null"), "top-k")
    chosen = rows.select("v").orderBy(F.xxhash64("id"), "id").limit(pivots).toPandas()["v"]
    points = [np.array(p, "f8") for p in chosen]

    @F.pandas_udf("int")
    def nearest(v: pd.Series) -> pd.Series:
        out = np.zeros(len(v), "i4")
        size = v.map(len).to_numpy()
        for n in np.unique(size):
            at, near = np.flatnonzero(size == n), [i for i, p in enumerate(points) if len(p) == n]
            if near and n:
                x, p = np.stack(v.iloc[at].to_numpy()).astype("f8"), np.stack([points[i] for i in near])
                out[at] = np.array(near)[((p ** 2).sum(1) - 2 * x @ p.T).argmin(1)]
        return pd.Series(out)

    placed = saved(rows.select("*", nearest("v").alias("cell"), F.size("v").alias("width")), "top-k-cells")
    # a cell with many rows is split by id, so a vector repeated a million times fills many blocks
    splits = placed.groupBy("cell", "width").agg(F.ceil(F.count("*") / block_rows).alias("parts"))
    blocks = placed.join(F.broadcast(splits), ["cell", "width"]).withColumn(
        "block", F.concat_ws("-", "cell", "width", F.pmod(F.xxhash64("id"), F.col("parts"))))

    def summary(b: pd.DataFrame) -> pd.DataFrame:
        tree = cover_tree(np.stack(b["v"].to_numpy()).astype("f8"))
        return pd.DataFrame({"block": [b["block"].iat[0]], "width": [len(tree.centre)], "centre": [tree.centre], "radius": [tree.radius]})

    # one row per block
    balls = blocks.select("block", "v").groupBy("block").applyInPandas(
        summary, "block string, width int, centre array<double>, radius double").toPandas()
    found_type = "row long, query_id long, vec_id long, score long"

    def answer(asks: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
        if not len(asks) or not len(data):
            return pd.DataFrame({c: pd.Series(dtype="i8") for c in ("row", "query_id", "vec_id", "score")})
        x, q = np.stack(data["x"].to_numpy()).astype("f8"), np.stack(asks["v"].to_numpy()).astype("f8")
        ids = data["vec_id"].to_numpy()
        score, who = search(q, asks["id"].to_numpy(), asks["known"].to_numpy(), x, ids, k)
        row, col = np.nonzero(who >= 0)
        return pd.DataFrame({"row": asks["row"].to_numpy()[row], "query_id": asks["id"].to_numpy()[row], "vec_id": ids[who[row, col]], "score": score[row, col]})

    lowest = F.lit(-2 ** 63).cast("long")
    data = blocks.select(F.col("block").alias("of"), F.col("id").alias("vec_id"), F.col("v").alias("x")).groupBy("of")
    queries = blocks.filter("asks").select("block", "row", "id", "v", "width")
    seeds = saved(queries.withColumn("known", lowest).groupBy("block").cogroup(data).applyInPandas(answer, found_type), "top-k-seeds")
    bars = seeds.groupBy("row").agg(F.when(F.count("*") >= k, F.min("score")).alias("bar"))
    names, widths, radii = balls["block"].to_numpy(), balls["width"].to_numpy(), balls["radius"].to_numpy()
    centres = {w: np.stack(balls["centre"][widths == w].to_numpy()) for w in np.unique(widths)}

    @F.pandas_udf("array<string>")
    def worth(v: pd.Series, bar: pd.Series, own: pd.Series) -> pd.Series:
        out = []
        for x, least, home in zip(v, bar, own):
            x = np.asarray(x, "f8")
            here = widths == len(x)
            most = centres[len(x)] @ x + radii[here] * np.sqrt((x ** 2).sum()) + 1
            out.append([b for b in names[here][most >= least] if b != home])
        return pd.Series(out)

    visits = (queries.join(bars, "row", "left").withColumn("known", F.coalesce("bar", lowest))
              .select("row", "id", "v", "known", F.explode(worth("v", "known", "block")).alias("block")))
    further = visits.groupBy("block").cogroup(data).applyInPandas(answer, found_type)
    in_order = Window.partitionBy("row").orderBy(F.col("score").desc(), "vec_id")
    return (seeds.unionByName(further).withColumn("rank", F.row_number().over(in_order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
