"""Toxicity scores from a linear classifier over character n-grams.

Features are the n-grams present in a text, scaled by their naive Bayes log-count ratio between toxic
and other texts; a logistic regression on the scaled features gives the weights. N-grams whose ratio is
within what chance would give are left out, so a long clean text doesn't add up to a high score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postings.llm.ngrams import cells, characters
from postings.session import saved, ship_package

SHORTEST, LONGEST, BITS, SLICES = 4, 7, 22, 64
SLICE_ENTRIES = 1 << 20


@dataclass
class ToxicityModel:
    """Sorted n-gram cells, the weight of each, and the intercept."""

    cells: np.ndarray
    weights: np.ndarray
    intercept: float


def present(text: str | None, wanted: np.ndarray | None = None) -> np.ndarray:
    """The distinct cells of a text's n-grams, or those of them that ``wanted`` marks."""
    found = [c if wanted is None else c[wanted[c]] for c in cells(characters(text), SHORTEST, LONGEST, BITS)]
    return np.unique(np.concatenate([np.empty(0, "i8"), *found]))


def merged(marks: np.ndarray, scale: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Equal columns made one, which fits the same model. ``marks`` holds a number per column, the same for
    columns with the same rows.

    N-grams of one phrase stand in the same texts. Under an L2 penalty the weights of equal columns are in
    proportion to their scales, so one column with the root of their summed squares takes their place.
    Returns the columns that stay, the scale of each, and the place among them of each old column.
    """
    stays, group = np.unique(marks, return_index=True, return_inverse=True)[1:]
    return stays, np.sqrt(np.bincount(group, scale ** 2, len(stays))), group


def summed(values: np.ndarray, index: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sum of ``values[index]`` from each start to the next, a slice at a time."""
    out, filled = np.zeros(len(starts) - 1), np.flatnonzero(np.diff(starts))
    first, a = starts[filled], 0
    while a < len(filled):
        b = max(a + 1, int(np.searchsorted(first, first[a] + SLICE_ENTRIES)))
        out[filled[a:b]] = np.add.reduceat(values[index[first[a]:starts[filled[b - 1] + 1]]], first[a:b] - first[a])
        a = b
    return out


def transposed(starts: np.ndarray, cols: np.ndarray, n_cols: int) -> tuple[np.ndarray, np.ndarray]:
    """From the columns of each row, the start and the rows of each column."""
    slices = range(0, len(cols), SLICE_ENTRIES)
    sizes = sum((np.bincount(cols[a:a + SLICE_ENTRIES], minlength=n_cols) for a in slices), np.zeros(n_cols, "i8"))
    col_starts = np.concatenate([[0], np.cumsum(sizes)])
    free, rows = col_starts[:-1].copy(), np.empty(len(cols), "i4")
    for a in slices:
        part = cols[a:a + SLICE_ENTRIES]
        order = np.argsort(part, kind="stable")
        sorted_part = part[order]
        place = free[sorted_part] + np.arange(len(part)) - np.searchsorted(sorted_part, sorted_part)
        rows[place] = np.searchsorted(starts, order + a, side="right") - 1
        free += np.bincount(part, minlength=n_cols)
    return col_starts, rows


def logistic(starts: np.ndarray, cols: np.ndarray, scale: np.ndarray, y: np.ndarray,
             penalty: float = 1.0, steps: int = 600) -> tuple[np.ndarray, float]:
    """L2-penalised logistic regression by accelerated gradient descent.

    The matrix has ``scale`` of the column at every entry. ``cols`` are the columns of all entries row by
    row, and ``starts`` where each row begins, with the end of the last.
    """
    col_starts, rows = transposed(starts, cols, len(scale))

    def times(w: np.ndarray) -> np.ndarray:
        return summed(scale * w, cols, starts)

    def back(x: np.ndarray) -> np.ndarray:
        return scale * summed(x, rows, col_starts)

    w, b, curve = np.ones(len(scale)), 1.0, 1.0
    for _ in range(30):  # largest curvature, by power iteration on the matrix with a column of ones
        out = times(w) + b
        w, b = back(out), out.sum()
        curve = np.sqrt((w ** 2).sum() + b ** 2)
        w, b = w / curve, b / curve
    step = 1 / ((0.3 * curve + penalty) / len(y))
    w, b = np.zeros(len(scale)), 0.0
    mw, mb = w, b
    for t in range(steps):
        p = 1 / (1 + np.exp(-np.clip(times(mw) + mb, -40, 40)))
        miss = (p - y) / len(y)
        grad = back(miss) + penalty * mw / len(y)
        w2, b2 = mw - step * grad, mb - step * miss.sum()
        mw, mb = w2 + t / (t + 3) * (w2 - w), b2 + t / (t + 3) * (b2 - b)
        w, b = w2, b2
    return w, b


def fit_toxicity(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                 sample_rows: int = 20_000, smoothing: float = 1.0, evidence: float = 5.0) -> ToxicityModel:
    """Fit on at most ``sample_rows`` labelled rows (those with the smallest hashed ids).

    Rows without a label are left out. With no rows, or one label only, every text scores alike:
    0.5, or nearly the label.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.filter(F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).alias("label"))
    # bounded by sample_rows: ids and labels only, so no text passes through the driver
    chosen = rows.select(F.col("id").alias("_id")).distinct().orderBy(F.xxhash64("_id"), "_id").limit(sample_rows)
    sample = saved(rows.join(F.broadcast(chosen), F.col("id") == F.col("_id"))
                   .select("text", (F.col("label") > 0).cast("int").alias("label")),
                   "toxicity-sample")
    total, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    clean = total - toxic
    width = (1 << BITS) // SLICES

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((2, 1 << BITS), "i4")
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                counts[label, present(text)] += 1
        for part in range(SLICES):
            at = np.flatnonzero(counts[:, part * width:(part + 1) * width].any(0)) + part * width
            if len(at):
                yield pd.DataFrame({"part": [part], "cell": [at], "clean": [counts[0, at]], "toxic": [counts[1, at]]})

    def select(parts: pd.DataFrame) -> pd.DataFrame:
        at = np.concatenate(parts["cell"].to_list())
        n = [np.bincount(at % width, np.concatenate(parts[c].to_list()), width) for c in ("clean", "toxic")]
        rate = [(x + smoothing) / (total_of + 2 * smoothing) for x, total_of in zip(n, (clean, toxic))]
        ratio = np.log(rate[1] / rate[0])
        # how far the toxic count is from its share of all texts with the n-gram, in standard deviations
        share, seen = toxic / max(total, 1), n[0] + n[1]
        keep = np.flatnonzero(np.abs(n[1] - share * seen) > evidence * np.sqrt(share * (1 - share) * seen + smoothing / 4))
        return pd.DataFrame({"cell": keep + at[0] // width * width, "ratio": ratio[keep]})

    ratios = (sample.mapInPandas(count, "part int, cell array<long>, clean array<int>, toxic array<int>")
              .groupBy("part").applyInPandas(select, "cell long, ratio double").toPandas().sort_values("cell"))
    chosen_cells = ratios["cell"].to_numpy("i8")

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        marks = np.zeros(1 << BITS, bool)
        marks[chosen_cells] = True
        return texts.map(lambda t: np.searchsorted(chosen_cells, present(t, marks)).astype("<i4").tobytes(), na_action=None)

    # near-copies give every n-gram of their text a column of its own, so columns are merged before they leave Spark
    entries = saved(sample.select("label", F.xxhash64("text", F.monotonically_increasing_id()).alias("mark"),
                                  features("text").alias("found")), "toxicity-entries")
    size = max(1, -(-len(chosen_cells) // SLICES))

    def sum_marks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros(len(chosen_cells), "i8")
        for batch in batches:
            for mark, found in zip(batch["mark"], batch["found"]):
                sums[np.frombuffer(found, "<i4")] += mark  # wraps around
        if len(sums):
            yield pd.DataFrame({"part": range(0, len(sums), size), "sums": [sums[i:i + size] for i in range(0, len(sums), size)]})

    def add_up(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": parts["part"].iloc[:1], "sums": [np.sum(parts["sums"].to_list(), axis=0)]})

    sums = (entries.mapInPandas(sum_marks, "part long, sums array<long>").groupBy("part")
            .applyInPandas(add_up, "part long, sums array<long>").toPandas().sort_values("part"))
    scale = ratios["ratio"].to_numpy()
    stays, wide, group = merged(np.concatenate([np.empty(0, "i8"), *sums["sums"]]), scale)
    column = np.full(len(scale), -1, "i4")
    column[stays] = np.arange(len(stays))

    @F.pandas_udf("binary")
    def merged_columns(found: pd.Series) -> pd.Series:
        of = found.map(lambda x: column[np.frombuffer(x, "<i4")])
        return of.map(lambda c: c[c >= 0].tobytes())

    found = entries.select("label", merged_columns("found").alias("found")).toPandas()
    if not len(found):
        return ToxicityModel(chosen_cells, np.zeros(len(chosen_cells)), 0.0)
    cols = np.frombuffer(b"".join(found["found"]), "<i4")
    starts = np.concatenate([[0], np.cumsum(found["found"].map(len) // 4)])
    label = found["label"].to_numpy()
    del found
    w, b = logistic(starts, cols, wide, label)
    return ToxicityModel(chosen_cells, (w / np.maximum(wide, 1e-300))[group] * scale ** 2, float(b))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with ``score_col``, 0 to 1: how likely the text is toxic. A null or empty text has no
    n-grams and gets the score of the intercept."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        wanted = np.zeros(1 << BITS, bool)
        wanted[model.cells] = True

        def one(text: str | None) -> float:
            total = model.weights[np.searchsorted(model.cells, present(text, wanted))].sum() + model.intercept
            return 1 / (1 + np.exp(-np.clip(total, -40, 40)))

        for batch in batches:
            yield pd.Series([one(t) for t in batch], dtype="f8")

    return docs.withColumn(score_col, score(text_col))
