"""Language identification with a string kernel.

The blended-spectrum presence kernel of two texts is the number of character n-grams (n = 1 to 3) that
both contain, over the geometric mean of how many each contains. A bounded set of landmark texts stands
for the training data (Nystroem), and one ridge regression per language is fitted on the kernel values.
Texts are scored in batches: presence matrix times landmark matrix times coefficients.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postings.llm.common import unused
from postings.llm.ngrams import cells, characters
from postings.session import ship_package

LONGEST, BITS, BATCH = 3, 14, 64
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Languages, landmark presence matrix (scaled to unit length) and coefficients per language."""

    languages: list[str]
    landmarks: np.ndarray
    coefficients: np.ndarray


def presence(texts: list[str | None]) -> np.ndarray:
    """One row per text: which n-gram cells it contains, scaled to unit length."""
    out = np.zeros((len(texts), 1 << BITS), "f4")
    for row, text in zip(out, texts):
        for found in cells(characters(text), 1, LONGEST, BITS):
            row[found] = 1
        row /= max(1.0, np.sqrt(row.sum()))
    return out


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  per_language: int = 400, landmarks: int = 160, penalty: float = 1e-3) -> LanguageModel:
    """Fit on at most ``per_language`` texts of each language (those with the smallest hashed ids).

    Rows without a language or text are left out.
    """
    ship_package(docs.sparkSession)
    by_hash = Window.partitionBy("lang").orderBy("order", "id")
    docs = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    known = docs.select("id", "lang", F.xxhash64("id").alias("order")) \
        .filter(F.col("lang").isNotNull() & F.col("id").isNotNull()).distinct()
    chosen = known.withColumn("n", F.row_number().over(by_hash)).filter(F.col("n") <= per_language) \
        .select(F.col("id").alias("_id"), F.col("n").alias("_n"))
    sample = docs.join(F.broadcast(chosen), F.col("id") == F.col("_id")).filter(
        F.col("text").isNotNull() & F.col("lang").isNotNull()).select("lang", "_id", "_n", "text")

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            bits = [np.packbits(presence([t])[0] > 0).tobytes() for t in b["text"]]
            yield pd.DataFrame({"lang": b["lang"], "n": b["_n"], "id": b["_id"].astype(str), "bits": bits})

    rows = sample.mapInPandas(found, "lang string, n int, id string, bits binary").toPandas()
    rows = rows.sort_values(["n", "lang", "id", "bits"]).reset_index(drop=True)
    languages = sorted(rows["lang"].unique())
    if not languages:
        return LanguageModel([], np.zeros((0, 1 << BITS), "f4"), np.zeros((0, 0), "f4"))
    x = np.unpackbits(np.frombuffer(b"".join(rows["bits"]), "u1").reshape(len(rows), -1), axis=1).astype("f4")
    x /= np.maximum(1, np.sqrt(x.sum(1, keepdims=True)))
    marks = x[:landmarks]  # the languages take turns in this order
    k, y = (x @ marks.T).astype("f8"), (rows["lang"].to_numpy()[:, None] == np.array(languages)).astype("f8")
    among = (marks @ marks.T).astype("f8")
    share = 1 / y.sum(0)[y.argmax(1)][:, None]  # each language counts alike, however many texts it has
    normal = k.T @ (k * share) + penalty * among + 1e-8 * np.eye(len(marks))
    return LanguageModel(languages, marks, np.linalg.solve(normal, k.T @ (y * share)).astype("f4"))


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1). A text that is null or has no letter is ``und``
    with score 0, and so is every text if the model knows no language. Columns of these names are replaced."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        letter = regex.compile(r"\p{L}")
        for batch in batches:
            texts, out = batch.tolist(), []
            for at in range(0, len(texts), BATCH):
                some = texts[at:at + BATCH]
                values = presence(some) @ model.landmarks.T @ model.coefficients
                for text, v in zip(some, values):
                    if len(v) and isinstance(text, str) and letter.search(text):
                        out.append((model.languages[v.argmax()], float(np.clip(v.max(), 0, 1))))
                    else:
                        out.append((UNKNOWN, 0.0))
            yield pd.DataFrame(out, columns=["lang_pred", "score"])

    found = unused(docs, "_found")
    return docs.withColumn(found, predict(text_col)).withColumns(
        {c: F.col(found)[c] for c in ("lang_pred", "score")}).drop(found)
