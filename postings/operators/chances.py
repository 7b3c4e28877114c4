"""How likely an application succeeds, learned from the outcomes of earlier ones.

The chance is the overall share of successes plus an effect of the site and the mean effect of the title's
words. A site's or word's effect is the difference of its own share, shrunk by empirical Bayes: where shares
differ no more than chance would make them, or few outcomes are known, little of it remains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def features() -> Column:
    """What an application is judged by: its site and its title's distinct words, in lower case."""
    words = F.array_distinct(F.filter(F.split(F.lower("_title"), r"[^\p{L}\p{N}]+"), lambda w: w != ""))
    one = lambda kind, value: F.struct(F.lit(kind).alias("kind"), value.alias("value"))
    return F.concat(F.array(one("site", F.col("_site"))),
                    F.transform(words, lambda w: one("word", w)))


def judged_by(rows: DataFrame) -> DataFrame:
    """``rows`` with ``_site`` and ``_title``, empty where missing."""
    return rows.withColumns({"_site": F.coalesce(F.col("job_site_id").cast("string"), F.lit("")), "_title": F.coalesce("job_title", F.lit(""))})


def learn(results: DataFrame) -> tuple[float | None, DataFrame]:
    """The share of successes in ``results`` (``job_site_id, job_title, won``), None without any, and the effects
    ``kind, value, effect``."""
    share = results.agg(F.avg("won")).first()[0]
    p = F.lit(share).cast("double")
    noise = p * (1 - p)
    alike = judged_by(results).groupBy("_site", "_title").agg(F.count(F.lit(1)).alias("n"), F.sum("won").alias("s"))
    groups = alike.select("n", "s", F.explode(features()).alias("f")).groupBy("f.kind", "f.value").agg(
        F.sum("n").alias("n"), (F.sum("s") / F.sum("n") - p).alias("off"))
    n = F.sum("n")
    spread = F.try_divide(F.sum(F.col("n") * F.col("off") ** 2) - (F.count(F.lit(1)) - 1) * noise, n - F.sum(F.col("n") ** 2) / n)
    kinds = groups.groupBy("kind").agg(F.greatest(F.lit(0.0), F.coalesce(spread, F.lit(0.0))).alias("spread"))
    kept = F.coalesce(F.try_divide(F.col("spread"), F.col("spread") + noise / F.col("n")), F.lit(0.0))
    return share, groups.join(kinds, "kind").select("kind", "value", (kept * F.col("off")).alias("effect"))


def with_chance(rows: DataFrame, share: float | None, effects: DataFrame) -> DataFrame:
    """``rows`` (``job_site_id, job_title``) with ``success_chance``; a half where nothing was learned. It is
    worked out once for every site and title."""
    rows = judged_by(rows)
    alike = rows.select("_site", "_title").distinct()
    parts = alike.select("_site", "_title", F.explode(features()).alias("f")).select("_site", "_title", "f.*").join(effects, ["kind", "value"], "left")
    effect = F.coalesce("effect", F.lit(0.0))
    found = parts.groupBy("_site", "_title").agg(
        (F.sum(F.when(F.col("kind") == "site", effect)) + F.coalesce(F.avg(F.when(F.col("kind") == "word", effect)), F.lit(0.0))).alias("_effect"))
    # rounded, so that the order in which effects were added up doesn't decide between equal listings
    chance = F.round(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.lit(0.5 if share is None else share) + F.col("_effect"))), 9)
    return rows.join(found, ["_site", "_title"]).withColumn("success_chance", chance).drop("_site", "_title", "_effect")


def outcomes(apps: DataFrame) -> DataFrame:
    return apps.where(F.col("status").isin("success", "failed")).select(
        "job_site_id", "job_title", "applied_at", F.when(F.col("status") == "success", 1.0).otherwise(0.0).alias("won"))


def held_out_errors(results: DataFrame, days: int = 30) -> tuple[float | None, float | None]:
    """Mean squared errors on the last ``days`` of ``results``, of a model learned from those before and of
    always giving their share of successes; None twice if either side is empty."""
    cut = results.agg(F.max("applied_at") - F.make_interval(days=F.lit(days))).first()[0]
    if cut is None:
        return None, None
    share, effects = learn(results.where(F.col("applied_at") < F.lit(cut)))
    if share is None:
        return None, None
    tested = with_chance(results.where(F.col("applied_at") >= F.lit(cut)), share, effects)
    return tuple(tested.agg(F.avg((F.col("success_chance") - F.col("won")) ** 2), F.avg((F.lit(share) - F.col("won")) ** 2)).first())
