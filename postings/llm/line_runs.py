"""Removal of repeated runs of lines across documents.

Each document is a sequence of line ids. Prefix doubling ranks every suffix of every sequence by its
first 1, 2, 4, ... lines: the rank over twice as many lines comes from the ranks of the two halves. (A
rank is a 64-bit digest: it sorts equal beginnings together, which is all that is needed, and no global
sort per round. Among n runs about n * n / 2**65 are mistaken for another.) Suffixes that share a beginning of at least ``min_words`` words form an interval of
common prefixes; its first suffix in document order stays, and the run is deleted from the later ones.
Shorter runs, down to a line of ``few_words`` words, are boilerplate if they stand in at least ``common_docs``
documents, and go in the same way; in fewer documents they may well be chance. Overlapping runs add up to
the maximal repeated ones. Everything is DataFrame expressions: doubling happens within a document's row,
and only run digests are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postings.llm.common import WORD
from postings.session import saved


def _at(array: str, i: Column) -> Column:
    return F.get(F.col(array), i.cast("int"))


def repeated_runs(lines: DataFrame, min_words: int, few_words: int, common_docs: int) -> DataFrame:
    """``row, first, last`` for every later copy of a run: the positions of its first and last line.

    ``lines`` has ``row`` and ``lines`` (array of strings). A run is the shortest one with ``min_words``
    words that starts, or ends, at some line, so together they cover every longer repeated run. Runs with
    ``few_words`` words are found alike, and count if ``common_docs`` rows have them.
    """
    levels = max(1, min_words.bit_length())
    seq = lines.select("row", F.filter(F.transform("lines", lambda x, i: F.struct(
        i.alias("pos"), F.regexp_count(x, F.lit(WORD)).alias("words"), F.xxhash64(x).alias("id"))),
        lambda s: s["words"] > 0).alias("s"))
    seq = seq.select("row", F.col("s.pos").alias("pos"), F.size("s").alias("n"),
                     F.col("s.words").alias("w0"), F.col("s.id").alias("r0")).filter("n > 0")
    for k in range(levels - 1):
        half = 1 << k
        seq = seq.select("*", F.transform(f"w{k}", lambda x, i: x + F.coalesce(_at(f"w{k}", i + half), F.lit(0))).alias(f"w{k + 1}"),
                         F.transform(f"r{k}", lambda x, i: F.xxhash64(x, _at(f"r{k}", i + half))).alias(f"r{k + 1}"))

    def shortest(i: Column, forward: bool, least: int) -> Column:
        """Lines in the shortest run with enough words from (or up to) line ``i``; null if there is none."""
        state = F.struct(F.lit(0).alias("n"), F.lit(0).alias("words"))
        for k in reversed(range(max(1, least.bit_length()))):
            size = 1 << k

            def longer(s: Column) -> Column:
                start = i + s["n"] if forward else i - s["n"] - size + 1
                more = s["words"] + _at(f"w{k}", start)
                fits = (start >= 0) & (start + size <= F.col("n")) & (more < least)
                return F.when(fits, F.struct((s["n"] + size).alias("n"), more.alias("words"))).otherwise(s)

            # one-element transform: binds the state, so that it isn't repeated in every branch
            state = F.transform(F.array(state), longer)[0]
        end = lambda s: i + s["n"] if forward else i - s["n"]
        return F.transform(F.array(state), lambda s: F.when(
            (end(s) >= 0) & (end(s) < F.col("n")) & (s["words"] + F.coalesce(F.when(end(s) >= 0, _at("w0", end(s))), F.lit(0)) >= least),
            s["n"] + 1))[0]

    each = F.sequence(F.lit(0), F.col("n") - 1)

    def of_words(least: int) -> list[Column]:
        enough = lambda i: _at("w0", i) >= least
        run = lambda start, size: F.struct(start.alias("start"), size.alias("size"), F.lit(least == min_words).alias("long"))
        return [F.transform(each, lambda i: run(i, F.when(enough(i), 1).otherwise(shortest(i, True, least)))),
                F.filter(F.transform(F.filter(each, lambda i: ~enough(i)), lambda i: F.transform(
                    F.array(shortest(i, False, least)), lambda m: run(i - m + 1, m))[0]), lambda r: r["size"] > 1)]

    runs = seq.withColumn("run", F.explode(F.concat(*of_words(min_words), *(of_words(few_words) if few_words < min_words else []))))
    runs = runs.filter("run.size is not null").withColumn("start", F.col("run.start")).withColumn("size", F.col("run.size"))
    # two overlapping power-of-two ranks identify a run of any length
    name = F.lit(None).cast("long")
    for k in range(levels):
        name = F.when(F.col("size") >= (1 << k), F.xxhash64(
            _at(f"r{k}", F.col("start")), _at(f"r{k}", F.col("start") + F.col("size") - (1 << k)), "size")).otherwise(name)
    runs = saved(runs.select("row", _at("pos", F.col("start")).alias("first"),
                             _at("pos", F.col("start") + F.col("size") - 1).alias("last"), name.alias("name"), "run.long"), "line-runs")
    # counted and reduced before the shuffle, so a line found everywhere costs a row per task
    intervals = (runs.groupBy("name").agg(F.count("*").alias("copies"), F.min(F.struct("row", "first")).alias("stays"), F.max("long").alias("enough"))
                 .filter((F.col("enough") & (F.col("copies") > 1)) | (F.col("copies") >= common_docs)))
    found = saved(runs.join(intervals, "name").select("name", "row", "first", "last", "stays", "enough"), "line-intervals")
    short = found.filter("not enough")
    common = short.groupBy("name").agg(F.count_distinct("row").alias("docs")).filter(F.col("docs") >= common_docs)
    counted = found.filter("enough").unionByName(short.join(common, "name", "left_semi"))
    return counted.filter(F.struct("row", "first") != F.col("stays")).select("row", "first", "last")


def remove_repeated_lines(docs: DataFrame, text_col: str = "text", min_words: int = 20,
                          removed_col: str | None = None, few_words: int = 3, common_docs: int = 10) -> DataFrame:
    """``docs`` with every later copy of a repeated run of lines taken out of ``text_col``.

    A run counts if it has at least ``min_words`` words, or at least ``few_words`` and stands in at least
    ``common_docs`` rows; its first copy, in the order of the rows, stays.
    Blank lines inside a run go with it. Null and empty texts and all other columns stay as they are; a
    document whose lines all go keeps its row with an empty text. ``removed_col`` names an optional new
    column with the number of lines removed.
    """
    names = docs.columns
    # positional names keep any column of the input from clashing with the ones used here
    rows = saved(docs.toDF(*[f"c{i}" for i in range(len(names))]).withColumn("row", F.monotonically_increasing_id()), "line-dedup")
    text = f"c{names.index(text_col)}"
    runs = repeated_runs(rows.select("row", F.split(text, "\n").alias("lines")), min_words, few_words, common_docs)
    gone = (runs.groupBy("row").agg(F.collect_set(F.struct("first", "last")).alias("runs"))
            .select("row", F.array_distinct(F.flatten(F.transform("runs", lambda r: F.sequence(r["first"], r["last"])))).alias("gone")))
    joined = rows.join(gone, "row", "left").withColumn("lines", F.when(F.col("gone").isNotNull(), F.split(text, "\n")))
    rest = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("gone"))
    left = F.when(F.col("gone").isNull(), F.col(text)).otherwise(
        F.array_join(F.transform(rest, lambda i: F.get(F.col("lines"), i)), "\n"))
    out = [(left if f"c{i}" == text else F.col(f"c{i}")).alias(n) for i, n in enumerate(names)]
    if removed_col:
        out.append(F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).alias(removed_col))
    return joined.select(*out)
