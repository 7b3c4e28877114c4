"""A jobs file that is one large JSON document, read by many tasks.

Spark splits a text file only between lines, and such a document may have none that help. Every job ends
with ``}``, so the file is read in pieces that end there. What a ``}`` means depends on all text before it:
whether it stands in a string, and how deep. So the splits are first measured on their own, for both cases
a split may start in; adding these up, one short row per split, gives where each one starts. Then each task
cuts the jobs out of its splits, and only jobs that lie across splits are put together afterwards.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ordered import number_within
from ..session import saved, ship_package
from .tables import SCHEMAS

TOKEN = re.compile(r'\\.|["{}\[\]]', re.S)
JOBS_KEY = re.compile(r'(?<!\\)"jobs"\s*:\s*\Z')


def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per split: whether its quotes are odd in number, its first bracket, and the change of depth and the
    lowest depth, counting the brackets outside strings if it starts outside (0) or inside (1) a string."""
    splits: dict[int, list] = {}
    for batch in batches:
        for split, piece in zip(batch["split"], batch["piece"]):
            s = splits.setdefault(split, [0, "", [0, 0], [0, 0]])
            for token in TOKEN.findall(piece + "}"):
                if token == '"':
                    s[0] ^= 1
                elif len(token) == 1:
                    s[1] = s[1] or token
                    s[2][s[0]] += 1 if token in "{[" else -1
                    s[3][s[0]] = min(s[3][s[0]], s[2][s[0]])
    yield pd.DataFrame([(split, *s) for split, s in splits.items()], columns=["split", "odd", "bracket", "change", "lowest"])


class Cutter:
    """Cuts one split into rows ``(kind, split, n, part, text)``.

    ``job``: a whole element; ``n`` orders what starts in a split. ``part``: a piece of an element that goes
    on in another split; ``split`` is where it starts and n is -1 after its first piece. ``from``, ``to``: the
    list of jobs begins, or a list or object beside it ends. ``head``: the document without them.
    """

    def __init__(self, split: int, start: tuple[int, int, int], level: int):
        self.split, self.level = split, level
        self.quoted, self.depth, owner = start
        self.n, self.element, self.parts, self.head = 0, (owner, -1), [], []

    def mark(self, kind: str) -> tuple:
        self.n += 1
        return kind, self.split, self.n - 1, self.split, ""

    def feed(self, piece: str) -> Iterator[tuple]:
        mark, level = 0, self.level
        for token in TOKEN.finditer(piece):
            c = token[0]
            if c == '"':
                self.quoted ^= 1
            elif self.quoted or len(c) > 1:
                continue
            elif c in "{[":
                if self.depth == level:
                    self.element, self.n, mark = (self.split, self.n), self.n + 1, token.start()
                elif self.depth == level - 1:
                    before = piece[mark:token.start()]
                    if c == "[" and (level == 1 or JOBS_KEY.search(before)):
                        yield self.mark("from")
                    self.head += [before, "null"]
                self.depth += 1
            elif self.depth:  # nothing counts behind the end of the document
                self.depth -= 1
                if self.depth == level:
                    text = "".join([*self.parts, piece[mark:token.end()]])
                    yield "part" if self.element[1] < 0 else "job", *self.element, self.split, text
                    self.parts = []
                elif self.depth == level - 1:
                    yield self.mark("to")
                    mark = token.end()
                elif not self.depth:
                    self.head.append(piece[mark:token.end()])
        if self.depth > level:
            self.parts.append(piece[mark:])
        elif 0 < self.depth < level:
            self.head.append(piece[mark:])

    def rest(self) -> Iterator[tuple]:
        if self.parts:
            yield "part", *self.element, self.split, "".join(self.parts)
        if self.head:
            yield "head", self.split, 0, self.split, "".join(self.head)


def starts(measured: list) -> tuple[dict[int, tuple[int, int, int]], int]:
    """Where each split starts: in a string or not, how deep, and the split in which an open element began;
    and the depth at which the jobs stand."""
    level = 1 if measured and measured[0].bracket == "[" else 2
    out, quoted, depth, owner = {}, 0, 0, -1
    for s in measured:
        out[s.split] = (quoted, depth, owner)
        if depth + s.lowest[quoted] <= level:
            owner = s.split
        depth, quoted = depth + s.change[quoted], quoted ^ s.odd
    return out, level


def read_jobs_document(spark: SparkSession, path: str, schema: str = SCHEMAS["job_records"]) -> DataFrame:
    """The jobs of one JSON document at ``path`` (``{..., "jobs": [...]}``, or just the list), in file order.

    ``position`` counts from 0; ``document_count`` and ``document_updated`` are the document's ``count`` and
    ``updated``, null for a list. Other keys are ignored, wherever they stand; no jobs give no rows.
    """
    ship_package(spark)
    pieces = spark.read.option("lineSep", "}").text(path).select(F.input_file_block_start().alias("split"), F.col("value").alias("piece"))
    # one row per split of the file
    measured = sorted(pieces.mapInPandas(measure, "split long, odd int, bracket string, change array<long>, lowest array<long>").collect())
    start_of, level = starts(measured)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns, cutter = ["kind", "split", "n", "part", "text"], None
        for batch in batches:
            rows = []
            for split, piece in zip(batch["split"], batch["piece"]):
                if cutter is None or cutter.split != split:
                    rows += cutter.rest() if cutter else []
                    cutter = Cutter(split, start_of[split], level)
                rows += cutter.feed(piece + "}")
            yield pd.DataFrame(rows, columns=columns)
        if cutter:
            yield pd.DataFrame(list(cutter.rest()), columns=columns)

    found = saved(pieces.mapInPandas(cut, "kind string, split long, n long, part long, text string"), "jobs-document")
    # a row for every value of the document's own keys
    marks = sorted(found.where("kind in ('from', 'to')").select("split", "n", "kind").collect())
    first = next((m for m in marks if m.kind == "from"), None)
    last = next((m for m in marks if first and m.kind == "to" and m > first), None)
    head = "".join(r.text for r in found.where("kind = 'head'").orderBy("split").select("text").collect())

    in_order = F.array_sort(F.collect_list(F.struct("part", "text")))
    across = found.where("kind = 'part'").groupBy("split").agg(F.max("n").alias("n"), in_order.alias("parts")).select(
        "split", "n", F.array_join("parts.text", "").alias("text"))
    jobs = found.where("kind = 'job'").select("split", "n", "text").unionByName(across)
    at = F.struct("split", "n")
    place = lambda m: F.struct(F.lit(m.split).cast("long").alias("split"), F.lit(m.n).cast("long").alias("n"))
    jobs = jobs.where((at > place(first)) & (at < place(last)) if first and last else F.lit(False))
    about = F.from_json(F.lit(head if level == 2 else None).cast("string"), "count BIGINT, updated STRING")
    return number_within(jobs, ["split", "n"], bucket=F.col("split")).select(
        (F.col("position") - 1).alias("position"), F.from_json("text", schema).alias("job"), about.alias("about")).select(
        "position", "job.*", F.col("about.count").alias("document_count"), F.col("about.updated").alias("document_updated"))
