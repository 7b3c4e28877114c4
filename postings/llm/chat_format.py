"""Chat records of many layouts, formatted with one reversible template.

A record is a JSON object. The hash of its nested field paths picks a declared mapping, which says where
the turns are; the turns are then written with markers, and any marker inside a text is escaped.

Template, per turn: ``<|role|>`` + role + ``<|text|>`` + text + ``<|end|>``. In roles and texts a
backslash is doubled and ``<|`` becomes ``<\\|``, so no marker can be forged and everything reads back.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postings.session import ship_package

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns: a list of messages, or fields that are one turn each."""

    name: str
    messages: str = ""
    role: str = ""
    text: str = ""
    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()
    optional: tuple[str, ...] = ()
    roles: dict[str, str] = field(default_factory=dict, hash=False)

    def paths(self) -> set[str]:
        if self.messages:
            return {self.messages, f"{self.messages}[].{self.role}", f"{self.messages}[].{self.text}"}
        return {p for _, fields in self.turns for p in fields}


SPEAKERS = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
LAYOUTS = (
    Layout("messages", "messages", "role", "content"),
    Layout("turns", "turns", "role", "text"),
    Layout("conversations", "conversations", "from", "value", roles=SPEAKERS),
    Layout("prompt_completion", turns=(("system", ("system",)), ("user", ("prompt",)), ("assistant", ("completion",))),
           optional=("system",)),
    Layout("prompt_response", turns=(("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",))),
           optional=("system",)),
    Layout("instruction", turns=(("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",))),
           optional=("system", "input")),
)


def field_paths(value: object, at: str = "") -> set[str]:
    """Nested field paths; ``[]`` stands for the elements of a list."""
    if isinstance(value, dict):
        inner = [(f"{at}.{k}" if at else k, v) for k, v in value.items()]
        return {p for p, _ in inner}.union(*(field_paths(v, p) for p, v in inner))
    if isinstance(value, list):
        return set().union(*(field_paths(v, f"{at}[]") for v in value))
    return set()


def fingerprint(paths: set[str]) -> str:
    return hashlib.md5("\n".join(sorted(paths)).encode()).hexdigest()


def layout_table(layouts: tuple[Layout, ...] = LAYOUTS) -> dict[str, Layout]:
    """Each layout under the fingerprint of its paths, with every choice of its optional fields; a list
    may also be empty."""
    out = {}
    for layout in layouts:
        for n in range(len(layout.optional) + 1):
            for left_out in combinations(layout.optional, n):
                out[fingerprint(layout.paths() - set(left_out))] = layout
        if layout.messages:
            out[fingerprint({layout.messages})] = layout
    return out


def layout_of(record: object, table: dict[str, Layout]) -> Layout | None:
    """The first layout whose own fields the record has, whatever else is in it; one with an empty list of
    messages only if no other fits."""
    paths, empty = field_paths(record), None
    for layout in dict.fromkeys(table.values()):
        own = paths & layout.paths()
        if table.get(fingerprint(own)) is layout:
            if len(own) > 1:
                return layout
            empty = empty or layout
    return empty


def canonical_turns(record: object, table: dict[str, Layout]) -> tuple[str, list[tuple[str, str]]] | None:
    """The layout's name and the turns as (role, text); None for a record of no known layout."""
    layout = layout_of(record, table)
    if layout is None:
        return None
    as_text = lambda x: "" if x is None else x if isinstance(x, str) else json.dumps(x, ensure_ascii=False)
    if layout.messages:
        turns = [(as_text((m or {}).get(layout.role)), as_text((m or {}).get(layout.text))) for m in record[layout.messages] or []]
        return layout.name, [(layout.roles.get(r, r), t) for r, t in turns]
    turns = [(role, [as_text(record[f]) for f in fields if record.get(f) is not None], fields) for role, fields in layout.turns]
    return layout.name, [(role, "\n\n".join(x for x in texts if x)) for role, texts, fields in turns
                         if texts or not set(fields) <= set(layout.optional)]


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return "\\".join(part.replace("<\\|", "<|") for part in text.split("\\\\"))


def write_turns(turns: list[tuple[str, str]], learned: str = "assistant") -> tuple[str, list[dict]]:
    """The formatted text and the spans, in code points, of the texts of role ``learned``."""
    out, at, spans = [], 0, []
    for role, text in turns:
        head, body = f"{ROLE}{escape(role)}{TEXT}", escape(text)
        if role == learned:
            spans.append({"start": at + len(head), "end": at + len(head) + len(body)})
        out += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(out), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that ``write_turns`` was given."""
    turns = [turn.removeprefix(ROLE).split(TEXT, 1) for turn in formatted.split(END)[:-1]]
    return [(unescape(role), unescape(text)) for role, text in turns]


def format_chats(records: DataFrame, id_col: str = "conv_id", record_col: str = "record",
                 layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``conv_id, layout, formatted, loss_spans`` for JSON records; a record of no known layout, or one
    that isn't JSON, keeps its row with nulls. Fields that its layout doesn't name are ignored."""
    ship_package(records.sparkSession)
    table = layout_table(layouts)
    id_type = records.schema[id_col].dataType.simpleString()

    def one(record: str | None) -> tuple:
        try:
            found = canonical_turns(json.loads(record), table) if isinstance(record, str) else None
        except ValueError:
            found = None
        return (found[0], *write_turns(found[1])) if found else (None, None, None)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = pd.DataFrame([one(r) for r in b["record"]], columns=["layout", "formatted", "loss_spans"], dtype=object)
            out.insert(0, "conv_id", b["id"].to_numpy())
            yield out

    return records.select(F.col(id_col).alias("id"), F.col(record_col).alias("record")).mapInPandas(
        run, f"conv_id {id_type}, layout string, formatted string, loss_spans array<struct<start: long, end: long>>")


def turn_rows_as_records(turns: DataFrame) -> DataFrame:
    """``conv_id, record`` from a row per turn (``conv_id, turn, role, text``), in the order of ``turn``;
    repeated turn numbers follow by role and text."""
    in_order = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    return turns.groupBy("conv_id").agg(in_order.alias("t")).select("conv_id", F.to_json(
        F.struct(F.transform("t", lambda x: F.struct(x["role"].alias("role"), x["text"].alias("text"))).alias("turns")),
        {"ignoreNullFields": "false"}).alias("record"))


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests of what reads back from ``format_chats`` output: all turns, and the unescaped
    text under the loss spans."""
    ship_package(formatted.sparkSession)
    columns = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def digest(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, own in zip(texts, spans):
            if text is None:
                out.append((None,) * 5)
                continue
            turns = read_turns(text)
            loss = "".join(unescape(text[s["start"]:s["end"]]) for s in own)
            whole = "".join(f"{role}\n{body}\n" for role, body in turns)
            out.append((len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(loss),
                        hashlib.sha256(loss.encode()).hexdigest(), len(text)))
        return pd.DataFrame(out, columns=columns)

    return formatted.withColumn("_d", digest("formatted", "loss_spans")).select("conv_id", "_d.*", "layout")
