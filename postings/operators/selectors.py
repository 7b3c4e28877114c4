"""Config-driven record extraction from page source.

Each page is matched to a listing configuration: that of the career site its resolved apply link lies
on, else that of the link's platform; the largest id wins. The configuration names a container selector
and, per field, a selector plus 'text' or an attribute name. Elements are matched with a small CSS-selector matcher over the
standard library's HTML parser, run per Arrow batch with ``mapInPandas``: pages are independent,
so the work is spread over all tasks with no shuffle of page source.
"""

from __future__ import annotations

import json
import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from ..functions.strings import ustrip
from ..functions.urls import detect_platform
from .pages import with_resolved

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


class _Node:
    __slots__ = ("tag", "attrs", "children", "parent", "text", "order", "position")

    def __init__(self, tag, attrs, parent, order=0):
        self.tag, self.attrs, self.parent, self.order = tag, attrs, parent, order
        self.children, self.text = [], []
        self.position = 0  # among the parent's elements, from 1
        if parent is not None:
            parent.children.append(self)
            parent.text.append(self)
            self.position = len(parent.children)

    def text_content(self) -> str:
        out, stack = [], [self]
        while stack:
            part = stack.pop()
            if isinstance(part, str):
                out.append(part)
            else:
                stack.extend(reversed(part.text))
        return "".join(out)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#root", {}, None)
        self.stack = [self.root]
        self.elements = 0

    def _add(self, tag, attrs) -> _Node:
        self.elements += 1
        return _Node(tag, {k: (v or "") for k, v in attrs}, self.stack[-1], self.elements)

    def handle_starttag(self, tag, attrs):
        node = self._add(tag, attrs)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self._add(tag, attrs)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].text.append(data)


_TOKEN = re.compile(
    r"""(?P<comma>\s*,\s*)|(?P<child>\s*>\s*)|(?P<space>\s+)|(?P<tag>[a-zA-Z][\w-]*|\*)|\.(?P<cls>[\w-]+)|\#(?P<id>[\w-]+)
    |\[\s*(?P<attr>[\w:-]+)\s*(?:(?P<op>[*^$~]?=)\s*(?:"(?P<dq>[^"]*)"|'(?P<sq>[^']*)'|(?P<bare>[^\]\s"']+))\s*)?\]
    |:nth-child\(\s*(?P<nth>\d+)\s*\)|:(?P<edge>first|last)-child""", re.VERBOSE)

# How an attribute value is compared, by operator.
_COMPARE = {"=": lambda v, x: v == x, "*=": lambda v, x: x in v, "^=": lambda v, x: v.startswith(x),
            "$=": lambda v, x: v.endswith(x), "~=": lambda v, x: x in v.split()}


def parse_selector(selector) -> list | None:
    """A selector as its comma-separated alternatives, each a list of (is_child, tests); None when it is
    empty or has a form that isn't supported."""
    text = selector.strip() if isinstance(selector, str) else ""
    alternatives, at, child = [[]], 0, False
    tests = None  # of the element being read
    while at < len(text):
        m = _TOKEN.match(text, at)
        if m is None:
            return None
        at, kind, g = m.end(), m.lastgroup, m.groupdict()
        if g["comma"] or g["child"] or g["space"]:
            if tests is None:
                return None
            if g["comma"]:
                alternatives.append([])
            tests, child = None, bool(g["child"])
            continue
        if tests is None:
            tests = []
            alternatives[-1].append((child, tests))
        elif g["tag"]:
            return None
        if g["attr"]:
            tests.append(("attr", g["attr"].lower(), g["op"], next((g[k] for k in ("dq", "sq", "bare") if g[k] is not None), None)))
        elif g["tag"] != "*":
            tests.append((kind, g[kind].lower() if kind == "tag" else g[kind]))
    return alternatives if tests is not None else None


def _passes(node: _Node, test) -> bool:
    kind, value = test[:2]
    if kind == "tag":
        return node.tag == value
    if kind == "cls":
        return value in node.attrs.get("class", "").split()
    if kind == "id":
        return node.attrs.get("id") == value
    if kind == "nth":
        return node.position == int(value)
    if kind == "edge":
        return node.position == (1 if value == "first" else len(node.parent.children))
    have = node.attrs.get(value)
    return have is not None and (test[2] is None or _COMPARE[test[2]](have, test[3]))


def _select(scope: _Node, alternatives) -> list[_Node]:
    """Elements under ``scope`` that match the selector, in document order."""
    matched = {}
    for steps in alternatives:
        current = [scope]
        for is_child, tests in steps:
            found, searched = {}, set()
            for base in current:
                stack = list(base.children)
                while stack:
                    node = stack.pop()
                    if node.order in searched:
                        continue
                    if all(_passes(node, t) for t in tests):
                        found[node.order] = node
                    if not is_child:
                        searched.add(node.order)
                        stack.extend(node.children)
            current = [found[k] for k in sorted(found)]
        matched.update((n.order, n) for n in current)
    return [matched[k] for k in sorted(matched)]


def field_specs(config) -> dict[str, tuple]:
    """Field name -> (selector, 'text' or attribute name) of a configuration."""
    fields = config.get("fields") if isinstance(config, dict) else None
    specs = {}
    for name, spec in (fields if isinstance(fields, dict) else {}).items():
        spec = spec if isinstance(spec, dict) else {"selector": spec}
        attr = spec.get("attr")
        specs[name] = (spec.get("selector"), attr.lower() if isinstance(attr, str) and attr else "text")
    return specs


def extract_from_html(html: str, config) -> list[dict]:
    """Records of one page: per container element, each field's first matching value. A configuration that
    isn't an object, or whose container can't be read, gives none; see ``unreadable_selectors``."""
    container = parse_selector(config.get("container")) if isinstance(config, dict) else None
    if container is None:
        return []
    fields = {name: (parse_selector(selector), attr) for name, (selector, attr) in field_specs(config).items()}
    b = _TreeBuilder()
    b.feed(html or "")
    b.close()
    records = []
    for element in _select(b.root, container):
        record = {}
        for name, (steps, attr) in fields.items():
            hit = next(iter(_select(element, steps)), None) if steps else None
            record[name] = None if hit is None else hit.text_content().strip() if attr == "text" else hit.attrs.get(attr)
        records.append(record)
    return records


PROBLEMS_SCHEMA = "selector_id INT, part STRING, selector STRING"


def _problem_batches(batches):
    for pdf in batches:
        rows = []
        for row_id, text in zip(pdf["id"], pdf["config_json"]):
            try:
                config = json.loads(text)
            except (TypeError, ValueError):
                config = None
            if not isinstance(config, dict):
                rows.append((row_id, "config_json", text))
                continue
            parts = {"container": config.get("container")} | {f"fields.{n}": s for n, (s, _) in field_specs(config).items()}
            rows += [(row_id, part, None if s is None else str(s)) for part, s in parts.items() if parse_selector(s) is None]
        yield pd.DataFrame(rows, columns=["selector_id", "part", "selector"])


def unreadable_selectors(selectors: DataFrame) -> DataFrame:
    """Parts of the listing configurations that record extraction can't use: broken configurations, and
    missing or unsupported selectors."""
    ship_package(selectors.sparkSession)
    return selectors.where("type = 'listing' and id is not null").select("id", "config_json").mapInPandas(_problem_batches, PROBLEMS_SCHEMA)


OUTPUT_SCHEMA = "page_id BIGINT, record INT, fields MAP<STRING, STRING>"


def _extract_batches(batches):
    for pdf in batches:
        rows = []
        for page_id, html, cfg in zip(pdf["page_id"], pdf["html"], pdf["config_json"]):
            try:
                config = json.loads(cfg)
            except (TypeError, ValueError):
                continue
            for i, rec in enumerate(extract_from_html(html, config), start=1):
                rows.append((int(page_id), i, rec))
        yield pd.DataFrame(rows, columns=["page_id", "record", "fields"])


def listing_config_per_platform(selectors: DataFrame, platforms: DataFrame) -> DataFrame:
    cfg = (
        selectors.where((F.col("type") == "listing") & F.col("job_site_id").isNull() & F.col("ats_platform_id").isNotNull())
        .groupBy("ats_platform_id").agg(F.max_by("config_json", "id").alias("config_json"))
    )
    p = platforms.where("name is not null").select(F.col("id").alias("ats_platform_id"), F.lower(F.trim("name")).alias("platform"))
    return cfg.join(p, "ats_platform_id").groupBy("platform").agg(F.max_by("config_json", "ats_platform_id").alias("config_json"))


def listing_config_per_host(selectors: DataFrame, sites: DataFrame) -> DataFrame:
    """``host, config_json``: the latest listing configuration of the career site on each domain."""
    cfg = selectors.where((F.col("type") == "listing") & F.col("job_site_id").isNotNull()).select("id", "job_site_id", "config_json")
    s = sites.select(F.col("id").alias("job_site_id"), F.lower(ustrip("domain")).alias("host")).where("host <> ''")
    return cfg.join(s, "job_site_id").groupBy("host").agg(F.max_by("config_json", "id").alias("config_json"))


def extract_records(pages: DataFrame, selectors: DataFrame, platforms: DataFrame, sites: DataFrame) -> DataFrame:
    """One row per extracted record: page, 1-based record number in the page, field -> value.

    A page takes the configuration of the career site that its apply link lies on, else that of the
    link's platform. Link host and platform are computed on the page row itself, with no self-join that
    would shuffle page source. The joins are null-safe: a plain equality would let the optimizer add a
    "not null" filter and push it below the projections that compute the link, which would then
    evaluate the whole link resolution a second time. Spark broadcasts the configurations while they are small."""
    resolved = with_resolved(pages.select("page_id", "html"))
    linked = resolved.select("page_id", "html", F.lower(detect_platform(F.col("_url"))).alias("platform"),
                             F.lower(F.regexp_extract("_url", "://([^/?#:]*)", 1)).alias("host"))
    by_platform = listing_config_per_platform(selectors, platforms).toDF("_platform", "_platform_config")
    by_host = listing_config_per_host(selectors, sites).toDF("_host", "_site_config")
    work = linked.join(by_platform, F.col("platform").eqNullSafe(F.col("_platform")), "left").join(
        by_host, F.col("host").eqNullSafe(F.col("_host")), "left").select(
        "page_id", "html", F.coalesce("_site_config", "_platform_config").alias("config_json")).where("config_json is not null")
    ship_package(pages.sparkSession)
    return work.mapInPandas(_extract_batches, OUTPUT_SCHEMA)
