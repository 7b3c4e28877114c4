"""The nearest apply link against a plain walk through the element tree, on made-up and on stored pages."""

from __future__ import annotations

from html.parser import HTMLParser

import pytest
from pyspark.sql import functions as F

from postings.operators import pages as P
from postings.operators.element_tree import nearest_apply_link

JOB = "https://boards.greenhouse.io/acme/jobs/"
PLAIN = "https://acme.example/careers/job/"
PAGES = {
    "the button itself": (f'<div><a href="{PLAIN}1">Apply</a></div><a href="{PLAIN}2">Apply</a>', f"{PLAIN}1", 0),
    "a link around it": (f'<a href="{PLAIN}3"><button>Apply now</button></a>', f"{PLAIN}3", 0),
    "its neighbour": (f'<p><a href="{PLAIN}1">one</a></p><div><button>Ap<b>ply</b></button><a href="{PLAIN}4">here</a></div>', f"{PLAIN}4", 1),
    "the one before, not behind": (f'<div><a href="{PLAIN}5">x</a><br><button>apply</button><a href="{PLAIN}6">y</a></div>', f"{PLAIN}5", 1),
    "two steps, new tab": (f'<div><a href="{PLAIN}7" target="_BLANK">go</a><div><img src=x><button>APPLY</button></div></div>', f"{PLAIN}7", 2),
    "two steps, plain": (f'<div><a href="{PLAIN}8">go</a><div><button>Apply</button></div></div>', None, None),
    "too far": ("<div>" + f'<a rel="noopener" href="{PLAIN}9">go</a>' + "<i>" * 8 + "<button>apply</button>" + "</i>" * 8 + "</div>", None, None),
    "far enough": ("<div>" + f'<a rel="noopener" href="{PLAIN}9">go</a>' + "<i>" * 7 + "<button>apply</button>" + "</i>" * 7 + "</div>", f"{PLAIN}9", 8),
    "no button": (f'<a href="{PLAIN}10">go</a><a href="{JOB}1234567"> x</a>', f"{JOB}1234567", None),
    "the board's own button": (f'<div><a href="https://board.example/apply">Apply</a><a href="{PLAIN}11">x</a></div>', None, None),
    "commented out": (f'<!-- <button>apply</button><a href="{PLAIN}12"> --><script>"<button>apply</button>"</script><a href="{PLAIN}13">x</a>', None, None),
    "nothing": ("", None, None),
}


class Tree(HTMLParser):
    """Elements in order, each with the chain of elements around it."""

    def __init__(self, html):
        super().__init__()
        self.path, self.elements = [], []
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        element = {"tag": tag, "attrs": dict(attrs), "text": "", "around": list(self.path)}
        self.elements.append(element)
        if f"<{tag}>" not in ("<br>", "<img>", "<meta>", "<link>", "<input>", "<hr>"):
            self.path.append(element)

    def handle_endtag(self, tag):
        if self.path:
            self.path.pop()

    def handle_data(self, data):
        for element in self.path:
            element["text"] += data


def expected(html, links):
    elements = Tree(html).elements
    button = next((e for e in elements if "apply" in e["text"].lower() and (
        e["tag"] == "button" or e["tag"] == "a" and "board.example" not in (e["attrs"].get("href") or ""))), None)
    found = []
    for place, e in enumerate(elements if button else []):
        href = (e["attrs"].get("href") or "").strip()
        if e["tag"] == "a" and href in links:
            if e is button or any(e is x for x in button["around"]):
                steps = 0
            else:
                steps = next((n for n, x in enumerate(reversed(button["around"]), 1) if any(x is y for y in e["around"])), 99)
            likely = "apply" in e["text"].lower() or (e["attrs"].get("target") or "").lower() == "_blank" or "noopener" in (e["attrs"].get("rel") or "").lower()
            if steps <= (8 if likely else 1):
                found.append((steps, place, href))
    return (min(found)[2], min(found)[0]) if found else None


def test_made_up_pages(spark):
    rows = spark.createDataFrame([(i, "j", html) for i, (html, *_) in enumerate(PAGES.values())], "page_id long, job_id string, html string")
    got = nearest_apply_link(rows).orderBy("page_id").collect()
    assert {n: (r.url, r.distance) for n, r in zip(PAGES, got)} == {n: (url, steps) for n, (_, url, steps) in PAGES.items()}
    assert nearest_apply_link(rows.limit(0)).count() == 0


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_stored_pages(spark, request, tables):
    pages = spark.read.parquet(f"{request.getfixturevalue(tables)}/job_pages.parquet")
    links = P.with_layers(pages.select("page_id", "html")).select(
        "page_id", F.transform(F.filter(P.anchor_structs("html"), P.accepted), lambda a: F.trim(a["href"])).alias("ok"),
        F.coalesce(F.trim("_l3.href"), F.col("_c4.u")).alias("rest"))
    known = {r.page_id: r for r in links.collect()}
    html = {r.page_id: r.html for r in pages.collect()}
    for r in nearest_apply_link(pages).collect():
        want = expected(html[r.page_id] or "", set(known[r.page_id].ok or []))
        assert (r.url, r.distance) == (want or (known[r.page_id].rest, None)), html[r.page_id]
