"""Operators over raw detail-page source: structure profiles, anchors, URL harvests and the best
apply link per page.

Every page is independent, so everything per page is computed with array expressions on the page
row itself (map-only, no shuffle); rows are exploded only for outputs that are one row per item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import rules
from ..functions import html as H
from ..functions import urls as U
from ..functions.strings import ustrip


def page_structure(pages: DataFrame) -> DataFrame:
    h = F.col("html")
    return pages.select(
        "page_id",
        F.length(h).alias("length"),
        H.count_tag(h, "article").alias("articles"),
        H.count_tag(h, "div").alias("divs"),
        H.count_tag(h, "a").alias("links"),
        H.count_class_containing(h, "card").alias("cards"),
        H.count_class_containing(h, "job").alias("jobs"),
        H.count_class_containing(h, "listing").alias("listings"),
    )


def detect_blocked_pages(pages: DataFrame, keep: tuple = ()) -> DataFrame:
    h = F.col("html")
    p = pages.select(
        "page_id", *keep,
        F.length(h).alias("length"),
        H.count_tag(h, "div").alias("divs"),
        H.count_tag(h, "a").alias("links"),
    )
    blocked = F.col("length").isin(rules.BLOCKED_PAGE_LENGTHS) | (
        F.col("divs").isin(rules.BLOCKED_PAGE_DIVS) & (F.col("links") == rules.BLOCKED_PAGE_LINKS)
    )
    return p.withColumn("blocked", F.coalesce(blocked, F.lit(False)))


def staged(df: DataFrame, **cols: Column) -> DataFrame:
    """Add columns in a projection of their own.

    Catalyst does not merge a projection into the next one when that would evaluate a costly
    expression more than once, so a regex scan or array built here runs once per page however many
    later expressions read it."""
    return df.select("*", *[c.alias(n) for n, c in cols.items()])


def _elements(df: DataFrame, array_col: str, alias: str, *keep) -> DataFrame:
    """One row per (non-null) element of ``array_col``, with the ``keep`` columns.

    Uses ``explode_outer`` and filters the element afterwards: for a plain ``explode`` the
    optimizer infers a "non-empty array" filter and pushes it below the projections that build
    the array, which then evaluate the whole page scan a second time."""
    rows = df.select(*keep, F.explode_outer(array_col).alias(alias))
    return rows.where(F.col(alias).isNotNull())


def anchor_structs(html) -> Column:
    """Array of struct(position, href, text, target, rel) for the page's anchors, in order."""
    tagged = F.transform(H.anchors(html), lambda e: F.struct(e.alias("e"), H.anchor_open_tag(e).alias("o")))
    return F.transform(
        tagged,
        lambda t, i: F.struct(
            (i + 1).cast("int").alias("position"),
            H.attribute(t["o"], "href").alias("href"),
            H.anchor_text(t["e"]).alias("text"),
            H.attribute(t["o"], "target").alias("target"),
            H.attribute(t["o"], "rel").alias("rel"),
        ),
    )


def extract_anchors(pages: DataFrame) -> DataFrame:
    return pages.select("page_id", F.explode(anchor_structs("html")).alias("a")).select(
        "page_id", "a.position", "a.href", "a.text", "a.target", "a.rel"
    )


def _pass_structs(urls: Column, n: int) -> Column:
    return F.transform(F.array_distinct(urls), lambda u: F.struct(F.lit(n).alias("pass"), u.alias("url")))


def with_scans(pages: DataFrame) -> DataFrame:
    """Pages with ``_scan`` = platform URLs as struct(pass, url): pass 1 from the raw source, pass 2
    after decoding \\uXXXX escapes (each distinct within its pass)."""
    scans = F.concat(_pass_structs(H.scan_urls("html"), 1),
                     _pass_structs(H.scan_urls(H.decode_unicode_escapes("html")), 2))
    return staged(pages, _scan=scans)


def scan_page_urls(pages: DataFrame) -> DataFrame:
    return _elements(with_scans(pages.select("page_id", "html")), "_scan", "c", "page_id").select(
        "page_id", F.col("c.pass").cast("int").alias("pass"), "c.url"
    )


def _is_json(text: str) -> Column:
    """Whether the text is exactly one JSON value; repeated object keys are fine. The text is read as
    the only element of an array, with a field behind it that is found only if the text ends there."""
    one = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    ends = F.get_json_object(F.concat(F.lit('{"value":['), text, F.lit('],"after":1}')), "$.after") == "1"
    return F.coalesce(one & ends, F.lit(False))


def with_embedded(pages: DataFrame) -> DataFrame:
    """Pages with ``_emb`` = struct(parsed, urls) from the page's __NEXT_DATA__ blob, null when the
    page has none.

    A blob that parses as JSON gives every string value (not key) starting with 'http' that passes
    the job-URL check; a broken blob gives the platform-URL scan of its text."""
    b = staged(pages, _blob=H.next_data_blob("html"))
    b = staged(b, _parsed=_is_json("_blob"))
    values = F.filter(H.json_string_values("_blob"), lambda v: v.startswith("http") & U.is_job_url(v))
    urls = F.when(F.col("_parsed"), values).otherwise(H.scan_urls("_blob"))
    emb = F.when(F.col("_blob").isNotNull(), F.struct(F.col("_parsed").alias("parsed"), F.array_distinct(urls).alias("urls")))
    return staged(b, _emb=emb).drop("_blob", "_parsed")


def scan_embedded_json(pages: DataFrame) -> DataFrame:
    e = with_embedded(pages.select("page_id", "html"))
    return _elements(e, "_emb.urls", "url", "page_id", F.col("_emb.parsed").alias("parsed")).select(
        "page_id", "url", "parsed")


def with_candidates(pages: DataFrame) -> DataFrame:
    """Pages with ``_cand`` = distinct candidate URLs as struct(url, pass), pass being the smallest
    that found the URL (1, 2 raw/decoded scan, 3 JSON blob), sorted by url."""
    d = with_embedded(with_scans(pages))
    p3 = F.coalesce(_pass_structs(F.col("_emb.urls"), 3), F.array().cast("array<struct<pass:int,url:string>>"))
    every = F.concat("_scan", p3)
    d = staged(d, _sorted=F.array_sort(F.transform(every, lambda x: F.struct(x["url"].alias("url"), x["pass"].alias("pass")))))
    first_of_url = F.filter("_sorted", lambda x, i: (i == 0) | (F.col("_sorted")[i - 1]["url"] != x["url"]))
    return staged(d, _cand=first_of_url).drop("_scan", "_emb", "_sorted")


def distinct_urls(pages: DataFrame) -> DataFrame:
    """Distinct (page_id, url) over all three harvests of each page, without the pass."""
    return candidate_urls(pages).select("page_id", "url")


def candidate_urls(pages: DataFrame) -> DataFrame:
    return _elements(with_candidates(pages.select("page_id", "html")), "_cand", "c", "page_id").select(
        "page_id", "c.url", F.col("c.pass").cast("int").alias("pass")
    )


def accepted(a: Column) -> Column:
    h = ustrip(a["href"])
    return (
        h.startswith("http")
        & ~F.lower(h).contains(rules.BOARD_DOMAIN)
        & F.coalesce(U.is_job_url(h), F.lit(False))
    )


def with_layers(pages: DataFrame) -> DataFrame:
    """Pages with the first link of each layer, ``_l1`` to ``_l3`` and ``_c4``, or nulls.

    Layers: 1 accepted anchor whose text mentions apply; 2 accepted anchor opening a new tab
    (target _blank or rel noopener); 3 accepted anchor on a known platform; within a layer the
    first in the page. 4: the harvested candidate with the smallest (pass, url)."""
    d = staged(with_candidates(pages), _acc=F.filter(anchor_structs("html"), accepted))
    l1 = F.get(F.filter("_acc", lambda a: F.lower(a["text"]).contains("apply")), 0)
    l2 = F.get(F.filter("_acc", lambda a: (F.lower(a["target"]) == "_blank")
                        | F.coalesce(a["rel"].contains("noopener"), F.lit(False))), 0)
    l3 = F.get(F.filter("_acc", lambda a: U.detect_platform(ustrip(a["href"])).isNotNull()), 0)
    cand = F.array_min(F.transform("_cand", lambda c: F.struct(c["pass"].alias("p"), c["url"].alias("u"))))
    return staged(d, _l1=l1, _l2=l2, _l3=l3, _c4=cand).drop("_cand", "_acc")


def with_resolved(pages: DataFrame) -> DataFrame:
    """Pages with ``_url`` and ``_layer``: the best apply link of each page, or nulls."""
    d = with_layers(pages)
    url = F.coalesce(ustrip(F.col("_l1.href")), ustrip(F.col("_l2.href")), ustrip(F.col("_l3.href")), F.col("_c4.u"))
    layer = (
        F.when(F.col("_l1").isNotNull(), F.lit(1))
        .when(F.col("_l2").isNotNull(), F.lit(2))
        .when(F.col("_l3").isNotNull(), F.lit(3))
        .when(F.col("_c4").isNotNull(), F.lit(4))
    )
    return staged(d, _url=url, _layer=layer).drop("_l1", "_l2", "_l3", "_c4")


def resolve_apply_url(pages: DataFrame) -> DataFrame:
    r = with_resolved(pages.select("page_id", "job_id", "fetched_at", "html"))
    r = staged(r, _platform=U.detect_platform("_url"))
    return r.select(
        "page_id",
        "job_id",
        F.col("_url").alias("url"),
        F.when(F.col("_url").isNotNull(), F.coalesce(F.col("_platform"), F.lit("unknown"))).alias("platform"),
        F.col("_layer").cast("int").alias("layer"),
        "fetched_at",
    )


def links_per_job(resolved: DataFrame) -> DataFrame:
    """``job_key`` and ``best``, the best link of all resolved pages of a job: lowest layer, latest fetch,
    smallest url."""
    rank = F.struct(F.col("layer"), (-F.unix_micros("fetched_at")).alias("fetched"), F.col("url"))
    return resolved.where(F.col("url").isNotNull()).groupBy(F.col("job_id").alias("job_key")).agg(
        F.min_by(F.struct("url", "platform"), rank).alias("best"))


def link_layers_by_platform(resolved: DataFrame) -> DataFrame:
    """Per platform of the resolved apply links: pages, and how their links were found (apply text,
    new tab, platform host, harvested candidate). Pages without a link are counted under null."""
    layer = F.col("layer")
    return resolved.groupBy("platform").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(layer == 1).alias("by_apply_text"),
        F.count_if(layer == 2).alias("by_new_tab"),
        F.count_if(layer == 3).alias("by_platform_host"),
        F.count_if(layer == 4).alias("by_candidate"),
    )


def external_urls(pages: DataFrame) -> DataFrame:
    return pages.select("page_id", H.outside_urls("html").alias("urls"), H.apply_texts("html").alias("apply_texts"))


def listing_ids_in_pages(pages: DataFrame) -> DataFrame:
    ids = F.array_sort(F.array_distinct(F.filter(
        F.transform(anchor_structs("html"), lambda a: U.job_id_from_href(a["href"])), lambda x: x.isNotNull())))
    p = pages.select("page_id", ids.alias("ids"))
    # posexplode_outer and a filter afterwards, for the reason given in _elements
    rows = p.select("page_id", F.posexplode_outer("ids").alias("i", "job_id"), F.size("ids").cast("int").alias("n_ids"))
    return rows.where(F.col("job_id").isNotNull()).select(
        "page_id", "job_id", (F.col("i") + 1).cast("int").alias("rank"), "n_ids"
    )


def match_url_rules(anchors: DataFrame, url_rules=None) -> DataFrame:
    """Label each anchor's href with the name of the lowest-priority matching rule.

    ``url_rules`` is a list of (priority, name, pattern); it becomes one ordered CASE expression, so
    the labelling is a projection (no join, runs inside code generation)."""
    if url_rules is None:
        url_rules = [(i, n, p) for i, (n, p) in enumerate(rules.PLATFORM_RULES, start=1)]
    ordered = sorted(url_rules, key=lambda r: r[0])
    low = F.lower(F.col("href"))
    label = None
    for _, name, pattern in ordered:
        c = low.rlike(pattern)
        label = F.when(c, F.lit(name)) if label is None else label.when(c, F.lit(name))
    label = label if label is not None else F.lit(None).cast("string")
    return anchors.where(F.col("href").isNotNull()).select("page_id", "position", label.alias("label"))


def page_ext_ids(pages: DataFrame) -> DataFrame:
    return pages.select("page_id", U.second_last_segment("page_url").alias("ext"))
