"""The apply link that stands nearest to a page's apply button in the element tree.

A page's tags, read in order, raise and lower the depth, so the elements are nested intervals. Going
backwards from the button, every start tag that isn't matched on the way is an element around it; going
forwards, every unmatched end tag closes one. The number of those before a link is the number of steps from
the button up to the nearest element around both. Two passes over the tags give the nearest link of every
page, with no join and nothing kept but a few numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import rules
from ..functions import html as H
from ..functions import urls as U
from ..functions.strings import ustrip
from .pages import accepted, staged, with_layers

NO_ELEMENTS = r"(?is)<!--.*?-->|<script(?=[\s>]).*?</script\s*>"
TAG = r"</?[A-Za-z][^>]*>"
# elements without content, by their names or their closing slash
EMPTY = r"(?is)^<(?:area|base|br|col|embed|hr|img|input|link|meta|source|track|wbr)(?=[\s/>])|/>$"
# an anchor or a button up to its end, found from behind its '<' so that one inside another is found too
CONTROL = r"(?is)<(?=((a|button)(?=[\s>]).*?</\2\s*>))"
NEAR, FAR = 1, 8  # steps within which any link counts, and one that looks like an apply link
CLOSE, NONE, OPEN, CONTROL_TAG = -1, 0, 1, 2


def _tag_kinds() -> Column:
    return F.transform(F.regexp_extract_all("_body", F.lit(TAG), F.lit(0)), lambda t: (
        F.when(t.startswith("</"), CLOSE).when(t.rlike(r"(?i)^<(?:a|button)(?=[\s>])"), CONTROL_TAG)
        .when(t.rlike(EMPTY), NONE).otherwise(OPEN)))


def _controls() -> Column:
    """Anchors and buttons in order: the link, whether it is one and looks like one to apply, and whether the
    element is an apply button."""
    found = F.transform(F.regexp_extract_all("_body", F.lit(CONTROL), F.lit(1)), lambda e: F.struct(
        (~F.lower(F.substring(e, 1, 1)).eqNullSafe("a")).alias("button"), F.regexp_extract(e, r"(?s)^\w+([^>]*)", 1).alias("tag"),
        F.lower(F.regexp_replace(F.concat(F.lit("<"), e), r"<[^>]*>", "")).contains("apply").alias("apply")))
    found = F.transform(found, lambda c: F.struct(
        c["button"].alias("button"), c["apply"].alias("apply"), H.attribute(c["tag"], "href").alias("href"),
        F.coalesce(F.lower(H.attribute(c["tag"], "target")) == "_blank", F.lit(False)).alias("blank"),
        F.coalesce(F.lower(H.attribute(c["tag"], "rel")).contains("noopener"), F.lit(False)).alias("opener")))
    outside = lambda c: ~F.coalesce(F.lower(c["href"]).contains(rules.BOARD_DOMAIN), F.lit(False))
    return F.transform(found, lambda c: F.struct(
        c["href"].alias("href"), (c["apply"] & (c["button"] | outside(c))).alias("is_button"),
        F.when(c["button"] | ~F.coalesce(accepted(c), F.lit(False)), 0)
        .when(c["apply"] | c["blank"] | c["opener"], FAR).otherwise(NEAR).alias("reach")))


def _state(**fields) -> Column:
    return F.struct(*[(v if isinstance(v, Column) else F.lit(v)).cast("int").alias(k) for k, v in fields.items()])


def _nearest(forwards: bool) -> Column:
    """``steps`` to the nearest link behind (or before) the button and its place ``link`` among the controls.

    The state has the number of controls before this place, the depth relative to the button and the lowest
    depth so far."""
    button, reach = F.col("_button"), lambda i: F.get(F.col("_reach"), i)

    def forward(s: Column, kind: Column) -> Column:
        control, passed, here = kind == CONTROL_TAG, s["seen"] > button, s["seen"] == button
        steps = F.when(here, 0).otherwise(F.greatest(F.lit(1), 1 - s["low"]))
        nearer = control & (passed | here) & (steps <= reach(s["seen"])) & (reach(s["seen"]) > 0) & (steps < s["steps"])
        depth = F.when(passed, s["depth"] + F.least(kind, F.lit(1))).otherwise(1)
        return _state(seen=s["seen"] + control.cast("int"), depth=depth, low=F.when(passed, F.least(s["low"], depth)).otherwise(1),
                      steps=F.when(nearer, steps).otherwise(s["steps"]), link=F.when(nearer, s["seen"]).otherwise(s["link"]))

    def backward(s: Column, kind: Column) -> Column:
        control, before, at = kind == CONTROL_TAG, s["seen"] <= button, s["seen"] - 1
        depth = F.when(before, s["depth"] - F.least(kind, F.lit(1))).otherwise(0)
        steps = F.when(depth < s["low"], 0).otherwise(1 - s["low"])
        # of equally near links the first in the page wins, which comes last here
        nearer = control & before & (steps <= reach(at)) & (reach(at) > 0) & (steps <= s["steps"])
        return _state(seen=s["seen"] - control.cast("int"), depth=depth, low=F.least(s["low"], depth),
                      steps=F.when(nearer, steps).otherwise(s["steps"]), link=F.when(nearer, at).otherwise(s["link"]))

    tags, start = ("_tags", 0) if forwards else (F.reverse("_tags"), F.size("_reach"))
    return F.aggregate(tags, _state(seen=start, depth=0, low=0, steps=FAR + 1, link=-1), forward if forwards else backward)


def nearest_apply_link(pages: DataFrame) -> DataFrame:
    """One row per page: the accepted link nearest to its apply button, with the steps between them, else the
    first link to a known platform or the best harvested URL, without a distance.

    The button is the first 'button', or 'a' that doesn't lead to the board itself, with 'apply' in its text.
    Links up to one step away count, and up to eight if they look like apply links. Elements must be closed in
    the order in which they were opened."""
    d = staged(with_layers(pages.select("page_id", "job_id", "html")), _body=F.regexp_replace("html", NO_ELEMENTS, ""))
    d = staged(d, _tags=_tag_kinds(), _controls=_controls())
    d = staged(d, _reach=F.transform("_controls", lambda c: c["reach"]),
               _button=(F.array_position(F.transform("_controls", lambda c: c["is_button"]), True) - 1).cast("int"))
    has_button = F.col("_button") >= 0
    d = staged(d, _behind=F.when(has_button, _nearest(True)), _before=F.when(has_button, _nearest(False)))
    best = F.when(F.col("_before.steps") <= F.col("_behind.steps"), F.col("_before")).otherwise(F.col("_behind"))
    d = staged(d, _best=F.when(has_button & (best["link"] >= 0), best))
    url = F.coalesce(ustrip(F.get(F.col("_controls"), F.col("_best.link"))["href"]), ustrip(F.col("_l3.href")), F.col("_c4.u"))
    d = staged(d, _url=url)
    return d.select("page_id", "job_id", F.col("_url").alias("url"),
                    F.when(F.col("_url").isNotNull(), F.coalesce(U.detect_platform("_url"), F.lit("unknown"))).alias("platform"),
                    F.col("_best.steps").alias("distance"))
