"""URL expressions: posting ids, absolute links, platform detection, job-URL classification,
requisition ids, URL templates and the board's search URL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import rules
from .strings import col_, contains_any, nonempty, ustrip

VIEWJOB_ID = r"/viewjob/([A-Za-z0-9_-]+)"
REQUISITION_ID = r"[0-9]{2}-[0-9]{4,10}"


def job_id_from_href(href, pattern: str = VIEWJOB_ID) -> Column:
    """Posting id after the first '/viewjob/'; null when absent."""
    return nonempty(F.regexp_extract(col_(href), pattern, 1))


def absolute_url(href, base: str = rules.BOARD_BASE) -> Column:
    """Link made absolute against ``base``: kept when it starts with 'http', else base + href,
    with a '/' added when href does not start with one."""
    h = col_(href)
    return (
        F.when(h.startswith("http"), h)
        .when(h.startswith("/"), F.concat(F.lit(base), h))
        .otherwise(F.concat(F.lit(base + "/"), h))
    )


def detect_platform(url, platform_rules=None) -> Column:
    """Name of the first platform rule whose pattern occurs in the lower-cased URL; null if none,
    or when the URL is null or empty."""
    platform_rules = platform_rules or rules.PLATFORM_RULES
    low = F.lower(col_(url))
    expr = None
    for name, pattern in platform_rules:
        cond = low.rlike(pattern)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.when(low.isNull() | (low == ""), F.lit(None).cast("string")).otherwise(expr)


def url_path(url) -> Column:
    """Path part of a URL as a generic URL parser sees it: after an optional scheme and an
    optional '//authority', up to '?' or '#', without ';params' of the last segment."""
    path = F.regexp_extract(col_(url), r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://[^/?#]*)?([^?#]*)", 1)
    return F.regexp_replace(path, r";[^/]*$", "")


def path_depth(url) -> Column:
    """Number of non-empty path segments."""
    return F.size(F.filter(F.split(url_path(url), "/"), lambda x: x != ""))


def reject_reason(url) -> Column:
    """First failed test of the job-URL check, null when the URL is accepted.

    Order: not_http, internal, social, file, policy, depth0, depth1 (one segment and no known
    platform), no_keyword (no platform and no job-path keyword)."""
    s = ustrip(col_(url))
    low = F.lower(s)
    before_query = F.substring_index(F.substring_index(low, "?", 1), "#", 1)
    platform = detect_platform(s)
    depth = path_depth(s)
    file_ext = F.lit(False)
    for ext in rules.FILE_EXTENSIONS:
        file_ext = file_ext | before_query.endswith(ext)
    return (
        F.when(s.isNull() | ~s.startswith("http"), F.lit("not_http"))
        .when(low.contains(rules.BOARD_DOMAIN), F.lit("internal"))
        .when(contains_any(low, rules.SOCIAL_DOMAINS), F.lit("social"))
        .when(file_ext, F.lit("file"))
        .when(contains_any(low, rules.POLICY_SEGMENTS), F.lit("policy"))
        .when(depth == 0, F.lit("depth0"))
        .when((depth == 1) & platform.isNull(), F.lit("depth1"))
        .when(platform.isNotNull(), F.lit(None).cast("string"))
        .when(contains_any(low, rules.JOB_PATH_KEYWORDS), F.lit(None).cast("string"))
        .otherwise(F.lit("no_keyword"))
    )


def is_job_url(url) -> Column:
    return reject_reason(url).isNull()


def requisition_id(text) -> Column:
    """First 'dd-dddd..' requisition id (2 digits, dash, 4 to 10 digits) in the text, or null."""
    return nonempty(F.regexp_extract(col_(text), REQUISITION_ID, 0))


def second_last_segment(url) -> Column:
    """Second-to-last '/'-separated part (empty parts kept); the whole value without any '/'."""
    u = col_(url)
    parts = F.split(u, "/")
    return F.when(F.size(parts) >= 2, F.element_at(parts, -2)).otherwise(u)


def fill_template(template, values: dict) -> Column:
    """Replace every '{name}' in the template by the given value (columns or literals)."""
    out = col_(template)
    for name, value in values.items():
        v = value if isinstance(value, Column) else F.lit(value)
        out = F.replace(out, F.lit("{" + name + "}"), v)
    return out


def date_window_days(raw) -> Column:
    """Search window in days: null -> 2; presets today/24h=2, 3d=4, 1w=14, 2w=21, all=-1
    (stripped, any case); an integer text -> its value; anything else -> 2."""
    r = col_(raw)
    s = F.lower(ustrip(r))
    preset = None
    for k, v in rules.DATE_WINDOW_DAYS.items():
        preset = F.when(s == k, F.lit(v)) if preset is None else preset.when(s == k, F.lit(v))
    as_int = F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("int"))
    return (
        F.when(r.isNull(), F.lit(rules.DEFAULT_DATE_WINDOW_DAYS))
        .otherwise(F.coalesce(preset, as_int, F.lit(rules.DEFAULT_DATE_WINDOW_DAYS)))
        .cast("int")
    )


def normalize_keyword(keyword) -> Column:
    """Search query text: stripped; spaces become '+' unless a '+' is already present."""
    s = ustrip(col_(keyword))
    return F.when(s.contains(" ") & ~s.contains("+"), F.replace(s, F.lit(" "), F.lit("+"))).otherwise(s)


def json_string(text) -> Column:
    """JSON string literal with every character outside ' '..'~' escaped (short escapes for
    quote, backslash, \\n, \\r, \\t, \\b, \\f; \\uXXXX in lower-case hex, UTF-16 units otherwise)."""
    chars = F.regexp_extract_all(col_(text), F.lit(r"(?s)."), F.lit(0))

    def hex4(n):
        return F.lpad(F.lower(F.hex(n)), 4, "0")

    def esc(c):
        cp = F.ascii(c)
        hi = F.lit(0xD800) + F.shiftright(cp - F.lit(0x10000), 10)
        lo = F.lit(0xDC00) + (cp - F.lit(0x10000)).bitwiseAND(F.lit(0x3FF))
        return (
            F.when(c == '"', F.lit('\\"'))
            .when(c == "\\", F.lit("\\\\"))
            .when(c == "\n", F.lit("\\n"))
            .when(c == "\r", F.lit("\\r"))
            .when(c == "\t", F.lit("\\t"))
            .when(c == "\b", F.lit("\\b"))
            .when(c == "\f", F.lit("\\f"))
            .when((cp >= 0x20) & (cp <= 0x7E), c)
            .when(cp <= 0xFFFF, F.concat(F.lit("\\u"), hex4(cp)))
            .otherwise(F.concat(F.lit("\\u"), hex4(hi), F.lit("\\u"), hex4(lo)))
        )

    return F.concat(F.lit('"'), F.array_join(F.transform(chars, esc), ""), F.lit('"'))


def percent_encode(text) -> Column:
    """Percent-encoding of the UTF-8 bytes with only A-Z a-z 0-9 '_' '.' '-' '~' kept (upper-case hex)."""
    e = F.url_encode(col_(text))
    return F.replace(F.replace(F.replace(e, F.lit("+"), F.lit("%20")), F.lit("*"), F.lit("%2A")),
                     F.lit("%7E"), F.lit("~"))


def search_url(keyword, days, base: str = rules.BOARD_BASE) -> Column:
    """The board's search URL: JSON search state (query, day window), percent-encoded."""
    state = F.concat(
        F.lit('{"searchQuery": '), json_string(normalize_keyword(keyword)),
        F.lit(', "dateFetchedPastNDays": '), col_(days).cast("string"), F.lit("}"),
    )
    return F.concat(F.lit(base + "/?searchState="), percent_encode(state))
