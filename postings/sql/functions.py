"""SQL-callable versions of the card, URL and text parsers.

``register_functions`` creates temporary SQL functions whose bodies are plain Spark SQL
expressions built from the same rule lists as the DataFrame functions; Catalyst inlines them into
the plan (no UDF node), so SQL and DataFrame forms optimise and evaluate alike.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from .. import rules
from ..functions.cards import AGE_LINE, LEGACY_AGE_LINE, TICKER_MARKERS
from ..functions.strings import PY_WHITESPACE

PREFIX = "postings_"
NEWLINE, EMPTY, BACKSLASH_U = r"'\n'", "''", "\\u"
SHORT_ESCAPES = {'"': '\\"', "\\": "\\\\", "\n": "\\n", "\r": "\\r", "\t": "\\t", "\b": "\\b", "\f": "\\f"}


def lit(s: str) -> str:
    """A Spark SQL string literal holding exactly ``s``."""
    if "'" not in s and not s.endswith("\\"):
        return "r'" + s + "'"
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _strip(x: str) -> str:
    return f"trim(BOTH {lit(PY_WHITESPACE)} FROM {x})"


def _contains_any(x: str, needles) -> str:
    return "(" + " OR ".join(f"contains({x}, {lit(n)})" for n in needles) + ")"


def _platform_case(x: str) -> str:
    low = f"lower({x})"
    whens = " ".join(f"WHEN {low} RLIKE {lit(p)} THEN {lit(n)}" for n, p in rules.PLATFORM_RULES)
    return f"CASE WHEN {x} IS NULL OR {x} = '' THEN CAST(NULL AS STRING) {whens} ELSE CAST(NULL AS STRING) END"


def _reject_case(x: str) -> str:
    s = _strip(x)
    low = f"lower({s})"
    before_q = f"substring_index(substring_index({low}, '?', 1), '#', 1)"
    path = (f"regexp_replace(regexp_extract({s}, {lit(r'^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://[^/?#]*)?([^?#]*)')}, 1), "
            f"{lit(r';[^/]*$')}, '')")
    depth = f"size(filter(split({path}, '/'), p -> p != ''))"
    platform = _platform_case(s)
    ext = "(" + " OR ".join(f"endswith({before_q}, {lit(e)})" for e in rules.FILE_EXTENSIONS) + ")"
    return (
        f"CASE WHEN {s} IS NULL OR NOT startswith({s}, 'http') THEN 'not_http' "
        f"WHEN contains({low}, {lit(rules.BOARD_DOMAIN)}) THEN 'internal' "
        f"WHEN {_contains_any(low, rules.SOCIAL_DOMAINS)} THEN 'social' "
        f"WHEN {ext} THEN 'file' "
        f"WHEN {_contains_any(low, rules.POLICY_SEGMENTS)} THEN 'policy' "
        f"WHEN {depth} = 0 THEN 'depth0' "
        f"WHEN {depth} = 1 AND ({platform}) IS NULL THEN 'depth1' "
        f"WHEN ({platform}) IS NOT NULL THEN CAST(NULL AS STRING) "
        f"WHEN {_contains_any(low, rules.JOB_PATH_KEYWORDS)} THEN CAST(NULL AS STRING) "
        f"ELSE 'no_keyword' END"
    )


def _clean_company(x: str) -> str:
    name = _strip(f"regexp_replace({_strip(f'substring_index({x}, {lit(":")}, 1)')}, {lit(r'[.,;\-]+\z')}, '')")
    return f"CASE WHEN {x} IS NULL OR {x} = '' THEN {x} WHEN {name} = '' THEN {x} ELSE {name} END"


def _employment_mode(x: str) -> str:
    r = f"lower({_strip(x)})"
    return (f"CASE WHEN contains({r}, 'remote') THEN 'remote' WHEN contains({r}, 'hybrid') THEN 'hybrid' "
            f"ELSE 'onsite' END")


def _position_type(x: str) -> str:
    r = f"lower({_strip(x)})"
    return (f"CASE WHEN contains({r}, 'contract') THEN 'contract' WHEN contains({r}, 'intern') THEN 'internship' "
            f"WHEN contains({r}, 'part') THEN 'part_time' ELSE 'full_time' END")


def _date_window(x: str) -> str:
    s = f"lower({_strip(x)})"
    presets = " ".join(f"WHEN {s} = {lit(k)} THEN {v}" for k, v in rules.DATE_WINDOW_DAYS.items())
    return (f"CAST(CASE WHEN {x} IS NULL THEN {rules.DEFAULT_DATE_WINDOW_DAYS} {presets} "
            f"WHEN {s} RLIKE {lit(r'^[+-]?[0-9]+$')} THEN coalesce(try_cast({s} AS INT), {rules.DEFAULT_DATE_WINDOW_DAYS}) "
            f"ELSE {rules.DEFAULT_DATE_WINDOW_DAYS} END AS INT)")


def _absolute(x: str) -> str:
    base = rules.BOARD_BASE
    return (f"CASE WHEN startswith({x}, 'http') THEN {x} WHEN startswith({x}, '/') THEN concat({lit(base)}, {x}) "
            f"ELSE concat({lit(base + '/')}, {x}) END")


def _with(name: str, value: str, body: str) -> str:
    """``body`` with ``name`` standing for ``value``, which is computed once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _card_lines(x: str) -> str:
    return f"filter(transform(split({x}, {NEWLINE}), x -> {_strip('x')}), x -> x != '')"


def _without_age(lines: str, pattern: str) -> str:
    return f"IF(coalesce(get({lines}, 0) RLIKE {lit(pattern)}, false), slice({lines}, 2, size({lines})), {lines})"


def _parse_card(x: str) -> str:
    parts = f"transform(split(get(l, 1), ','), p -> {_strip('p')})"
    tail = (f"filter(transform(slice(l, 6, size(l)), x -> CASE WHEN startswith(x, ':') THEN "
            f"{_strip(f'regexp_replace(x, {lit("^:+")}, {EMPTY})')} WHEN {_contains_any('x', TICKER_MARKERS)} THEN NULL ELSE x END), "
            f"x -> x IS NOT NULL)")
    fields = (
        "named_struct('title_parsed', get(l, 0), 'location', get(l, 1), 'city', get(parts, 0), "
        "'state', CASE WHEN size(parts) >= 3 THEN get(parts, 1) END, "
        "'country', CASE WHEN size(parts) = 2 THEN get(parts, 1) WHEN size(parts) >= 3 THEN get(parts, 2) END, "
        "'work_type', get(l, 2), 'position_line', get(l, 3), 'company', get(l, 4), "
        "'description', CASE WHEN size(rest) > 0 THEN array_join(rest, ' ') END)")
    return _with("a", _card_lines(x), _with("l", _without_age("a", AGE_LINE), _with("parts", parts, _with("rest", tail, fields))))


def _parse_title(x: str) -> str:
    typed = ("filter(transform(rest, x -> CASE WHEN contains(x, 'Full Time') OR contains(x, 'Full-time') THEN 'full_time' "
             "WHEN contains(x, 'Contract') THEN 'contract' WHEN contains(x, 'Intern') THEN 'internship' END), x -> x IS NOT NULL)")
    places = _contains_any("x", [",", "India", "USA", "United States", "Remote"])
    fields = (
        f"named_struct('title', get(l, 0), 'location', get(filter(rest, x -> {places}), 0), "
        f"'mode', IF(exists(rest, x -> contains(x, 'Remote')), 'remote', 'onsite'), "
        f"'position_type', coalesce(try_element_at({typed}, -1), 'full_time'), "
        f"'company', {_with('c', 'get(filter(rest, x -> contains(x, ' + lit(':') + ')), 0)', _clean_company('c'))})")
    return _with("a", _card_lines(x), _with("l", _without_age("a", LEGACY_AGE_LINE), _with("rest", "slice(l, 2, size(l))", fields)))


def _json_string(x: str) -> str:
    short = " ".join(f"WHEN {lit(c)} THEN {lit(e)}" for c, e in SHORT_ESCAPES.items())
    unit = lambda n: f"concat({lit(BACKSLASH_U)}, lpad(lower(hex({n})), 4, '0'))"
    high, low = "55296 + shiftright(ascii(c) - 65536, 10)", "56320 + ((ascii(c) - 65536) & 1023)"
    other = (f"CASE WHEN ascii(c) BETWEEN 32 AND 126 THEN c WHEN ascii(c) <= 65535 THEN {unit('ascii(c)')} "
             f"ELSE concat({unit(high)}, {unit(low)}) END")
    chars = f"regexp_extract_all({x}, {lit('(?s).')}, 0)"
    return f"""concat('"', array_join(transform({chars}, c -> CASE c {short} ELSE {other} END), ''), '"')"""


def _search_url(keyword: str, days: str) -> str:
    query = _with("k", _strip(keyword), "IF(contains(k, ' ') AND NOT contains(k, '+'), replace(k, ' ', '+'), k)")
    state = (f"""concat('{{"searchQuery": ', {_with('q', query, _json_string('q'))}, """
             f"""', "dateFetchedPastNDays": ', CAST({days} AS STRING), '}}')""")
    encoded = f"replace(replace(replace(url_encode({state}), '+', '%20'), '*', '%2A'), '%7E', '~')"
    return f"concat({lit(rules.BOARD_BASE + '/?searchState=')}, {encoded})"


CARD = ("STRUCT<title_parsed STRING, location STRING, city STRING, state STRING, country STRING, work_type STRING, "
        "position_line STRING, company STRING, description STRING>")
TITLE = "STRUCT<title STRING, location STRING, mode STRING, position_type STRING, company STRING>"

# name -> (parameter list, return type, body)
FUNCTIONS = {
    "strip": ("s STRING", "STRING", _strip("s")),
    "job_id_from_href": ("href STRING", "STRING", f"nullif(regexp_extract(href, {lit(r'/viewjob/([A-Za-z0-9_-]+)')}, 1), '')"),
    "absolute_url": ("href STRING", "STRING", _absolute("href")),
    "detect_platform": ("url STRING", "STRING", _platform_case("url")),
    "reject_reason": ("url STRING", "STRING", _reject_case("url")),
    "is_job_url": ("url STRING", "BOOLEAN", f"({_reject_case('url')}) IS NULL"),
    "requisition_id": ("t STRING", "STRING", f"nullif(regexp_extract(t, {lit(r'[0-9]{2}-[0-9]{4,10}')}, 0), '')"),
    "clean_company": ("raw STRING", "STRING", _clean_company("raw")),
    "employment_mode": ("t STRING", "STRING", _employment_mode("t")),
    "position_type": ("t STRING", "STRING", _position_type("t")),
    "date_window_days": ("t STRING", "INT", _date_window("t")),
    "parse_card": ("t STRING", CARD, _parse_card("t")),
    "parse_title": ("t STRING", TITLE, _parse_title("t")),
    "search_url": ("keyword STRING, days INT", "STRING", _search_url("keyword", "days")),
    "job_key": ("job_id STRING, external_id STRING", "STRING", "coalesce(nullif(job_id, ''), nullif(external_id, ''))"),
}


def register_functions(spark: SparkSession, prefix: str = PREFIX) -> list[str]:
    """Create the temporary SQL functions (``postings_<name>``); returns their names."""
    names = []
    for name, (params, ret, body) in FUNCTIONS.items():
        fn = prefix + name
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {fn}({params}) RETURNS {ret} RETURN {body}")
        names.append(fn)
    return names
