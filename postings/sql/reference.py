"""Building blocks for reference SQL in DuckDB's dialect.

The reference queries restate what a job computes in plain SQL over the same tables, so tests can
compare the Spark plans with an independent engine. These helpers render the shared rules (platform
patterns, reject lists, key and strip rules) as DuckDB expressions.
"""

from __future__ import annotations

from .. import rules


def q(s: str) -> str:
    """DuckDB string literal."""
    return "'" + s.replace("'", "''") + "'"


SPACES = "[\\t\\n\\x{0B}\\f\\r\\x{1C}-\\x{1F} \\x{85}\\p{Z}]+"


def strip(x: str) -> str:
    """Unicode white space removed at both ends."""
    return f"regexp_replace({x}, '^{SPACES}|{SPACES}$', '', 'g')"


def key(job_id: str = "job_id", external_id: str = "external_id") -> str:
    return f"coalesce(nullif({job_id}, ''), nullif({external_id}, ''))"


def utc_date(ts: str) -> str:
    return f"CAST(timezone('UTC', {ts}) AS DATE)"


def platform(x: str) -> str:
    low = f"lower({x})"
    whens = " ".join(f"WHEN regexp_matches({low}, {q(p)}) THEN {q(n)}" for n, p in rules.PLATFORM_RULES)
    return f"(CASE WHEN {x} IS NULL OR {x} = '' THEN NULL {whens} ELSE NULL END)"


def _any(x: str, needles) -> str:
    return "(" + " OR ".join(f"contains({x}, {q(n)})" for n in needles) + ")"


def reject_reason(url: str) -> str:
    s = strip(url)
    low = f"lower({s})"
    before_q = f"split_part(split_part({low}, '?', 1), '#', 1)"
    path = (f"regexp_replace(regexp_extract({s}, '^(?:[A-Za-z][A-Za-z0-9+.\\-]*:)?(?://[^/?#]*)?([^?#]*)', 1), "
            f"';[^/]*$', '')")
    depth = f"len(list_filter(string_split({path}, '/'), lambda p: p <> ''))"
    plat = platform(s)
    ext = "(" + " OR ".join(f"ends_with({before_q}, {q(e)})" for e in rules.FILE_EXTENSIONS) + ")"
    return (
        f"(CASE WHEN {url} IS NULL OR NOT starts_with({s}, 'http') THEN 'not_http' "
        f"WHEN contains({low}, {q(rules.BOARD_DOMAIN)}) THEN 'internal' "
        f"WHEN {_any(low, rules.SOCIAL_DOMAINS)} THEN 'social' "
        f"WHEN {ext} THEN 'file' "
        f"WHEN {_any(low, rules.POLICY_SEGMENTS)} THEN 'policy' "
        f"WHEN {depth} = 0 THEN 'depth0' "
        f"WHEN {depth} = 1 AND {plat} IS NULL THEN 'depth1' "
        f"WHEN {plat} IS NOT NULL THEN NULL "
        f"WHEN {_any(low, rules.JOB_PATH_KEYWORDS)} THEN NULL "
        f"ELSE 'no_keyword' END)"
    )


def absolute(href: str) -> str:
    b = rules.BOARD_BASE
    return (f"(CASE WHEN starts_with({href}, 'http') THEN {href} WHEN starts_with({href}, '/') "
            f"THEN {q(b)} || {href} ELSE {q(b + '/')} || {href} END)")


def bucket(ats_platform: str = "ats_platform", nested: str = "ats.platform") -> str:
    p = strip(f"coalesce(nullif({ats_platform}, ''), nullif({nested}, ''))")
    return f"coalesce(nullif({p}, ''), 'unknown')"


def link(ats_url: str = "ats_url", nested: str = "ats.url") -> str:
    return f"coalesce(nullif({ats_url}, ''), nullif({nested}, ''))"


DISTINCT_CARDS = "(SELECT * FROM search_hits QUALIFY row_number() OVER (PARTITION BY seq) = 1)"


def card_lines(text: str = "card_text") -> str:
    """Card text split on LF, each line stripped, blank lines dropped."""
    return f"list_filter(list_transform(string_split({text}, chr(10)), lambda x: {strip('x')}), lambda x: x <> '')"


def clean_company(raw: str) -> str:
    name = strip(f"regexp_replace({strip(f'split_part({raw}, {q(':')}, 1)')}, '[.,;\\-]+$', '')")
    return f"(CASE WHEN {raw} IS NULL OR {raw} = '' THEN {raw} WHEN {name} = '' THEN {raw} ELSE {name} END)"


def legacy_location(rest: str) -> str:
    return (f"list_filter({rest}, lambda x: contains(x, ',') OR contains(x, 'India') OR contains(x, 'USA') "
            f"OR contains(x, 'United States') OR contains(x, 'Remote'))[1]")


def legacy_mode(rest: str) -> str:
    return f"(CASE WHEN len(list_filter({rest}, lambda x: contains(x, 'Remote'))) > 0 THEN 'remote' ELSE 'onsite' END)"


def legacy_position_type(rest: str) -> str:
    return (f"coalesce(list_filter(list_transform({rest}, lambda x: CASE WHEN contains(x, 'Full Time') "
            f"OR contains(x, 'Full-time') THEN 'full_time' WHEN contains(x, 'Contract') THEN 'contract' "
            f"WHEN contains(x, 'Intern') THEN 'internship' END), lambda x: x IS NOT NULL)[-1], 'full_time')")


def legacy_company(rest: str) -> str:
    return clean_company(f"list_filter({rest}, lambda x: contains(x, ':'))[1]")


def employment_mode(work_type: str) -> str:
    low = f"lower({strip(work_type)})"
    return (f"(CASE WHEN contains({low}, 'remote') THEN 'remote' WHEN contains({low}, 'hybrid') THEN 'hybrid' "
            f"ELSE 'onsite' END)")
