"""Parsers for raw search-result card text, as column expressions.

A card is a few lines: an optional age (``15h``, ``3d``, ``2m``, ``1w``), the title, the location
(1 to 4 comma parts), the work type, the position type, the company, then optional extra lines
(stock tickers, ``: what the company does``, ``5+ YOE``). All parsing is done with Spark's array
higher-order functions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .strings import col_, contains_any, lines_of, nonempty, ustrip

AGE_LINE = r"(?U)^\d+[hdmw]$"
LEGACY_AGE_LINE = r"(?U)^\d+[hd]$"
TICKER_MARKERS = ["NYSE:", "NASDAQ:", "YOE"]


def card_lines(text) -> Column:
    """Non-blank, stripped lines of the card text."""
    return lines_of(text)


def _age_offset(lines: Column, pattern: str) -> Column:
    return F.when(F.get(lines, 0).rlike(pattern), F.lit(1)).otherwise(F.lit(0))


def parse_card_lines(lines) -> Column:
    """Struct of card fields from the card's lines (see ``card_lines``).

    Fields: title_parsed, location, city, state, country, work_type, position_line, company,
    description. Location parts: 1 = city; 2 = city, country; 3+ = city, state, country.
    """
    lines = col_(lines)
    i = _age_offset(lines, AGE_LINE)
    location = F.get(lines, i + 1)
    parts = F.transform(F.split(location, ","), lambda p: ustrip(p))
    n = F.size(parts)
    tail = F.slice(lines, i + 6, F.greatest(F.size(lines) - i - 5, F.lit(0)))
    kept = F.filter(
        F.transform(
            tail,
            lambda x: F.when(x.startswith(":"), ustrip(F.regexp_replace(x, "^:+", "")))
            .when(contains_any(x, TICKER_MARKERS), F.lit(None))
            .otherwise(x),
        ),
        lambda x: x.isNotNull(),
    )
    return F.struct(
        F.get(lines, i).alias("title_parsed"),
        location.alias("location"),
        F.when(n >= 1, F.get(parts, 0)).alias("city"),
        F.when(n >= 3, F.get(parts, 1)).alias("state"),
        F.when(n == 2, F.get(parts, 1)).when(n >= 3, F.get(parts, 2)).alias("country"),
        F.get(lines, i + 2).alias("work_type"),
        F.get(lines, i + 3).alias("position_line"),
        F.get(lines, i + 4).alias("company"),
        F.when(F.size(kept) > 0, F.array_join(kept, " ")).alias("description"),
    )


def listing_title(card_text, title_parsed, key) -> Column:
    """Listing title: a card marked 'Job Posting' gives its whole stripped text without the marker
    (first 200 characters); otherwise the parsed title, otherwise 'Job <key>'."""
    raw = ustrip(col_(card_text))
    marked = nonempty(F.substring(ustrip(F.replace(raw, F.lit("Job Posting"), F.lit(""))), 1, 200))
    from_marker = F.when(raw.contains("Job Posting"), marked)
    return F.coalesce(from_marker, nonempty(title_parsed), F.concat(F.lit("Job "), col_(key)))


def clean_company(raw) -> Column:
    """Company name before the first ':', stripped, trailing '.,;-' run removed; the raw value when
    that leaves nothing; null and empty stay as they are."""
    raw = col_(raw)
    name = ustrip(F.regexp_replace(ustrip(F.substring_index(raw, ":", 1)), r"[.,;\-]+\z", ""))
    return F.when(raw.isNull() | (raw == ""), raw).when(name == "", raw).otherwise(name)


def employment_mode(work_type) -> Column:
    """remote / hybrid / onsite from the work-type text (null or empty = onsite)."""
    r = F.lower(ustrip(col_(work_type)))
    return (
        F.when(r.contains("remote"), F.lit("remote"))
        .when(r.contains("hybrid"), F.lit("hybrid"))
        .otherwise(F.lit("onsite"))
    )


def position_type(line) -> Column:
    """contract / internship / part_time / full_time from a position line (null = full_time)."""
    r = F.lower(ustrip(col_(line)))
    return (
        F.when(r.contains("contract"), F.lit("contract"))
        .when(r.contains("intern"), F.lit("internship"))
        .when(r.contains("part"), F.lit("part_time"))
        .otherwise(F.lit("full_time"))
    )


def detail_type(text) -> Column:
    """Position type from detail text: full time first, then contract, then intern."""
    r = F.lower(col_(text))
    return (
        F.when(r.contains("full time") | r.contains("full-time"), F.lit("full_time"))
        .when(r.contains("contract"), F.lit("contract"))
        .when(r.contains("intern"), F.lit("internship"))
        .otherwise(F.lit("full_time"))
    )


def parse_title_legacy_lines(lines) -> Column:
    """Struct (title, location, mode, position_type, company) by the older card parser.

    Only h and d ages are skipped; location is the first later line with a comma or one of India,
    USA, United States, Remote; mode is remote when such a line holds 'Remote' (hybrid never
    occurs); the position type comes from the last line naming one; the company is the first later
    line with a ':'.
    """
    lines = col_(lines)
    i = _age_offset(lines, LEGACY_AGE_LINE)
    rest = F.slice(lines, i + 2, F.greatest(F.size(lines) - i - 1, F.lit(0)))
    loc_like = F.filter(rest, lambda x: contains_any(x, [",", "India", "USA", "United States", "Remote"]))
    typed = F.filter(
        F.transform(
            rest,
            lambda x: F.when(x.contains("Full Time") | x.contains("Full-time"), F.lit("full_time"))
            .when(x.contains("Contract"), F.lit("contract"))
            .when(x.contains("Intern"), F.lit("internship")),
        ),
        lambda x: x.isNotNull(),
    )
    company_line = F.get(F.filter(rest, lambda x: x.contains(":")), 0)
    return F.struct(
        F.get(lines, i).alias("title"),
        F.get(loc_like, 0).alias("location"),
        F.when(F.exists(rest, lambda x: x.contains("Remote")), F.lit("remote")).otherwise(F.lit("onsite")).alias("mode"),
        F.coalesce(F.try_element_at(typed, F.lit(-1)), F.lit("full_time")).alias("position_type"),
        clean_company(company_line).alias("company"),
    )
