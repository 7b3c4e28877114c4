"""String helpers shared by the parsers (all JVM-side expressions)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes (str.isspace): ASCII tab, LF, VT, FF, CR, the four
# information separators U+001C-U+001F, space, NEL U+0085, no-break space U+00A0, ogham space U+1680,
# U+2000-U+200A, line and paragraph separators U+2028/U+2029, U+202F, U+205F and ideographic space
# U+3000. A trim by this character set is cheaper than a Unicode regex and matches it exactly.
PY_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c) -> Column:
    """Strip white space from both ends as Python's str.strip() does (Spark's one-argument trim()
    only removes U+0020)."""
    return F.trim(col_(c), F.lit(PY_WHITESPACE))


def nonempty(c) -> Column:
    """The value, with the empty string turned into null."""
    c = col_(c)
    return F.when(c != "", c)


def first_present(*cols) -> Column:
    """First argument that is neither null nor the empty string."""
    return F.coalesce(*[nonempty(c) for c in cols])


def job_key(job_id="job_id", external_id="external_id") -> Column:
    """Posting key: job_id, else external_id; empty strings count as missing."""
    return first_present(job_id, external_id)


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_(ts)) / F.lit(86_400_000_000)).cast("int"))


def lines_of(text) -> Column:
    """Lines split on LF, each stripped of Unicode white space, blank lines dropped."""
    return F.filter(F.transform(F.split(col_(text), "\n"), lambda x: ustrip(x)), lambda x: x != "")


def contains_any(c, needles) -> Column:
    c = col_(c)
    out = F.lit(False)
    for n in needles:
        out = out | c.contains(n)
    return out
