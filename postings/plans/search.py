"""Jobs over the search configuration: requests, URLs, keyword ranks, enrichment order and batches,
keyword coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import hits as H
from ..operators import search as S
from ..sources.tables import read_table
from .. import rules
from ..sql import reference as R


def _requests(spark, root):
    return S.search_requests(read_table(spark, root, "search_config"))


def search_requests(spark: SparkSession, root: str) -> DataFrame:
    """Search configurations expanded into ordered, cleaned keywords with the parsed day window."""
    return _requests(spark, root)


def search_urls(spark: SparkSession, root: str) -> DataFrame:
    """The board's search URL for every search request."""
    return S.search_urls(_requests(spark, root))


def keyword_rank(spark: SparkSession, root: str, config_id: int = 1) -> DataFrame:
    """Each posting's rank: the position of the earliest configured keyword that found it."""
    merged = H.merge_keyword_hits(read_table(spark, root, "search_hits"))
    return S.keyword_rank(merged, _requests(spark, root), config_id)


def _ordered(spark, root, config_id):
    merged = H.merge_keyword_hits(read_table(spark, root, "search_hits"))
    return S.order_per_keyword(merged, _requests(spark, root), config_id)


def order_per_keyword(spark: SparkSession, root: str, config_id: int = 1) -> DataFrame:
    """Postings in enrichment order: by keyword rank, unmatched last, first-seen order inside."""
    return _ordered(spark, root, config_id).select("job_key", "rank", "first_seq", "order_pos")


def enrichment_batches(spark: SparkSession, root: str, config_id: int = 1, size: int = 100) -> DataFrame:
    """The enrichment order split into numbered batches of ``size`` with their row ranges."""
    return S.enrichment_batches(_ordered(spark, root, config_id), size)


def search_config_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per configured search request, the cards and postings its keyword returned."""
    return S.search_config_coverage(_requests(spark, root), read_table(spark, root, "search_hits"))


# ---- reference SQL (DuckDB) for the jobs above -------------------------------------------------

_DAYS = ("(CASE WHEN date_window IS NULL THEN 2 "
         + " ".join(f"WHEN lower({R.strip('date_window')}) = '{k}' THEN {v}" for k, v in
                    [("today", 2), ("24h", 2), ("3d", 4), ("1w", 14), ("2w", 21), ("all", -1)])
         + f" WHEN regexp_matches(lower({R.strip('date_window')}), '^[+-]?[0-9]+$') "
           f"THEN coalesce(TRY_CAST(lower({R.strip('date_window')}) AS INTEGER), 2) ELSE 2 END)")

SEARCH_REQUESTS_SQL = f"""
WITH c AS (SELECT config_id, list_filter(list_transform(coalesce(search_keywords, []), lambda x: {R.strip('x')}),
                                          lambda x: x IS NOT NULL AND x <> '') AS kws,
                  {R.strip('search_keyword')} AS single, {_DAYS} AS days FROM search_config),
k AS (SELECT config_id, CASE WHEN len(kws) > 0 THEN kws WHEN single IS NOT NULL AND single <> '' THEN [single]
                             ELSE ['AI'] END AS kws, days FROM c)
SELECT config_id, CAST(generate_subscripts(kws, 1) AS INT) AS position, unnest(kws) AS keyword, CAST(days AS INT) AS days
FROM k
"""

_MERGED = f"""
SELECT {R.key()} AS job_key, min(seq) AS first_seq, list_distinct(list(keyword ORDER BY seq)) AS keywords
FROM {R.DISTINCT_CARDS} c WHERE {R.key()} IS NOT NULL GROUP BY 1
"""

POSTING_KEYWORD_RANKS_SQL = f"""
WITH m AS ({_MERGED}), r AS ({SEARCH_REQUESTS_SQL}),
x AS (SELECT job_key, unnest(keywords) AS keyword FROM m)
SELECT x.job_key, CAST(min(r.position) AS INT) AS rank FROM x LEFT JOIN r ON r.config_id = 1 AND r.keyword = x.keyword
GROUP BY x.job_key
"""

ENRICHMENT_ORDER_SQL = f"""
WITH m AS ({_MERGED}), k AS ({POSTING_KEYWORD_RANKS_SQL})
SELECT m.job_key, k.rank, m.first_seq, row_number() OVER (ORDER BY k.rank NULLS LAST, m.first_seq) AS order_pos
FROM m JOIN k USING (job_key)
"""

ENRICHMENT_BATCH_RANGES_SQL = f"""
WITH o AS ({ENRICHMENT_ORDER_SQL}), n AS (SELECT count(*) AS total FROM o)
SELECT job_key, order_pos, CAST(ceil(order_pos / 100.0) AS BIGINT) AS batch,
       CAST((ceil(order_pos / 100.0) - 1) * 100 + 1 AS BIGINT) AS batch_start,
       CAST(least(ceil(order_pos / 100.0) * 100, total) AS BIGINT) AS batch_end
FROM o, n
"""

CONFIG_KEYWORD_COVERAGE_SQL = f"""
WITH r AS ({SEARCH_REQUESTS_SQL}),
h AS (SELECT config_id, {R.strip('keyword')} AS keyword, count(*) AS hits, count(DISTINCT {R.key()}) AS postings
      FROM {R.DISTINCT_CARDS} c GROUP BY 1, 2)
SELECT r.config_id, r.position, r.keyword, coalesce(h.hits, 0) AS hits, coalesce(h.postings, 0) AS postings
FROM r LEFT JOIN h ON h.config_id = r.config_id AND h.keyword = r.keyword
"""

# The keyword as a JSON string the way Python's json.dumps writes it: short escapes for quote,
# backslash and \n \r \t \b \f, printable ASCII as is, everything else \uXXXX in UTF-16 units.
_JSON_CHAR = (
    "CASE WHEN ch = '\"' THEN '\\\"' WHEN ch = '\\' THEN '\\\\' WHEN ch = chr(10) THEN '\\n' "
    "WHEN ch = chr(13) THEN '\\r' WHEN ch = chr(9) THEN '\\t' WHEN ch = chr(8) THEN '\\b' "
    "WHEN ch = chr(12) THEN '\\f' WHEN unicode(ch) BETWEEN 32 AND 126 THEN ch "
    "WHEN unicode(ch) <= 65535 THEN '\\u' || printf('%04x', unicode(ch)) "
    "ELSE '\\u' || printf('%04x', 55296 + ((unicode(ch) - 65536) >> 10)) "
    "|| '\\u' || printf('%04x', 56320 + ((unicode(ch) - 65536) & 1023)) END"
)

SEARCH_URLS_SQL = f"""
WITH r AS ({SEARCH_REQUESTS_SQL}),
n AS (SELECT config_id, position, days,
             CASE WHEN contains({R.strip('keyword')}, ' ') AND NOT contains({R.strip('keyword')}, '+')
                  THEN replace({R.strip('keyword')}, ' ', '+') ELSE {R.strip('keyword')} END AS query FROM r)
SELECT config_id, position, query,
       {R.q(rules.BOARD_BASE + '/?searchState=')} || url_encode('{{"searchQuery": "'
           || array_to_string(list_transform(string_split_regex(query, ''), lambda ch: {_JSON_CHAR}), '')
           || '", "dateFetchedPastNDays": ' || CAST(days AS VARCHAR) || '}}') AS url
FROM n
"""
