"""Ad hoc SQL over all tables, and the SQL-callable parsers checked against their DataFrame forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import cards as C
from ..functions import urls as U
from ..functions.strings import job_key, ustrip
from ..operators import jobs as J
from ..sources.tables import register_views
from ..sql.functions import PREFIX, register_functions

# Default ad hoc query: per career site, its listings, applications and successes, and the share of
# its listings whose URL also appears among the search cards' board links.
DEFAULT_AD_HOC_SQL = """
WITH l AS (SELECT job_site_id, count(*) AS listings FROM listing_queue GROUP BY job_site_id),
     a AS (SELECT job_site_id, count(*) AS applications, count(*) FILTER (WHERE status = 'success') AS successes
           FROM application_log GROUP BY job_site_id),
     seen AS (SELECT DISTINCT CASE WHEN startswith(href, 'http') THEN href ELSE concat('https://board.example', href) END AS url
              FROM search_hits WHERE href IS NOT NULL),
     ls AS (SELECT q.job_site_id, count(*) AS listings_seen FROM listing_queue q JOIN seen s ON q.job_url = s.url
            GROUP BY q.job_site_id)
SELECT s.id AS job_site_id, s.company_name, coalesce(l.listings, 0) AS listings,
       coalesce(a.applications, 0) AS applications, coalesce(a.successes, 0) AS successes,
       coalesce(ls.listings_seen, 0) AS listings_seen
FROM career_sites s LEFT JOIN l ON l.job_site_id = s.id LEFT JOIN a ON a.job_site_id = s.id
     LEFT JOIN ls ON ls.job_site_id = s.id
"""


# The default ad hoc query in DuckDB's dialect, as an independent check of the Spark result.
DEFAULT_AD_HOC_DUCKDB_SQL = DEFAULT_AD_HOC_SQL.replace("startswith(", "starts_with(")


def ad_hoc_sql(spark: SparkSession, root: str, text: str = DEFAULT_AD_HOC_SQL) -> DataFrame:
    """Register every table under ``root`` as a view and run ``text``."""
    register_views(spark, root)
    return spark.sql(text)


def sql_functions(spark: SparkSession, root: str) -> DataFrame:
    """Register the SQL functions, apply each of them in SQL over the jobs file or the search cards,
    and compare with the DataFrame functions row by row. One row per (table, row, function); a card that was
    read twice is compared twice. Search URLs are built once for every keyword and number of days."""
    register_views(spark, root, ["job_records", "search_hits"])
    register_functions(spark)
    hits = spark.table("search_hits")
    days = (F.col("seq") % 30).cast("int")
    searches = hits.select(F.col("keyword").alias("_keyword"), days.alias("_days")).distinct().select(
        "*", F.expr(f"{PREFIX}search_url(_keyword, _days)").alias("sql_url"), U.search_url("_keyword", F.col("_days")).alias("frame_url"))
    frame_forms = {
        "job_records": {
            "detect_platform(url)": U.detect_platform("url"), "reject_reason(url)": F.col("reason"),
            "is_job_url(url)": F.col("reason").isNull(), "clean_company(company)": C.clean_company("company"),
            "employment_mode(type)": C.employment_mode("type"), "position_type(type)": C.position_type("type"),
            "strip(company)": ustrip("company"),
        },
        "search_hits": {
            "job_id_from_href(href)": U.job_id_from_href("href"), "absolute_url(href)": U.absolute_url("href"),
            "date_window_days(date_window)": U.date_window_days("date_window"),
            "job_key(job_id, external_id)": job_key(), "requisition_id(card_text)": U.requisition_id("card_text"),
            "parse_card(card_text)": C.parse_card_lines("lines"), "parse_title(card_text)": C.parse_title_legacy_lines("lines"),
        },
    }
    inputs = {
        # what several functions read is worked out in a projection of its own, so that each of them doesn't do it again
        "job_records": spark.table("job_records").select("seq", J.link_url().alias("url"), "company", "type").withColumn("reason", U.reject_reason("url")),
        "search_hits": hits.select("seq", "href", "date_window", "job_id", "external_id", "card_text", C.card_lines("card_text").alias("lines")),
    }
    out = []
    for table, forms in frame_forms.items():
        # both forms side by side on the row they read, then one row per function; a plain inline would add a
        # filter that works out all pairs a second time
        pairs = [F.struct(F.lit(call.split("(")[0]).alias("function"), F.expr(f"{PREFIX}{call}").cast("string").alias("sql_value"),
                          frame.cast("string").alias("frame_value")) for call, frame in forms.items()]
        out.append(inputs[table].select(F.lit(table).alias("table_name"), F.col("seq").alias("row_id"), F.array(*pairs).alias("pairs"))
                   .select("table_name", "row_id", F.inline_outer("pairs")))
    out.append(hits.select("seq", "keyword", days.alias("days")).join(
        searches, F.col("keyword").eqNullSafe(F.col("_keyword")) & F.col("days").eqNullSafe(F.col("_days")), "left").select(
        F.lit("search_hits").alias("table_name"), F.col("seq").alias("row_id"), F.lit("search_url").alias("function"),
        F.col("sql_url").alias("sql_value"), F.col("frame_url").alias("frame_value")))
    return out[0].unionByName(out[1]).unionByName(out[2]).withColumn("equal", F.col("sql_value").eqNullSafe(F.col("frame_value")))
