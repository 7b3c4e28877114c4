"""Typed readers for the engine's tables.

Every table is read with an explicit schema so a scan never infers types and Catalyst can prune
columns and push filters into the Parquet reader. Tables live as ``<root>/<name>.parquet`` (a file
or a folder of files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    # one row per search-result card, in arrival order; replays repeat a row exactly (seq included)
    "search_hits": (
        "seq BIGINT, run_id BIGINT, config_id INT, keyword STRING, date_window STRING, job_id STRING, "
        "external_id STRING, href STRING, card_text STRING, scraped_at TIMESTAMP, ingested_at TIMESTAMP"
    ),
    # raw detail-page source
    "job_pages": (
        "page_id BIGINT, job_id STRING, page_url STRING, html STRING, http_status INT, fetched_at TIMESTAMP"
    ),
    # clicks on the apply button of detail pages, with the URL that the browser showed afterwards
    "apply_clicks": "click_id BIGINT, page_id BIGINT, clicked_at TIMESTAMP, opened STRING, landed_url STRING",
    # rows of the jobs file in file order; older rows carry the nested ats struct
    "job_records": (
        "seq BIGINT, job_id STRING, external_id STRING, title STRING, board_url STRING, "
        "job_title_parsed STRING, location STRING, company STRING, type STRING, city STRING, "
        "state STRING, country STRING, company_description STRING, source_keywords ARRAY<STRING>, "
        "scraped_at STRING, ats_url STRING, ats_platform STRING, ats_attempted BOOLEAN, "
        "ats STRUCT<url: STRING, platform: STRING>"
    ),
    "listing_queue": (
        "id BIGINT, job_site_id INT, external_job_id STRING, job_title STRING, job_url STRING, "
        "status STRING, attempts INT, last_error STRING, created_at TIMESTAMP, updated_at TIMESTAMP"
    ),
    "application_log": (
        "id BIGINT, job_site_id INT, job_listing_id BIGINT, job_title STRING, job_url STRING, "
        "status STRING, error_message STRING, applied_at TIMESTAMP, duration_sec DOUBLE"
    ),
    "status_updates": (
        "update_id BIGINT, job_site_id INT, external_job_id STRING, status STRING, "
        "attempts_increment STRING, error STRING, updated_at TIMESTAMP, received_at TIMESTAMP"
    ),
    "enrich_attempts": (
        "attempt_id BIGINT, worker_id BIGINT, job_id STRING, attempted_at TIMESTAMP, ok BOOLEAN, "
        "ats_url STRING, error STRING"
    ),
    "run_log": (
        "run_id BIGINT, run_ts STRING, duration_sec BIGINT, results MAP<STRING, STRING>, "
        "jobs_total INT, jobs_with_ats INT, platforms ARRAY<STRING>"
    ),
    "ats_platforms": (
        "id INT, name STRING, class_handler STRING, is_headless_required BOOLEAN, created_at TIMESTAMP"
    ),
    "career_sites": (
        "id INT, company_name STRING, domain STRING, ats_platform_id INT, category STRING, "
        "search_url_template STRING, apply_url_template STRING, cf_clearance_required BOOLEAN, "
        "proxy_region STRING, is_active BOOLEAN, max_applications_per_run INT, created_at TIMESTAMP, "
        "updated_at TIMESTAMP"
    ),
    "site_selectors": (
        "id INT, ats_platform_id INT, job_site_id INT, type STRING, config_json STRING, updated_at TIMESTAMP"
    ),
    "search_config": (
        "config_id INT, search_keywords ARRAY<STRING>, search_keyword STRING, date_window STRING"
    ),
}

STORE_TABLES = ("ats_platforms", "career_sites", "site_selectors", "listing_queue", "application_log")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def register_views(spark: SparkSession, root: str, names=None) -> list[str]:
    """Register the tables under ``root`` as temporary views named after them."""
    names = list(names or SCHEMAS)
    for n in names:
        read_table(spark, root, n).createOrReplaceTempView(n)
    return names
