"""File formats round-trip: jobs file as JSON lines and as wrapped documents, run log, id lists."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F
from postings.sources import files
from postings.sources.tables import read_table

JOB_COLUMNS = ["seq", "job_id", "external_id", "title", "board_url", "job_title_parsed", "location", "company",
               "type", "city", "state", "country", "company_description", "source_keywords", "scraped_at",
               "ats_url", "ats_platform", "ats_attempted", "ats"]


def _rows(df):
    return Counter(json.dumps(r.asDict(recursive=True), sort_keys=True, default=str) for r in df.collect())


def test_jobs_json_lines_round_trip(spark, odd_dir, tmp_path):
    jobs = read_table(spark, odd_dir, "job_records").select(*JOB_COLUMNS)
    path = str(tmp_path / "jobs")
    files.write_jobs_json(jobs, path)
    back = files.read_jobs_json(spark, path).select(*JOB_COLUMNS)
    assert _rows(back) == _rows(jobs)


def test_wrapped_jobs_document_and_legacy_keys(spark, tmp_path):
    # a made-up wrapped jobs document in the older shape: nested link, misspelt legacy keys
    doc = {
        "source": "board", "step": 2, "updated": "2026-01-02T03:04:05", "count": 2,
        "jobs": [
            {"seq": 1, "job_id": "a1", "job_tittle": "Data Engineer", "comapany": "Acme: tools",
             "ats": {"url": "https://jobs.lever.co/acme/1", "platform": " Lever "}, "source_keywords": ["AI"]},
            {"seq": 2, "external_id": "26-12345", "url": "https://board.example/viewjob/b2", "ats_attempted": True},
        ],
    }
    path = tmp_path / "wrapped.json"
    path.write_text(json.dumps(doc, indent=2))
    jobs, meta = files.read_wrapped_jobs(spark, str(path))
    m = meta.first()
    assert (m["source"], m["step"], m["count"]) == ("board", 2, 2)
    rows = {r.seq: r for r in jobs.collect()}
    assert rows[1].job_tittle == "Data Engineer" and rows[1].ats.platform == " Lever "
    assert rows[2].url == "https://board.example/viewjob/b2" and rows[2].ats_attempted is True
    lines = tmp_path / "lines"
    lines.mkdir()
    (lines / "part.json").write_text("\n".join(json.dumps(j) for j in doc["jobs"]))
    flat = {r.seq: r for r in files.read_jobs_json(spark, str(lines)).collect()}
    assert (flat[1].job_title_parsed, flat[1].company) == ("Data Engineer", "Acme: tools")
    assert flat[2].board_url == "https://board.example/viewjob/b2"


def test_run_log_appends_without_rewriting(spark, small_dir, tmp_path):
    log = read_table(spark, small_dir, "run_log").withColumnRenamed("run_ts", "timestamp")
    path = str(tmp_path / "log")
    files.append_run_log(log.where(F.col("run_id") % 2 == 0), path)
    first_files = {p.name for p in (tmp_path / "log").iterdir()}
    files.append_run_log(log.where(F.col("run_id") % 2 == 1), path)
    assert first_files <= {p.name for p in (tmp_path / "log").iterdir()}
    back = files.read_run_log(spark, path)
    assert _rows(back.select(*log.columns)) == _rows(log)


def test_id_file_keeps_order(spark, tmp_path):
    ids = spark.createDataFrame([(i, f"id{i:05d}" if i % 7 else None) for i in range(1, 3001)], "line bigint, id string")
    path = str(tmp_path / "ids")
    files.write_ids(ids.repartition(5), path)
    back = files.read_ids(spark, path).orderBy("line").collect()
    want = [f"id{i:05d}" for i in range(1, 3001) if i % 7]
    assert [r.id for r in back] == want
    assert [r.line for r in back] == list(range(1, len(want) + 1))
