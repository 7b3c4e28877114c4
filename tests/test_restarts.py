"""State jobs run twice on one folder, and go on after a write that stopped half-way."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from postings.operators.hits import plateau_stop
from postings.operators.pages import _is_json
from postings.plans import hits, jobs, store
from postings.sources import files, versions


def rows(df):
    return sorted(map(repr, df.collect()))


def test_unfinished_version_is_skipped(spark, tmp_path):
    versions.write_version(spark.range(2), f"{tmp_path}/t")
    os.makedirs(tmp_path / "t" / "v=2")  # what a stopped write leaves
    assert versions.current_version(spark, f"{tmp_path}/t") == 1
    assert versions.write_version(spark.range(3), f"{tmp_path}/t") == 3
    assert versions.read_current(spark, f"{tmp_path}/t").count() == 3


@pytest.mark.parametrize("job, folder", [
    (hits.ingest_search_hits, "out_dir"), (jobs.clear_enrichment, "out_dir"),
    (store.record_applications, "history_dir"), (store.apply_tracker_updates, "table_dir")])
def test_second_run_changes_nothing(spark, small_dir, tmp_path, job, folder):
    first = rows(job(spark, small_dir, **{folder: str(tmp_path)}))
    assert rows(job(spark, small_dir, **{folder: str(tmp_path)})) == first


def test_links_of_pages_that_arrive_later(spark, small_dir, tmp_path):
    root = tmp_path / "tables"
    root.mkdir()
    pages = spark.read.parquet(f"{small_dir}/job_pages.parquet")
    shutil.copy(f"{small_dir}/job_records.parquet", root / "job_records.parquet")
    late = F.pmod(F.xxhash64("job_id"), F.lit(2)) == 0
    pages.where(~F.coalesce(late, F.lit(False))).write.parquet(f"{root}/job_pages.parquet")
    state = str(tmp_path / "state")
    jobs.enrich_apply_links(spark, str(root), state_dir=state)
    pages.where(late).write.mode("append").parquet(f"{root}/job_pages.parquet")
    jobs.enrich_apply_links(spark, str(root), state_dir=state)
    third = jobs.enrich_apply_links(spark, str(root), state_dir=state)
    assert rows(third) == rows(jobs.enrich_apply_links(spark, small_dir))


def test_enrichment_stopped_in_its_third_batch(spark, small_dir, tmp_path, monkeypatch):
    state, write = str(tmp_path / "state"), versions.write_version

    def stop_at_third(df, path, *args, **kwargs):
        if path.endswith("/page_links") and versions.current_version(spark, path) == 2:
            raise RuntimeError("stopped")
        return write(df, path, *args, **kwargs)

    monkeypatch.setattr(versions, "write_version", stop_at_third)
    with pytest.raises(RuntimeError, match="stopped"):
        jobs.enrich_apply_links(spark, small_dir, batch_size=5, state_dir=state)
    monkeypatch.setattr(versions, "write_version", write)
    table = spark.read.parquet(f"{small_dir}/job_records.parquet")
    whole = jobs.enrich_apply_links(spark, small_dir)
    stopped = versions.read_current(spark, f"{state}/jobs")
    assert set(table.columns) < set(stopped.columns) and stopped.count() == table.count()
    assert 0 < stopped.where("newly_attempted").count() < whole.where("newly_attempted").count()
    assert stopped.where("newly_attempted").select(whole.columns).exceptAll(whole).isEmpty()
    assert rows(jobs.enrich_apply_links(spark, small_dir, batch_size=100, state_dir=state)) == rows(whole)
    pages = spark.read.parquet(*[versions.version_path(f"{state}/page_links", v) for v in (1, 2, 3)])
    assert versions.current_version(spark, f"{state}/page_links") == 3
    assert pages.count() == pages.select("page_id").distinct().count() > 10


def test_plateau_falls_back_to_the_last_step_with_any_card(spark):
    # made-up cards: new postings at minutes 1 to 3, a repeat at minute 5
    cards = spark.createDataFrame([(i, 1, f"job{min(m, 3)}", None, m) for i, m in enumerate((1, 2, 3, 5))],
                                  "seq long, run_id long, job_id string, external_id string, m int")
    cards = cards.withColumn("scraped_at", F.timestamp_seconds(F.col("m") * 60)).drop("m")
    assert [tuple(r) for r in plateau_stop(cards, 5).collect()] == [(1, 5, 3, False)]


def test_json_check(spark):
    cases = {'{"a":1,"a":2}': True, '{"a":[1,2]}': True, '{"a":1': False, '{"a":1} x': False, '{"a":1}]': False, "": False}
    df = spark.createDataFrame([(k,) for k in cases], "t string").select("t", _is_json("t").alias("ok"))
    assert {r.t: r.ok for r in df.collect()} == cases


def test_summary_line_reads_back_as_a_run(spark, small_dir, tmp_path):
    summary = jobs.run_summary(spark, small_dir, log_dir=str(tmp_path)).first()
    jobs.run_summary(spark, small_dir, log_dir=str(tmp_path))
    log = files.read_run_log(spark, f"{tmp_path}/run_log").collect()
    assert len({r.run_id for r in log}) == 2 and all(r.timestamp for r in log)
    assert {(r.jobs_total, r.jobs_with_ats) for r in log} == {(summary.jobs_total, summary.jobs_with_link)}
