"""The daily job over made-up cards and pages: what it delivers, and what a stop or a second run changes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from postings.plans.daily import daily_board_refresh, position_change_feed
from postings.sources import files, runs, versions
from postings.sources.tables import SCHEMAS

CARD = "3h\nData Engineer\nAustin, Texas, United States\nRemote\nFull Time\nAcme: makes anvils\n: Anvils for all"


@pytest.fixture
def tables(spark, tmp_path):
    def write(name, **columns):
        empty = spark.createDataFrame([], SCHEMAS[name])
        rows = spark.createDataFrame([dict(zip(columns, r)) for r in zip(*columns.values())],
                                     ", ".join(f"{c} {empty.schema[c].dataType.simpleString()}" for c in columns))
        empty.unionByName(rows, allowMissingColumns=True).write.mode("append").parquet(f"{tmp_path}/in/{name}.parquet")

    write("search_hits", seq=[1, 2, 3, 3], job_id=["a1", "b2", "a1", "a1"], keyword=["x", "x", "y", "y"], card_text=[CARD] * 4,
          href=["/viewjob/a1", "/viewjob/b2", "/viewjob/a1", "/viewjob/a1"])
    write("job_pages", page_id=[1], job_id=["a1"], html=['<a href="https://boards.greenhouse.io/acme/jobs/4567890">Apply now</a>'])
    return write, f"{tmp_path}/in", f"{tmp_path}/state"


def delivered(df):
    return sorted((r.source_uid, r.platform, r.title, r.company_name, r.city, r.employment_mode, r.job_url) for r in df.collect())


def counts(spark, state):
    added = [spark.read.parquet(p).count() for _, p in sorted(versions.current_paths(spark, f"{state}/positions", "run").items())]
    return added, [r.jobs_total for r in runs.finished_runs(spark, state).orderBy("run_id").collect()]


def test_positions_and_a_later_run(spark, tables):
    write, root, state = tables
    want = [("a1", "greenhouse", "Data Engineer", "Acme", "Austin", "remote", "https://boards.greenhouse.io/acme/jobs/4567890"),
            ("b2", "unknown", "Data Engineer", "Acme", "Austin", "remote", "https://board.example/viewjob/b2")]
    for _ in range(2):
        assert delivered(daily_board_refresh(spark, root, state)) == want
    assert counts(spark, state) == ([2, 0], [2, 2])
    write("search_hits", seq=[9], job_id=["c3"], keyword=["x"], card_text=[CARD], href=["/viewjob/c3"])
    assert len(delivered(daily_board_refresh(spark, root, state))) == 3
    assert counts(spark, state) == ([2, 0, 1], [2, 2, 3])


@pytest.mark.parametrize("output", ["jobs", "by_platform", "positions", "run_log"])
def test_a_stopped_run_goes_on(spark, tables, monkeypatch, output):
    write, root, state = tables
    real_output, real_log = runs.Run.output, files.append_run_log

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(runs.Run, "output", lambda run, name, do: real_output(run, name, stop if name == output else do))
    monkeypatch.setattr(files, "append_run_log", stop if output == "run_log" else real_log)
    with pytest.raises(RuntimeError, match="stopped"):
        daily_board_refresh(spark, root, state)
    monkeypatch.setattr(runs.Run, "output", real_output)
    monkeypatch.setattr(files, "append_run_log", real_log)
    if output != "jobs":  # cards that arrive after the jobs table was written wait for the next run
        write("search_hits", seq=[9], job_id=["c3"], keyword=["x"], card_text=[CARD], href=["/viewjob/c3"])
    assert len(delivered(daily_board_refresh(spark, root, state))) == 2
    assert counts(spark, state) == ([2], [2])
    assert all(len(versions.all_versions(spark, f"{state}/{name}/run={run_id}")) == 1
               for name in ("jobs", "by_platform", "positions")
               for run_id in versions.current_paths(spark, f"{state}/{name}", "run"))


def test_change_feed(spark, tmp_path):
    def arrive(day, *cards):
        rows = [(seq, key, "/viewjob/x", text, "x", dt.datetime(2026, 3, day, 23, 59)) for seq, key, text in cards]
        empty = spark.createDataFrame([], SCHEMAS["search_hits"])
        new = spark.createDataFrame(rows, "seq BIGINT, job_id STRING, href STRING, card_text STRING, keyword STRING, ingested_at TIMESTAMP")
        empty.unionByName(new, allowMissingColumns=True).write.mode("append").parquet(f"{tmp_path}/search_hits.parquet")

    def feed(**options):
        rows = position_change_feed(spark, str(tmp_path), **options)
        return sorted((r.job_key, r.day.day, r.change, r.changed_fields, r.location) for r in rows.collect())

    moved = CARD.replace("Austin", "Boston").replace("Remote", "Hybrid")
    arrive(1, (1, "a", moved), (2, "a", CARD), (2, "a", CARD), (3, None, CARD))
    arrive(2, (4, "a", CARD), (5, "b", moved))
    arrive(3, (6, "a", moved))
    austin, boston = (f"{city}, Texas, United States" for city in ("Austin", "Boston"))
    want = [("a", 1, "new", [], austin), ("a", 3, "changed", ["employment_mode", "location"], boston), ("b", 2, "new", [], boston)]
    state = f"{tmp_path}/state"
    assert feed() == want
    assert feed(state_dir=state, before="2026-03-03") == [want[0], want[2]]
    assert feed(state_dir=state) == feed(state_dir=state) == want
    arrive(4, (7, "a", moved), (8, "b", CARD))
    assert feed(state_dir=state) == feed() == want + [("b", 4, "changed", ["employment_mode", "location"], austin)]
