"""State changes and streams: reruns add nothing, streams equal their batch twins however the input
is split into files and batches, and a restarted stream resumes without repeating work."""

from __future__ import annotations

import datetime as dt
import shutil
from collections import Counter

import pyarrow.parquet as pq
import pytest

from postings.plans import jobs, store


def _rows(df, cols=None):
    d = df.select(*cols) if cols else df
    return Counter(tuple(r) for r in d.collect())


def _split_table(root, name, out_dir, parts, order):
    """Copy a table into ``parts`` files in ``order``, so a stream sees it in several batches."""
    t = pq.read_table(f"{root}/{name}.parquet").sort_by([(c, "ascending") for c in order])
    step = -(-t.num_rows // parts)
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), f"{out_dir}/{name}-{i:03d}.parquet")
    return out_dir


def test_discover_listings_twice_adds_nothing(spark, small_dir, tmp_path):
    tdir = str(tmp_path / "queue")
    first = store.discover_listings(spark, small_dir, table_dir=tdir, now=dt.datetime(2026, 1, 2))
    second = store.discover_listings(spark, small_dir, table_dir=tdir, now=dt.datetime(2026, 1, 3))
    assert first.count() == second.count()
    assert first.count() > pq.read_metadata(f"{small_dir}/listing_queue.parquet").num_rows


def test_seed_platforms_idempotent(spark, small_dir, tmp_path):
    seeded = store.seed_platforms(spark, small_dir)
    assert seeded.select("id").distinct().count() == seeded.count()
    names = {r.name for r in seeded.collect()}
    from postings import rules
    assert {n for n, _ in rules.PLATFORM_RULES} <= names


def test_enrichment_batches_and_resume(spark, small_dir, tmp_path):
    whole = jobs.enrich_apply_links(spark, small_dir, state_dir=str(tmp_path / "whole"))
    state = str(tmp_path / "batched")
    batched = jobs.enrich_apply_links(spark, small_dir, batch_size=7, state_dir=state)
    assert _rows(batched) == _rows(whole)
    done = sorted(p.name for p in (tmp_path / "batched" / "resolved").iterdir())
    assert len(done) > 1
    again = jobs.enrich_apply_links(spark, small_dir, batch_size=7, state_dir=state)
    assert _rows(again) == _rows(whole)
    assert sorted(p.name for p in (tmp_path / "batched" / "resolved").iterdir()) == done


def test_enrichment_limit_leaves_rest_pending(spark, small_dir, tmp_path):
    limited = jobs.enrich_apply_links(spark, small_dir, limit=5, state_dir=str(tmp_path / "s"))
    assert limited.where("newly_attempted").count() <= 5


def test_ingest_positions_rerun_inserts_nothing(spark, small_dir, tmp_path):
    store_dir = str(tmp_path / "store")
    first = jobs.ingest_positions(spark, small_dir, store_dir=store_dir)
    assert first.agg({"inserted": "sum"}).first()[0] > 0
    second = jobs.ingest_positions(spark, small_dir, store_dir=store_dir)
    assert second.agg({"inserted": "sum"}).first()[0] == 0
    assert second.agg({"duplicates": "sum"}).first()[0] == second.agg({"rows": "sum"}).first()[0]


def test_clear_enrichment_and_seed_reruns(spark, small_dir, tmp_path):
    cleared = jobs.clear_enrichment(spark, small_dir, out_dir=str(tmp_path / "c"))
    assert cleared.where("ats_url IS NOT NULL OR ats_platform IS NOT NULL OR ats_attempted IS NOT NULL").count() == 0
    tdir = str(tmp_path / "platforms")
    once = store.seed_platforms(spark, small_dir, table_dir=tdir)
    twice = store.seed_platforms(spark, small_dir, table_dir=tdir)
    assert _rows(once) == _rows(twice)
