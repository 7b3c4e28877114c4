"""Tables in parts: a small change leaves the files of all other parts alone, and a stopped one isn't seen."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from postings.plans import store
from postings.sources import versions
from postings.sources.parts import PartedTable


def content(table):
    return sorted(map(tuple, table.read().collect()))


def test_changes_touch_their_parts_only(spark, tmp_path, monkeypatch):
    table = PartedTable(spark, str(tmp_path), "k STRING, n INT", lambda: F.col("k"))
    rows = {f"k{i}": i for i in range(200)}
    table.create(spark.createDataFrame(list(rows.items()), table.schema), parts=16)
    table.create(spark.createDataFrame([("other", 1)], table.schema))  # already there
    assert content(table) == sorted(rows.items())
    before = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}

    one = spark.createDataFrame([("k7", 0)], table.schema)
    table.change(one, lambda held: held.withColumn("n", F.when(F.col("k") == "k7", -7).otherwise(F.col("n"))))
    table.add(spark.createDataFrame([("new", 1)], table.schema))
    rows |= {"k7": -7, "new": 1}
    assert content(table) == sorted(rows.items())
    assert before.items() <= {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}.items()
    assert len(versions.all_numbers(spark, f"{tmp_path}/rows/change=2", "_part")) == 1

    def stopped(*_, **__):
        raise RuntimeError("stopped")

    write = versions.write_version
    monkeypatch.setattr(versions, "write_version", stopped)
    with pytest.raises(RuntimeError, match="stopped"):
        table.change(one, lambda held: held.limit(0))
    monkeypatch.setattr(versions, "write_version", write)
    assert content(table) == sorted(rows.items())
    table.change(one, lambda held: held.limit(0))  # a part may become empty
    assert 0 < len(content(table)) < len(rows) and "k7" not in dict(content(table))


def test_few_tracker_updates_rewrite_few_parts(spark, small_dir, tmp_path):
    root = tmp_path / "in"
    for name in ("listing_queue", "status_updates"):
        rows = spark.read.parquet(f"{small_dir}/{name}.parquet")
        late = F.col("update_id") < 3 if name == "status_updates" else F.lit(False)
        rows.where(~late).write.parquet(f"{root}/{name}.parquet")
    state = str(tmp_path / "state")
    store.apply_tracker_updates(spark, str(root), table_dir=state)
    spark.read.parquet(f"{small_dir}/status_updates.parquet").where("update_id < 3").write.mode("append").parquet(f"{root}/status_updates.parquet")
    store.apply_tracker_updates(spark, str(root), table_dir=state)
    parts = [versions.all_numbers(spark, f"{state}/state/rows/change={n}", "_part") for n in (1, 2, 3)]
    assert 0 < len(parts[2]) <= 3 < len(parts[0])
