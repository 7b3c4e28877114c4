"""Large jobs documents are read in splits, with the same rows however the file is cut."""

from __future__ import annotations

import json

import pytest

from postings.sources.documents import read_jobs_document

# made-up jobs whose texts look like JSON structure
TEXTS = ['}', '{"jobs": [{', 'a "quoted" \\ text }', '\\"', '][', "line\nbreak", "é \U0001f600 \u2028", "", None, '"jobs": [']
JOBS = [{"seq": i, "job_id": f"j{i}", "title": TEXTS[i % len(TEXTS)], "company_description": TEXTS[i * 7 % 10] and TEXTS[i * 7 % 10] * (i % 5),
         "source_keywords": [None, [], ["a]", "}"]][i % 3], "ats": {"url": "{", "platform": None} if i % 4 else None} for i in range(120)]
OTHERS = {"old": [{"seq": -1, "jobs": [{"seq": -2}]}, [1, [2]]], "meta": {"jobs": [{"seq": -3}], "a": {}}}
DOCUMENTS = {
    "indented": (json.dumps({"step": 2, "updated": "u", "count": 120, "jobs": JOBS}, indent=2, ensure_ascii=False), 120, "u"),
    "one line, keys around": (json.dumps({**OTHERS, "jobs": JOBS, "later": OTHERS, "count": 7, "updated": "}\""}), 7, "}\""),
    "list": (json.dumps(JOBS, separators=(",", ":")) + "\n", None, None),
}


@pytest.fixture(params=[300, 4000, 1 << 27])
def split_bytes(spark, request):
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, str(request.param))
    yield request.param
    spark.conf.set(name, before)


@pytest.mark.parametrize("name", DOCUMENTS)
def test_same_jobs_for_any_split(spark, tmp_path, split_bytes, name):
    text, count, updated = DOCUMENTS[name]
    path = tmp_path / "jobs.json"
    path.write_text(text, encoding="utf-8")
    rows = read_jobs_document(spark, str(path)).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(120))
    for r, job in zip(rows, JOBS):
        assert {k: r.asDict(recursive=True)[k] for k in job} == job
        assert (r.document_count, r.document_updated) == (count, updated)


@pytest.mark.parametrize("text", ['{"count": 0, "jobs": []}', "[]", "{}", '{"old": [{"seq": 1}]}', ""])
def test_no_jobs_no_rows(spark, tmp_path, text):
    path = tmp_path / "jobs.json"
    path.write_text(text)
    assert read_jobs_document(spark, str(path)).count() == 0
