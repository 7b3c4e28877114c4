"""Column functions on small hand-built rows: platform detection, the job-link check, card and
title parsers, company cleaning, date windows, search URLs, stripping and failure streaks."""

from __future__ import annotations

import datetime as dt
import json
import urllib.parse

from pyspark.sql import functions as F

from postings.functions import cards as C
from postings.functions import urls as U
from postings.functions.strings import lines_of, ustrip


def _one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("out")).first()["out"]


def test_detect_platform(spark):
    cases = {
        "https://A.WD5.myworkdayjobs.com/x": "workday",
        "https://www.clever.com/a/1": "lever",
        "https://careers.google.com/about": None,
        "": None,
        None: None,
    }
    for url, want in cases.items():
        assert _one(spark, url, U.detect_platform) == want, url


def test_job_link_check(spark):
    cases = {
        "https://careers.acme.com/": False,
        "https://acme.com/careers": False,
        "https://acme.breezy.hr/7": True,
        "https://jobs.lever.co/acme/support/7": False,
        "https://myapps.paychex.com/landing/7": False,
        "https://acme.pinpointrecruitment.com/jobs/7": False,
        "https://acme.com/files/7.PDF?x=1": False,
        "https://acme.com/en/detail?jobId=7": True,
        "/viewjob/abc": False,
        None: False,
    }
    for url, want in cases.items():
        assert _one(spark, url, U.is_job_url) == want, url


def test_parse_card(spark):
    text = "15h\nML Eng\nPune, MH, India\nRemote\nFull Time\nACME\nNYSE: A\n: Makes x"
    p = _one(spark, text, lambda c: C.parse_card_lines(lines_of(c)))
    assert (p.title_parsed, p.city, p.state, p.country, p.work_type, p.company, p.description) == (
        "ML Eng", "Pune", "MH", "India", "Remote", "ACME", "Makes x")
    p = _one(spark, "ML Eng\r\nPune, India", lambda c: C.parse_card_lines(lines_of(c)))
    assert (p.title_parsed, p.city, p.state, p.country, p.work_type, p.company) == (
        "ML Eng", "Pune", None, "India", None, None)
    # blank and tab-only lines are skipped, no-break spaces stripped
    p = _one(spark, " ML Eng \n\t\n  \nRemote", lambda c: C.parse_card_lines(lines_of(c)))
    assert (p.title_parsed, p.location) == ("ML Eng", "Remote")


def test_parse_title_legacy(spark):
    p = _one(spark, "3w\nML Eng\nRemote", lambda c: C.parse_title_legacy_lines(lines_of(c)))
    assert (p.title, p.location, p.mode) == ("3w", "Remote", "remote")
    p = _one(spark, "ML Eng\nHybrid\nInternational desk\nACME Inc.: maps", lambda c: C.parse_title_legacy_lines(lines_of(c)))
    assert (p.mode, p.position_type, p.company) == ("onsite", "internship", "ACME Inc")


def test_clean_company(spark):
    assert _one(spark, "HERE Technologies: Provides maps", C.clean_company) == "HERE Technologies"
    assert _one(spark, ": x", C.clean_company) == ": x"
    assert _one(spark, "Acme, Inc.;-", C.clean_company) == "Acme, Inc"
    assert _one(spark, None, C.clean_company) is None


def test_date_window_days(spark):
    rows = spark.createDataFrame([(None,), ("24H",), ("1w",), ("9",), ("abc",), (" all ",)], "v string")
    got = [r.d for r in rows.select(U.date_window_days("v").alias("d")).collect()]
    assert got == [2, 2, 14, 9, 2, -1]


def test_search_url(spark):
    row = spark.createDataFrame([("AI Engineer", 2)], "k string, d int").select(U.search_url("k", "d").alias("u")).first()
    assert row.u.endswith("/?searchState=%7B%22searchQuery%22%3A%20%22AI%2BEngineer%22%2C%20"
                          "%22dateFetchedPastNDays%22%3A%202%7D")


def test_search_url_matches_python_json_and_quote(spark):
    # made-up keywords with quotes, backslashes, tabs, accents, CJK and a character outside the BMP
    keywords = ['data "lead"', "c:\\path", "a\tb", "Développeur", "数据 工程", "ml 😀", "c++ dev", "x\x7fy"]
    df = spark.createDataFrame([(k, 14) for k in keywords], "k string, d int")
    got = [r.u for r in df.select(U.search_url("k", "d").alias("u")).collect()]
    for k, u in zip(keywords, got):
        q = k.strip()
        q = q.replace(" ", "+") if " " in q and "+" not in q else q
        state = json.dumps({"searchQuery": q, "dateFetchedPastNDays": 14})
        assert u == "https://board.example/?searchState=" + urllib.parse.quote(state, safe=""), k


def test_strip_matches_python(spark):
    # every white-space character Python knows, around text and alone, plus a zero-width space
    # (not white space) and a null
    spaces = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())
    values = [spaces + "a b" + spaces, spaces, "​x​", "x", "", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.s for r in df.select(ustrip("v").alias("s")).collect()]
    assert got == [v.strip() if v is not None else None for v in values]
