"""License phrases, spelling variants and token links against brute-force versions, on made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from postings.llm import licenses, spelling, token_links

SCHEMA = "doc_id long, text string, n long, word string, row int, label string"
MIT = next(text for label, text in licenses.NOTICES if label == "mit")
TEXTS = [None, "", " \n", "MIT", "The MIT License. mit-license (MIT  LICENSE)", "a general public license and an Apache\nLicense 2",
         "general public licensed", "Licensed under CC BY-NC 4.0.", f"Copyright 2020\n{MIT.upper()}: and more", MIT.replace("copy, modify, ", "").replace("deal in", "truly deal in"),
         MIT[:200], "mit " * 3000 + "license", "Kelvin MITé License apache license", "mit license " * 700, "one  two▁three\tfour <0x41> <|endoftext|> 日本語 ﬁ 👍🏽",
         "one two three", "one two three", "x" * 5000, "it's  12345 \r\n don't"]


@pytest.fixture(scope="module")
def docs(spark):
    """With columns named like those the operators use inside."""
    return spark.createDataFrame([(i, t, 1, "w", 2, "l") for i, t in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_license_phrases(docs, no_docs):
    want = []
    for i, t in enumerate(TEXTS):
        lower = "".join(c.lower() if c.isascii() else c for c in t or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(at, label) for label, phrase in licenses.PHRASES for at in range(len(words))
                  if words[at:at + len(phrase.split())] == phrase.split()]
        at = [p for p, _ in places]
        want.append((i, len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in places}))))
    rows = licenses.license_marks(docs).orderBy("doc_id").collect()
    assert [tuple(r)[:6] for r in rows] == want
    assert all(set(r.base_labels.split(",")) <= set(r.labels.split(",")) or not r.base_labels for r in rows)
    assert [r.labels for r in rows][7:11] == ["cc-by-nc", "mit", "mit", ""]
    assert rows[8].score == 1 and 0.6 < rows[9].score < 1 and rows[10].score < 0.6 and rows[15].score == 0
    assert licenses.license_marks(no_docs).count() == 0
    assert licenses.license_marks(docs.unionByName(docs)).count() == 2 * len(TEXTS)


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_variants(spark, monkeypatch):
    monkeypatch.setattr(spelling, "TILE", 7)
    monkeypatch.setattr(spelling, "OWN_ROWS", 3)  # several parts to a block
    draw = random.Random(8)
    count = Counter({"".join(draw.choices("aeioudnst", k=6)): draw.randrange(1, 2000) for _ in range(60)})
    for word in [*count] * 4:
        at = draw.randrange(7)
        count[word[:at] + draw.choice(["", "z", "é", "a"]) + word[at + draw.randrange(2):]] += draw.randrange(1, 60)
    count.update({"ecole s": 0, "École" * 300: 7, "École" * 299 + "Ècole": 70, "aaaaaa": 3125, "aaaaab": 625, "aaaabb": 125, "aaabbb": 25, "aabbbb": 5})
    rows = spark.createDataFrame([(w,) for w, n in count.items() for _ in range(n)] + [(None,)] * 9, "word string").repartition(5)
    kept = {w: n for w, n in count.items() if n >= 5 and len(w) >= 6}
    want, form_of = {}, {}
    for w, n in kept.items():
        near = [x for x in kept if abs(len(x) - len(w)) < 2 and x != w and one_edit(w, x)]
        best = min(near, key=lambda x: (-kept[x], x), default=None)
        form_of[w] = best if best and kept[best] >= 5 * n else None
        want[w] = (form_of[w], n, len(near), kept.get(form_of[w]))
    got = spelling.spelling_variants(rows).collect()
    assert {r.word: (r.form, r.n, r.n_near, r.form_n) for r in got} == want and len(got) == len(want)
    for r in got:
        root = r.word
        while form_of[root]:
            root = form_of[root]
        assert r.root == root
    assert {r.root for r in got if r.word == "aabbbb"} == {"aaaaaa"}
    assert spelling.spelling_variants(rows.limit(0)).count() == 0


def test_letter_runs(docs):
    runs = spelling.letter_runs(docs.select("doc_id", "text")).filter("doc_id in (12, 18)").collect()
    assert [r.run for r in runs] == ["elvin", "mité", "license", "apache", "license", "it", "s", "don", "t"]


def test_token_links(spark, docs, no_docs):
    models = token_links.read_models(spark, os.environ["TOKENIZER_DIR"])
    a, b = Tokenizer.from_str(models[0].decode()), sentencepiece.SentencePieceProcessor(model_proto=models[1])
    a.encode_special_tokens = True
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(x): x for x in shown} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in shown)}
    cuts, holders = [], defaultdict(set)
    for i, t in enumerate(TEXTS):
        ids = a.encode(f" {t}", add_special_tokens=False).ids if t else [], b.encode(t) if t else []
        raw = ([bytes(byte_of[c] for c in a.id_to_token(x)) for x in ids[0]],
               [bytes([int(p[3:5], 16)]) if b.is_byte(x) else p.replace("▁", " ").encode() for x in ids[1] for p in [b.id_to_piece(x)]])
        if {b"".join(r) for r in raw} != {f" {t}".encode()}:
            ids, raw = ([], []), ([], [])
        spans = []
        for tokens, own in zip(raw, ids):
            at = 0
            spans.append([(x, at, at := at + len(r)) for x, r in zip(own, tokens)])
        links, first = [], 0
        for x, s, e in spans[0]:
            while first < len(spans[1]) and spans[1][first][2] <= s:
                first += 1
            k = first
            while k < len(spans[1]) and spans[1][k][1] < e:
                links.append((x, spans[1][k][0]))
                k += 1
        for pair in links:
            holders[pair].add(i)
        common = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
        groups = [";".join("|".join(",".join(str(x) for x, s, e in side if lo < e <= hi) for side in spans)
                           for lo, hi in zip([0, *common], common))]
        cuts.append((ids, len(common), links, groups[0]))
    best = defaultdict(int)
    for (x, _), of in holders.items():
        best[x] = max(best[x], len(of))
    want = [(i, len(ids[0]), len(ids[1]), n, len(links), sum(len(holders[p]) == best[p[0]] for p in links),
             sum(len(holders[p]) for p in links), hashlib.sha256(text.encode()).hexdigest() if text else "")
            for i, (ids, n, links, text) in enumerate(cuts)]
    for size in (20, token_links.BLOCK_CHARS):
        got = token_links.token_links(docs.repartition(3), models, block_chars=size)
        assert sorted(map(tuple, got.collect())) == want
    assert token_links.token_links(no_docs, models).count() == 0
