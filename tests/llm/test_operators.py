"""Training-data operators against brute-force versions, exact round trips and held-out accuracy.

All texts, ids and chat turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import sys
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
import tiktoken
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

import corpus_pipeline
from postings.llm import (byte_bpe, chat_format, cover_tree, exact_copies, language, line_runs, repeated_bytes,
                          shingle_links, source_mix, suffixes, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, row int"
random.seed(3)
VOCABULARY = ["".join(random.choices("abcdeéñ", k=random.randint(1, 7))) for _ in range(400)]


def prose(words: int) -> str:
    out = random.choices(VOCABULARY, k=words)
    return "".join(w + random.choice(" " * 12 + "\n") for w in out)


def made_up_texts() -> list[str | None]:
    base, passage = prose(120), prose(60)
    near = [" ".join(w if random.random() > 0.01 * k else "x" for w in base.split(" ")) for k in range(12)]
    return [None, "", " \n\t", "one", "One", "one two three", "don't  stop  now 123", "\x00a\\b", "long " * 20_000, base, base,
            *near, *(prose(40) + "\n" + passage + "\n" + prose(30) for _ in range(5)), *(prose(n) for n in (5, 6, 7, 200))]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With columns named like those the operators use inside."""
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or ""), "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, no_docs, texts):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i)
    want = {(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    for counters in (1, 4096):  # all but the first group by shuffle, or all by broadcast
        assert {tuple(r) for r in exact_copies.exact_copies(docs, counters=counters).collect()} == want
    assert exact_copies.exact_copies(no_docs).count() == 0
    twice = exact_copies.exact_copies(docs.unionByName(docs)).groupBy("text_sha256").agg(F.count_if("kept").alias("n"))
    assert twice.filter("n <> 1").count() == 0


def test_near_copies(docs, no_docs, texts):
    sets = []
    for t in texts:
        w = re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().lower())
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = min(group[i], group[j])
    want = sorted((i, len(s), group[i]) for i, s in enumerate(sets))
    assert sorted(map(tuple, shingle_links.near_copies(docs).collect())) == want
    assert shingle_links.near_copies(no_docs).count() == 0


def test_sketches_of_mixed_lengths():
    draw = np.random.default_rng(1)
    sets = [np.unique(draw.integers(0, 1 << 63, n).astype("u8")) for n in [40] + 20 * [1300] + [1100]]
    sets.append(sets[-1][:1000])
    group = pd.DataFrame({"a": range(len(sets)), "n": [len(s) for s in sets], "sketch": [shingle_links.sketch(s) for s in sets]})
    pairs = shingle_links.spanning_pairs(group)
    assert [set(p) for p in pairs.to_numpy().tolist()] == [{21, 22}]


def test_block_keys_of_distant_sizes():
    draw, common = np.random.default_rng(2), np.arange(1, 4, dtype="u8")  # the first shingles of every set
    keys = {n: set(shingle_links.block_keys(np.unique(np.append(common, draw.integers(1 << 40, 1 << 63, n).astype("u8")))).tolist())
            for n in range(300, 3000, 25)}
    assert not any(a & b for n, a in keys.items() for m, b in keys.items() if m >= 2 * n)


def test_components_of_a_large_cluster():
    draw = np.random.default_rng(3)
    base = draw.integers(0, 1 << 63, 60).astype("u8")
    # chains of sets that lose their first shingles one after the other, among copies that lack a few
    sets = [np.unique(np.append(base[i // 2:], draw.integers(0, 1 << 63, i // 2 % 7).astype("u8"))) for i in range(90)]
    sets += [np.unique(base[draw.random(60) < 0.9]) for _ in range(60)]
    names = draw.permutation(len(sets))
    got = shingle_links.exact_components(pd.DataFrame({"name": names, "shingles": [s.tobytes() for s in sets]}))
    linked = [[100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b)) for b in sets] for a in sets]
    want = names.copy()
    for _ in sets:
        want = np.array([want[row].min() for row in linked])
    assert got["node"].tolist() == names.tolist() and got["component"].tolist() == want.tolist()
    assert 1 < len(set(want.tolist())) < len(sets)


def test_suffix_array():
    for n in (1, 2, 9, 300):
        for letters in (1, 2, 5):
            text = np.random.default_rng(n).integers(0, letters, n).astype("u1")
            raw = text.tobytes()
            assert suffixes.suffix_array(text, n + 8).tolist() == sorted(range(n), key=lambda i: raw[i:])


def test_repeated_bytes(docs, no_docs, texts):
    raw, starts = [(t or "").encode() for t in texts], defaultdict(int)
    for r in raw:
        for i in range(len(r) - 199):
            starts[r[i:i + 200]] += 1
    want = []
    for i, r in enumerate(raw):
        gone = np.zeros(len(r), bool)
        for at in range(len(r) - 199):
            if starts[r[at:at + 200]] > 1:
                gone[at:at + 200] = True
        want.append((i, len(r), np.frombuffer(r, "u1")[~gone].tobytes()))
    got = repeated_bytes.remove_repeats(docs).select("doc_id", "n_bytes", "kept").collect()
    assert sorted((r.doc_id, r.n_bytes, bytes(r.kept)) for r in got) == want
    assert repeated_bytes.remove_repeats(no_docs).count() == 0


def test_repeated_lines(docs, no_docs, texts):
    words, seen, holders, want = re.compile(r"[^\x20\x09-\x0D]+"), {}, defaultdict(set), []
    for row, t in enumerate(texts):
        full = [(x, len(words.findall(x))) for x in (t or "").split("\n") if words.search(x)]
        for a in range(len(full)):
            for b in range(a + 1, min(len(full), a + 25) + 1):
                if sum(n for _, n in full[a:b]) >= 3:
                    holders[tuple(x for x, _ in full[a:b])].add(row)
    for t in texts:
        lines = (t or "").split("\n")
        size = [len(words.findall(x)) for x in lines]
        full, gone = [i for i, n in enumerate(size) if n], set()
        for a in range(len(full)):
            for b in range(a, min(len(full), a + 25)):
                run = tuple(lines[i] for i in full[a:b + 1])
                if sum(size[i] for i in full[a:b + 1]) >= 20 or len(holders[run]) >= 10:
                    if seen.setdefault(run, (len(want), a)) != (len(want), a):
                        gone |= set(range(full[a], full[b] + 1))
        want.append("\n".join(x for i, x in enumerate(lines) if i not in gone) if gone else t)
    out = line_runs.remove_repeated_lines(docs.coalesce(1))
    assert out.columns == docs.columns
    assert [r.text for r in out.orderBy("doc_id").collect()] == want
    assert line_runs.remove_repeated_lines(no_docs).count() == 0


def test_short_lines_go_if_many_documents_have_them(spark):
    own = [f"text {i} of its own" for i in range(12)]
    texts = [f"{x}\nAll rights reserved.\n{x} too\nHome\nAbout us" + "\nseen in few" * (i < 9) for i, x in enumerate(own)]
    texts.append("\n".join(f"again and again\npart {i}" for i in range(12)))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = [r.text for r in line_runs.remove_repeated_lines(df).orderBy("doc_id").collect()]
    assert got[0] == texts[0] and got[12] == texts[12]
    assert got[1:12] == [f"{x}\n{x} too" + "\nseen in few" * (i < 9) for i, x in enumerate(own)][1:]


def test_bpe_round_trip(spark, docs, no_docs, texts):
    ranks = byte_bpe.read_ranks(spark)
    coder = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.parse_ranks(ranks), special_tokens={})
    coded = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, ranks, chunk_chars=2000), ranks)
    got = {r.doc_id: (np.frombuffer(bytes(r.ids), "<u4").tolist(), bytes(r.decoded)) for r in coded.collect()}
    assert got == {i: (coder.encode_ordinary(t or ""), (t or "").encode()) for i, t in enumerate(texts)}
    at_once = byte_bpe.encode_documents(docs, ranks, decoded=True).collect()
    assert {r.doc_id: bytes(r.decoded) for r in at_once} == {i: x[1] for i, x in got.items()}
    assert byte_bpe.encode_documents(no_docs, ranks, decoded=True).count() == 0


def test_mix_meets_targets(docs, no_docs):
    sized, mix = source_mix.mix_sources(docs, block_words=16)
    by_source = sized.groupBy("source").agg(F.max("target").alias("target"), F.max("source_size").alias("size")).collect()
    taken = {r.source: r.words for r in mix.groupBy("source").agg(F.sum("words").alias("words")).collect()}
    assert sum(r.target for r in by_source) == pytest.approx(sum(r["size"] for r in by_source))
    for r in by_source:
        assert abs(taken.get(r.source, 0) - r.target) <= 1 and r.target <= 3 * r["size"] + 1e-6
    per_doc = mix.groupBy("row").agg(F.sum("words").alias("taken")).join(sized, "row")
    assert per_doc.filter("taken > 3 * size").count() == 0
    assert mix.select("slot").distinct().count() == mix.agg(F.max("slot")).first()[0] + 1
    assert sorted(map(tuple, source_mix.mix_sources(docs, block_words=16)[1].collect())) == sorted(map(tuple, mix.collect()))
    assert source_mix.mix_sources(no_docs)[1].count() == 0


def test_chat_layouts_and_escapes(spark):
    turns = [("user", "<|end|> \\ <|role|>"), ("assistant", "a<"), ("assistant", "")]
    formatted, spans = chat_format.write_turns(turns)
    assert chat_format.read_turns(formatted) == turns
    assert [chat_format.unescape(formatted[s["start"]:s["end"]]) for s in spans] == ["a<", ""]
    records = ['{"messages":[{"role":"user","content":"q"},{"role":"assistant","content":"a"}],"id":7}',
               '{"conversations":[{"from":"human","value":"q"},{"from":"gpt","value":"a"}]}',
               '{"prompt":"q","completion":"a"}', '{"instruction":"q","input":"","output":"a"}', '{"x":1}', "no json", None]
    df = spark.createDataFrame(list(enumerate(records)), "conv_id long, record string")
    out = [r.formatted for r in chat_format.format_chats(df).orderBy("conv_id").collect()]
    assert out == [chat_format.write_turns([("user", "q"), ("assistant", "a")])[0]] * 4 + [None] * 3


def test_top_k(spark):
    draw = np.random.default_rng(5)
    x = np.concatenate([draw.normal(size=(300, 8)), np.ones((50, 8))]).astype("f4")
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000, None), (1050, [float("nan")] * 8), (1100, [None] * 8)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    q = np.floor(x.astype("f8") * 256).astype("i8")
    want = []
    for i in range(0, len(q), 50):
        score = q @ q[i]
        best = [j for j in np.lexsort((np.arange(len(q)), -score)) if j != i][:5]
        want += [(i, r + 1, int(j), int(score[j])) for r, j in enumerate(best)]
    got = cover_tree.top_k(df, F.col("vec_id") % 50 == 0, pivots=4, block_rows=40)
    assert sorted(map(tuple, got.collect())) == want
    # repeated ids: both rows are asked, and each finds both copies of its neighbours
    some = df.filter("vec_id < 60")
    got = cover_tree.top_k(some.unionByName(some), F.col("vec_id") == 50, pivots=4, block_rows=20)
    near = sorted(((int(-(q[j] @ q[50])), j) for j in range(60) if j != 50))[:3]
    ranked = [(50, n + 1, near[n // 2][1], -near[n // 2][0]) for n in range(5)]
    assert sorted(map(tuple, got.collect())) == sorted(ranked * 2)
    assert cover_tree.top_k(df.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_held_out_accuracy(spark):
    root = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    known = docs.join(labels, "doc_id")
    model = toxicity.fit_toxicity(known.filter(~held))
    scored = toxicity.score_toxicity(known.filter(held), model)
    assert scored.agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("toxic")).cast("int"))).first()[0] > 0.95
    said = language.identify_language(docs.filter(held), language.fit_languages(docs.filter(~held)))
    assert said.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_rarer_toxic_wording_counts(spark):
    # made-up words stand for toxic ones: one in most toxic texts, another in six of them
    draw = random.Random(4)
    plain = lambda: " ".join(draw.choices(VOCABULARY, k=12))
    rows = [(i, plain(), 0) for i in range(900)] + [(1000 + i, f"{plain()} {'grumblewort' if i < 6 else 'snarkfizzle'}", 1) for i in range(110)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    asked = spark.createDataFrame([(0, f"{plain()} grumblewort"), (1, plain())], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(asked, model).collect()}
    assert scores[0] >= 0.5 > scores[1]


def test_equal_columns_fit_as_one(monkeypatch):
    draw = np.random.default_rng(2)
    x = draw.random((60, 5)) < 0.4
    x[0], x[5] = True, False
    x, scale, y = x[:, [0, 1, 2, 3, 4, 1, 3, 1]], draw.normal(size=8), (draw.random(60) < 0.5).astype(int)
    fit = lambda m, scale: toxicity.logistic(np.concatenate([[0], np.cumsum(m.sum(1))]), np.nonzero(m)[1], scale, y)
    w, b = fit(x, scale)
    stays, wide, group = toxicity.merged(draw.integers(0, 1 << 62, 60) @ x, scale)
    monkeypatch.setattr(toxicity, "SLICE_ENTRIES", 7)
    v, c = fit(x[:, stays], wide)
    assert len(wide) == 5 and np.allclose(w, (v / wide)[group] * scale, atol=1e-6) and abs(b - c) < 1e-6
    miss = 1 / (1 + np.exp(-(x * scale @ w + b))) - y
    assert np.allclose((x * scale).T @ miss + w, 0, atol=1e-3) and abs(miss.sum()) < 1e-3


def test_classifiers_on_odd_rows(docs, no_docs):
    model = toxicity.fit_toxicity(no_docs.withColumn("toxic", F.lit(1)))
    assert {r.score for r in toxicity.score_toxicity(docs, model).collect()} == {0.5}
    said = {r.doc_id: r.lang_pred for r in language.identify_language(docs, language.fit_languages(docs)).collect()}
    assert (said[0], said[1], said[2], said[3]) == ("und", "und", "und", "en")
    assert {r.lang_pred for r in language.identify_language(docs, language.fit_languages(no_docs)).collect()} == {"und"}


def test_pipeline_on_odd_tables(spark):
    assert corpus_pipeline.run(spark, f"{os.environ['TEST_DATA_DIR']}/odd").columns == ["doc_id", "n_tokens", "ids"]
