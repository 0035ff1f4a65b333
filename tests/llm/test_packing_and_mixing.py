"""Sharding, packing, mixing, quality, URL rules and embeddings on small tables made up here."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starledger.llm import (
    best_fit_packing,
    embedding_dedup,
    quality_classifier,
    ring_sharding,
    source_mixing,
    url_filter,
)

RNG = np.random.default_rng(5)


@pytest.mark.parametrize("n", [0, 1, 7, 900])
def test_shards_are_even_and_slots_gapless(spark, n):
    rows = [(i if i % 3 else 5, i % 2, "extra") for i in range(n)] + [(None, 1, "extra")] * min(n, 3)
    got = ring_sharding.shard_rows(spark.createDataFrame(rows, "doc_id long, v int, cell string"), "doc_id", 8).collect()
    assert Counter((r.doc_id, r.v, r.cell) for r in got) == Counter(rows)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    sizes = [len(slots[s]) for s in range(8)]
    assert max(sizes) - min(sizes) <= 1 and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_one_more_shard_moves_few_rows(spark):
    rows = spark.range(4000).withColumnRenamed("id", "doc_id")
    a, b = ({r.doc_id: r.shard for r in ring_sharding.shard_rows(rows, "doc_id", s).collect()} for s in (8, 9))
    assert sum(a[i] != b[i] for i in a) < 0.4 * len(a)


def test_packing_round_trip(make_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = [None, "", " ", "It's 12 o'clock!\n\n  Ünï  ", "x" * 9000, " \n" * 3000 + "end", "a <|endoftext|> b",
             "<|endoftext|><|endoftext|>\n \n<|endoftext|>", "x  <|endoftext|>  <|endoftext|", "日本語\u3000\x85 z",
             *["".join(RNG.choice(list("ab cdé\n.'1"), RNG.integers(1, 9000))) for _ in range(60)], *["same text"] * 90]
    pieces = defaultdict(list)
    sequences = defaultdict(list)
    for r in best_fit_packing.pack_documents(make_docs(texts), path).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        pieces[r.doc_id].append((r.piece, r.start, ids))
        sequences[r.sequence_id].append((r.offset, len(ids)))
    for i, text in enumerate(texts):
        joined = []
        for n, (piece, start, ids) in enumerate(sorted(pieces[i])):
            assert (piece, start) == (n, len(joined)) and len(ids) <= 1024 and (n == 0 or len(ids) == 1024)
            joined += ids
        assert joined == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    for held in sequences.values():
        assert sum(n for _, n in held) <= 1024
        assert [o for o, _ in sorted(held)] == np.cumsum([0, *(n for _, n in sorted(held))])[:-1].tolist()
    assert len(sequences) <= sum(n for held in sequences.values() for _, n in held) / 1024 * 1.05 + 3


def test_fullest_sequence_closes_first():
    bins = best_fit_packing.OpenSequences(10, 2, 0)
    assert [bins.place(n) for n in (6, 7, 3, 8, 9, 4, 2)] == [(0, 0), (1, 0), (1, 7), (2, 0), (3, 0), (0, 6), (4, 0)]


def test_mix_meets_its_target(make_docs):
    sources = ["big"] * 300 + ["mid"] * 60 + ["low"] * 30 + [None] * 30
    texts = [None if i % 50 == 0 else "w " * int(RNG.integers(0, 60)) for i in range(len(sources))]
    docs = make_docs(texts, sources)
    got = source_mixing.mix_sources(docs, evenness=0.9, max_repeats=20.0).collect()
    tokens, own = Counter(), Counter()
    uses = Counter((r.doc_id, r.epoch) for r in got)
    assert set(uses.values()) == {1} and {i for i, _ in uses} == set(range(len(texts)))
    for r in got:
        assert r.tokens == len((texts[r.doc_id] or "").split()) + 1
        tokens[r.source] += r.tokens
    for s, t in zip(sources, texts):
        own[s] += len((t or "").split()) + 1
    share = np.array(list(tokens.values())) / sum(tokens.values())
    assert abs(-(share * np.log(share)).sum() / np.log(4) - 0.9) < 0.02
    limited = source_mixing.mix_sources(docs, evenness=1.0, max_repeats=2.0).groupBy("source").agg(F.sum("tokens")).collect()
    assert max(n / own[s] for s, n in limited) < 2.1
    half = source_mixing.mix_sources(docs, budget=sum(own.values()) // 2).agg(F.sum("tokens")).first()[0]
    assert abs(half - sum(own.values()) / 2) < 60 * 4
    assert set(docs.columns) <= {*got[0].__fields__} and source_mixing.mix_sources(docs.limit(0)).count() == 0


def test_quality_model_separates_held_out_rows(spark, make_docs):
    def text(good: bool) -> str:
        n = int(RNG.integers(20, 200))
        made = ["".join(RNG.choice(list("etaoinshr"), RNG.integers(2, 8))) for _ in range(n)]
        return " ".join(made).capitalize() + "." if good else " ".join(w.upper() + "$%" for w in made[: n // 4] * 4)

    good = [i % 4 > 0 for i in range(400)]
    texts = [text(g) for g in good]
    docs = make_docs([*texts, None, ""])
    labels = spark.createDataFrame([(i, int(g), "x") for i, g in enumerate(good)] + [(1, None, "x"), (None, 1, "x")],
                                   "doc_id long, quality int, text string")
    held = {i for i in range(400) if zlib.crc32(str(i).encode()) % 5 == 0}
    model = quality_classifier.fit(docs.where(~quality_classifier.held_out()), labels)
    got = {r.doc_id: r for r in docs.select("doc_id", quality_classifier.held_out().alias("out"),
                                            quality_classifier.quality_score(model).alias("score")).collect()}
    assert {i for i in range(400) if got[i].out} == held
    assert all((got[i].score >= 0.3) == good[i] for i in held)
    assert all(0 <= r.score <= 1 for r in got.values())
    untaught = quality_classifier.fit(docs, labels.limit(0))
    assert docs.select(quality_classifier.quality_score(untaught).alias("s")).distinct().collect()[0].s == 0.5


def test_url_rules(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "a.b.c.org": "block"}
    hosts = ["example.com", "WWW.Example.com", "m.www.example.com", "badexample.com", "x.net", "net", "", "b.c.org", "x.a.b.c.org",
             "." * 3000 + "com"]
    urls = [None, "", "no scheme/en/", "a://b://c"] + [
        f"{scheme}{host}{rest}" for scheme in ("http://", "://") for host in hosts
        for rest in ("", "/", "/en/", "/en/1?x=/es/", "/es/2#a", "?q=/en/", "#/en/", "/EN/")] * 3
    got = {r.page_id: r for r in url_filter.judge_urls(
        spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string"), rules).collect()}
    for i, url in enumerate(urls):
        host, path = re.match(r"(?:.*?://([^/?#]*)([^?#]*))?", url or "").groups("")
        host = host.lower()
        fits = [r for r in rules if f".{host}".endswith("." + r.partition("/")[0])
                and path.startswith("".join(r.partition("/")[1:]))]
        rule = max(fits, key=len, default=None)
        assert (got[i].host, got[i].path, got[i].rule, got[i].verdict) == (host, path, rule, rules.get(rule, "allow")), url


def test_quality_moments_need_no_second_python_step(spark):
    texts = ["Plain words, one line.", "MORE 12 words\nand lines words words", "", "x" * 40, "a b c d e f; g!"]
    docs = spark.createDataFrame([(t, i % 2) for i, t in enumerate(texts * 3)], "text string, quality int")
    sums = quality_classifier._moments(docs.select("quality", quality_classifier.features().alias("features")))
    steps = re.findall(r"ArrowEvalPython|MapIn\w+", sums._jdf.queryExecution().sparkPlan().toString())
    assert steps == ["ArrowEvalPython"]
    for quality, count, *rest in sums.collect():
        x = np.array([quality_classifier.statistics(t.encode()) for i, t in enumerate(texts * 3) if i % 2 == quality])
        assert count == len(x)
        assert np.allclose(rest, [*x.sum(0), *[(x.T @ x)[p] for p in quality_classifier.PAIRS]])


def test_cascade_is_exact_over_its_universe():
    keys = [f"k{i}" for i in range(5000)]
    listed = set(keys[::50])
    cascade = url_filter.Cascade(listed, 300)
    wrong = {k for k in keys if cascade.wrongly_accepts(k)}
    cascade.complete(wrong)
    assert wrong and {k for k in keys if k in cascade} == listed
    assert "x" not in url_filter.Cascade(set(), 10).complete(set())


@pytest.mark.parametrize("block_rows", [50_000, 40])
def test_near_vectors_equal_all_pairs(spark, block_rows):
    base = RNG.normal(size=(60, 48))
    near = base[RNG.integers(0, 6, 300)] + RNG.normal(size=(300, 48)) * 0.12
    rows = [(i, v.tolist(), int(i % 2)) for i, v in enumerate(np.concatenate([base, near, np.repeat(base[:1], 80, 0)]))]
    odd = [None, [], [0.0] * 48, [float("nan")] * 48, [1.0, None], [float("inf")] * 48]
    n = len(rows)
    rows += [(n + i, v, 0) for i, v in enumerate(odd)] + [(n + 10, rows[0][1], None), (n + 11, [3.0], 1), (n + 12, [5.0], 1)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, code string")
    got = {r.vec_id: r for r in embedding_dedup.near_vectors(table, block_rows=block_rows).collect()}
    real = [(i, np.pad(np.float32(v).astype(float), (0, 48 - len(v))), k) for i, v, k in rows
            if k is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    unit = np.array([v / np.linalg.norm(v) for _, v, _ in real])
    label = np.array([k for *_, k in real])
    link = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    reach = link
    while ((more := reach @ reach) != reach).any():
        reach = more
    links = {i: int(r.sum()) - 1 for (i, _, _), r in zip(real, link)}
    assert sum(links.values()) > 1000
    assert sum(r.n_links for r in got.values()) >= 0.99 * sum(links.values())
    assert all(r.n_links <= links.get(i, 0) for i, r in got.items()) and len(got) == len(rows)
    for (i, _, _), r in zip(real, reach):
        assert got[i].component_id == real[int(np.argmax(r))][0] and got[i].kept == (got[i].component_id == i)
    assert embedding_dedup.near_vectors(table.limit(0)).count() == 0
