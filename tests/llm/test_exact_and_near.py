"""Exact, near, line and suffix duplicates against brute-force versions. All texts are made up here."""

from __future__ import annotations

import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from starledger.llm import components, exact_dedup, line_dedup, simhash_dedup, suffix_dedup

RNG = np.random.default_rng(3)


def words(n: int) -> str:
    return " ".join("".join(RNG.choice(list("abcdeé"), RNG.integers(1, 7))) for _ in range(n))


def groups_of(n: int, linked) -> list[int]:
    root = list(range(n))
    for a in range(n):
        for b in range(a):
            if linked(a, b):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    return root


def test_golomb_code_round_trip():
    for values in ([0], [2**64 - 1], [5, 6, 2**63], np.unique(RNG.integers(0, 2**64, 5000, np.uint64))):
        values = np.array(values, np.uint64)
        low, code = exact_dedup.golomb_encode(values)
        assert (exact_dedup.golomb_decode(code, len(values), low) == values).all()
    assert len(code) < 8 * len(values)


def test_exact_duplicates(make_docs):
    long = words(30_000)
    texts = [None, "", " ", "a  b", "a\tb", "a b", "a b ", "a b", long, long.replace(" ", "\n"), "x", *["hot"] * 60, "A b"]
    docs = make_docs([*texts, (None, "x"), (None, "alone")])
    norm = [re.sub(r"[\x20\x09-\x0d]+", " ", t or "") for t in texts]
    got = {r.doc_id: r for r in exact_dedup.find_duplicates(docs).collect() if r.doc_id is not None}
    size = Counter([*norm, "x"])
    for i, t in enumerate(norm):
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (norm.index(t), size[t], norm.index(t) == i)
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted({norm.index(t) for t in norm})
    assert exact_dedup.find_duplicates(docs.limit(0)).count() == 0


def slow_fingerprint(text: str | None, n: int) -> int:
    w = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(w[i : i + n]) for i in range(max(1, len(w) - n + 1))] if w else []
    h = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if sum(x >> b & 1 for x in h) * 2 > len(h))


def test_simhash_groups(make_docs):
    base = words(400)
    texts = [None, "", "  ", "One", "one", "É a b", "é a b", words(70_000), *[words(50) for _ in range(20)]]
    for i in range(40):
        changed = base.split()
        changed[i * 9] = "new"
        texts.append(" ".join(changed))
    prints = [slow_fingerprint(t, 4) for t in texts]
    root = groups_of(len(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    docs = make_docs(texts)
    got = {r.doc_id: r for r in simhash_dedup.near_duplicates(docs).collect()}
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[i].component_id for i in range(len(texts))] == root
    assert len(set(root)) < len(texts) - 20
    kept = simhash_dedup.drop_near_duplicates(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root)) and kept.columns == docs.columns
    assert simhash_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_rows_that_share_an_id_are_judged_by_their_own_text(make_docs):
    one, two, three = (words(60) for _ in range(3))
    rows = [(1, one), (2, one), (2, two), (2, two), (None, three), (None, three), (None, one), (3, None), (3, None)]
    docs = make_docs(rows)
    for drop in (exact_dedup.drop_duplicates, simhash_dedup.drop_near_duplicates):
        kept = drop(docs)
        assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter({(1, one), (2, two), (None, three), (3, None)})
        assert kept.columns == docs.columns


def test_anchors_bring_all_near_fingerprints_together():
    prints = RNG.integers(0, 1 << 64, 3000, np.uint64)
    near = prints.copy()
    for _ in range(5):
        near ^= np.uint64(1) << RNG.integers(0, 64, len(near)).astype(np.uint64)
    sent, home = simhash_dedup.anchors(near)
    own = simhash_dedup.anchors(prints)[0][:, home]
    assert (own >= 0).all()
    assert all(set(a) & set(b) for a, b in zip(own.tolist(), sent.tolist()))
    with pytest.raises(ValueError):
        simhash_dedup.near_duplicates(None, distance=6)


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3)]
    got = dict(components.connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 150)}


def slow_removal(texts: list[bytes], length: int) -> list[tuple[bytes, int]]:
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = np.zeros(len(t) + 2, bool)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i + 1 : i + 1 + length] = True
        out.append((np.frombuffer(t, np.uint8)[~gone[1:-1]].tobytes(), int((gone[1:] & ~gone[:-1]).sum())))
    return out


@pytest.mark.parametrize("length", [60, 200])
def test_repeated_strings_are_removed(make_docs, length):
    shared, line = words(80), words(12)
    texts = [None, "", "short", "a" * 900, "\0" * 300 + "ab" * 400, shared, shared, words(300),
             f"{words(40)} {shared} {words(40)}", f"{words(9)} {shared[100:]} {shared[:220]}", shared[: length - 1],
             f"{words(50)}{shared[30 : 30 + length]}é{words(50)}", *[f"{words(5)} {line} {words(5)}" for _ in range(30)]]
    docs = make_docs(texts)
    got = {r.doc_id: r for r in suffix_dedup.remove_repeats(docs, length).collect()}
    for i, (kept, spans) in enumerate(slow_removal([(t or "").encode() for t in texts], length)):
        assert (bytes(got[i].kept), got[i].n_spans) == (kept, spans), i
        assert got[i].n_removed == len((texts[i] or "").encode()) - len(kept)
    assert suffix_dedup.remove_repeats(docs.limit(0)).count() == 0


def test_merge_runs_gives_order_and_common_prefixes():
    runs = []
    for size in (0, 1, 30, 57, 8):
        strings = sorted(bytes(RNG.integers(97, 99, RNG.integers(0, 12)).tolist()) for _ in range(size))
        runs.append((strings, [suffix_dedup.common_prefix(a, b) for a, b in zip([b"", *strings], strings)]))
    merged = [(runs[r][0][i], n) for r, i, n in suffix_dedup.merge_runs(runs)]
    strings = sorted(s for run, _ in runs for s in run)
    assert [s for s, _ in merged] == strings
    assert [n for _, n in merged] == [suffix_dedup.common_prefix(a, b) for a, b in zip([b"", *strings], strings)]


def slow_passages(texts: list[str | None], n: int) -> list[tuple[str | None, int, int]]:
    split = [[] if t is None else t.split("\n") for t in texts]
    found = defaultdict(list)
    for i, lines in enumerate(split):
        for at in range(len(lines) - n + 1):
            found[tuple(lines[at : at + n])].append((i, at))
    gone, held = set(), set()
    for first, *others in found.values():
        if others:
            held |= {(first[0], first[1] + k) for k in range(n)}
            gone |= {(i, at + k) for i, at in others for k in range(n)}
    left = [[line for at, line in enumerate(lines) if (i, at) not in gone - held] for i, lines in enumerate(split)]
    return [(t and "\n".join(x), len(lines), len(lines) - len(x)) for t, lines, x in zip(texts, split, left)]


@pytest.mark.parametrize("min_lines", [2, 3])
def test_repeated_passages(make_docs, min_lines):
    passage = [words(6) for _ in range(40)]
    few = [words(3) for _ in range(4)]
    texts = [None, "", "one line", "one line", "\n".join(passage), "\n".join(["new", *passage, "end"]),
             "\n".join([words(4), words(4), *passage[5:35]]), "\n".join(words(5) for _ in range(30)), "\n" * 50,
             *["\n".join(passage[:12])] * 40, *["\n".join(RNG.choice(few, RNG.integers(1, 9))) for _ in range(30)]]
    docs = make_docs(texts)
    got = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in line_dedup.drop_repeated_passages(docs, min_lines).collect()}
    assert [got[i] for i in range(len(texts))] == slow_passages(texts, min_lines)
    assert line_dedup.drop_repeated_passages(docs.limit(0)).count() == 0


def test_passages_of_every_length_are_found_between_unlike_lines(make_docs):
    passages = [[words(8) for _ in range(n)] for n in range(2, 12) for _ in range(20)]
    around = [[words(9) for _ in range(4)] for _ in range(2 * len(passages))]
    texts = ["\n".join([*a[:2], *p, *a[2:]]) for a, p in zip(around, passages * 2)]
    got = {r.doc_id: r for r in line_dedup.drop_repeated_passages(make_docs(texts)).collect()}
    for i, p in enumerate(passages):
        again = i + len(passages)
        assert (got[i].text, got[i].n_removed) == (texts[i], 0)
        assert (got[again].text, got[again].n_removed) == ("\n".join(around[again]), len(p))


def test_rows_that_share_an_id_lose_only_their_own_repeats(make_docs):
    docs = make_docs([(1, "a\nb\nc"), (2, "x\na\nb"), (2, "p\nq\nr"), (None, "s\nt\nu"), (None, "b\nc")])
    got = sorted(r.text for r in line_dedup.drop_repeated_passages(docs).collect())
    assert got == ["a\nb", "b\nc", "p\nq\nr", "s\nt\nu", "x"]


def test_lines_with_equal_hashes_never_count_as_repeats(make_docs):
    texts = ["\n".join(words(4) for _ in range(6)) for _ in range(12)]
    first_two = "\n".join(texts[0].split("\n")[:2])
    docs = make_docs([*texts, first_two])
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_passages(docs, line_hash=lambda line: F.lit(7).cast("long")).collect()}
    assert got == dict(enumerate([*texts, ""]))


def test_rolling_hash_depends_on_its_window_alone(spark):
    frame = spark.createDataFrame([([5, -3, 8, 5, -3, 8, 9],), ([1, 5, -3, 8],)], "hashes array<long>")
    one, two = (r[0] for r in frame.select(line_dedup.rolling_hashes(F.col("hashes"), 3)).collect())
    assert (len(one), len(two)) == (5, 2)
    assert one[0] == one[3] == two[1] and len({*one, *two}) == 5


def test_a_large_group_of_near_texts_is_compared_in_little_memory():
    """Fingerprints of one anchor are compared a few at a time, however many there are."""
    prints = np.arange(3000, dtype=np.int64)
    batch = pa.RecordBatch.from_arrays(
        [pa.array(np.zeros(3000, np.int32)), pa.array(prints), pa.array(np.ones(3000, bool))], ["anchor", "print", "home"])
    joined = set()
    tracemalloc.start()
    for links in simhash_dedup._compare(1)(iter([batch])):
        joined.update(links.column(0).to_pylist())
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(joined) == 2999
    assert peak < 32_000_000
