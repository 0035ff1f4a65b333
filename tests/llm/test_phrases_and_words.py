"""Phrase mining and spelling variants against plain Python versions."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from starledger.llm import phrase_mining, word_variants


def brute_collocations(rows, top, min_count=10):
    counts, total = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                for i in range(len(words) - size + 1):
                    counts[lang, tuple(words[i : i + size])] += 1
    kept = {key: a for key, a in counts.items() if a >= min_count and len(key[1]) > 1}
    out = []
    for (lang, words), a in kept.items():
        if any(code == lang and len(longer) > len(words) and 100 * b >= 50 * a
               and any(longer[i : i + len(words)] == words for i in range(len(longer))) for (code, longer), b in kept.items()):
            continue
        cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
        score, k = min((1000000 * a * a // (left * right), k) for k, (left, right) in enumerate(cuts))
        out.append((lang, " ".join(words), a, *cuts[k], total[lang], score))
    ranked = []
    for lang in {row[0] for row in out}:
        rows = sorted((r for r in out if r[0] == lang), key=lambda r: (-r[6], -r[2], r[1].encode()))
        ranked += [(r[0], i + 1, *r[1:]) for i, r in enumerate(rows[:top])]
    return sorted(ranked)


@pytest.mark.parametrize("top", [5, 2000])
def test_collocations_equal_a_plain_count(spark, top):
    rng = random.Random(7)
    words = ["New", "york", "city", "the", "über", "ÜBER", "a", "b", "c d", "日本"]
    rows = [(None, None), ("", "en"), ("one", "en"), ("a " * 3000, "en"), ("  \t ,,; ", "de")]
    rows += [("".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ", ", "\n", "\x0b"]) for _ in range(rng.choice([3, 40, 300]))),
              rng.choice(["en", "de", None])) for _ in range(80)]
    rows += [("the New york city hall is open to all who come by day or night and stay a while", "en")] * 40
    docs = spark.createDataFrame([(t, l, "extra") for t, l in rows], "text string, lang string, phrase string").repartition(5)
    found = phrase_mining.collocations(docs, top=top)
    assert sorted(tuple(r) for r in found.collect()) == brute_collocations(rows, top)


def test_no_documents_give_no_phrases(spark):
    assert phrase_mining.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_variants(words, min_length=7):
    n = {w: c for w, c in Counter(w for w in words if w and len(w) >= min_length).items() if c > 1}
    near = {w: [v for v in n if one_apart(v, w)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None
    out = []
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, n[w], len(near[w]), form[w], form[w] and n[form[w]], root))
    return sorted(out)


def test_spelling_variants_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    words = [None, "", "short", "short", *["a" * 40] * 2, *["a" * 41] * 30, *["a" * 42] * 300, "z" * 3000, "z" * 3000, *["z" * 3001] * 20]
    for base in ["separate", "necessary", "cafeteria", "überall", "straßenbahn", "ecole", "élèves", "a\U0001f600bcdefg"]:
        words += [base] * 400
        for _ in range(60):
            word = list(base)
            for _ in range(rng.choice([1, 1, 2])):
                at = rng.randrange(len(word))
                change = rng.choice(["drop", "put", "swap"])
                if change == "drop":
                    del word[at]
                else:
                    word[at : at + (change == "swap")] = rng.choice("aeéßtz")
            words += ["".join(word)] * rng.choice([1, 2, 3, 30])
    frame = spark.createDataFrame([(w, "extra") for w in words], "word string, n string").repartition(4)
    assert sorted(tuple(r) for r in word_variants.spelling_variants(frame).collect()) == brute_variants(words)
    assert word_variants.spelling_variants(frame.where("false")).count() == 0


def test_word_runs_are_whole_runs_of_latin_letters(spark):
    texts = ["Überraschung abcdefg1ABCDEFGH short", None, "", "ÀÀÀÀÀÀÀ\u0100xxxxxxx"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {tuple(r) for r in word_variants.word_runs(docs).collect()} == {
        (0, "Überraschung"), (0, "abcdefg"), (0, "abcdefgh"), (3, "ÀÀÀÀÀÀÀ"), (3, "xxxxxxx")}
