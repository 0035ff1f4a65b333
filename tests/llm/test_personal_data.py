"""Personal data against the plain rules, and what contexts add. All addresses and numbers are made up."""

from __future__ import annotations

import hashlib
import random
import re

from starledger.llm import personal_data

RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in twice) % 10 == 0


def plain_spans(text):
    out = []
    for kind, rule in RULES.items():
        for m in re.finditer(rule, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "ip" and max(map(int, m[0].split("."))) > 255 or kind == "phone" and not 9 <= len(digits) <= 15
                    or kind == "card" and not (13 <= len(digits) <= 19 and luhn(digits))):
                continue
            out.append((kind, m.start(), m.end()))
    return out


def test_rules_equal_plain_patterns(spark):
    rng = random.Random(3)
    parts = ["jo.doe@mail.example.com", "a@b.c_d@e.f", "@", "..@x.y.", "10.0.0.255", "1.2.3.4.5.6.7.8", "300.1.1.1", "007.1.1.01",
             "4465758382889437", "4111 1111-1111 1111", "4111111111111112", "+1 (743) 555-3824", "+49 30 12", "+12345678901234567",
             "\U0001f600", "é", " ", " ", "x", "\n", "-", "+", "5"]
    texts = [None, "", "a" * 20000, "1 " * 50000 + "a", "1." * 50000, "x@y.z " * 3000]
    texts += ["".join(rng.choice(parts) for _ in range(rng.choice([2, 8, 40]))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, spans string").repartition(4)
    found = personal_data.summarise(personal_data.find_personal_data(docs)).collect()
    assert len(found) == len(texts)
    for row in found:
        want = plain_spans(texts[row.doc_id])
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s[0] == k for s in want) for k in RULES]
        written = ",".join(f"{k}:{a}:{b}" for k, a, b in want)
        assert row.base_sha256 == hashlib.sha256(written.encode()).hexdigest()
        assert set(written.split(",")) <= set(row.spans.split(","))


def test_cues_learned_from_known_entities_find_unknown_ones(spark):
    texts = [f"{word} please call me on +1 (743) 555-38{i:02d} today" for i, word in enumerate(["so", "then", "now", "or", "and", "but"])]
    texts += [f"{word} write to mail: user{i}@mail.example.com" for i, word in enumerate(["so", "then", "now", "or"])]
    texts += ["Please call me on 743-555-3899 today", "then write to mail: jo.doe (at) example.com", "page 743-555-3899", "call me on Monday",
              "the order has number 123456789"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs.union(docs.where("doc_id = 10"))).collect()}
    text = {i: [(s.kind, texts[i][s.start : s.end]) for s in found[i].spans if s not in found[i].base] for i in found}
    assert text.pop(10) == [("phone", "743-555-3899")]
    assert text.pop(11) == [("email", "jo.doe (at) example.com")]
    assert not any(text.values())
    assert personal_data.find_personal_data(docs.where("false")).count() == 0
