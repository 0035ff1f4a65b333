"""Finds personal data by fixed rules and by contexts learned from what the rules find.

Rules find e-mail and IP addresses, card and phone numbers. These seed a graph that links the
words before an entity (its cue) with the entities that follow them. Scores pass from entities
to cues and back: a cue is as credible for a kind as the share of its entities that are of that
kind. Credible cues then mark what looks like an identifier but escapes the rules, such as a
phone number without its country code after "call me on".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.llm.work import materialise

KINDS = ("email", "ip", "card", "phone")
_NAME = "A-Za-z0-9._%+-"
#: The search for a name starts where a run of its characters does, or where the last match ended.
_RUN = f"(?:(?<![{_NAME}])|\\G)[{_NAME}]++"
RULES = {
    "email": _RUN + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What may be an identifier that no rule knows: written-out or local addresses, and long numbers.
OPEN_RULES = {
    "mail": _RUN + r"(?:@|\x20?[(\[]at[)\]]\x20?)[A-Za-z0-9]++(?:[.-]++[A-Za-z0-9]++)*+",
    "number": r"(?<![A-Za-z0-9])[A-Z]{0,3}[0-9]++(?:[\x20()./-]{1,3}[0-9]++)*+",
}
#: An identifier has this many digits, from and to.
NUMBER_DIGITS = (6, 20)
IP_ADDRESS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})(?:\.|$)){4}$"
#: Characters before an entity in which its cue of up to two words is looked for.
CUE_REACH = 60
ROUNDS = 3
#: Parts over which the entities of one cue are spread.
SALTS = 16
#: Elements whose running sums are built together.
SUM_BLOCK = 256


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a text of digits ends with its Luhn check digit."""
    def value(i: Column) -> Column:
        digit = F.substring(digits, F.char_length(digits) - i + 1, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.char_length(digits)), F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def _valid(kind: str, text: Column) -> Column:
    digits = F.char_length(_digits(text))
    if kind == "ip":
        return text.rlike(IP_ADDRESS)
    if kind == "card":
        return F.when(digits.between(13, 19), passes_luhn(_digits(text))).otherwise(False)
    if kind == "phone":
        return digits.between(9, 15)
    if kind == "number":
        return digits.between(*NUMBER_DIGITS)
    return F.lit(True)


def running_sums(values: Column) -> Column:
    """The sum up to and including each element, built in blocks so that long arrays stay cheap."""
    def sums(block: Column) -> Column:
        return F.aggregate(block, F.array().cast("array<long>"), lambda done, x: F.concat(
            done, F.array(F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0)) + x)))

    blocks = F.transform(F.sequence(F.lit(1), F.size(values), F.lit(SUM_BLOCK)), lambda i: sums(F.slice(values, i, SUM_BLOCK)))
    ends = sums(F.transform(blocks, lambda b: F.element_at(b, -1)))
    shifted = F.transform(F.arrays_zip(blocks.alias("b"), ends.alias("e")), lambda z: F.transform(
        z["b"], lambda x: x + z["e"] - F.element_at(z["b"], -1)))
    return F.flatten(shifted)


def _cue(before: Column) -> Column:
    """The last two words before an entity, in lower case."""
    near = F.regexp_extract(F.right(before, F.lit(CUE_REACH)), r"(?:\S+\s+)?\S+\s*$", 0)
    return F.lower(F.trim(F.regexp_replace(near, r"\s+", " ")))


def _with_spans(df: DataFrame, text: str, kind: str, rule: str) -> DataFrame:
    """Adds column ``kind``: the valid matches of ``rule`` as ``kind, start, end, text, cue``."""
    df = df.withColumn("hits", F.regexp_extract_all(F.col(text), F.lit(rule), F.lit(0)))
    df = df.withColumn("gaps", F.when(F.size("hits") > 0, F.split(text, rule)))
    df = df.withColumn("ends", F.when(F.size("hits") > 0, running_sums(F.zip_with(
        F.slice("gaps", 1, F.size("hits")), "hits", lambda g, h: (F.char_length(g) + F.char_length(h)).cast("long")))))
    spans = F.transform("hits", lambda h, i: F.struct(
        F.lit(kind).alias("kind"), (F.get("ends", i) - F.char_length(h)).alias("start"), F.get("ends", i).alias("end"),
        h.alias("text"), _cue(F.get("gaps", i)).alias("cue")))
    return df.withColumn(kind, F.filter(spans, lambda s: _valid(kind, s["text"]))).drop("gaps", "ends", "hits")


def _masked(df: DataFrame, text: str, kind: str) -> DataFrame:
    """Overwrites matches of a kind in ``text`` with as many control characters."""
    rule = RULES[kind]
    hits = F.regexp_extract_all(F.col(text), F.lit(rule), F.lit(0))
    joined = F.array_join(F.zip_with(F.split(text, rule), hits, lambda g, h: F.concat(g, F.when(h.isNull(), "").when(
        _valid(kind, h), F.repeat(F.lit("\x01"), F.char_length(h))).otherwise(h))), "")
    return df.withColumn(text, F.when(F.size(kind) > 0, joined).otherwise(F.col(text)))


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id, print, spans, others``: what the rules find in each text, and what else may be an identifier."""
    df = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("print", F.xxhash64("text"))
    for kind in KINDS:
        df = _with_spans(df, "text", kind, RULES[kind])
    for kind in KINDS:
        df = _masked(df, "text", kind)
    for kind, rule in OPEN_RULES.items():
        df = _with_spans(df, "text", kind, rule)
    return df.select("doc_id", "print", F.concat(*KINDS).alias("spans"), F.concat(*OPEN_RULES).alias("others"))


def _looks(kind: Column) -> Column:
    return F.when(kind.isin("email", "mail"), "mail").otherwise("number")


def credible_cues(scanned: DataFrame, min_entities: int, min_confidence: float) -> DataFrame:
    """``cue, looks, kind``: the cues after which an identifier that looks so is of that kind."""
    def entities(column: str, kind: Column) -> DataFrame:
        return scanned.select(F.explode(column).alias("s")).where("s.cue rlike '[^ ]'").select(
            "s.cue", _looks(F.col("s.kind")).alias("looks"), "s.text", kind.alias("kind"))

    links = materialise(entities("spans", F.col("s.kind")).union(entities("others", F.lit(None).cast("string"))).groupBy(
        "cue", "looks", "text").agg(F.max("kind").alias("kind")), "cue_links")
    seeds = links.where("kind is not null").select("looks", "text", "kind", F.lit(1.0).alias("score")).distinct()
    sizes = links.groupBy("cue", "looks").agg(F.count("*").alias("size"))
    unknown = links.where("kind is null").withColumn("salt", F.pmod(F.xxhash64("text"), F.lit(SALTS)))
    degree = unknown.groupBy("looks", "text").agg(F.count("*").alias("degree"))
    scores = seeds
    for step in range(ROUNDS):
        sums = links.select("cue", "looks", "text").join(scores, ["looks", "text"]).groupBy("cue", "looks", "kind").agg(
            F.sum("score").alias("mass"), F.count_if(F.col("score") == 1).alias("known"))
        cues = materialise(sums.join(sizes, ["cue", "looks"]).where(F.col("known") >= min_entities).select(
            "cue", "looks", "kind", (F.col("mass") / F.col("size")).alias("confidence")), "cue_scores")
        if step < ROUNDS - 1:
            spread = cues.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
            learned = unknown.drop("kind").join(spread, ["cue", "looks", "salt"]).groupBy("looks", "text", "kind").agg(
                F.sum("confidence").alias("sum")).join(degree, ["looks", "text"])
            # Below 1, so that only what the rules found counts as known.
            scores = seeds.union(learned.select("looks", "text", "kind", F.least(F.lit(0.99), F.col("sum") / F.col("degree"))))
    best = F.max_by("kind", "confidence").alias("kind")
    return cues.where(F.col("confidence") >= min_confidence).groupBy("cue", "looks").agg(best)


def _of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame, min_entities: int = 3, min_confidence: float = 0.7) -> DataFrame:
    """``doc_id, base, spans`` for every row of ``docs(doc_id, text)``: arrays of ``kind, start, end``.

    ``base`` holds what the rules find and ``spans`` that and what cues add, by kind in the order
    of ``KINDS`` and then by start. Positions count code points from 0; the end is exclusive. A
    cue needs ``min_entities`` different entities of a kind by the rules, and ``min_confidence``.
    Added spans don't overlap those of the rules. A null text is empty. Repeated rows get the
    same spans.
    """
    scanned = materialise(scan(docs), "personal_data")
    cues = credible_cues(scanned, min_entities, min_confidence).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    others = scanned.select("doc_id", "print", F.explode("others").alias("s")).select(
        "doc_id", "print", "s.start", "s.end", "s.cue", _looks(F.col("s.kind")).alias("looks"),
        F.pmod(F.xxhash64("s.start", "print"), F.lit(SALTS)).alias("salt"))
    added = others.join(cues, ["cue", "looks", "salt"]).groupBy(F.col("doc_id").alias("of"), F.col("print").alias("p")).agg(
        F.collect_set(F.struct("kind", "start", "end")).alias("added"))
    plain = F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    both = scanned.join(added, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("print") == F.col("p")), "left").select(
        "doc_id", plain.alias("base"), "added")
    free = F.filter("added", lambda a: ~F.exists("base", lambda b: (a["start"] < b["end"]) & (b["start"] < a["end"])))
    merged = F.concat("base", F.coalesce(free, F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")))
    in_order = F.flatten(F.array(*[F.array_sort(_of_kind(merged, k)) for k in KINDS]))
    return both.select("doc_id", "base", F.when(F.col("added").isNull(), F.col("base")).otherwise(in_order).alias("spans"))


def summarise(found: DataFrame) -> DataFrame:
    """Counts and digests of :func:`find_personal_data`, one row per document."""
    counts = [F.size(_of_kind(F.col("base"), k)).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(_written(F.col("base")), 256).alias("base_sha256"),
                        _written(F.col("spans")).alias("spans"))
