"""Mines collocations, counting phrases in a dictionary of content-triggered chunks.

Prefix-free parsing cuts running text wherever the hash of a few neighbouring words says so.
Each chunk ends with the words that triggered the cut, and the next one begins with them, so
equal passages fall into equal chunks wherever they stand. Every distinct chunk is opened once
and its phrases count as often as the chunk occurs. A phrase belongs to the chunk that holds its
first word before the closing trigger, so what lies in an overlap counts once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.llm.work import ascii_lower, materialise

#: One place in so many triggers a cut, on average.
SPACING = 16
#: No phrase runs across these; in a chunk one line end stands for a row of them.
PIECE_ENDS = "[.,;:!?\\x0A-\\x0D][\\x20.,;:!?\\x0A-\\x0D]*"
UNKNOWN_LANG = "und"
#: Words whose phrases a task counts together.
BLOCK_WORDS = 300_000
BUCKET_BITS = 10
#: Parts in which each language is ranked before the best of all parts are ranked together.
RANK_PARTS = 64


def _part(words: Column, first: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, first, length), " ")


def parse(docs: DataFrame, overlap: int) -> DataFrame:
    """``lang, chunk, words, n``: the distinct chunks of all texts and how often each occurs.

    ``words`` counts the words that belong to the chunk: all but the closing ``overlap`` ones,
    or all where the chunk is the last of its text.
    """
    text = F.regexp_replace(F.replace(ascii_lower(F.coalesce("text", F.lit(""))), F.lit("\t"), F.lit(" ")), PIECE_ENDS, " \n ")
    words = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANG)).alias("lang"), F.array_remove(F.split(text, " "), "").alias("words")).where(
        F.size("words") > 0)
    size = F.size("words")
    triggers = F.filter(F.sequence(F.lit(1), size - overlap - 1), lambda i: F.pmod(
        F.xxhash64(*[F.get("words", i + k) for k in range(overlap)]), F.lit(SPACING)) == 0)
    cut = words.select("lang", "words", F.when(size > overlap + 1, F.concat(F.array(F.lit(0)), triggers)).otherwise(
        F.array(F.lit(0))).alias("starts"))
    chunks = F.transform("starts", lambda at, j: F.struct(
        _part(F.col("words"), at + 1, F.coalesce(F.get("starts", j + 1) + overlap, size) - at).alias("chunk"),
        (F.coalesce(F.get("starts", j + 1), size) - at).alias("words")))
    return cut.select("lang", F.explode(chunks).alias("c")).groupBy("lang", "c.chunk", "c.words").agg(
        F.count("*").alias("n"))


def _count(max_words: int):
    """Counts the phrases of blocks of chunks; each result row holds those of one bucket that occur equally often."""

    def block(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks()
        split = pc.split_pattern(rows["chunk"], " ").combine_chunks()
        size, own = pc.list_value_length(split).to_numpy(), rows["words"].to_numpy()
        end = np.cumsum(size)
        chunk = np.repeat(np.arange(len(size)), size)
        place = np.arange(end[-1])
        counted = place - (end - size)[chunk] < own[chunk]
        weight, langs = rows["n"].to_numpy()[chunk], rows["lang"].combine_chunks().dictionary_encode()
        words = split.flatten().dictionary_encode()
        code = words.indices.to_numpy().astype(np.int64)
        ends = words.dictionary.index("\n").as_py()
        prints = np.array([xxhash.xxh64_intdigest(w) for w in words.dictionary.to_pylist()], np.uint64)

        starts = np.flatnonzero(counted & (code != ends))
        same = langs.indices.to_numpy()[chunk[starts]].astype(np.int64)
        total = np.bincount(same, weight[starts], len(langs.dictionary)).astype(np.int64)
        found = [(np.arange(len(total)), np.zeros(len(total), np.int64), total, pa.array([""] * len(total)))]
        for k in range(1, max_words + 1):
            inside = starts + k <= end[chunk[starts]]
            starts, same = starts[inside], same[inside]
            inside = code[starts + k - 1] != ends
            starts, same = starts[inside], same[inside]
            # A phrase is numbered by its number without the last word, and that word's code.
            _, first, same = np.unique(same << 32 | code[starts + k - 1], return_index=True, return_inverse=True)
            at, mixed = starts[first], np.zeros(len(first), np.uint64)
            for j in range(k):
                mixed = (mixed ^ prints[code[at + j]]) * np.uint64(0x9E3779B97F4A7C15)
            texts = [words.dictionary.take(pa.array(code[at + j])) for j in range(k)]
            found.append((langs.indices.to_numpy()[chunk[at]], (mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int64),
                          np.bincount(same, weight[starts], len(first)).astype(np.int64), pc.binary_join_element_wise(*texts, " ")))
        lang, bucket, n = (np.concatenate([f[i] for f in found]) for i in range(3))
        order = np.lexsort((n, lang, bucket))
        lang, bucket, n = lang[order], bucket[order], n[order]
        new = np.flatnonzero(np.diff(bucket, prepend=-1) | np.diff(lang, prepend=-1) | np.diff(n, prepend=-1))
        phrases = pa.concat_arrays([f[3] for f in found]).take(pa.array(order))
        lists = pa.ListArray.from_arrays(pa.array(np.append(new, len(n)).astype(np.int32)), phrases)
        return pa.RecordBatch.from_arrays(
            [langs.dictionary.take(pa.array(lang[new])), pa.array(bucket[new]), pa.array(n[new]), pc.binary_join(lists, "\n")],
            ["lang", "bucket", "n", "phrases"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                size += pc.sum(batch["words"]).as_py()
            if size >= BLOCK_WORDS:
                yield block(held)
                held, size = [], 0
        if held:
            yield block(held)

    return count


def phrase_counts(parsed: DataFrame, max_words: int) -> DataFrame:
    """``lang, phrase, a``: how often each run of up to ``max_words`` words occurs; the empty phrase counts all words.

    Nearly all phrases of running text are rare, so they travel packed: tasks count them in
    blocks and send each bucket of phrases one text for those that occur equally often.
    """
    packed = parsed.select("lang", "chunk", "words", "n").mapInArrow(
        _count(max_words), "lang string, bucket long, n long, phrases string").repartition("bucket")
    return packed.select("lang", "bucket", "n", F.explode(F.split("phrases", "\n")).alias("phrase")).groupBy(
        "lang", "bucket", "phrase").agg(F.sum("n").alias("a")).drop("bucket")


def _contained(words: Column, size: Column) -> Column:
    """All shorter phrases of two words and more inside a phrase."""
    lengths = F.sequence(F.lit(2), size - 1)
    return F.flatten(F.transform(lengths, lambda k: F.transform(
        F.sequence(F.lit(1), size - k + 1), lambda i: _part(words, i, k))))


def collocations(docs: DataFrame, max_words: int = 3, min_count: int = 10, covered_percent: int = 50,
                 top: int = 2000) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language in ``docs(text, lang)``.

    Text is lower-cased (A-Z) and cut into pieces at punctuation and line ends; words lie between
    spaces and tabs. A phrase of 2 to ``max_words`` words that occurs ``a >= min_count`` times
    scores a million times ``a * a / (l * r)``, rounded down, where ``l`` and ``r`` count the two
    parts of its weakest cut. ``n`` counts the language's words. A phrase goes when a longer one
    that contains it occurs at least ``covered_percent`` % as often. Ties rank by count, then by
    the phrase's bytes. Null texts are empty; a null language is ``und``.
    """
    found = materialise(phrase_counts(parse(docs, max_words - 1), max_words).where(
        (F.col("a") >= min_count) | (F.col("phrase") == "")), "phrases")
    phrases = found.select("lang", "phrase", "a", F.split("phrase", " ").alias("w")).select(
        "*", F.size("w").alias("size")).where("size > 1")
    covered = phrases.where("size > 2").select("lang", "a", F.explode(_contained(F.col("w"), F.col("size"))).alias("phrase")).groupBy(
        "lang", "phrase").agg(F.max("a").alias("longer"))
    open_phrases = phrases.join(covered, ["lang", "phrase"], "left").where(
        F.coalesce(F.col("longer") * 100 < F.col("a") * covered_percent, F.lit(True)))
    cuts = open_phrases.select("lang", "phrase", "a", F.explode(F.transform(F.sequence(F.lit(1), F.col("size") - 1), lambda k: F.struct(
        k.alias("k"), _part(F.col("w"), F.lit(1), k).alias("left"), _part(F.col("w"), k + 1, F.col("size") - k).alias("right")))).alias("c"))
    sides = [found.select("lang", F.col("phrase").alias(side), F.col("a").alias(count)) for side, count in (("left", "l"), ("right", "r"))]
    counted = cuts.select("lang", "phrase", "a", "c.*").join(sides[0], ["lang", "left"]).join(sides[1], ["lang", "right"])
    score = F.expr("(cast(a as decimal(19,0)) * cast(a as decimal(19,0)) * 1000000) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    scored = counted.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("s")).select(
        "lang", "phrase", "a", "s.l", "s.r", "s.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(
        F.col("rank") <= top)
    totals = found.where("phrase = ''").select("lang", F.col("a").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
