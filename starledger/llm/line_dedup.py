"""Removes repeated passages of several lines, found as content-defined chunks of lines.

Every line is hashed once, and a hash rolls over the line hashes, one window of lines at a time;
a window is as long as the shortest passage. The rolling hash decides whether a chunk ends with a
window, so equal passages fall into equal chunks wherever they stand. Copies of a chunk are settled
as a whole; only one of each is opened, and its windows are compared with those of all other chunks.
A repeated passage is therefore found at any length and between any neighbours.

Hashes only nominate. The text of each passage's first occurrence is sent to the documents that seem
to repeat it, and lines go only where the two agree byte for byte.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.llm.work import materialise, split_by_id

#: One window in so many ends a chunk, on average.
SPACING = 4


def rolling_hashes(hashes: Column, n: int) -> Column:
    """A hash of every run of ``n`` values: each step turns it by one bit and takes in the next value."""
    count = F.size(hashes) - (n - 1)
    rolled = F.slice(hashes, 1, count)
    for k in range(1, n):
        rolled = F.zip_with(rolled, F.slice(hashes, k + 1, count), lambda r, h: F.shiftleft(r, 1).bitwiseOR(
            F.shiftrightunsigned(r, 63)).bitwiseXOR(h))
    return rolled


def window_chunks(docs: DataFrame, min_lines: int, line_hash: Callable[[Column], Column]) -> DataFrame:
    """``doc_id, print, begin, windows`` for every chunk.

    ``print`` is a hash of the whole text, ``begin`` the number of the chunk's first line from 0
    and ``windows`` the hashes of the windows that start at that line and the next ones.
    """
    lines = docs.where("text is not null").select(
        "doc_id", F.xxhash64("text").alias("print"), F.split("text", "\n").alias("lines")).where(F.size("lines") >= min_lines)
    hashed = lines.select("doc_id", "print", F.transform("lines", lambda line: line_hash(line)).alias("hashes")).select(
        "doc_id", "print", rolling_hashes(F.col("hashes"), min_lines).alias("windows"))
    ends = hashed.select("doc_id", "print", "windows", F.filter(
        F.sequence(F.lit(1), F.size("windows")),
        lambda i: (i == F.size("windows")) | (F.pmod(F.get("windows", i - 1), F.lit(SPACING)) == 0)).alias("ends"))
    spans = F.transform("ends", lambda end, n: F.struct(
        F.when(n == 0, 0).otherwise(F.get("ends", n - 1)).alias("begin"), end.alias("end")))
    return ends.select("doc_id", "print", "windows", F.explode(spans).alias("s")).select(
        "doc_id", "print", "s.begin", F.expr("slice(windows, s.begin + 1, s.end - s.begin)").alias("windows"))


def nominate(chunks: DataFrame, min_lines: int) -> DataFrame:
    """``doc_id, print, begin, n_lines, first, stays`` for every passage whose hashes occur more than once.

    ``first`` is the place of the first occurrence, which ``stays``.
    """
    place = F.struct("doc_id", "print", "begin")
    distinct = materialise(chunks.groupBy("windows").agg(F.count("*").alias("n"), F.min(place).alias("first")), "distinct_chunks")
    copies = chunks.join(distinct.where("n > 1"), "windows").where(~place.eqNullSafe(F.col("first"))).select(
        "doc_id", "print", "begin", (F.size("windows") + (min_lines - 1)).alias("n_lines"), "first", F.lit(False).alias("stays"))
    windows = distinct.select("n", "first", F.posexplode("windows").alias("at", "window")).select(
        "window", "n", "first.doc_id", "first.print", (F.col("first.begin") + F.col("at")).alias("begin"))
    repeated = windows.groupBy("window").agg(F.sum("n").alias("total"), F.min(place).alias("first")).where(
        "total > 1").select("window", "first")
    return copies.unionByName(windows.join(repeated, "window").select(
        "doc_id", "print", "begin", F.lit(min_lines).alias("n_lines"), "first", place.eqNullSafe(F.col("first")).alias("stays")))


def with_passages(docs: DataFrame, passages: DataFrame, how: str = "inner") -> DataFrame:
    """Rows of ``docs`` with their ``lines``, joined to their row of ``passages(owner, print, ...)``."""
    return docs.select("doc_id", "text", F.xxhash64("text").alias("of")).join(
        passages, F.col("doc_id").eqNullSafe(F.col("owner")) & (F.col("of") == F.col("print")), how).withColumn(
        "lines", F.split("text", "\n"))


def passage(span: Column) -> Column:
    """The text of ``span(begin, n_lines)`` of the column ``lines``."""
    numbers = F.sequence(span["begin"], span["begin"] + span["n_lines"] - 1)
    return F.array_join(F.transform(numbers, lambda i: F.get("lines", i)), "\n")


def first_texts(docs: DataFrame, nominated: DataFrame) -> DataFrame:
    """``first, n_lines, passage``: the text at every place that another passage seems to repeat."""
    wanted = nominated.where("not stays").select("first", "n_lines").distinct().groupBy(
        F.col("first.doc_id").alias("owner"), F.col("first.print").alias("print")).agg(
        F.collect_list(F.struct("first.begin", "n_lines")).alias("spans"))
    holders, _ = split_by_id(docs, nominated.where("not stays").select("first.doc_id").distinct())
    cut = F.transform("spans", lambda s: F.struct(s["begin"].alias("begin"), s["n_lines"].alias("n_lines"), passage(s).alias("passage")))
    return with_passages(holders, wanted).select("doc_id", "print", F.explode(cut).alias("s")).select(
        F.struct("doc_id", "print", "s.begin").alias("first"), "s.n_lines", "s.passage")


def drop_repeated_passages(docs: DataFrame, min_lines: int = 2, line_hash: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """``doc_id, text, n_lines, n_removed`` for every row of ``docs(doc_id, text)``.

    Every run of ``min_lines`` lines that occurs more than once stays where it occurs first, by
    doc_id and then by line; its other occurrences go, in the same document too, but for lines
    that also belong to the first occurrence of another repeated run. Longer passages go as the
    runs they consist of. Blank lines count as lines; single repeated lines are left alone. A
    null text stays null and has no lines; a text that loses all lines is empty. Rows with the
    same doc_id and text are treated as one. Different lines with the same ``line_hash``, a 64-bit
    number, can only keep a repeated passage in.
    """
    docs = docs.select("doc_id", "text")
    chunks = materialise(window_chunks(docs, min_lines, line_hash), "window_chunks")
    nominated = materialise(nominate(chunks, min_lines), "nominated_passages")
    span = F.struct("begin", "n_lines", "passage")
    compared = nominated.where("not stays").join(first_texts(docs, nominated), ["first", "n_lines"]).select(
        "doc_id", "print", span.alias("repeat"), F.lit(None).cast("array<int>").alias("kept"))
    kept = nominated.where("stays").select(
        "doc_id", "print", F.lit(None).cast(compared.schema["repeat"].dataType).alias("repeat"),
        F.sequence(F.col("begin") + 1, F.col("begin") + F.col("n_lines")).alias("kept"))
    passages = compared.unionByName(kept).groupBy(F.col("doc_id").alias("owner"), "print").agg(
        F.collect_list("repeat").alias("repeats"), F.flatten(F.collect_list("kept")).alias("kept")).where(F.size("repeats") > 0)
    touched, others = split_by_id(docs, nominated.where("not stays").select("doc_id").distinct())
    judged = with_passages(touched, passages, "left").withColumn("repeats", F.transform("repeats", lambda s: F.struct(
        F.sequence(s["begin"] + 1, s["begin"] + s["n_lines"]).alias("numbers"), (passage(s) == s["passage"]).alias("same"))))

    def numbers(same: bool) -> Column:
        return F.flatten(F.transform(F.filter("repeats", lambda s: s["same"] == F.lit(same)), lambda s: s["numbers"]))

    cut = judged.select("doc_id", "text", "lines", F.array_except(numbers(True), F.concat("kept", numbers(False))).alias("gone"))
    left = F.transform(F.array_except(F.sequence(F.lit(1), F.size("lines")), "gone"), lambda i: F.get("lines", i - 1))
    untouched = others.select("doc_id", "text", F.split("text", "\n").alias("lines"), F.lit(None).cast("array<int>").alias("gone"))
    return cut.union(untouched).select(
        "doc_id", F.when(F.size("gone") > 0, F.array_join(left, "\n")).otherwise(F.col("text")).alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(F.size("lines")).alias("n_lines"),
        F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).alias("n_removed"))
