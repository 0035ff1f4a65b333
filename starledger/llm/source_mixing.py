"""Mixes sources to target weights by temperature, and lays the mix out in blocks.

A source's weight is its share of all tokens to the power of an exponent, normalised. The
exponent is searched for the largest value, from 1 (shares as they are) down to 0 (all equal),
that spreads the mix as evenly as asked. Every source then streams through permutations of its
documents, and each block of the mix takes the same part of every stream.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.llm.work import materialise

#: Exponents tried in one pass; each pass narrows the range by this factor.
STEPS = 16
PASSES = 5
#: Parts of each source's permutation whose tokens are summed to find where a partial run ends.
PARTS = 4096
BLOCK_TOKENS = 1 << 20
ADDED = ("tokens", "epoch", "block", "place")


def word_count(text: Column) -> Column:
    """Tokens of a text for weighing: its words and one for its end."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long") + 1


def find_exponent(sources: DataFrame, evenness: float, max_repeats: float) -> float:
    """The largest exponent whose mix has ``evenness`` times the entropy of equal weights.

    ``sources`` has a ``share`` per row. The result is larger if one run over the largest source
    would otherwise repeat another more than ``max_repeats`` times.
    """
    count, high, low = sources.agg(F.count("*"), F.max("share"), F.min("share")).first()
    if count < 2 or high == low:
        return 1.0
    least = max(0.0, 1 - math.log(max_repeats) / math.log(high / low))
    begin, end = 0.0, 1.0
    for _ in range(PASSES):
        tried = [begin + (end - begin) * i / STEPS for i in range(STEPS + 1)]
        powers = [F.pow("share", F.lit(x)) for x in tried]
        sums = sources.agg(*[F.sum(p) for p in powers], *[F.sum(p * F.ln("share")) for p in powers]).first()
        entropy = [math.log(sums[i]) - x * sums[i + STEPS + 1] / sums[i] for i, x in enumerate(tried)]
        best = max((i for i, h in enumerate(entropy) if h >= evenness * math.log(count)), default=0)
        begin, end = tried[best], tried[min(best + 1, STEPS)]
    return max(begin, least)


def mix_sources(docs: DataFrame, evenness: float = 0.95, max_repeats: float = 4.0,
                budget: int | None = None, tokens: Column | None = None) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with ``tokens, epoch, block, place``.

    ``docs`` needs ``doc_id, source, text``. The mix holds ``budget`` tokens; by default just as
    many as take every document at least once. A source whose part is not a whole number of runs
    ends inside a permutation, at the row that fills its budget. ``epoch`` counts a row's uses
    from 0; reading by ``block`` and then ``place`` gives the mix in order. A null source is a
    source like any other; null and empty texts count one token. Rows that repeat a doc_id within
    a source are taken together. Columns of ``docs`` named like the added ones are replaced.
    """
    # The hash as a number from 0 to 1 is the row's place in its source's permutation.
    at = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("mix")), 11).cast("double") / F.lit(float(1 << 53))
    sized = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "source", at.alias("at"),
                        (word_count(F.col("text")) if tokens is None else tokens).alias("tokens"))
    rows = materialise(sized.select("source", "tokens", "at"), "mix_rows")
    parts = materialise(rows.groupBy("source", F.floor(F.col("at") * PARTS).alias("part"))
                        .agg(F.sum("tokens").alias("tokens")), "mix_parts")
    totals = parts.groupBy("source").agg(F.sum("tokens").alias("total"))
    corpus = totals.agg(F.sum("total")).first()[0] or 1
    shares = materialise(totals.withColumn("share", F.col("total") / F.lit(float(corpus))), "mix_shares")
    exponent = find_exponent(shares, evenness, max_repeats)
    norm, largest = shares.agg(F.sum(F.pow("share", F.lit(exponent))), F.max("share")).first()
    if norm is None:
        norm = largest = 1.0
    mix_tokens = budget if budget is not None else corpus * norm * largest ** (1 - exponent)
    runs = shares.select("source", F.greatest(F.lit(0.0), F.round(
        F.pow("share", F.lit(exponent)) / norm * mix_tokens / F.col("total"), 9)).alias("runs")).select(
        "source", "runs", F.floor("runs").alias("whole"))
    return _lay_out(sized, rows, parts.join(
        runs.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s"), runs,
        max(1, math.ceil(mix_tokens / BLOCK_TOKENS)))


def _lay_out(docs: DataFrame, rows: DataFrame, parts: DataFrame, runs: DataFrame, blocks: int) -> DataFrame:
    """Repeats each row for its source's whole runs and, up to the row that fills the budget, the partial one."""
    upto = F.sum("tokens").over(Window.partitionBy("source").orderBy("part"))
    total = F.sum("tokens").over(Window.partitionBy("source"))
    crossing = parts.withColumn("upto", upto).withColumn("wanted", total * (F.col("runs") - F.col("whole"))).where(
        "upto >= wanted and upto - tokens < wanted").select(
        F.col("source").alias("s"), "part", (F.col("wanted") - F.col("upto") + F.col("tokens")).alias("left"))
    inside = rows.join(crossing, F.col("source").eqNullSafe(F.col("s")) & (F.floor(F.col("at") * PARTS) == F.col("part")))
    so_far = F.sum("tokens").over(Window.partitionBy("s").orderBy("at"))
    last = inside.withColumn("so_far", so_far).where(F.col("so_far") - F.col("tokens") < F.col("left")).groupBy("s").agg(
        F.max("at").alias("last"))
    plan = materialise(runs.withColumnRenamed("source", "of").join(last, F.col("of").eqNullSafe(F.col("s")), "left")
                       .select("of", "runs", "whole", F.coalesce("last", F.lit(-1.0)).alias("last")), "mix_plan")
    uses = F.col("whole") + F.when(F.col("at") <= F.col("last"), 1).otherwise(0)
    placed = docs.join(plan, F.col("source").eqNullSafe(F.col("of"))).withColumn("uses", uses).where("uses > 0").withColumn(
        "epoch", F.explode(F.expr("sequence(0L, uses - 1)")))
    block = F.least(F.lit(blocks - 1), F.floor((F.col("epoch") + F.col("at")) / F.col("runs") * blocks))
    own = [F.col(f"row.`{c}`") for c in docs.schema["row"].dataType.names if c not in ADDED]
    return placed.withColumn("block", block.cast("long")).withColumn(
        "place", F.xxhash64("row.doc_id", "epoch", "block")).select(*own, *ADDED)
