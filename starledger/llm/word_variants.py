"""Groups spelling variants: words that differ by one letter put in, left out or replaced.

Words are arranged in a trie by how often each group of letters occurs in them. One changed
letter adds at most one to one count and takes at most one from another, so a depth-first search
with a budget of one surplus and one deficit meets every near word; the words at the leaves it
reaches are then compared letter by letter. The trie's upper levels are rows of a shuffle: each
word lives below one upper node and visits the nodes that its budget can reach.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.work import ascii_lower, materialise

#: Letters with a level of their own; all others share the last four levels by code point.
COMMON_LETTERS = "etaoinsrhldu"
LEVELS = 16
#: Letter levels above the shuffle; the word's length lies above them all.
UPPER_LEVELS = 3
#: Larger counts are read as this one.
MOST = 15
#: Search paths and word pairs handled in one step.
PATHS_AT_ONCE = 1 << 18
PAIRS_AT_ONCE = 1 << 20
LETTERS = "[A-Za-z\\x{C0}-\\x{FF}]"

#: How far an upper node that a word visits lies from its own: in length, then in each upper level.
#: Of two words with equal length the one below the smaller node visits the other.
VISITS = [(longer, *steps) for longer in (0, 1) for steps in product((-1, 0, 1), repeat=UPPER_LEVELS)
          if steps.count(1) <= 1 and steps.count(-1) <= 1 - longer and (longer or next((s for s in steps if s), 0) > 0)]


def letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words, joined, and where each word starts (n + 1 values)."""
    texts = words.to_pylist()
    return (np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32),
            np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64))


def trie_keys(points: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each word's path through the trie: four bits a level, the first level highest."""
    level = np.full(1 << 8, -1)
    level[[ord(c) for c in COMMON_LETTERS]] = np.arange(len(COMMON_LETTERS))
    shared = len(COMMON_LETTERS) + points % (LEVELS - len(COMMON_LETTERS))
    of = np.where(points < 256, level[np.minimum(points, 255)], -1)
    of = np.where(of < 0, shared, of)
    word = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    counts = np.bincount(word * LEVELS + of, minlength=(len(starts) - 1) * LEVELS).reshape(-1, LEVELS)
    key = np.zeros(len(counts), np.uint64)
    for column in np.minimum(counts, MOST).T:
        key = key << np.uint64(4) | column.astype(np.uint64)
    return key


def _visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sends every word to its own upper node and to those that its budget reaches."""
    for batch in batches:
        points, starts = letters(batch.column(0))
        upper = trie_keys(points, starts) >> np.uint64(4 * (LEVELS - UPPER_LEVELS))
        counts = [(upper >> np.uint64(4 * (UPPER_LEVELS - 1 - i)) & np.uint64(MOST)).astype(np.int64) for i in range(UPPER_LEVELS)]
        for steps in [(0,) * (UPPER_LEVELS + 1), *VISITS]:
            node = np.diff(starts) + steps[0]
            able = np.ones(len(node), bool)
            for count, step in zip(counts, steps[1:]):
                able &= (count + step >= 0) & (count + step <= MOST)
                node = node << 4 | np.clip(count + step, 0, MOST)
            rows = batch.filter(pa.array(able))
            yield pa.RecordBatch.from_arrays(
                [pa.array(node[able]), pa.array(np.full(rows.num_rows, steps in VISITS)), *rows.columns],
                ["node", "visits", "word", "n"])


class Words:
    """Words in trie order, with their letters and the rank by which a near word is preferred."""

    def __init__(self, rows: pa.Table):
        points, starts = letters(rows["word"])
        self.key = trie_keys(points, starts)
        order = np.argsort(self.key, kind="stable")
        self.key, self.words = self.key[order], rows["word"].combine_chunks().take(pa.array(order))
        self.n, self.points = rows["n"].to_numpy()[order], points
        self.start, self.length = starts[:-1][order], np.diff(starts)[order]
        by_word = np.argsort(np.array(self.words.to_pylist(), object), kind="stable")
        self.rank = np.empty(len(order), np.int64)
        self.rank[by_word[np.argsort(-self.n[by_word], kind="stable")]] = np.arange(len(order))
        self.by_rank = np.argsort(self.rank)

    def matrix(self, rows: np.ndarray) -> np.ndarray:
        """The letters of rows that are equally long."""
        return self.points[self.start[rows][:, None] + np.arange(self.length[rows[0]])]


class Trie:
    """The words below one upper node; all have the same length."""

    def __init__(self, words: Words):
        self.words = words
        self.nodes = [np.unique(words.key >> np.uint64(4 * (LEVELS - 1 - level))) for level in range(LEVELS)]

    def reach(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a position in ``keys`` and a leaf's key, by depth-first search in blocks of paths."""
        yes = np.ones(len(keys), bool)
        stack = [(0, np.arange(len(keys)), np.zeros(len(keys), np.uint64), yes, yes)]
        while stack:
            level, who, at, surplus, deficit = stack.pop()
            if level == LEVELS:
                yield who, at
                continue
            if len(who) > PATHS_AT_ONCE:
                half = len(who) // 2
                for part in (slice(half, None), slice(half)):
                    stack.append((level, who[part], at[part], surplus[part], deficit[part]))
                continue
            own = (keys[who] >> np.uint64(4 * (LEVELS - 1 - level)) & np.uint64(MOST)).astype(np.int64)
            found = []
            for step, able in ((0, None), (1, surplus & (own < MOST)), (-1, deficit & (own > 0))):
                pick = slice(None) if able is None else np.flatnonzero(able)
                child = at[pick] << np.uint64(4) | (own[pick] + step).astype(np.uint64)
                place = np.minimum(np.searchsorted(self.nodes[level], child), len(self.nodes[level]) - 1)
                there = self.nodes[level][place] == child
                found.append((who[pick][there], child[there], surplus[pick][there] & (step != 1), deficit[pick][there] & (step != -1)))
            stack.append((level + 1, *[np.concatenate(part) for part in zip(*found)]))

    def near(self, others: Words, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows of ``others`` and of this trie's words that are near; each pair once if both are the ``same``."""
        keys, first, count = np.unique(others.key, return_index=True, return_counts=True)
        for who, leaf in self.reach(keys):
            begin = np.searchsorted(self.words.key, leaf, "left")
            size = np.searchsorted(self.words.key, leaf, "right") - begin
            pairs = np.concatenate([[0], np.cumsum(size * count[who])])
            at = 0
            while at < len(who):
                to = max(at + 1, int(np.searchsorted(pairs, pairs[at] + PAIRS_AT_ONCE, "right")) - 1)
                number = np.repeat(np.arange(at, to), np.diff(pairs[at : to + 1]))
                inside = np.arange(pairs[at], pairs[to]) - pairs[number]
                a, b = first[who[number]] + inside // size[number], begin[number] + inside % size[number]
                at = to
                if same:
                    a, b = a[a < b], b[a < b]
                for part in range(0, len(a), PAIRS_AT_ONCE):
                    left, right = a[part : part + PAIRS_AT_ONCE], b[part : part + PAIRS_AT_ONCE]
                    good = self._one_apart(others, left, right)
                    yield left[good], right[good]

    def _one_apart(self, others: Words, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether pairs of words differ in exactly one letter. Those in ``others`` are as long, or one shorter."""
        good = np.zeros(len(a), bool)
        long = self.words.length[0]
        for length in (long - 1, long):
            rows = np.flatnonzero(others.length[a] == length)
            step = max(1, PAIRS_AT_ONCE * 4 // long)
            for part in (rows[i : i + step] for i in range(0, len(rows), step)):
                x, y = others.matrix(a[part]), self.words.matrix(b[part])
                if length == long:
                    good[part] = (x != y).sum(1) == 1
                else:
                    # Equal letters before the extra one, and equal letters after it.
                    head = np.logical_and.accumulate(x == y[:, :-1], axis=1).sum(1)
                    tail = np.logical_and.accumulate((x == y[:, 1:])[:, ::-1], axis=1).sum(1)
                    good[part] = head + tail >= length
        return good


def _summary(mine: Words, a: np.ndarray, theirs: Words, b: np.ndarray) -> pa.RecordBatch:
    """For every word of ``a``: how many near ones it has in ``b``, and which of them is preferred."""
    order = np.lexsort((theirs.rank[b], a))
    rows, first, count = np.unique(a[order], return_index=True, return_counts=True)
    best = b[order][first]
    return pa.RecordBatch.from_arrays(
        [mine.words.take(pa.array(rows)), pa.array(count), pa.array(theirs.n[best]), theirs.words.take(pa.array(best))],
        ["word", "n_near", "best_n", "best"])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Searches each upper node's trie for the words at home there and for its visitors, who come after them."""
    node, home, trie = None, [], None

    def matches(others: Words, same: bool) -> Iterator[pa.RecordBatch]:
        found = list(trie.near(others, same))
        if found:
            a, b = (np.concatenate(x) for x in zip(*found))
            if len(a):
                yield _summary(others, a, trie.words, b)
                yield _summary(trie.words, b, others, a)

    for batch in batches:
        nodes, visits = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero((np.diff(nodes) != 0) | (np.diff(visits.astype(np.int8)) != 0)) + 1), len(nodes)]
        for begin, end in zip(cuts, cuts[1:]):
            if begin == end:
                continue
            rows = batch.slice(begin, end - begin).select(["word", "n"])
            if nodes[begin] != node:
                if home:
                    trie, home = Trie(Words(pa.Table.from_batches(home))), []
                    yield from matches(trie.words, True)
                node, trie = nodes[begin], None
            if not visits[begin]:
                home.append(rows)
                continue
            if home:
                trie, home = Trie(Words(pa.Table.from_batches(home))), []
                yield from matches(trie.words, True)
            if trie:
                yield from matches(Words(pa.Table.from_batches([rows])), False)
    if home:
        trie = Trie(Words(pa.Table.from_batches(home)))
        yield from matches(trie.words, True)


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, best, best_n`` for each row of ``words(word, n)`` that has near words.

    ``best`` is the near word with the largest ``n``, of equal ones the first in code-point
    order. Words are distinct and not null.
    """
    placed = words.select("word", "n").mapInArrow(_visit, "node long, visits boolean, word string, n long")
    found = placed.repartition("node").sortWithinPartitions("node", "visits").mapInArrow(
        _search, "word string, n_near long, best_n long, best string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("best_n")).alias("less"), "best")).alias("b")).select(
        "word", "n_near", "b.best", (-F.col("b.less")).alias("best_n"))


def word_runs(docs: DataFrame, min_length: int = 7) -> DataFrame:
    """``doc_id, word``: every run of at least ``min_length`` Latin letters, with A-Z in lower case.

    A null text has none.
    """
    runs = F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(f"{LETTERS}{{{min_length},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def spelling_variants(words: DataFrame, min_length: int = 7, min_count: int = 2, dominance: int = 10) -> DataFrame:
    """``word, n, n_near, form, form_n, root`` for each distinct word of the column ``word``.

    Words shorter than ``min_length`` or seen fewer than ``min_count`` times are left out, null
    and empty ones too. ``n_near`` counts the others one letter away. A word's ``form`` is the
    most frequent of them (of equal ones the first in code-point order) if it is at least
    ``dominance`` (2 or more) times as frequent, else null. ``root`` is where following forms ends.
    """
    counts = materialise(words.where(F.char_length("word") >= max(1, min_length)).groupBy("word").agg(
        F.count("*").alias("n")).where(F.col("n") >= min_count), "word_counts")
    found = materialise(counts.join(near_words(counts), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        *[F.when(F.col("best_n") >= F.col("n") * dominance, F.col(c)).alias(name) for c, name in (("best", "form"), ("best_n", "form_n"))]),
        "near_words")
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    # Counts grow by the dominance with each step, so a 64-bit count bounds the steps; each join doubles them.
    for _ in range(math.ceil(math.log2(63 / math.log2(dominance)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialise(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word_roots")
    return found.join(roots, "word", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
