"""SimHash near-duplicates found through a covering code of anchor points.

A fingerprint's 64 bits are read as three parts, so two fingerprints within the distance have
a part with at most one differing bit. In each part the anchors are the words of a product of
perfect Hamming codes: every bit pattern lies within the covering radius of exactly one, its
home. A fingerprint is sent to every anchor within that radius plus the part's threshold, and
each anchor compares the fingerprints at home there with all that it was sent.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from starledger.llm.components import connected_components
from starledger.llm.work import drop_rows, materialise, row_key, runs_by_key

SEED = 42
#: Code lengths in each part. 3, 7 and 15 are perfect Hamming codes; at length 1 both words are anchors.
PARTS = ((15, 7), (15, 7), (15, 3, 1, 1))
#: A part may differ in one bit, so three parts find up to five.
LARGEST_DISTANCE = 5
#: Fingerprint pairs compared in one step.
PAIRS_AT_ONCE = 1 << 18
#: Shingles that are hashed and counted in one step.
SHINGLES_AT_ONCE = 1 << 14


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text's word shingles, repeats included; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[min(shingle, len(words)) - 1 :]
    first = np.concatenate([[0], ends[:-1] + 1])[: len(last)]
    del words
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    # A long text's shingles are hashed in parts, as their numbers take far more memory than the text.
    for at in range(0, len(last), SHINGLES_AT_ONCE):
        part = slice(at, at + SHINGLES_AT_ONCE)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(first[part].tolist(), last[part].tolist())], np.uint64)
        ones += np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(last)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """The columns of ``docs`` with ``print``, a signed 64-bit integer, in place of ``text``."""
    others = docs.drop("text")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, texts = batch.columns
            prints = np.array([fingerprint(t.as_py() or b"", shingle) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(prints.view(np.int64))], [*names, "print"])

    names = others.columns
    return docs.select(*names, F.col("text").cast("binary")).mapInArrow(
        hashed, StructType([*others.schema.fields, StructField("print", LongType())]))


@lru_cache(maxsize=None)
def near_words(length: int) -> np.ndarray:
    """For every bit pattern of ``length`` the code words within the covering radius plus one.

    The home comes first; -1 fills rows that have fewer.
    """
    values = np.arange(1 << length)
    if length == 1:
        return np.stack([values, 1 - values], 1)
    syndrome = np.zeros_like(values)
    for position in range(1, length + 1):
        syndrome ^= np.where(values >> (position - 1) & 1, position, 0)
    flip = np.array([0, *(1 << np.arange(length))])
    near = np.full((len(values), 1 + length // 2), -1)
    near[:, 0] = values ^ flip[syndrome]
    # Two flipped positions lead to a code word when their numbers add up to the syndrome.
    filled = np.ones(len(values), int)
    for position in range(1, length + 1):
        other = position ^ syndrome
        rows = np.flatnonzero((syndrome > 0) & (position < other))
        near[rows, filled[rows]] = values[rows] ^ flip[position] ^ flip[other[rows]]
        filled[rows] += 1
    return near


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Anchor numbers of each fingerprint, -1 for none, and which columns are homes."""
    columns, home, at = [], [], 0
    for part, lengths in enumerate(PARTS):
        words, shifts, size = [], [], 0
        for length in lengths:
            pattern = (prints >> np.uint64(at) & np.uint64((1 << length) - 1)).astype(np.int64)
            words.append(near_words(length)[pattern])
            shifts.append(size)
            at, size = at + length, size + length
        own = sum(w[:, 0] << s for w, s in zip(words, shifts))
        found = [own[:, None]]
        for w, s in zip(words, shifts):
            found.append(np.where(w[:, 1:] >= 0, (own - (w[:, 0] << s))[:, None] + (w[:, 1:] << s), -1))
        found = np.concatenate(found, 1)
        columns.append(np.where(found >= 0, found | part << size_bits(), -1))
        home += [True] + [False] * (found.shape[1] - 1)
    return np.concatenate(columns, 1), np.array(home)


def size_bits() -> int:
    return max(map(sum, PARTS))


def _to_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy()
        cells, home = anchors(prints.view(np.uint64))
        row, column = np.nonzero(cells >= 0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(cells[row, column].astype(np.int32)), pa.array(prints[row]), pa.array(home[column])],
            ["anchor", "print", "home"])


def star_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same values as the pairs ``a, b``, one for each value but the smallest of its group."""
    values, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[: len(a)], at[len(a) :]
    root = np.arange(len(values))
    while True:
        x, y = root[a], root[b]
        if (x == y).all():
            break
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root != root[root]).any():
            root = root[root]
    joined = np.flatnonzero(root != np.arange(len(values)))
    return values[joined], values[root[joined]]


def _compare(distance: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs_by_key(batches, "anchor"):
            cells, prints, home = (table.column(i).to_numpy() for i in range(3))
            _, start, size = np.unique(cells, return_index=True, return_counts=True)
            first, count = np.repeat(start, size)[home], np.repeat(size, size)[home]
            here, done = prints[home], np.concatenate([[0], np.cumsum(count)])
            at = 0
            while at < len(here):
                to = max(at + 1, int(np.searchsorted(done, done[at] + PAIRS_AT_ONCE, "right")) - 1)
                n = count[at:to]
                left = np.repeat(here[at:to], n)
                right = prints[np.arange(done[to] - done[at]) + np.repeat(first[at:to] - (done[at:to] - done[at]), n)]
                near = (np.bitwise_count((left ^ right).view(np.uint64)) <= distance) & (left != right)
                if near.any():
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in star_links(left[near], right[near])], ["a", "b"])
                at = to

    return compare


def _grouped(docs: DataFrame, columns: list, shingle: int, distance: int) -> DataFrame:
    """``columns`` of every row with its ``print``, its ``component`` and the component's smallest doc_id."""
    if not 0 <= distance <= LARGEST_DISTANCE:
        raise ValueError(f"distance must be from 0 to {LARGEST_DISTANCE}")
    prints = materialise(fingerprints(docs.select(*columns, "text"), shingle), "fingerprints")
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    links = (distinct.select("print").mapInArrow(_to_anchors, "anchor int, print long, home boolean")
             .repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(_compare(distance), "a long, b long"))
    named = distinct.join(connected_components(links), F.col("print") == F.col("node"), "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = named.join(smallest, "component").select("print", "component", "component_id")
    return prints.join(classes, "print")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs(doc_id, text)``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked; a component is
    named for the smallest doc_id that links reach. Words are separated by ASCII white space,
    and A-Z are lower-cased. A text shorter than ``shingle`` words is one shingle. Null and
    wordless texts have fingerprint 0 and are linked like any other. Repeated rows share a
    component. A component without any doc_id has a null name.
    """
    return _grouped(docs, ["doc_id"], shingle, distance).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group, that of the smallest doc_id; all columns stay.

    Rows are judged by their own text, also where a doc_id repeats. A row without doc_id stays
    only if no row of its group has one.
    """
    key = row_key(F.sha2("text", 256))
    found = materialise(_grouped(docs, ["doc_id", key.alias("key")], shingle, distance).select("doc_id", "key", "component"), "grouped")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))
    groups = materialise(found.groupBy("component").agg(F.count("*").alias("n"), first.alias("first")).where("n > 1").select(
        "component", F.col("first.key").alias("first")), "groups")
    judged = found.join(groups, "component").select("doc_id", "key", (F.col("key") == F.col("first")).alias("stays"))
    return drop_rows(docs, key, materialise(judged, "near_copies"))
