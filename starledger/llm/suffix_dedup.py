"""Removes long byte strings that occur more than once, by a distributed merge of sorted suffixes.

Every window of the wanted length has an anchor: the position of its smallest seed hash, the
same place in each copy. Only anchors whose seed occurs elsewhere are followed up. Tasks sort
the suffixes that begin at their anchors and send them front-coded: the length of the prefix
shared with the one before, and the rest. Receivers merge these runs with a loser tree that
compares from the end of known common prefixes, and so get the common prefix of all neighbours.
Together with the order of what precedes the anchors, this tells exactly which windows repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.work import materialise, runs_by_key, text_bytes

SEED_BYTES = 50
#: Window starts hashed in one step.
STEP = 1 << 19
#: Suffixes that one receiver merges at once, on average.
MERGED = 100_000

#: A front-coded run. In a bucket below 0, the first three hold keys, begins and ends of spans instead.
RUN = ("bucket int, common binary, sizes binary, rest binary, before_sizes binary, before binary, "
       "keys binary, anchors binary, known binary")


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for each byte, and the powers of an odd base and of its inverse modulo 2 ** 64."""
    base = 0x9E3779B97F4A7C15
    steps = np.full((2, STEP + 4096), [[base], [pow(base, -1, 1 << 64)]], np.uint64)
    steps[:, 0] = 1
    powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    return np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64), *powers


def seed_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the seed that begins at each position."""
    values, powers, inverse = _tables()
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[data] * powers[: len(data)], dtype=np.uint64)])
    h = (sums[SEED_BYTES:] - sums[:-SEED_BYTES]) * inverse[: len(data) - SEED_BYTES + 1]
    h = (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ h >> np.uint64(32)


def find_anchors(data: np.ndarray, bounds: np.ndarray, length: int) -> np.ndarray:
    """Anchors of all windows inside the texts that ``bounds`` cuts ``data`` into.

    Rows: text number, anchor, first and last window start, seed hash (as a signed number).
    """
    found = []
    for at in range(0, max(0, len(data) - length + 1), STEP):
        hashes = seed_hashes(data[at : at + STEP + length - 1])
        # The smallest upper bits win, and then the leftmost position.
        best = hashes >> np.uint64(20) << np.uint64(20) | np.arange(len(hashes), dtype=np.uint64)
        width, reach = length - SEED_BYTES + 1, 1
        while reach * 2 <= width:
            best = np.minimum(best[:-reach], best[reach:])
            reach *= 2
        if reach < width:
            best = np.minimum(best[: len(best) - (width - reach)], best[width - reach :])
        anchor = (best & np.uint64((1 << 20) - 1)).astype(np.int64)
        start = np.arange(len(anchor))
        text = np.searchsorted(bounds, start + at, "right") - 1
        inside = start + at + length <= bounds[text + 1]
        start, anchor, text = start[inside], anchor[inside], text[inside]
        if len(start):
            new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])]))
            last = np.concatenate([new[1:], [len(start)]]) - 1
            found.append(np.stack([text[new], anchor[new] + at, start[new] + at, start[last] + at,
                                   hashes[anchor[new]].view(np.int64)], 1))
    return np.concatenate(found) if found else np.zeros((0, 5), np.int64)


def _seeds(length: int):
    """Every anchor with its seed hash. Seeds that repeat within a batch are known to: their anchors
    are marked and spread over the receivers, and one unmarked row stands for them at the seed's own."""

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column(1))
            rows = find_anchors(data, bounds, length)
            _, first, at, count = np.unique(rows[:, 4], return_index=True, return_inverse=True, return_counts=True)
            known = count[at] > 1
            stand_in = rows[first[count > 1]]
            rows[known, 4] ^= rows[known, 1] * 0x5851F42D4C957F2D
            rows = np.concatenate([rows, stand_in])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows[:, 0])), pa.array(rows[:, 1] - bounds[rows[:, 0]]), pa.array(rows[:, 4]),
                 pa.array(np.concatenate([known, np.zeros(len(stand_in), bool)]))], ["key", "anchor", "seed", "known"])

    return seeds


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Known rows, and those whose seed the row before or after has too, from rows sorted by seed."""
    held, held_repeats = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([held, batch] if held is not None else [batch]).combine_chunks()
        seed = rows.column("seed").to_numpy()
        same = seed[1:] == seed[:-1]
        repeats = np.concatenate([[held_repeats], same]) | np.concatenate([same, [False]]) | (
            rows.column("known").to_numpy())
        held, held_repeats = rows.slice(len(seed) - 1).to_batches()[0], bool(repeats[-1])
        yield from rows.slice(0, len(seed) - 1).filter(pa.array(repeats[:-1])).select(["key", "anchor"]).to_batches()
    if held_repeats:
        yield held.select(["key", "anchor"])


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings that agree in the first ``known`` bytes."""
    end = min(len(a), len(b))
    differ = int.from_bytes(a[known:end], "big") ^ int.from_bytes(b[known:end], "big")
    return end - (differ.bit_length() + 7) // 8


def merge_runs(runs: list[tuple[list[bytes], list[int]]]) -> Iterator[tuple[int, int, int]]:
    """Merges sorted runs: yields run, place in it and common prefix with the string before.

    Each run comes with the common prefix of every string and the one before. The loser tree
    keeps, for each waiting string, its common prefix with the last one given out. Of two, the
    one with the longer is smaller; only equal ones are compared, from that length on.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    at = [0] * size
    head: list[bytes | None] = [run[0][0] if run[0] else None for run in runs] + [None] * (size - len(runs))
    shared = [0] * size
    losers = [0] * size

    def play(x: int, y: int) -> tuple[int, int]:
        a, b = head[x], head[y]
        if a is None or b is None:
            return (y, x) if a is None else (x, y)
        if shared[x] != shared[y]:
            return (x, y) if shared[x] > shared[y] else (y, x)
        n = common_prefix(a, b, shared[x])
        if n == len(a) or n < len(b) and a[n] < b[n]:
            shared[y] = n
            return x, y
        shared[x] = n
        return y, x

    winners = [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if size > 1 else 0
    while head[best] is not None:
        yield best, at[best], shared[best]
        at[best] += 1
        strings, common = runs[best]
        more = at[best] < len(strings)
        head[best] = strings[at[best]] if more else None
        shared[best] = common[at[best]] if more else 0
        node = (best + size) >> 1
        while node:
            best, losers[node] = play(best, losers[node])
            node >>= 1


def merge_spans(doc: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The spans with those of a document that overlap or touch joined, in order."""
    order = np.lexsort((begin, doc))
    doc, begin, end = doc[order], begin[order], end[order]
    # Later documents get higher numbers, so that one running maximum serves all.
    turn = np.cumsum(np.concatenate([[0], doc[1:] != doc[:-1]])) * (int(end.max(initial=0)) + 1)
    reach = np.maximum.accumulate(end + turn)
    first = np.concatenate([[True], (begin + turn)[1:] > reach[:-1]])[: len(doc)]
    first[1:] |= doc[1:] != doc[:-1]
    last = np.concatenate([np.flatnonzero(first)[1:], [len(doc)]])[: first.sum()] - 1
    return doc[first], begin[first], (reach - turn)[last]


def _batch(bucket: int, cells: list[bytes]) -> pa.RecordBatch:
    names = [column.split()[0] for column in RUN.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([bucket], pa.int32()), *[pa.array([c], pa.binary()) for c in cells]], names)


def _encode_run(records: list[tuple[bytes, bytes, int, int]]) -> tuple[list[bytes], list[tuple[int, int, int, int]]]:
    """Front-codes sorted records ``(from the anchor on, reversed text before it, key, anchor)``.

    Equal records repeat each other. Only the first is sent, marked as known, and all of them are
    returned as ``(key, anchor, bytes before, bytes after)``.
    """
    kept, common, known, repeats = [], [], [], []
    last = (b"", b"")
    for record in records:
        after, before, key, anchor = record
        if kept and last == (after, before):
            if not known[-1]:
                repeats.append((*kept[-1][2:], len(before), len(after)))
            known[-1] = True
            repeats.append((key, anchor, len(before), len(after)))
        else:
            common.append(common_prefix(last[0], after))
            kept.append(record)
            known.append(False)
            last = (after, before)
    rest = [r[0][n:] for r, n in zip(kept, common)]
    return [np.array(common, np.uint32).tobytes(), np.array([len(x) for x in rest], np.uint32).tobytes(), b"".join(rest),
            np.array([len(r[1]) for r in kept], np.uint32).tobytes(), b"".join(r[1] for r in kept),
            np.array([r[2] for r in kept], np.int64).tobytes(), np.array([r[3] for r in kept], np.int64).tobytes(),
            np.array(known, np.uint8).tobytes()], repeats


def _runs(length: int, buckets: int):
    """One sorted run per bucket and batch, and the spans that repeat within a batch, in buckets below 0."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column("text"))
            rows = find_anchors(data, bounds, length)
            listed = batch.column("anchors").to_pylist()
            wanted = np.concatenate([np.zeros(0, np.int64), *[np.array(x) + b for x, b in zip(listed, bounds)]])
            rows = rows[np.isin(rows[:, 1], wanted)]
            keys, whole = batch.column("key").to_numpy()[rows[:, 0]], data.tobytes()
            records: dict[int, list[tuple]] = {}
            for key, text, anchor, first, last, seed in zip(keys.tolist(), *rows.T.tolist()):
                records.setdefault(seed % buckets, []).append(
                    (whole[anchor : last + length], whole[first:anchor][::-1], key, anchor - int(bounds[text])))
            repeats = []
            for bucket, mine in records.items():
                cells, more = _encode_run(sorted(mine))
                repeats += more
                yield _batch(bucket, cells)
            if repeats:
                key, anchor, before, after = np.array(repeats, np.int64).T
                spans = merge_spans(key, anchor - before, anchor + after)
                yield _batch(-1 - int(key[0]) % buckets, [x.tobytes() for x in spans] + [b""] * 5)

    return runs


def _decode_run(row: dict) -> tuple[list[bytes], list[int], list[tuple[bytes, int, int, int, int]]]:
    """The strings of a run, their common prefixes, and ``(before, key, anchor, length, known)`` of each."""
    common, sizes, before_sizes = (np.frombuffer(row[c], np.uint32).tolist() for c in ("common", "sizes", "before_sizes"))
    keys, anchors = (np.frombuffer(row[c], np.int64).tolist() for c in ("keys", "anchors"))
    strings, facts, last, at, before_at = [], [], b"", 0, 0
    for n, size, before, key, anchor, known in zip(common, sizes, before_sizes, keys, anchors, row["known"]):
        last = last[:n] + row["rest"][at : at + size]
        strings.append(last)
        facts.append((row["before"][before_at : before_at + before], key, anchor, len(last), known))
        at, before_at = at + size, before_at + before
    return strings, common, facts


def repeated_windows(runs: list[tuple], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans covered by windows that occur in two places of the decoded runs."""
    facts, after_common = [], []
    for run, place, common in merge_runs([(strings, common) for strings, common, _ in runs]):
        facts.append(runs[run][2][place])
        after_common.append(common)
    before, key, anchor, size, known = zip(*facts)
    order = sorted(range(len(before)), key=before.__getitem__)
    before_common = np.array([0, *(common_prefix(before[a], before[b]) for a, b in zip(order, order[1:]))])
    after_common, order = np.array(after_common), np.array(order)
    most = np.array([len(b) for b in before])
    least = length - np.array(size)
    repeats = np.zeros((len(before), int(most.max()) + 2), bool)
    alone = np.concatenate([after_common, [0]])
    alone = np.maximum(alone[:-1], alone[1:])
    before_group = np.empty(len(before), np.int64)
    # Windows with so many bytes before the anchor are equal if these and the bytes after it are.
    for lead in range(int(least.min()), int(most.max()) + 1):
        rows = np.flatnonzero((least <= lead) & (lead <= most) & (alone >= length - lead))
        before_group[order] = np.cumsum(before_common < lead)
        pair = np.cumsum(after_common < length - lead)[rows] * (len(before) + 1) + before_group[rows]
        by = np.argsort(pair, kind="stable")
        same = pair[by][1:] == pair[by][:-1]
        repeats[rows[by[1:][same]], lead] = True
        repeats[rows[by[:-1][same]], lead] = True
    repeats[np.array(known, bool)] = False
    change = np.diff(np.pad(repeats, ((0, 0), (1, 0))).astype(np.int8), axis=1)
    row, first = np.nonzero(change == 1)
    _, end = np.nonzero(change == -1)
    key, anchor = np.array(key), np.array(anchor)
    return merge_spans(key[row], anchor[row] - end + 1, anchor[row] - first + length)


def _merge(length: int):
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs_by_key(batches, "bucket"):
            rows = table.to_pylist()
            own = [r for r in rows if r["bucket"] >= 0]
            spans = [tuple(np.frombuffer(r[c], np.int64) for c in ("common", "sizes", "rest")) for r in rows if r["bucket"] < 0]
            if own:
                spans.append(repeated_windows([_decode_run(r) for r in own], length))
            for found in spans:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["key", "begin", "end"])

    return merge


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without its spans."""
    for batch in batches:
        kept, removed, counts = [], [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            text, spans = text or b"", spans or []
            begin, end = np.array([(s["begin"], s["end"]) for s in spans], np.int64).reshape(-1, 2).T
            _, begin, end = merge_spans(np.zeros(len(begin), np.int64), begin, np.minimum(end, len(text)))
            stops, starts = [*begin.tolist(), len(text)], [0, *end.tolist()]
            kept.append(b"".join(text[a:b] for a, b in zip(starts, stops)))
            removed.append(len(text) - len(kept[-1]))
            counts.append(len(begin))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(counts, pa.int64())],
            ["doc_id", "kept", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``doc_id, kept, n_removed, n_spans`` for every row of ``docs(doc_id, text)``.

    Each byte covered by a string of ``length`` bytes that also begins anywhere else, in the same
    text or another, is removed; ``kept`` has the remaining bytes, which may cut a character.
    Strings are judged on the input, and never cross texts. ``n_spans`` counts the removed runs.
    A null text is empty. Rows that share a doc_id, or have none, lose the same byte ranges.
    """
    if not SEED_BYTES <= length <= 4096:
        raise ValueError(f"length must be from {SEED_BYTES} to 4096")
    keyed = docs.select("doc_id", F.coalesce("doc_id", F.lit(-(1 << 63))).alias("key"), F.col("text").cast("binary").alias("text"))
    seeds = (keyed.select("key", "text").mapInArrow(_seeds(length), "key long, anchor long, seed long, known boolean")
             .repartition("seed").sortWithinPartitions("seed").mapInArrow(_repeated, "key long, anchor long"))
    suspects = materialise(seeds.groupBy("key").agg(F.collect_set("anchor").alias("anchors")), "suspect_anchors")
    buckets = (suspects.agg(F.sum(F.size("anchors"))).first()[0] or 0) // MERGED + 1
    runs = keyed.select("key", "text").join(suspects, "key").mapInArrow(_runs(length, buckets), RUN)
    spans = runs.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_merge(length), "key long, begin long, end long")
    listed = spans.groupBy("key").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    return keyed.join(listed, "key", "left").select("doc_id", "text", "spans").mapInArrow(
        _cut, "doc_id long, kept binary, n_removed long, n_spans long")
