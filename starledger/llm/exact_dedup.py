"""Exact duplicates by an exchange of Golomb-coded fingerprints.

Tasks send each owner of a fingerprint range their sorted, compressed fingerprints and get a
bitmap of those that others hold too. Only documents behind a set bit are suspects, and only
suspects (and a few others) have their texts shuffled, where equal bytes make a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.llm.work import drop_rows, materialise, row_key, split_by_id

#: Fingerprints that one owner compares at once, on average.
OWNED = 250_000
#: Documents whose fingerprints a task sends together.
PARCEL_ROWS = 1_000_000
PARCEL = "owner int, parcel long, doc_ids array<long>, copies array<int>, n int, low_bits int, code binary"


def golomb_encode(values: np.ndarray) -> tuple[int, bytes]:
    """Golomb-Rice code of sorted distinct uint64 values: the number of low bits, and the code.

    Each gap to the previous value is a unary quotient and ``low bits`` plain bits; all
    quotients come first.
    """
    gaps = np.diff(values, prepend=np.uint64(0))
    low = max(0, int(np.mean(gaps.astype(np.float64))).bit_length() - 1)
    ends = np.cumsum((gaps >> np.uint64(low)).astype(np.int64) + 1)
    unary = np.zeros(ends[-1], np.uint8)
    unary[ends - 1] = 1
    rest = (gaps[:, None] >> np.arange(low, dtype=np.uint64) & np.uint64(1)).astype(np.uint8)
    return low, np.packbits(unary).tobytes() + np.packbits(rest.ravel()).tobytes()


def golomb_decode(code: bytes, n: int, low: int) -> np.ndarray:
    """The values behind :func:`golomb_encode`."""
    data = np.frombuffer(code, np.uint8)
    split = len(data) - (n * low + 7) // 8
    ends = np.flatnonzero(np.unpackbits(data[:split]))[:n]
    rest = np.unpackbits(data[split:], count=n * low).reshape(n, low)
    gaps = np.diff(ends, prepend=-1).astype(np.uint64) - np.uint64(1) << np.uint64(low)
    for bit in range(low):
        gaps |= rest[:, bit].astype(np.uint64) << np.uint64(bit)
    return np.cumsum(gaps, dtype=np.uint64)


def normalised(text: Column) -> Column:
    """The text with every run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", " ")


def _send(owners: int):
    """Makes parcels of sorted fingerprints, one per owner that has any."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, parcels, held = TaskContext.get().partitionId(), 0, []

        def parcel() -> pa.RecordBatch:
            rows = pa.Table.from_batches(held).combine_chunks()
            prints = rows.column(1).to_numpy().view(np.uint64)
            order = np.argsort(prints, kind="stable")
            ids, prints = rows.column(0).take(pa.array(order)).to_pylist(), prints[order]
            values, first, copies = np.unique(prints, return_index=True, return_counts=True)
            owner = ((values >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32)).astype(np.int64)
            cuts = [0, *(np.flatnonzero(np.diff(owner)) + 1), len(values)]
            out = []
            for a, b in zip(cuts, cuts[1:]):
                end = first[b] if b < len(values) else len(ids)
                low, code = golomb_encode(values[a:b])
                out.append({"owner": owner[a], "parcel": task << 24 | parcels, "doc_ids": ids[first[a] : end],
                            "copies": copies[a:b], "n": b - a, "low_bits": low, "code": code})
            return pa.RecordBatch.from_pylist(out, pa.schema([
                ("owner", pa.int32()), ("parcel", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                ("copies", pa.list_(pa.int32())), ("n", pa.int32()), ("low_bits", pa.int32()), ("code", pa.binary())]))

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= PARCEL_ROWS:
                yield parcel()
                parcels, held = parcels + 1, []
        if any(b.num_rows for b in held):
            yield parcel()

    return send


def _mark(parcels: pd.DataFrame) -> pd.DataFrame:
    """One owner's answer to each parcel: a bit per fingerprint, set if another parcel has it too."""
    lists = [golomb_decode(*row) for row in zip(parcels["code"], parcels["n"], parcels["low_bits"], strict=True)]
    values, counts = np.unique(np.concatenate(lists), return_counts=True)
    repeated = values[counts > 1]
    return pd.DataFrame({"owner": parcels["owner"], "parcel": parcels["parcel"],
                         "bitmap": [np.packbits(np.isin(x, repeated)).tobytes() for x in lists]})


def _suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents whose fingerprint occurs twice in their own parcel or also in another one."""
    for batch in batches:
        for row in batch.to_pylist():
            copies = np.array(row["copies"])
            hit = np.unpackbits(np.frombuffer(row["bitmap"], np.uint8), count=row["n"]).astype(bool) | (copies > 1)
            ids = pa.array(row["doc_ids"], pa.int64()).filter(pa.array(np.repeat(hit, copies)))
            yield pa.RecordBatch.from_arrays([ids], ["doc_id"])


def find_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs(doc_id, text)``.

    Texts are equal when they are identical after white-space runs become one space. Of equal
    texts the row with the smallest doc_id stays. A row without doc_id stays only if no row of
    its group has one. Rows that repeat a doc_id and a text all stay or all go.
    """
    digests = materialise(docs.select("doc_id", F.sha2(normalised(F.col("text")), 256).alias("text_sha256")), "digests")
    owners = digests.count() // OWNED + 1
    parcels = materialise(digests.select("doc_id", F.xxhash64("text_sha256").alias("print"))
                          .mapInArrow(_send(owners), PARCEL), "parcels")
    marks = parcels.select("owner", "parcel", "n", "low_bits", "code").groupBy("owner").applyInPandas(
        _mark, "owner int, parcel long, bitmap binary")
    suspects = materialise(parcels.select("owner", "parcel", "doc_ids", "copies", "n").join(marks, ["owner", "parcel"]).select(
        "doc_ids", "copies", "n", "bitmap").mapInArrow(_suspects, "doc_id long"), "suspects")
    texts, _ = split_by_id(docs.select("doc_id", "text"), suspects)
    groups = texts.groupBy(normalised(F.col("text")).alias("text")).agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("rows")).where("rows > 1").select(
        F.sha2("text", 256).alias("text_sha256"), "first_id", "rows")
    return digests.join(groups, "text_sha256", "left").select(
        "doc_id", F.when(F.col("rows").isNull(), F.col("doc_id")).otherwise(F.col("first_id")).alias("keep_id"),
        F.coalesce("rows", F.lit(1)).cast("long").alias("group_size"), "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each text, that of the smallest doc_id; all columns stay.

    Rows are judged by their own text, also where a doc_id repeats.
    """
    judged = find_duplicates(docs).where("group_size > 1").select(
        "doc_id", row_key(F.col("text_sha256")).alias("key"), F.col("kept").alias("stays"))
    return drop_rows(docs, row_key(F.sha2(normalised(F.col("text")), 256)), materialise(judged, "copies"))
