"""Written work tables that cut lineage, and Arrow helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.session import work_path

#: Bits of one page of a bitmap, and the most pages that are sent to executors (16 MB).
PAGE_BITS = 32768
MOST_PAGES = 4096


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` under the shared checkpoint folder and returns the written table.

    Every executor can read the files, so a lost executor costs only its running tasks.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(digest: Column) -> Column:
    """Tells rows apart by doc_id and by a digest of their text; either may be null."""
    return F.concat_ws(" ", F.col("doc_id").cast("string"), digest)


def split_by_id(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` whose doc_id is in ``ids(doc_id)``, with a few others, and the rows that are left.

    A bitmap of hashed ids goes to every executor, so no row is shuffled. The bitmap takes 16 bits
    an id but never more than ``MOST_PAGES`` pages; with more ids, more of the others join the first part.
    """
    pages = min(MOST_PAGES, ids.count() * 16 // PAGE_BITS + 1)
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(pages * PAGE_BITS))
    page, place = F.floor(bit / PAGE_BITS), bit % PAGE_BITS
    bitmap = F.broadcast(ids.select(page.alias("page"), place.alias("place")).groupBy("page").agg(
        F.bitmap_construct_agg("place").alias("bits")))
    looked_up = docs.select(F.struct("*").alias("row"), page.alias("page"), place.alias("place")).join(bitmap, "page", "left")
    byte = F.conv(F.hex(F.expr("substring(bits, int(place div 8) + 1, 1)")), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (F.col("place") % 8).cast("int")) == 1, F.lit(False))
    return looked_up.where(found).select("row.*"), looked_up.where(~found).select("row.*")


def drop_rows(docs: DataFrame, key: Column, judged: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``judged(doc_id, key, stays)`` turns down, and one row for each key that stays.

    Only rows whose doc_id was judged are shuffled.
    """
    touched, others = split_by_id(docs, judged.select("doc_id"))
    gone = judged.where("not stays").select("key")
    rows = touched.select(F.struct("*").alias("row"), key.alias("key")).join(gone, "key", "left_anti")
    return others.union(rows.dropDuplicates(["key"]).select("row.*"))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts of an Arrow column, joined, and each text's end offsets (n + 1 values).

    A null text has no bytes.
    """
    wide = column.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(wide.buffers()[1], np.int64)[wide.offset : wide.offset + len(wide) + 1]
    data = wide.buffers()[2]
    joined = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return joined[bounds[0] : bounds[-1]], bounds - bounds[0]


def runs_by_key(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroups batches sorted by ``key`` so that no key is split between two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(batch.schema.get_field_index(key)).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1], "left"))
        last = held[-1].column(held[-1].schema.get_field_index(key))[-1].as_py() if held else None
        if cut or (held and last != keys[-1]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """The text with A-Z in lower case and every other character as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))
