"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

A rotation learned from a sample turns each vector into a balanced 64-bit code. Four tables
index 16 bits of the code each; vectors meet where these bits differ in one place at most.
Pairs that meet are judged by the cosine of their original vectors in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.components import connected_components
from starledger.llm.simhash_dedup import star_links
from starledger.llm.work import materialise, runs_by_key

BITS, TABLES = 64, 4
PART = BITS // TABLES
#: Vectors from which the rotation is learned.
SAMPLE_ROWS = 20_000
#: A table cell with more vectors is compared in blocks of this size.
BLOCK_ROWS = 50_000
PAIRS_AT_ONCE = 100_000

USABLE = """vec_id is not null and label is not null and embedding is not null
  and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))
  and exists(embedding, x -> x <> 0)"""


def unit(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length 1, in double precision."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def learn_rotation(vectors: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Mean, and the projection whose signs are the code: principal axes, rotated to fit their signs."""
    mean = vectors.mean(0)
    _, _, axes = np.linalg.svd((vectors - mean).T @ (vectors - mean))
    axes = np.pad(axes[:BITS].T, ((0, 0), (0, max(0, BITS - vectors.shape[1]))))
    flat = (vectors - mean) @ axes
    rotation, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(BITS, BITS)))
    for _ in range(rounds):
        left, _, right = np.linalg.svd(flat.T @ np.sign(flat @ rotation))
        rotation = left @ right
    return mean, axes @ rotation


def _matrix(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _encode(mean: np.ndarray, projection: np.ndarray):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                signs = (unit(_matrix(batch.column("embedding"), batch.num_rows)) - mean) @ projection > 0
                code = np.packbits(signs, axis=1).view(">u8").ravel().astype(np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(code)], [*batch.schema.names, "code"])

    return encode


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector at its own place in every table, and where one of its clear bits is set."""
    for batch in batches:
        code = batch.column("code").to_numpy().view(np.uint64)
        for table in range(TABLES):
            own = (code >> np.uint64(table * PART) & np.uint64((1 << PART) - 1)).astype(np.int64)
            places = np.concatenate([own[:, None], own[:, None] | 1 << np.arange(PART)], 1)
            used = places != own[:, None]
            used[:, 0] = True
            row, column = np.nonzero(used)
            yield pa.RecordBatch.from_arrays(
                [*[c.take(pa.array(row)) for c in batch.columns],
                 pa.array((table << PART | places[row, column]).astype(np.int32)), pa.array(column == 0)],
                [*batch.schema.names, "place", "home"])


def _compare(threshold: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs_by_key(batches, "cell"):
            cell, kind, place, home, block, cross, code, vec, copies = (
                rows.column(n).to_numpy() for n in ("cell", "kind", "place", "home", "block", "cross", "code", "vec_id", "copies"))
            vectors = unit(_matrix(rows.column("embedding"), rows.num_rows))
            code = code.view(np.uint64)
            _, start, size = np.unique(cell, return_index=True, return_counts=True)
            left_rows = np.flatnonzero(home)
            first, count = np.repeat(start, size)[home], np.repeat(size, size)[home]
            done = np.concatenate([[0], np.cumsum(count)])
            at = 0
            while at < len(left_rows):
                to = max(at + 1, int(np.searchsorted(done, done[at] + PAIRS_AT_ONCE, "right")) - 1)
                a = np.repeat(left_rows[at:to], count[at:to])
                b = np.arange(done[to] - done[at]) + np.repeat(first[at:to] - (done[at:to] - done[at]), count[at:to])
                at = to
                # Two vectors at home meet twice: once is enough.
                ok = (vec[a] < vec[b]) | ~home[b] & (vec[a] != vec[b])
                ok &= (kind[a] == kind[b]) & (place[a] == place[b]) & ((block[a] != block[b]) | ~cross[a])
                a, b = a[ok], b[ok]
                # Pairs that an earlier table brings together are counted there.
                differ, new = code[a] ^ code[b], np.ones(len(a), bool)
                for table in range(TABLES - 1):
                    part = differ >> np.uint64(table * PART) & np.uint64((1 << PART) - 1)
                    new &= (np.bitwise_count(part) > 1) | (place[a] >> PART <= table)
                a, b = a[new], b[new]
                near = np.einsum("ij,ij->i", vectors[a], vectors[b]) >= threshold
                a, b = a[near], b[near]
                if len(a):
                    ids, at_id = np.unique(vec[np.concatenate([a, b])], return_inverse=True)
                    links = np.bincount(at_id, copies[np.concatenate([b, a])]).astype(np.int64)
                    x, y = star_links(vec[a], vec[b])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate([ids, x])), pa.array(np.concatenate([ids, y])),
                         pa.array(np.concatenate([links, np.zeros(len(x), np.int64)]))], ["a", "b", "links"])

    return compare


def near_vectors(vectors: DataFrame, threshold: float = 0.98, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors(vec_id, embedding, label)``.

    Vectors are linked when their labels are equal and their cosine is at least ``threshold``.
    Codes that differ in up to seven bits always meet; at a cosine of 0.98 some four of the 64
    differ, so hardly any pair is missed. Equal vectors of a label are compared as one.
    Vectors that are null, zero or hold null or non-finite components, and rows without a label
    or an id, have no links. A shorter vector counts as followed by zeros. Rows that repeat a
    vec_id share a component.
    """
    length = vectors.agg(F.max(F.size("embedding"))).first()[0] or 1
    kind = vectors.schema["embedding"].dataType.elementType.simpleString()
    usable = vectors.where(USABLE).select("vec_id", "label", F.expr(
        f"concat(embedding, array_repeat(cast(0 as {kind}), {length} - size(embedding)))").alias("embedding"))
    groups = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("embedding").toArrow()
    if not sample.num_rows:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                              F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    columns = f"vec_id long, copies long, kind long, embedding array<{kind}>, code long"
    coded = materialise(groups.select("vec_id", "copies", F.xxhash64("label").alias("kind"), "embedding")
                        .mapInArrow(_encode(*learn_rotation(unit(_matrix(sample.column(0), sample.num_rows)))), columns),
                        "codes")
    places = F.array(*[F.expr(f"cast({t << PART} | (shiftrightunsigned(code, {t * PART}) & {(1 << PART) - 1}) as int)")
                       for t in range(TABLES)])
    large = materialise(coded.select("kind", F.explode(places).alias("place")).groupBy("kind", "place")
                        .agg(F.ceil(F.count("*") / block_rows).alias("blocks")).where("blocks > 1"), "large_cells")
    met = (coded.mapInArrow(_spread, f"{columns}, place int, home boolean").join(large, ["kind", "place"], "left")
           .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
           .withColumn("block", F.expr("pmod(xxhash64(vec_id), blocks)"))
           .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
           .withColumn("cross", F.expr("block <> other"))
           .withColumn("cell", F.xxhash64("kind", "place", F.least("block", "other"), F.greatest("block", "other"))))
    found = materialise(met.select("cell", "kind", "place", "home", "block", "cross", "code", "vec_id", "copies", "embedding")
                        .repartition("cell").sortWithinPartitions("cell")
                        .mapInArrow(_compare(threshold), "a long, b long, links long"), "vector_links")
    counts = found.where("a = b").groupBy(F.col("a").alias("first_id")).agg(F.sum("links").alias("links"))
    classes = connected_components(found.where("a <> b").select("a", "b")).withColumnRenamed("node", "first_id")
    judged = (groups.withColumnRenamed("vec_id", "first_id").join(counts, "first_id", "left")
              .join(classes, "first_id", "left"))
    same = usable.join(judged, ["label", "embedding"]).select(
        "vec_id", F.expr("coalesce(links, 0) + copies - 1").alias("n_links"),
        F.coalesce("component", "first_id").alias("component_id"))
    alone = vectors.where(f"not coalesce({USABLE}, false)").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return same.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
