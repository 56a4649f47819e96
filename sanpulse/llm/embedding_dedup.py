"""Near-duplicate vectors by p-stable hashing.

Vectors are scaled to length one and projected on random normal directions. A
projection, shifted and cut into steps of fixed width, is a number that close
vectors are likely to share; twelve of them make the key of one table. Vectors
that share a key in any table are compared exactly, by cosine in double
precision.

Tasks count links and return one row per vector that they have seen, never
pairs. A bucket that outgrows one task is dealt into chunks, and every two
chunks are compared in a task of their own, so no bucket is capped. A pair that
meets in several tables counts in the first of them only.

With 20 tables, a pair at cosine 0.95 is found with a chance of 0.98, closer
pairs more often.

Defined results for odd input: vectors that are null, empty, zero, or hold null
or non-finite components link with nothing; vectors of different lengths are
never compared; rows that repeat an id are rows of their own, but are not
counted as each other's links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanpulse.llm.common import python_ready, read_table, written
from sanpulse.llm.graph import components, local_roots

LEAST_COSINE = 0.95
TABLES = 20
HASHES_PER_TABLE = 12
STEP = 2.0
CHUNK_ROWS = 4096
SMALL_GROUP = 48


def projections(dimension: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Directions, shifts and mixing factors, the same in every task."""
    random = np.random.default_rng(dimension)
    n = TABLES * HASHES_PER_TABLE
    return random.standard_normal((dimension, n)), random.uniform(0, STEP, n), random.integers(1, 1 << 62, n) * 2 + 1


def table_keys(vectors: np.ndarray) -> np.ndarray:
    """One key per vector and table."""
    directions, shifts, factors = projections(vectors.shape[1])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    steps = np.floor((unit @ directions + shifts) / STEP).astype(np.int64)
    with np.errstate(over="ignore"):
        mixed = ((steps + 1_000_003) * factors).reshape(len(vectors), TABLES, HASHES_PER_TABLE).sum(axis=2)
        mixed ^= (mixed.view(np.uint64) >> np.uint64(29)).view(np.int64)
        return mixed * np.int64(0x5851F42D4C957F2D) + np.arange(TABLES) + vectors.shape[1]


def close_pairs(group: np.ndarray, side: np.ndarray, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of pairs that reach the cosine, for rows sorted by group; side tells apart two chunks (0 and 1), or all rows have side 2."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]]) if len(group) else np.zeros(0, int)
    sizes = np.diff(np.r_[starts, len(group)])
    ends = np.repeat(starts + sizes, sizes)
    at = np.flatnonzero(np.repeat((sizes > 1) & (sizes <= SMALL_GROUP), sizes))
    step = 1
    while len(at):
        at = at[at + step < ends[at]]
        for part in np.array_split(at, len(at) // 50_000 + 1):
            both = (side[part] == 2) | (side[part] != side[part + step])
            part = part[both & (np.einsum("ij,ij->i", unit[part], unit[part + step]) >= LEAST_COSINE)]
            yield part, part + step
        step += 1
    for start, size in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP]):
        for a in range(start, start + size, 1024):
            for b in range(a, start + size, 1024):
                i, j = np.nonzero(unit[a : min(a + 1024, start + size)] @ unit[b : min(b + 1024, start + size)].T >= LEAST_COSINE)
                i, j = i + a, j + b
                wanted = (i < j) & ((side[i] == 2) | (side[i] != side[j]))
                yield i[wanted], j[wanted]


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch["embedding"]
        flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        lengths = np.diff(lists.offsets.to_numpy())
        begins = np.cumsum(lengths) - lengths
        for dimension in np.unique(lengths):
            rows = np.flatnonzero(lengths == dimension)
            vectors = flat[begins[rows][:, None] + np.arange(dimension)]
            keys = table_keys(vectors)
            binary = lambda matrix: pa.array([row.tobytes() for row in matrix], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch["row"].take(pa.array(rows)), batch["vec_id"].take(pa.array(rows)), binary(vectors), binary(keys), pa.array(list(keys), pa.list_(pa.int64()))],
                ["row", "vec_id", "vector", "codes", "keys"],
            )


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (met := list(batches)):
        return
    table = pa.Table.from_batches(met).combine_chunks()
    for dimension in np.unique(table["size"].to_numpy()):
        part = table.filter(pc.equal(table["size"], int(dimension)))
        columns = {name: part[name].to_numpy() for name in ("key", "low", "high", "chunk", "row")}
        order = np.lexsort((columns["row"], columns["high"], columns["low"], columns["key"]))
        key, low, high, chunk, row = (columns[name][order] for name in ("key", "low", "high", "chunk", "row"))
        nulls = part["vec_id"].is_null().to_numpy()[order]
        ids = part["vec_id"].fill_null(0).to_numpy()[order]
        as_matrix = lambda name, kind: np.frombuffer(b"".join(part[name].to_pylist()), kind).reshape(len(order), -1)[order]
        codes = as_matrix("codes", np.int64)
        group = np.cumsum(np.r_[True, (key[1:] != key[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])]) if len(key) else key
        side = np.where(low == high, 2, (chunk == high).astype(int))
        nodes, own = np.unique(row, return_inverse=True)
        counts, root = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
        for i, j in close_pairs(group, side, as_matrix("vector", np.float64)):
            root = local_roots(len(nodes), own[i], own[j], root)
            for at in range(0, len(i), 100_000):
                a, b = i[at : at + 100_000], j[at : at + 100_000]
                first = np.argmax(codes[a] == codes[b], axis=1)
                new = (codes[a, first] == key[a]) & ((ids[a] != ids[b]) | nulls[a] | nulls[b])
                counts += np.bincount(own[a[new]], minlength=len(nodes)) + np.bincount(own[b[new]], minlength=len(nodes))
        told = np.flatnonzero((counts > 0) | (root != np.arange(len(nodes))))
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (nodes[told], nodes[root[told]], counts[told])], ["a", "b", "n"])


def near_vectors(embeddings: DataFrame) -> DataFrame:
    """One row per input row: vec_id, n_links, component_id (the smallest id reachable over links) and kept."""
    python_ready(embeddings.sparkSession)
    stored = written(embeddings.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")), "vectors")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = stored.filter(F.col("embedding").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    hashed = written(usable.mapInArrow(_hashed, "row long, vec_id long, vector binary, codes binary, keys array<long>"), "hashed")
    members = hashed.select("row", F.explode("keys").alias("key"))
    sizes = members.groupBy("key").count().filter("count > 1").select("key", F.ceil(F.col("count") / CHUNK_ROWS).cast("int").alias("chunks"))
    dealt = members.join(sizes, "key").withColumn("chunk", F.expr("cast(pmod(xxhash64(row), chunks) as int)")).withColumn("other", F.explode(F.expr("sequence(0, chunks - 1)")))
    dealt = dealt.select("key", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"), "chunk", "row")
    dealt = dealt.join(hashed.select("row", "vec_id", "vector", "codes", F.octet_length("vector").alias("size")), "row").select("key", "low", "high", "chunk", "row", "vec_id", "vector", "codes", "size")
    found = written(dealt.repartition("key", "low", "high").mapInArrow(_counted, "a long, b long, n long"), "found")
    groups = stored.select("row", "vec_id").join(components(found.select("a", "b")).withColumnRenamed("node", "row"), "row", "left").withColumn("component", F.coalesce("component", "row"))
    smallest = groups.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    links = found.groupBy(F.col("a").alias("row")).agg(F.sum("n").alias("n_links"))
    return (
        groups.join(smallest, "component")
        .join(links, "row", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every vector."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))
