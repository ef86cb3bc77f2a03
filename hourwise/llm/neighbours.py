"""Approximate nearest neighbours by inner product, with multi-index hashing.

Vectors get an extra dimension that makes all of equal length, so that the largest
inner product is the smallest angle. Learned rotations turn each vector into a binary
code whose Hamming distances follow the angles. Codes are split into substrings, each
with an index: codes within a radius agree in at least one substring up to that radius
divided by their number, so probing the indexes finds all of them. Original vectors
then put these candidates in order.

Rotations and radius are learned from a sample of at most `SAMPLE` vectors; every
vector is indexed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE = 4_000
SAMPLE_QUERIES = 200
CODE_BITS = 256
SUBSTRING_BITS = 8
# Share of true neighbours that the radius takes in on the sample.
WITHIN_RADIUS = 0.98
# Vectors and queries that one task compares at a time.
BLOCK = 8_192


def _hamming(codes: np.ndarray, code: np.ndarray) -> np.ndarray:
    return np.bitwise_count(codes ^ code).sum(axis=-1, dtype=np.int64)


@dataclass(frozen=True)
class Codes:
    """Learned rotations, the length all vectors are brought to, and the search radius."""

    rotations: np.ndarray
    length: float
    radius: int = 0

    def of(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        """Binary codes, as rows of bytes."""
        lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
        if queries:
            level = np.hstack([vectors / lengths, np.zeros_like(lengths)])
        else:
            level = np.hstack([vectors, np.sqrt(np.maximum(self.length**2 - lengths**2, 0))]) / self.length
        return np.packbits(level @ self.rotations > 0, axis=1)


def _learn_rotation(level: np.ndarray, random: np.random.Generator, rounds: int = 15) -> np.ndarray:
    """A rotation that brings vectors close to the corners of a cube (iterative quantization)."""
    rotation = np.linalg.qr(random.standard_normal((level.shape[1],) * 2))[0]
    for _ in range(rounds):
        corners = np.where(level @ rotation > 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(level.T @ corners)
        rotation = left @ right
    return rotation


def learn_codes(sample: np.ndarray, length: float, nearest: int, bits: int = CODE_BITS) -> Codes:
    """Rotations for `bits`-bit codes, and the radius that holds a sample query's `nearest` neighbours."""
    random = np.random.default_rng(20240229)
    lengths = np.linalg.norm(sample, axis=1, keepdims=True)
    level = np.hstack([sample, np.sqrt(np.maximum(length**2 - lengths**2, 0))]) / length
    parts = [_learn_rotation(level, random) for _ in range(-(-bits // level.shape[1]))]
    codes = Codes(np.hstack(parts)[:, :bits], length)
    stored, asked = codes.of(sample), codes.of(sample[:SAMPLE_QUERIES], queries=True)
    far = []
    for i, code in enumerate(asked):
        near = sample @ sample[i]
        near[i] = -np.inf
        best = np.argsort(-near)[: min(nearest, len(sample) - 1)]
        far.append(_hamming(stored[best], code))
    radius = int(np.quantile(np.concatenate(far), WITHIN_RADIUS)) if len(sample) > 1 else bits
    return Codes(codes.rotations, length, radius)


class MultiIndex:
    """Indexes over the substrings of a block of codes."""

    def __init__(self, codes: np.ndarray, radius: int):
        self._codes = codes
        self._words = np.ascontiguousarray(codes).view(np.uint64)
        self._radius = radius
        self._tables = []
        self._each = radius // codes.shape[1]
        near = np.bitwise_count(np.arange(256, dtype=np.uint8)) <= self._each
        # Where the probes of one table already reach most of its lists, indexes save nothing.
        self._probes = np.flatnonzero(near).astype(np.uint8) if near.mean() * codes.shape[1] < 0.5 else None
        if self._probes is not None:
            for column in codes.T:
                order = np.argsort(column, kind="stable")
                self._tables.append((order, np.searchsorted(column[order], np.arange(257))))

    def within(self, code: np.ndarray, least: int) -> np.ndarray:
        """Rows within the radius of `code`, or within the smallest one that gives `least` rows."""
        if self._probes is not None:
            found = []
            for (order, starts), value in zip(self._tables, code):
                found += [order[starts[v] : starts[v + 1]] for v in (self._probes ^ value).astype(np.int64)]
            rows = np.unique(np.concatenate(found))
            rows = rows[_hamming(self._words[rows], code.view(np.uint64)) <= self._radius]
            if len(rows) >= least:
                return rows
        distances = _hamming(self._words, code.view(np.uint64))
        most = self._radius
        if len(distances) > least:
            most = max(most, int(np.partition(distances, least - 1)[least - 1]))
        return np.flatnonzero(distances <= most) if len(distances) > least else np.arange(len(distances))


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, nearest: int = 20) -> DataFrame:
    """The `nearest` rows to each query row: query_id, rank from 1, vec_id and score.

    `vectors` has `vec_id` and `embedding`; `is_query` picks the queries among its rows.
    The score is the inner product in double precision; ties go to the smaller id. Rows with a
    null id or an unusable vector (see `usable`) take no part, nor do rows with the query's own id
    answer it. Every query gets as many rows as there are, up to `nearest`.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"), F.coalesce(is_query, F.lit(False)).alias("asks")
    )
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    longest, count, queries = rows.agg(F.sqrt(F.max(squares)), F.count("*"), F.count_if("asks")).first()
    result = "query_id long, vec_id long, score double"
    if not queries:
        return spark.createDataFrame([], result).select("query_id", F.lit(1).alias("rank"), "vec_id", "score")
    sample = rows.orderBy(F.xxhash64("vec_id", F.lit(1)), "vec_id").limit(SAMPLE).select("embedding").toArrow()["embedding"]
    codes = learn_codes(np.array(sample.to_pylist()), longest, nearest)

    blocks, query_blocks = -(-count // BLOCK), -(-queries // BLOCK)
    at = F.xxhash64("vec_id")
    every = lambda number: F.explode(F.sequence(F.lit(0), F.lit(number - 1)))
    stored = rows.select("vec_id", "embedding", F.pmod(at, F.lit(blocks)).cast("int").alias("block"), every(query_blocks).alias("asked"))
    asked = rows.where("asks").select("vec_id", "embedding", every(blocks).alias("block"), F.pmod(at, F.lit(query_blocks)).cast("int").alias("asked"))

    def search(stored: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if stored.num_rows and asked.num_rows:
            ids = stored["vec_id"].to_numpy()
            order = np.argsort(ids, kind="stable")
            ids = ids[order]
            vectors = stored["embedding"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)[order]
            questions = asked["embedding"].combine_chunks().flatten().to_numpy().reshape(asked.num_rows, -1)
            index = MultiIndex(codes.of(vectors), codes.radius)
            for query_id, question, code in zip(asked["vec_id"].to_pylist(), questions, codes.of(questions, queries=True)):
                near = index.within(code, nearest + 1)
                near = near[ids[near] != query_id]
                scores = (vectors[near] * question).sum(axis=1)
                best = np.lexsort((ids[near], -scores))[:nearest]
                found.append((np.full(len(best), query_id), ids[near][best], scores[best]))
        columns = map(np.concatenate, zip(*found)) if found else ([], [], [])
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["query_id", "vec_id", "score"])

    pairs = stored.groupBy("block", "asked").cogroup(asked.groupBy("block", "asked")).applyInArrow(search, result)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= nearest)
