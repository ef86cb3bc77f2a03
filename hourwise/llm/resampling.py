"""Drawing the documents that most resemble a target set, by importance resampling.

A text's features are its runs of one to three words. Each falls into one of a fixed
number of buckets by the CRC-32 of its bytes. A bucket's gain is the logarithm of how much more
frequent it is in the target texts than in the documents; a document weighs the sum of the
gains of its features. Noise of the Gumbel distribution, fixed by a hash of the document's id,
is added, and the highest scores are drawn: this samples without replacement by weight.

Each text is scanned once for its running CRC-32, kept at the ends of words. CRCs are linear
over GF(2): the CRC of any run of words is that of the text up to its end, less that of the text
before it moved on by the run's length. Moving on is a table look-up for each byte.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hourwise.llm.encoding import text_slices
from hourwise.llm.storage import stored

MOST_WORDS = 3
BUCKETS = 10_000
PERCENT = 5
LEAST_WORDS = 20
SEED = 42

# Long texts are scanned in blocks of about this many bytes, cut between words.
BLOCK_BYTES = 1 << 20
# Every ASCII character that is no letter or digit separates words; A-Z are folded.
_NORMAL = bytes(code if code > 127 or chr(code).isalnum() else 32 for code in range(256)).lower()
_WORD = re.compile(rb" [^ ]+")
_SPACE = np.uint32(crc32(b" "))
# Tables for one digit of a length, written in base 64.
_DIGIT_BITS = 6


def _look_up(tables: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Apply linear maps, given as tables by the value's four bytes, to 32-bit values."""
    byte = values.astype("<u4").view(np.uint8).reshape(*values.shape, 4)
    return np.bitwise_xor.reduce([tables[..., place, :][..., byte[..., place]] for place in range(4)])


def _moves() -> np.ndarray:
    """For each digit and its place: how a CRC changes when that many zero bytes follow."""
    ones = np.uint32(crc32(b"\0"))
    single = np.array([[crc32(b"\0", byte << 8 * place) for byte in range(256)] for place in range(4)], np.uint32) ^ ones
    unit = np.array([[byte << 8 * place for byte in range(256)] for place in range(4)], np.uint32)
    places = []
    for _ in range(5):
        digits = [unit]
        for _ in range(1 << _DIGIT_BITS):
            digits.append(_look_up(single, digits[-1]))
        places.append(digits[:-1])
        single = digits[-1]
    return np.array(places)


_MOVES = _moves()


def moved_on(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What the CRC of a text adds to that of the text with so many bytes after it."""
    for place in range(len(_MOVES)):
        digit = lengths >> _DIGIT_BITS * place & (1 << _DIGIT_BITS) - 1
        some = np.flatnonzero(digit)
        if len(some) == 0:
            if not (lengths >> _DIGIT_BITS * place).any():
                break
            continue
        byte = crcs[some].astype("<u4").view(np.uint8).reshape(-1, 4)
        tables, by = _MOVES[place], digit[some]
        crcs = crcs.copy()
        crcs[some] = tables[by, 0, byte[:, 0]] ^ tables[by, 1, byte[:, 1]] ^ tables[by, 2, byte[:, 2]] ^ tables[by, 3, byte[:, 3]]
    return crcs


def _blocks(data: bytes) -> Iterator[bytes]:
    start = 0
    while len(data) - start > BLOCK_BYTES:
        cut = data.rfind(b" ", start + 1, start + BLOCK_BYTES)
        if cut < 0:
            cut = data.find(b" ", start + BLOCK_BYTES)
            if cut < 0:
                break
        yield data[start:cut]
        start = cut
    yield data[start:]


def run_crcs(text: str | None, most_words: int = MOST_WORDS) -> Iterator[np.ndarray]:
    """CRC-32 of every run of 1 to `most_words` words joined by one space, repeats included.

    The first array is that of a text's single words; longer texts give several rounds of arrays.
    """
    tail: list[bytes] = []
    for block in _blocks(b" " + (text or "").encode("utf-8", "surrogatepass").translate(_NORMAL)):
        words = tail + _WORD.findall(block)
        ends = np.fromiter(accumulate(words, lambda crc, word: crc32(word, crc), initial=0), np.uint32, len(words) + 1)
        at = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        before = moved_on(ends[:-1], np.ones(len(words), np.int64)) ^ _SPACE
        starts = np.concatenate(([0], at))[:-1] + 1
        for size in range(1, most_words + 1):
            first = max(0, len(tail) - size + 1)
            run_ends, run_starts = slice(first + size - 1, None), slice(first, max(first, len(words) - size + 1))
            yield ends[1:][run_ends] ^ moved_on(before[run_starts], at[run_ends] - starts[run_starts])
        tail = words[len(words) - min(len(words), most_words - 1) :]


def _texts(column: pa.Array) -> Iterator[str | None]:
    for some in text_slices(column):
        yield from some.to_pylist()


def bucket_counts(texts: DataFrame, text_column: str = "text", buckets: int = BUCKETS, most_words: int = MOST_WORDS) -> np.ndarray:
    """How many features of all texts fall into each bucket. One row a bucket and task is shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in _texts(batch.column(0)):
                for crcs in run_crcs(text, most_words):
                    found += np.bincount(crcs % np.uint32(buckets), minlength=buckets)
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(found[some])], ["bucket", "features"])

    counted = texts.select(F.col(text_column).alias("text")).mapInArrow(count, "bucket long, features long")
    totals = np.zeros(buckets, np.int64)
    for bucket, features in counted.groupBy("bucket").agg(F.sum("features")).collect():  # at most `buckets` rows
        totals[bucket] = features
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of each bucket's frequency in the target over that in the source, smoothed by one."""
    buckets, all_source, all_target = len(source), int(source.sum()), int(target.sum())
    pairs = zip(source.tolist(), target.tolist(), strict=True)
    return np.array(
        [math.floor(1000 * math.log((t + 1) * (all_source + buckets) / ((s + 1) * (all_target + buckets)))) for s, t in pairs], np.int64
    )


def gumbel_noise(key: Column, seed: int = SEED) -> Column:
    """1000 times a Gumbel variable that a hash of the seed and `key` fixes, as a whole number."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def ranked(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Add `place`, each row's number from 1 in the order of all rows.

    Rows are dealt by ranges of the order, so that no task sorts more than a share of them, and
    written; a range's places follow from the sizes of those before it.
    """
    in_range = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    dealt = stored(dealt.select("*", F.spark_partition_id().alias("_range"), in_range.alias("_in_range")), "ranked")
    # One row for each partition.
    sizes = dealt.groupBy("_range").count()
    before = sizes.select(
        "_range", (F.sum("count").over(Window.partitionBy(F.lit(0)).orderBy("_range")) - F.col("count")).alias("_before")
    )
    place = (F.col("_before") + F.col("_in_range") + 1).alias("place")
    return dealt.join(F.broadcast(before), "_range").select(*rows.columns, place)


def resample(
    documents: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    least_words: int = LEAST_WORDS,
    buckets: int = BUCKETS,
    most_words: int = MOST_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Every document's `n_features`, `weight`, `score` and, if it is drawn, `rank` from 1.

    Both tables need `text`, the documents `doc_id` too; other columns are left out. Of the documents
    with `least_words` or more, `percent` in a hundred are drawn, the highest scores first and ties by
    smaller id. Null and empty texts have no features and weight 0. Without documents there are no rows;
    without target texts all buckets count as equally rare there. Rows that repeat an id have the same noise.
    """
    gains = bucket_gains(bucket_counts(documents, "text", buckets, most_words), bucket_counts(target, "text", buckets, most_words))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in _texts(batch.column(1)):
                words = features = weight = 0
                for i, crcs in enumerate(run_crcs(text, most_words)):
                    words += len(crcs) if i % most_words == 0 else 0
                    features += len(crcs)
                    weight += int(gains[crcs % np.uint32(buckets)].sum())
                rows.append((words, features, weight))
            found = np.array(rows, np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(found[:, i]) for i in range(3))], ["doc_id", "words", "n_features", "weight"]
            )

    weighed = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        weigh, "doc_id long, words long, n_features long, weight long"
    )
    score = (F.col("weight") + gumbel_noise(F.col("doc_id"), seed)).alias("score")
    opened = (F.col("words") >= least_words).alias("_open")
    # Written first, as finding the ranges for ranking reads it as well.
    scored = stored(weighed.select("doc_id", "n_features", "weight", score, opened), "weighed")
    places = ranked(scored, [F.desc("_open"), F.desc("score"), F.asc("doc_id"), F.asc("weight"), F.asc("n_features")])
    drawn = percent * places.where("_open").count() // 100
    rank = F.when(F.col("_open") & (F.col("place") <= drawn), F.col("place"))
    return places.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
