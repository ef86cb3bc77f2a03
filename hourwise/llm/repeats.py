"""Removing word passages that occur more than once in a corpus.

A window of `window` consecutive words is repeated if the same words start at any
other place. Repeats are found by seed and extension:

1. Winnowing: each window's seed is the run of `seed` words in it with the least
   hash. Equal windows have equal seeds, and neighbouring windows mostly share one,
   so a text has few seeds, each with a stretch of windows.
2. Only seeds that occur more than once are extended. Extending a seed both ways to
   its whole stretch settles most of them: if another occurrence has the same
   stretch, all its windows are repeated. Of equal stretches one goes on.
3. Where stretches around a seed differ, as at the ends of a passage, they are
   compared window by window.

Occurrences are counted, never paired, so a passage in thousands of texts costs one
row for each. Repeated windows are joined to the longest possible passages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourwise.llm.storage import stored
from hourwise.llm.words import run_hashes, word_hashes

WINDOW = 35
SEED = 5
SPACED_WORD = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")
ROWS_AT_ONCE = 50_000


def _text_key(text: Column) -> Column:
    """Stands for a text: equal texts have one key, and so the same passages."""
    return F.xxhash64(text)


def _stretches(words: np.ndarray, window: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Seeds of a text, hashes of their stretches, and each stretch's first and last window."""
    windows = len(words) - window + 1
    if windows <= 0:
        return (np.empty(0, np.int64),) * 4
    grams = run_hashes(words, seed)
    span = window - seed + 1
    least = np.empty(windows, np.int64)
    for start in range(0, windows, 1 << 16):
        view = np.lib.stride_tricks.sliding_window_view(grams[start : start + (1 << 16) + span - 1], span)
        least[start : start + len(view)] = view.argmin(axis=1)[: windows - start] + np.arange(start, start + len(view))
    first = np.flatnonzero(np.diff(least, prepend=-1))
    last = np.append(first[1:], windows) - 1
    # A stretch has fewer windows than a window has words, so its first and last cover it all.
    content = run_hashes(words, window)
    stretch = (content[first] * np.uint64(0x9E3779B97F4A7C15)) ^ (content[last] + (last - first).astype(np.uint64))
    return grams[least[first]].view(np.int64), stretch.view(np.int64), first, last


def repeated_passages(texts: DataFrame, window: int = WINDOW, seed: int = SEED) -> DataFrame:
    """`key` and `stretches` of every text that has repeats: first and last repeated windows, by word position.

    `texts` has a `text` column and one row per occurrence of a text; null has no words.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, held = [], 0
            for i, text in enumerate(batch.column(1)):
                parts = _stretches(word_hashes(text.as_py()), window, seed)
                found.append((np.full(len(parts[0]), i), *parts))
                held += len(parts[0])
                if held >= ROWS_AT_ONCE or i == batch.num_rows - 1:
                    rows, seeds, stretches, first, last = map(np.concatenate, zip(*found))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(rows)), *map(pa.array, (seeds, stretches, first.astype(np.int32), last.astype(np.int32)))],
                        ["key", "seed", "stretch", "first", "last"],
                    )
                    found, held = [], 0

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0)
            for i, (text, stretches) in enumerate(zip(batch.column(1), batch.column(2))):
                content = run_hashes(word_hashes(text.as_py()), window).view(np.int64)
                places = np.concatenate([np.arange(s["first"], s["last"] + 1) for s in stretches.as_py()])
                for start in range(0, len(places), ROWS_AT_ONCE):
                    some = places[start : start + ROWS_AT_ONCE]
                    yield pa.RecordBatch.from_arrays(
                        [keys.take(pa.array(np.full(len(some), i))), pa.array(content[some]), pa.array(some.astype(np.int32))],
                        ["key", "content", "first"],
                    )

    keyed = texts.where(F.col("text").isNotNull()).select(_text_key(F.col("text")).alias("key"), "text")
    # Finding seeds twice costs less than keeping all of them, most of which occur once.
    seeds = keyed.mapInArrow(find, "key long, seed long, stretch long, first int, last int")
    repeated = seeds.groupBy("seed").count().where("count > 1").select("seed")
    seeds = stored(seeds.join(repeated, "seed"), "repeated-seeds")

    place = F.struct("key", "first", "last")
    kinds = stored(seeds.groupBy("seed", "stretch").agg(F.count("*").alias("times"), F.min(place).alias("place")), "stretches")
    whole = seeds.join(kinds.where("times > 1").select("seed", "stretch"), ["seed", "stretch"]).select("key", "first", "last")

    differing = kinds.groupBy("seed").count().where("count > 1").select("seed")
    partly = kinds.join(differing, "seed").select("place.*").groupBy("key").agg(F.collect_set(F.struct("first", "last")).alias("stretches"))
    # Copies of a text repeat its windows, which are then repeated indeed.
    windows = keyed.join(partly, "key").select("key", "text", "stretches").mapInArrow(compare, "key long, content long, first int")
    times = F.count("*").over(Window.partitionBy("content"))
    single = windows.withColumn("times", times).where("times > 1").select("key", "first", F.col("first").alias("last"))

    spans = F.array_sort(F.collect_set(F.struct("first", "last")))
    return whole.unionByName(single).groupBy("key").agg(spans.alias("stretches"))


def _covered(stretches: list[dict] | None, words: int, window: int) -> np.ndarray:
    steps = np.zeros(words + 1, np.int64)
    for stretch in stretches or ():
        steps[stretch["first"]] += 1
        steps[stretch["last"] + window] -= 1
    return np.cumsum(steps[:-1]) > 0


def remove_repeats(documents: DataFrame, window: int = WINDOW, seed: int = SEED, own_space: bool = False) -> DataFrame:
    """Add `n_words`, `n_removed` and `kept`: the words outside repeated passages, joined by single spaces,
    or with `own_space` each followed by the white space that follows it in the text.

    Needs `text`; keeps every row and all columns, and replaces any named like the new ones. What is
    repeated is judged on the texts as given, in any row, the same one included: of two
    copies both lose all words if they have `window` or more. Null and empty texts have none.
    """

    @F.arrow_udf("n_words long, n_removed long, kept string")
    def keep(texts: pa.Array, stretches: pa.Array) -> pa.Array:
        counts, removed, kept = [], [], []
        for text, found in zip(texts, stretches):
            data = (text.as_py() or "").encode("utf-8", "surrogatepass")
            words = SPACED_WORD.findall(data) if own_space else data.split()
            covered = _covered(found.as_py(), len(words), window)
            counts.append(len(words))
            removed.append(int(covered.sum()))
            rest = (b"" if own_space else b" ").join(compress(words, ~covered) if removed[-1] else words)
            kept.append(rest.rstrip())
        texts_kept = pa.array(kept, pa.binary()).cast(pa.string())
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), texts_kept], ["n_words", "n_removed", "kept"])

    added = ("n_words", "n_removed", "kept")
    passages = repeated_passages(documents.select("text"), window, seed)
    rows = documents.select(F.struct("*").alias("row")).withColumn("key", _text_key(F.col("row.text")))
    result = rows.join(passages, "key", "left").withColumn("result", keep(F.col("row.text"), F.col("stretches")))
    return result.select(*[F.col("row")[c].alias(c) for c in documents.columns if c not in added], "result.*")
