"""How the sources of each language differ in their words.

A language keeps the terms that enough of its documents use. Every source gives each kept
term a share of its words, smoothed so that absent terms have one too. Two sources diverge by the
sum over all kept terms of (p - q)^2 / (p + q), and a source's marked terms are those whose share is
furthest above the language's. All shares are whole billionths, so results are exact.

A source is a sorted array of term numbers with their counts, cut into slices of the
language's terms. The task of a pair of sources finds the shorter array's terms in the longer one, prices
the terms both have, those that only one has either way, and, by their number alone, those neither has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hourwise.llm.encoding import text_slices
from hourwise.llm.storage import stored

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
UNIT = 1_000_000_000

# Terms in one slice of a language, and sources whose arrays one task holds (twice as many for two blocks).
SLICE_TERMS = 8_192
BLOCK_SOURCES = 64
# Bytes of text whose words are counted together.
TEXT_BYTES = 8 << 20

# Every ASCII character that is no letter separates terms; A-Z are folded.
_LETTERS = bytes(code if code > 127 or chr(code).isalpha() else 32 for code in range(256)).lower()
COUNTS = "lang string, source string, term string, count long, docs long"
PAIRS = "lang string, one string, other string, value long, seen long, absent long, kept long"


def _distinct(*columns: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct rows of small non-negative numbers, and how often each occurs."""
    sizes = [int(column.max(initial=0)) + 1 for column in columns]
    keys, counts = np.unique(np.ravel_multi_index(columns, sizes), return_counts=True)
    return list(np.unravel_index(keys, sizes)), counts


def _count_slice(texts: pa.Array, groups: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Per group and term of some texts: group, term, occurrences and documents."""
    encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
    codes = np.frombuffer(b"\n".join(encoded).translate(_LETTERS), np.uint8)
    inside = np.zeros(len(codes) + 2, bool)
    inside[1:-1] = codes != 32
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    begins = np.cumsum([0, *(len(text) + 1 for text in encoded)])[:-1]
    docs = np.searchsorted(begins, starts, "right") - 1
    offsets = np.concatenate(([0], np.cumsum(ends - starts)))
    letters = codes[inside[1:-1]]
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters)])
    coded = words.dictionary_encode()
    terms = coded.indices.to_numpy().astype(np.int64)
    (doc, term), times = _distinct(docs, terms)
    order = np.lexsort((term, groups[doc]))
    doc, term, times = doc[order], term[order], times[order]
    first = np.flatnonzero((np.diff(term, prepend=-1) != 0) | (np.diff(groups[doc], prepend=-1) != 0))
    if not len(first):
        return np.empty(0, np.int64), coded.dictionary, np.empty(0, np.int64), np.empty(0, np.int64)
    return groups[doc[first]], coded.dictionary.take(pa.array(term[first])), np.add.reduceat(times, first), np.diff(first, append=len(doc))


def term_counts(documents: DataFrame) -> DataFrame:
    """Per language, source and term: `count` of its occurrences and `docs`, the documents with it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named = list(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()))
            numbers = {name: i for i, name in enumerate(dict.fromkeys(named))}
            names = [pa.array(column, pa.string()) for column in zip(*numbers)] or [pa.array([], pa.string())] * 2
            groups, at = np.array([numbers[name] for name in named], np.int64), 0
            for some in text_slices(batch.column(0), TEXT_BYTES):
                group, terms, counts, docs = _count_slice(some, groups[at : at + len(some)])
                at += len(some)
                if len(group):
                    group = pa.array(group)
                    columns = [names[0].take(group), names[1].take(group), terms.cast(pa.string()), pa.array(counts), pa.array(docs)]
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "count", "docs"])

    counted = documents.select("text", "lang", "source").mapInArrow(count, COUNTS)
    return counted.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def share(counts: np.ndarray, size: int) -> np.ndarray:
    """1 + floor(10^9 * counts / size), three digits at a time so that nothing overflows."""
    whole, rest = np.zeros_like(counts), counts
    for _ in range(3):
        whole, rest = whole * 1000 + rest * 1000 // size, rest * 1000 % size
    return whole + 1


def price(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _share(count: Column, size: Column) -> Column:
    """As `share`, for columns."""
    return F.call_function("div", (count + 2).cast("decimal(28,0)") * F.lit(UNIT), size) + 1


def merge_pair(one: tuple, other: tuple) -> tuple[int, int]:
    """Price of the terms that either of two sources has in a slice, and their number.

    Each source is (term numbers in order, their shares, the share of an absent term).
    """
    if len(one[0]) > len(other[0]):
        one, other = other, one
    (few, few_shares, few_absent), (many, many_shares, many_absent) = one, other
    at = np.searchsorted(many, few)
    both = at < len(many)
    both[both] = many[at[both]] == few[both]
    at = at[both]
    value = price(few_shares[both], many_shares[at]).sum() + price(few_shares[~both], many_absent).sum()
    value += price(few_absent, many_shares).sum() - price(few_absent, many_shares[at]).sum()
    return int(value), len(few) + len(many) - len(at)


def _price_pairs(table: pa.Table) -> pa.Table:
    """All pairs of the sources in two blocks (or within one), over one slice of a language's terms."""
    rows = []
    for row in table.select(["source", "block", "size", "kept"]).to_pylist():
        size = max(1, row["size"])
        rows.append((row["source"], row["block"], size, int(share(np.array([2]), size)[0]), row["kept"]))
    arrays = []
    for i, (_, _, size, absent, _) in enumerate(rows):
        terms = table.column("terms")[i].values
        numbers, counts = (terms.field(j).to_numpy() for j in range(2))
        arrays.append((numbers, share(counts + 2, size), np.int64(absent)))
    key = table.select(["lang", "low", "high"]).slice(0, 1).to_pylist()[0]
    found = []
    for i, (source, block, _, absent, kept) in enumerate(rows):
        for j, (partner, other_block, _, other_absent, _) in enumerate(rows):
            if source < partner and {block, other_block} == {key["low"], key["high"]}:
                value, seen = merge_pair(arrays[i], arrays[j])
                found.append((key["lang"], source, partner, value, seen, int(price(absent, other_absent)), kept))
    names = [field.split()[0] for field in PAIRS.split(", ")]
    kinds = [pa.string()] * 3 + [pa.int64()] * 4
    return pa.table([pa.array([row[i] for row in found], kind) for i, kind in enumerate(kinds)], names)


def audit_sources(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Per language and source: its divergence from every other source (`part` pair), and its marked terms (`part` term).

    `item` is the other source or the term, `value` the divergence and `rank` its place, from 1. Needs `text`, `lang`
    and `source`; null counts as empty in each, and other columns are left out. A source without kept terms is
    compared like any other; a language without kept terms has divergences of 0. No documents give no rows.
    """
    rows = documents.select(*[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("text", "lang", "source")])
    of_term = Window.partitionBy("lang", "term")
    counted = term_counts(rows).select(
        "*",
        F.sum("docs").over(of_term).alias("lang_docs"),
        F.sum("count").over(of_term).alias("lang_count"),
        (F.min("source").over(of_term) == F.col("source")).cast("long").alias("once"),
    )
    kept = stored(counted.where(F.col("lang_docs") >= least_documents).drop("docs", "lang_docs"), "kept-terms")
    # From here on there is one row for each source.
    words = kept.groupBy("lang", "source").agg(F.sum("count").alias("words"), F.sum("once").alias("once"))
    of_lang = Window.partitionBy("lang")
    kept_terms = F.coalesce(F.sum("once").over(of_lang), F.lit(0))
    groups = stored(
        rows.select("lang", "source").distinct().join(words, ["lang", "source"], "left").select(
            "lang",
            "source",
            kept_terms.alias("kept"),
            (F.coalesce("words", F.lit(0)) + 2 * kept_terms).alias("size"),
            (F.coalesce(F.sum("words").over(of_lang), F.lit(0)) + 2 * kept_terms).alias("lang_size"),
            F.floor((F.row_number().over(of_lang.orderBy("source")) - 1) / BLOCK_SOURCES).alias("block"),
            F.floor((F.count("*").over(of_lang) - 1) / BLOCK_SOURCES).alias("last_block"),
            F.greatest(F.lit(1), F.ceil(kept_terms / SLICE_TERMS)).alias("slices"),
        ),
        "sources",
    )
    known = kept.join(groups, ["lang", "source"])

    p, q = _share(F.col("count"), F.col("size")), _share(F.col("lang_count"), F.col("lang_size"))
    above = known.select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q")).where("p > q")
    value = F.call_function("div", (F.col("p") - F.col("q")) * (F.col("p") - F.col("q")), F.col("p") + F.col("q"))
    terms = above.select("lang", "source", F.lit("term").alias("part"), "item", value.alias("value"))

    # Each source has a row in every slice, also where it has none of the terms.
    cells = groups.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("slice"))
    placed = known.withColumn("slice", F.pmod(F.xxhash64("term"), F.col("slices"))).select(*cells.columns, "term", "count")
    numbered = placed.unionByName(cells, allowMissingColumns=True).withColumn(
        "number", F.dense_rank().over(Window.partitionBy("lang", "slice").orderBy("term"))
    )
    term = F.when(F.col("term").isNotNull(), F.struct("number", "count"))
    arrays = numbered.groupBy("lang", "slice", "source").agg(
        *[F.first(name).alias(name) for name in ("block", "last_block", "size", "kept")], F.sort_array(F.collect_list(term)).alias("terms")
    )
    # A source meets each block of sources once: its own and all others.
    partner = F.explode(F.sequence(F.lit(0).cast("long"), F.col("last_block"))).alias("partner")
    dealt = arrays.select("*", partner).select(
        "*", F.least("block", "partner").alias("low"), F.greatest("block", "partner").alias("high")
    )
    priced = dealt.groupBy("lang", "slice", "low", "high").applyInArrow(_price_pairs, PAIRS)
    both = priced.groupBy("lang", "one", "other").agg(
        (F.sum("value") + (F.max("kept") - F.sum("seen")) * F.max("absent")).alias("value")
    )
    ways = F.explode(
        F.array(*[F.struct(F.col(a).alias("source"), F.col(b).alias("item")) for a, b in (("one", "other"), ("other", "one"))])
    ).alias("way")
    pairs = both.select("lang", ways, "value").select("lang", "way.source", F.lit("pair").alias("part"), "way.item", "value")

    ranked = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(ranked).alias("rank")
    top = terms.select("*", rank).where(F.col("rank") <= top_terms)
    return top.unionByName(pairs.select("*", rank))
