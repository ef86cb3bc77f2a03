"""Groups of near-duplicate documents: an exact Jaccard join on word shingles.

Two documents link when the share of their shingles they have in common is at least a
threshold; a group is everything that links reach. The join is size-aware:

* Shingles have one order for all sets, the most common last. Sets that link share a shingle
  among the first of each, so only these few are joined on.
* Small sets meet on pairs of first shingles, which are far rarer than single ones. Large
  sets, which would have too many pairs, are looked up in the lists of single
  shingles. The boundary is where the estimated cost of both is least.
* Texts with equal sets are one set from the start. A set is first compared with one
  central member of its lists; only sets that are not known to be in one group by then
  are paired. So a large group of copies doesn't make all pairs.

Pairs are sifted by small sketches that bound how much two sets can share. Every link is checked on whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourwise.llm.storage import stored
from hourwise.llm.words import run_hashes, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = (3, 4)
# Shingles that are ordered last for being common; each takes 9 bytes in every task.
MOST_COMMON = 4_000_000
# Sets of one neighbourhood that are compared together, and bytes of sets in one task's share.
TOGETHER = 512
SKETCH_NUMBERS = 16
SHARE_BYTES = 16 << 20

_PAIR_SALT = np.uint64(0xA0761D6478BD642F)


def shingles(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Distinct shingles of a text as sorted hashes; a shorter text is one shingle, an empty or null one none."""
    hashes = word_hashes(text, lower=True)
    return np.unique(run_hashes(hashes, min(words, len(hashes)))) if len(hashes) else hashes


def sketch(elements: np.ndarray) -> np.ndarray:
    """For each of 1024 classes of shingles, whether the set has an odd number of them, as 64-bit numbers.

    Sets differ in at least as many shingles as their sketches do in bits.
    """
    odd = np.bincount((elements % np.uint64(64 * SKETCH_NUMBERS)).astype(np.int64), minlength=64 * SKETCH_NUMBERS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def set_number(elements: np.ndarray) -> int:
    """Stands for a set: equal sets have equal numbers."""
    return int(run_hashes(np.append(elements, np.uint64(len(elements))), len(elements) + 1).view(np.int64)[0])


def least_overlap(size: int | np.ndarray, similarity: tuple[int, int]) -> int | np.ndarray:
    """How much a set must share with any set it links with."""
    return -(-size * similarity[0] // similarity[1])


def _survey(texts: DataFrame, words: int) -> DataFrame:
    """One row per text with its set's size and number. Each batch's first row also has the shingles that
    several of its sets share, with how many do."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text.as_py(), words) for text in batch.column(2)]
            numbers = [set_number(elements) if len(elements) else None for elements in sets]
            own = {number: elements for number, elements in zip(numbers, sets) if number is not None}
            together = np.concatenate([np.empty(0, np.uint64), *own.values()])
            together.sort()
            # Only shingles of several sets are looked at further; most are in one.
            again, more = np.unique(together[1:][together[1:] == together[:-1]], return_counts=True)
            shared, often = again.view(np.int64), (more + 1).astype(np.int32)
            del own, together
            nothing = [None] * (len(sets) - 1)
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[:2],
                    pa.array([len(elements) for elements in sets], pa.int64()),
                    pa.array(numbers, pa.int64()),
                    pa.array([sketch(elements) for elements in sets], pa.list_(pa.int64())),
                    pa.array([shared, *nothing], pa.list_(pa.int64())),
                    pa.array([often, *nothing], pa.list_(pa.int32())),
                ],
                ["doc_id", "text_key", "size", "node", "sketch", "shared", "times"],
            )

    return texts.mapInArrow(read, "doc_id long, text_key long, size long, node long, sketch array<long>, shared array<long>, times array<int>")


def common_shingles(survey: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The most common shingles, at most `most` of them: sorted hashes, and how common each is as a power of two."""
    counts = survey.where("shared is not null").select(F.explode(F.arrays_zip("shared", "times")).alias("one")).select("one.*")
    counts = stored(counts.groupBy("shared").agg(F.sum("times").alias("times")), "common-shingles")
    level, taken = 1 << 62, 0
    for row in counts.groupBy(F.floor(F.log2("times")).cast("int").alias("level")).count().orderBy(F.desc("level")).collect():
        taken += row["count"]
        if taken > most:
            break
        level = 1 << row.level
    common = counts.where(F.col("times") >= level).select("shared", F.floor(F.log2("times")).cast("byte").alias("level")).toArrow()
    hashes, levels = common["shared"].to_numpy().view(np.uint64), common["level"].to_numpy()
    order = np.argsort(hashes)
    return hashes[order], levels[order]


def small_boundary(sizes: dict[int, int], list_length: float, similarity: tuple[int, int]) -> int:
    """Largest size for which pairs of first shingles cost less than lists of single ones.

    A set costs a row for each pair or shingle it is joined on, and for the latter also
    what its lists hold on average.
    """
    best, boundary, saved = 0.0, 0, 0.0
    for size in sorted(sizes):
        first = size - least_overlap(size, similarity) + 1
        saved += sizes[size] * (first * (1 + list_length) - (first + 1) * first / 2)
        if size > 2 and saved > best:
            best, boundary = saved, size
    return boundary


def in_order(elements: np.ndarray, common: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """A set's shingles in the order that holds for all sets: rare ones first, then by how common they are."""
    hashes, levels = common
    if not len(hashes):
        return elements
    # Both are sorted, so a set is looked up in the common ones, not the other way round.
    at = np.searchsorted(hashes, elements) % len(hashes)
    return elements[np.argsort(np.where(hashes[at] == elements, levels[at], 0), kind="stable")]


def _keys(elements: np.ndarray, common: tuple[np.ndarray, np.ndarray], boundary: int, similarity: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """What a set is joined on, and how many of its shingles come before each."""
    size = len(elements)
    first = size - least_overlap(size, similarity) + 1
    ordered = in_order(elements, common)
    keys, places = [], []
    if size > boundary or least_overlap(boundary + 1, similarity) <= size:
        keys.append(ordered[:first])
        places.append(np.arange(min(first, size)))
    if size <= boundary and size > 1:
        one, other = np.triu_indices(min(first + 1, size), 1)
        keys.append((ordered[one] * _PAIR_SALT) ^ (ordered[other] + _PAIR_SALT))
        places.append(np.zeros(len(one), np.int64))
    if not keys:
        return np.empty(0, np.int64), np.empty(0, np.int32)
    return np.concatenate(keys).view(np.int64), np.concatenate(places).astype(np.int32)


def _postings(texts: DataFrame, common: tuple[np.ndarray, np.ndarray], boundary: int, words: int, similarity: tuple[int, int]) -> DataFrame:
    """`key` and `node` of all lists; `shape` has the key's place in the set and, in its lower half, the set's size."""
    sent = texts.sparkSession.sparkContext.broadcast(common)  # at most `MOST_COMMON` numbers

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, rows, held = set(), [], 0
            for i, text in enumerate(batch.column(0)):
                elements = shingles(text.as_py(), words)
                node = set_number(elements) if len(elements) else None
                if node is not None and node not in seen:
                    seen.add(node)
                    keys, places = _keys(elements, sent.value, boundary, similarity)
                    rows.append((keys, np.full(len(keys), node), (places.astype(np.int64) << 32) + len(elements)))
                    held += len(keys)
                if rows and (held >= 200_000 or i == batch.num_rows - 1):
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows)], ["key", "node", "shape"])
                    rows, held = [], 0

    return texts.select("text").mapInArrow(read, "key long, node long, shape long")


def _can_link(a: Column, b: Column, similarity: tuple[int, int]) -> Column:
    """Whether sizes and the places of a first common shingle still allow for a link."""
    share, whole = similarity
    needed = F.ceil((a["size"] + b["size"]) * share / (share + whole))
    return F.least(a["size"] - a["place"], b["size"] - b["place"]) >= needed


def _elements(texts: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """`node`, `home` and `elements` of every row of `wanted`, from one of the texts with that set."""

    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                some = batch.slice(i, 500)
                sets = [shingles(text.as_py(), words) for text in some.column(2)]
                right = pa.array([set_number(s) == node for s, node in zip(sets, some.column(0).to_pylist())], pa.bool_())
                lists = pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([some.column(0), some.column(1), lists], ["node", "home", "elements"]).filter(right)

    named = texts.join(wanted.where("doc_id is not null").select("doc_id", "node", "home"), "doc_id").select("node", "home", "text")
    # Sets whose rows all lack an id are found by their text.
    without = texts.where("doc_id is null").dropDuplicates(["text_key"])
    without = without.join(wanted.where("doc_id is null").select("text_key", "node", "home"), "text_key").select("node", "home", "text")
    return named.unionByName(without).mapInArrow(elements, "node long, home long, elements array<long>")


def _sift(pairs: DataFrame, members: DataFrame, similarity: tuple[int, int]) -> DataFrame:
    """Those of `pairs` (a, b) whose sizes and sketches still allow for a link."""
    one, other = (members.select(F.col("node").alias(n), F.struct("size", "sketch").alias(f"of_{n}")) for n in "ab")
    differ = [F.bit_count(F.col("of_a.sketch")[i].bitwiseXOR(F.col("of_b.sketch")[i])) for i in range(SKETCH_NUMBERS)]
    share, whole = similarity
    possible = (F.col("of_a.size") + F.col("of_b.size")) * (whole - share) >= sum(differ) * (whole + share)
    return pairs.join(one, "a").join(other, "b").where(possible).select("a", "b")


def _linked(pairs: DataFrame, members: DataFrame, texts: DataFrame, words: int, similarity: tuple[int, int]) -> DataFrame:
    """Those of `pairs` (a, b) that link, judged on whole sets.

    `members` has each node's `home`, the neighbourhood it belongs to. Pairs between parts of
    two neighbourhoods are judged together, so a set travels once for many pairs.
    """
    pairs = stored(_sift(pairs, members, similarity), "possible")
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = stored(_elements(texts, members.join(nodes, "node"), words), "elements")
    crowds = sets.groupBy("home").agg(F.count("*").alias("crowd"), F.sum(F.size("elements")).alias("held"))
    placed = sets.select("node", "home").join(crowds, "home")
    part = F.pmod(F.xxhash64("node"), F.ceil(F.col("crowd") / TOGETHER))
    placed = placed.select("node", F.xxhash64("home", part).alias("part"))
    total = sets.agg(F.sum(F.size("elements"))).first()[0] or 0
    shares = max(8, 16 * total // SHARE_BYTES)
    one, other = (placed.select(F.col("node").alias(n), F.col("part").alias(f"{n}_part")) for n in "ab")
    dealt = pairs.join(one, "a").join(other, "b")
    cell = F.xxhash64(F.least("a_part", "b_part"), F.greatest("a_part", "b_part"))
    dealt = stored(dealt.select("a", "b", F.pmod(cell, F.lit(shares)).alias("share")), "pairs")
    needed = dealt.select(F.col("share").alias("part"), F.explode(F.array("a", "b")).alias("node")).distinct().join(sets.select("node", "elements"), "node")

    def judge(pairs: pa.Table, sets: pa.Table) -> pa.Table:
        elements = sets["elements"].combine_chunks()
        flat, ends = elements.values.to_numpy(), elements.offsets.to_numpy()
        at = {node: flat[a:b] for node, a, b in zip(sets["node"].to_pylist(), ends[:-1], ends[1:])}
        linked = []
        for a, b in zip(pairs["a"].to_pylist(), pairs["b"].to_pylist()):
            one, other = at[a], at[b]
            both = np.concatenate([one, other])
            both.sort()
            common = int(np.count_nonzero(both[1:] == both[:-1]))
            linked.append(similarity[1] * common >= similarity[0] * (len(both) - common))
        return pairs.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return dealt.groupBy("share").cogroup(needed.groupBy("part")).applyInArrow(judge, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """`node` and `group`, the least node that links reach, for every node in `links` (a, b).

    Each round gives every node the least group among its own and its neighbours', then
    that group's own group, so long chains shrink by more than half each time.
    """
    both = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    groups = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("group"))
    while True:
        groups = stored(groups, "groups")
        named = groups.select(F.col("node").alias("b"), F.col("group").alias("near"))
        nearest = both.join(named, "b").groupBy(F.col("a").alias("node")).agg(F.min("near").alias("near"))
        closer = groups.join(nearest, "node").select("node", F.least("group", "near").alias("group"), F.col("group").alias("before"))
        further = closer.select(F.col("node").alias("group"), F.col("group").alias("next"))
        closer = stored(closer.join(further, "group").select("node", F.least("group", "next").alias("group"), "before"), "groups")
        if closer.where("group != before").isEmpty():
            return closer.select("node", "group")
        groups = closer.select("node", "group")


def group_similar(documents: DataFrame, words: int = SHINGLE_WORDS, similarity: tuple[int, int] = SIMILARITY) -> DataFrame:
    """`doc_id`, `n_shingles` and `component_id`, the least id in its group, for every row of `documents`.

    `group` names the group itself and `text_key` the row's text, for rows whose ids are null or repeated.
    Needs `doc_id` and `text`. Documents without words link with nothing and are their own group,
    also if several share an id. Groups whose ids are all null have a null `component_id`.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    survey = stored(_survey(texts, words), "sets")
    common = common_shingles(survey, MOST_COMMON)
    kinds = survey.where("node is not null").groupBy("node", "size").agg(F.min("doc_id").alias("doc_id"), F.min("text_key").alias("text_key"), F.first("sketch").alias("sketch"))
    sizes = {row.size: row["count"] for row in kinds.where("size <= 100").groupBy("size").count().collect()}
    boundary = small_boundary(sizes, 1.0, similarity)

    lists = Window.partitionBy("key")
    postings = _postings(texts, common, boundary, words, similarity)
    met = postings.withColumn("last", F.max("node").over(lists)).withColumn("first", F.min("node").over(lists)).where("first != last")
    size, place = F.col("shape").bitwiseAND(0xFFFFFFFF).cast("int"), F.shiftright("shape", 32).cast("int")
    met = met.select("key", "node", size.alias("size"), place.alias("place")).distinct()
    # The member whose shared shingles start first has least of its own.
    central = F.min(F.struct((F.col("place") / F.col("size")).alias("from"), "node", "size", "place")).over(lists)
    own = F.struct("node", "size", "place")
    # Most lists have two members, and most of those two can't link: such lists are done with.
    near = (F.col("node") != F.col("central.node")) & _can_link(own, F.col("central"), similarity)
    met = met.withColumn("central", central).withColumn("members", F.count("*").over(lists)).withColumn("near", near)
    useful = (F.col("members") > 2) | F.max("near").over(lists)
    met = stored(met.withColumn("useful", useful).where("useful").select("key", "node", "size", "place", "central", "near"), "shared-lists")

    votes = met.where("near")
    votes = votes.groupBy("node", F.col("central.node").alias("home")).count()
    homes = votes.groupBy("node").agg(F.max_by("home", F.struct("count", "home")).alias("home"))
    homes = stored(met.select("node").distinct().join(homes, "node", "left").select("node", F.coalesce("home", "node").alias("home")), "homes")

    members = stored(homes.join(kinds, "node"), "members")
    near = _linked(homes.where("node != home").select(F.col("node").alias("a"), F.col("home").alias("b")), members, texts, words, similarity)
    near = stored(near, "near")
    known = components(near)
    labelled = met.join(known, "node", "left").withColumn("group", F.coalesce("group", "node"))
    apart = labelled.withColumn("most", F.max("group").over(lists)).withColumn("least", F.min("group").over(lists)).where("most != least")
    apart = stored(apart.select("key", "node", "size", "place", "group"), "apart")
    a, b = (apart.select("key", F.struct("node", "size", "place", "group").alias(n)) for n in "ab")
    open_pairs = a.join(b, "key").where((F.col("a.node") < F.col("b.node")) & (F.col("a.group") != F.col("b.group")) & _can_link(F.col("a"), F.col("b"), similarity))
    rest = _linked(open_pairs.select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct(), members, texts, words, similarity)
    groups = components(near.unionByName(rest))

    nodes = kinds.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    least = nodes.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    named = nodes.join(least, "group").select("node", "group", "component_id")
    rows = survey.select("doc_id", F.col("size").alias("n_shingles"), "node", "text_key").join(named, "node", "left")
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return rows.select("doc_id", "n_shingles", component.alias("component_id"), "group", "text_key")


def drop_similar(documents: DataFrame, words: int = SHINGLE_WORDS, similarity: tuple[int, int] = SIMILARITY) -> DataFrame:
    """`documents` with one row of each group of near duplicates: one of least id, with all its columns.

    Documents without words all stay.
    """
    groups = group_similar(documents, words, similarity)
    stay = groups.where("group is not null").groupBy("group").agg(F.min(F.struct("doc_id", "text_key")).alias("one")).select("one.*")
    alone = groups.where("group is null").select("doc_id", "text_key").distinct()
    stay = stay.withColumn("once", F.lit(True)).unionByName(alone.withColumn("once", F.lit(False)))
    stay = stay.select(F.col("doc_id").alias("stay_id"), F.col("text_key").alias("stay_key"), "once")
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("key"))
    kept = rows.join(stay, F.col("id").eqNullSafe(F.col("stay_id")) & (F.col("key") == F.col("stay_key")))
    copy = F.row_number().over(Window.partitionBy("id", "key").orderBy("stay_key"))
    return kept.withColumn("copy", copy).where("copy = 1 or not once").select("row.*")
