"""Packing documents into training sequences of a fixed number of tokens.

Documents are cut into pieces of at most that number, and the pieces are packed
by the histogram of their lengths: lengths are placed longest first, each into the
emptiest kind of pack that has room, and what is kept is how many packs of each
kind there are. The histogram and the kinds of packs are small whatever the number
of documents. Pieces then find their place by rank among those of the same length.
"""

from __future__ import annotations

import zlib
from bisect import insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourwise.llm.encoding import Encoder
from hourwise.llm.storage import stored

MAX_TOKENS = 1024
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def cut_documents(
    documents: DataFrame, tokenizer: str, end_id: int, max_tokens: int = MAX_TOKENS, keep_ids: bool = False
) -> DataFrame:
    """Pieces of every whole text: where each starts in its document's ids, its length and
    checksum, and with `keep_ids` the ids themselves (32-bit little-endian, in `ids`).

    Every document ends with `end_id`, so an empty or null text is one piece of one id.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        names = [*(field.split()[0] for field in PIECES.split(", ")), *["ids"] * keep_ids]
        kinds = [pa.int64()] * 5 + [pa.binary()] * keep_ids
        for batch in batches:
            rows, held = [], 0
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1)), strict=True):
                data = ids.astype("<u4").tobytes() + np.array([end_id], "<u4").tobytes()
                total = len(data) // 4
                for start in range(0, total, max_tokens):
                    piece = data[4 * start : 4 * (start + max_tokens)]
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), total, *[piece] * keep_ids))
                    held += len(piece) * keep_ids
                    if len(rows) >= 50_000 or held >= 8 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES + ", ids binary" * keep_ids)


def shortest_pack_first(counts: dict[int, int], max_tokens: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Kinds of packs as (how many, [(length, pieces of it), ...]) that hold all pieces.

    Longest lengths first, each goes to the packs with most room left; new packs are
    opened only when none has room.
    """
    packs: dict[int, list[tuple[int, list[tuple[int, int]]]]] = defaultdict(list)  # by room left
    rooms: list[int] = []

    def put(room: int, count: int, pack: list[tuple[int, int]]) -> None:
        if not packs[room]:
            insort(rooms, room)
        packs[room].append((count, pack))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if rooms and rooms[-1] >= length:
                room = rooms[-1]
                count, pack = packs[room].pop()
                if not packs[room]:
                    rooms.pop()
                used, each = min(count, left), 1
                if used < count:
                    put(room, count - used, pack)
            else:
                room, pack, each = max_tokens, [], min(left, max_tokens // length)
                used = left // each
            same = pack[-1][1] if pack and pack[-1][0] == length else 0
            put(room - each * length, used, [*(pack[:-1] if same else pack), (length, same + each)])
            left -= used * each
    return [pack for kind in packs.values() for pack in kind]


def pack_pieces(pieces: DataFrame, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Add each piece's `sequence_id` and `offset` there, and the sequence's `sequence_tokens`
    after padding: `max_tokens`, or what it holds where that is a power of two.

    `pieces` needs a `length` from 1 to `max_tokens`, and must be a stored table: it is
    read twice. Ranks are counted in buckets per length, so the most common length, which
    may hold most rows, is no single group. Which of several pieces of one length takes
    which place carries no meaning.
    """
    spark = pieces.sparkSession
    counts = {row.length: row["count"] for row in pieces.groupBy("length").count().collect()}  # one row a length
    places, sequence = [], 0
    taken: dict[int, int] = defaultdict(int)
    for many, pack in shortest_pack_first(counts, max_tokens):
        offset, held = 0, sum(length * each for length, each in pack)
        size = held if held & (held - 1) == 0 else max_tokens
        for length, each in pack:
            places.append((length, taken[length], taken[length] + many * each, each, sequence, offset, size))
            taken[length] += many * each
            offset += length * each
        sequence += many
    kinds = spark.createDataFrame(
        places, "length long, rank_from long, rank_to long, each long, first_sequence long, first_offset long, sequence_tokens long"
    )
    buckets = max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))
    dealt = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(buckets)))
    before = (
        dealt.groupBy("length", "_bucket")
        .count()
        .withColumn("_before", F.sum("count").over(Window.partitionBy("length").orderBy("_bucket")) - F.col("count"))
        .drop("count")
    )
    order = Window.partitionBy("length", "_bucket").orderBy("doc_id", "start")
    ranked = dealt.withColumn("_in_bucket", F.row_number().over(order) - 1).join(before, ["length", "_bucket"])
    rank = F.col("_before") + F.col("_in_bucket")
    nth = rank - F.col("rank_from")
    # `kinds` has a few rows for each of at most `max_tokens` lengths.
    return (
        ranked.join(F.broadcast(kinds), "length")
        .where((rank >= F.col("rank_from")) & (rank < F.col("rank_to")))
        .select(
            *pieces.columns,
            (F.col("first_sequence") + F.floor(nth / F.col("each"))).cast("long").alias("sequence_id"),
            (F.col("first_offset") + nth % F.col("each") * F.col("length")).cast("long").alias("offset"),
            "sequence_tokens",
        )
    )


def pack_documents(
    documents: DataFrame, tokenizer: str, end_id: int, max_tokens: int = MAX_TOKENS, keep_ids: bool = False
) -> DataFrame:
    """Cut and pack `documents` (doc_id, text); see `cut_documents` and `pack_pieces`."""
    return pack_pieces(stored(cut_documents(documents, tokenizer, end_id, max_tokens, keep_ids), "pieces"), max_tokens)
