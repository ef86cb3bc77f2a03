"""Token counts of whole texts by byte-level BPE, worked out on arrays.

A text is split into short parts as the tokenizer's file says, and equal parts are
counted once. Their bytes lie in one ragged array. In every step each part
merges its pair of lowest rank, wherever in the part it stands, and all parts do so
at once; a part that has no pair left is done, and its symbols are its tokens. The
ids themselves are never made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourwise.llm.byte_pairs import Merges, distinct_bytes, merge_parts
from hourwise.llm.encoding import found_parts, text_slices

# Parts merged together; a longer text is worked on in several such groups.
PARTS_AT_ONCE = 200_000
# Texts taken out of a batch at once, in bytes.
TEXT_BYTES = 4 << 20


class TokenCounter:
    """Counts the tokens of texts."""

    def __init__(self, path: str):
        self._merges = Merges(path)
        if self._merges.split is None:
            raise ValueError(f"not a plain byte-level BPE tokenizer: {path}")
        self._parts = regex.compile(self._merges.split)
        control = self._merges.control
        self._control = regex.compile("|".join(map(regex.escape, control))) if control else None

    def _stretches(self, text: str) -> tuple[list[str], int]:
        """The text between control strings, and how many of those there are."""
        if self._control is None:
            return [text], 0
        between = self._control.split(text)
        return between, len(between) - 1

    def _merged(self, parts: list[str]) -> np.ndarray:
        """Tokens of each part, each distinct part worked out once."""
        index, data, sizes = distinct_bytes(parts)
        found = np.zeros(len(sizes), np.int64)
        for done, lengths, _ in merge_parts(self._merges, data, sizes):
            found[done] = lengths
        return found[index]

    def count(self, texts: list[str | None]) -> np.ndarray:
        """Number of tokens of each text; None has none."""
        totals = np.zeros(len(texts), np.int64)
        waiting: list[str] = []
        owners: list[int] = []
        sizes: list[int] = []

        def settle() -> None:
            if waiting:
                np.add.at(totals, np.repeat(owners, sizes), self._merged(waiting))
            for held in (waiting, owners, sizes):
                held.clear()

        for i, text in enumerate(texts):
            between, controls = self._stretches(text or "")
            totals[i] += controls
            for stretch in between:
                for some in found_parts(self._parts, stretch, PARTS_AT_ONCE):
                    waiting += some
                    owners.append(i)
                    sizes.append(len(some))
                    if len(waiting) >= PARTS_AT_ONCE:
                        settle()
        settle()
        return totals


def count_tokens(documents: DataFrame, tokenizer: str, limit: int, text_column: str = "text") -> DataFrame:
    """`documents` with `n_bytes` (of the text in UTF-8), `n_tokens` and `over_limit`.

    `tokenizer` is the path of a byte-level BPE file on every executor. Control strings inside
    a text count as the one token that they are to the tokenizer. A null or empty text has no
    bytes and no tokens. All rows and columns stay, repeated rows too; columns named like the new
    ones are replaced.
    """
    added = ("n_bytes", "n_tokens", "over_limit")
    kept = [name for name in documents.columns if name.lower() not in added]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(tokenizer)
        for batch in batches:
            texts = batch.column(0)
            sizes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            counts = [count for some in text_slices(texts, TEXT_BYTES) for count in counter.count(some.to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(1), sizes, pa.array(counts, pa.int64())], ["row", "n_bytes", "n_tokens"])

    # The row travels as one column, so its other columns may have any names.
    rows = documents.select(F.col(text_column).alias("text"), F.struct(*kept).alias("row"))
    schema = T.StructType([rows.schema["row"], T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])
    return rows.mapInArrow(count, schema).select("row.*", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
