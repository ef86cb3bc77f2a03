"""Fingerprints of documents from closed syncmers.

A run of words is an anchor if the least of its words' hashes stands at either end.
That depends on nothing but the run itself, so a passage has the same anchors wherever
it stands and whatever surrounds it, and no stretch of text is without them for long.
A fingerprint holds all anchors in text order with their positions, so that it shows
which passages two texts share and where. Short texts and those with hardly any spaces
have anchors of characters too, and two texts are compared by a kind that both have.
Everything here is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RUN = 4
# Texts with fewer characters, or with more of them to a word, are also read by character.
SHORT = 200
SPARSE = 20


def _anchors(units: Column, run: int, whole: Column) -> Column:
    """Anchors among words or characters, as an array of (position, hash); `whole` if there are none."""

    def of(hashes: Column) -> Column:
        starts = F.when(F.size(hashes) >= run, F.sequence(F.lit(0), F.size(hashes) - run)).otherwise(F.array().cast("array<int>"))

        def anchor(start: Column) -> Column:
            inside = [F.get(hashes, start + i) for i in range(run)]
            closed = F.least(inside[0], inside[-1]) <= F.least(*inside[1:-1])
            return F.when(closed, F.struct(start.alias("position"), F.xxhash64(*inside).alias("hash")))

        return F.filter(F.transform(starts, anchor), lambda found: found.isNotNull())

    # One-element arrays name a value once, for all expressions that use it.
    found = F.transform(F.array(F.transform(units, lambda unit: F.xxhash64(unit))), of)
    return F.get(F.transform(found, lambda some: F.when(F.size(some) > 0, some).otherwise(F.array(whole))), F.lit(0))


def fingerprint(text: Column, run: int = RUN) -> Column:
    """All anchors in text order, each with its position: `words`, and `characters` or null.

    A text without anchors of a kind gets a single one for all of it. Null counts as empty.
    """
    text = F.coalesce(text, F.lit(""))
    whole = F.struct(F.lit(0).alias("position"), F.xxhash64(F.lit(run), text).alias("hash"))

    def of(words: Column) -> Column:
        by_character = (F.char_length(text) < SHORT) | (F.size(words) * SPARSE < F.char_length(text))
        characters = F.when(by_character, _anchors(F.split(text, ""), run, whole))
        return F.struct(_anchors(words, run, whole).alias("words"), characters.alias("characters"))

    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    return F.get(F.transform(F.array(words), of), F.lit(0))


def likeness(one: Column, other: Column) -> Column:
    """Share of different anchors that two texts have in common, from 0 to 1, by their fingerprints."""

    def share(kind: str) -> Column:
        a, b = one[kind]["hash"], other[kind]["hash"]
        return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))

    both = one["characters"].isNotNull() & other["characters"].isNotNull()
    return F.when(both, share("characters")).otherwise(share("words"))
