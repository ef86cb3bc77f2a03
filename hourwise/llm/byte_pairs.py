"""Byte-pair merging on arrays, for many short parts of texts at once.

The parts' symbols lie in one ragged array. In every step each part merges its pair of
lowest rank, wherever in the part it stands, and all parts do so at once.

Merging all places of a pair in one step is the same as merging them one by one
only if a merge never enables one of lower rank. `Merges` checks that of the file.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

NO_PAIR = np.iinfo(np.int32).max
SLOT_BITS = 19
SHARED = -2
SPREAD = np.uint64(0x9E3779B97F4A7C15)

# How byte-level BPE splits a text before merging.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The letter by which a vocabulary file writes each byte: itself if printable, else one from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


def byte_level_split(spec: dict) -> str | None:
    """The pattern of a text's parts, where the file says that parts cover the text unchanged."""
    split = spec["pre_tokenizer"] or {}
    plain = split.get("type") == "ByteLevel" and split.get("use_regex") and not split.get("add_prefix_space") and not spec["normalizer"]
    return BYTE_LEVEL_SPLIT if plain and not spec["model"].get("end_of_word_suffix") else None


def word_split(spec: dict) -> str | None:
    """The pattern of a text's words, where the file drops all else, after NFC and lower case."""
    steps = [step["type"] for step in (spec["normalizer"] or {}).get("normalizers", ())]
    first, *rest = (spec["pre_tokenizer"] or {}).get("pretokenizers", ({},))
    whole = first.get("type") == "Split" and first.get("invert") and first.get("behavior") == "Removed"
    byte_level = len(rest) == 1 and rest[0]["type"] == "ByteLevel" and not rest[0].get("use_regex") and not rest[0].get("add_prefix_space")
    return first["pattern"]["Regex"] if whole and byte_level and steps == ["NFC", "Replace", "Lowercase"] else None


class Merges:
    """Merge ranks of a BPE tokenizer file over bytes, and what each merge makes."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.split = byte_level_split(spec)
        model = spec["model"]
        options = ("dropout", "continuing_subword_prefix", "ignore_merges", "byte_fallback")
        if model["type"] != "BPE" or any(model.get(option) for option in options):
            raise ValueError(f"not a plain BPE tokenizer: {path}")
        ids = model["vocab"]
        self.size = max(ids.values()) + 1
        # Symbols of single bytes, and of those that end a part.
        self.byte_ids, self.last_ids = np.zeros(256, np.int32), np.zeros(256, np.int32)
        for letter, byte in byte_letters().items():
            self.byte_ids[byte] = ids[letter]
            self.last_ids[byte] = ids[letter + (model.get("end_of_word_suffix") or "")]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        left, right, made = (np.array([ids[part] for part in column], np.int64) for column in zip(*((a, b, a + b) for a, b in pairs)))
        last = np.full(self.size, -1)
        np.maximum.at(last, made, np.arange(len(made)))
        if (np.maximum(last[left], last[right]) >= np.arange(len(made))).any():
            raise ValueError(f"a merge comes before those that make its parts: {path}")
        keys = left * self.size + right
        order = np.argsort(keys)
        self._keys, self._ranks = keys[order], order.astype(np.int32)
        # Most pairs are answered by one look at a table; those that share a slot of it are searched for.
        slots = self._slot(self._keys)
        self._slot_keys, self._slot_ranks = np.full(1 << SLOT_BITS, -1), np.full(1 << SLOT_BITS, NO_PAIR, np.int32)
        self._slot_keys[slots], self._slot_ranks[slots] = self._keys, self._ranks
        self._slot_keys[np.flatnonzero(np.bincount(slots) > 1)] = SHARED
        self.made = made.astype(np.int32)
        # Control strings are cut out of a text before it is split; each is one token.
        self.control = sorted((token["content"] for token in spec["added_tokens"]), key=len, reverse=True)
        if any(token["lstrip"] or token["rstrip"] or token["single_word"] for token in spec["added_tokens"]):
            raise ValueError(f"control strings that take in what is beside them aren't covered: {path}")

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * SPREAD >> np.uint64(64 - SLOT_BITS)).view(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, or `NO_PAIR`."""
        wanted = left.astype(np.int64) * self.size + right
        slots = self._slot(wanted)
        there = self._slot_keys[slots]
        found = np.where(there == wanted, self._slot_ranks[slots], NO_PAIR)
        some = np.flatnonzero(there == SHARED)
        at = np.minimum(np.searchsorted(self._keys, wanted[some]), len(self._keys) - 1)
        found[some] = np.where(self._keys[at] == wanted[some], self._ranks[at], NO_PAIR)
        return found


def distinct_bytes(parts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each part's number among the distinct ones, their bytes end to end, and their sizes."""
    coded = pa.array(parts, pa.large_string()).dictionary_encode()
    distinct = coded.dictionary
    _, offsets, data = distinct.buffers()
    bounds = np.frombuffer(offsets, np.int64)[distinct.offset : distinct.offset + len(distinct) + 1]
    return coded.indices.to_numpy(), np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], np.diff(bounds)


def merge_parts(merges: Merges, data: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Merge parts, whose bytes lie end to end in `data`, as far as they go.

    Gives them in groups, as they get done: their places, the number of symbols left of each, and all those symbols.
    No part may be empty.
    """
    parts = np.arange(len(lengths))
    if not len(parts):
        return
    last = np.zeros(len(data), bool)  # a part's last symbol has no partner
    last[np.cumsum(lengths) - 1] = True
    symbols = np.where(last, merges.last_ids[data], merges.byte_ids[data])
    ranks = np.full(len(symbols), NO_PAIR, np.int32)
    ranks[:-1] = merges.ranks(symbols[:-1], symbols[1:])
    ranks[last] = NO_PAIR
    while True:
        lowest = np.minimum.reduceat(ranks, np.cumsum(lengths) - lengths)
        going = lowest != NO_PAIR
        if not going.all():
            stay = np.repeat(going, lengths)
            yield parts[~going], lengths[~going], symbols[~stay]
            symbols, ranks, last = symbols[stay], ranks[stay], last[stay]
            parts, lengths, lowest = parts[going], lengths[going], lowest[going]
            if not len(parts):
                return
        merge = np.flatnonzero(ranks == np.repeat(lowest, lengths))
        # In a row of equal symbols pairs overlap; every other one of them merges, from the left.
        firsts = np.flatnonzero(np.diff(merge, prepend=-2) != 1)
        in_row = np.arange(len(merge)) - np.repeat(firsts, np.diff(firsts, append=len(merge)))
        merge = merge[in_row % 2 == 0]
        symbols[merge] = merges.made[ranks[merge]]
        last[merge] = last[merge + 1]
        keep = np.ones(len(symbols), bool)
        keep[merge + 1] = False
        lengths = np.add.reduceat(keep, np.cumsum(lengths) - lengths, dtype=np.int64)
        at = merge - np.arange(len(merge))  # where merged symbols are once their partners are gone
        symbols, ranks, last = symbols[keep], ranks[keep], last[keep]
        # Only pairs that a merged symbol is part of have a new rank.
        ranks[at] = NO_PAIR
        changed = np.concatenate((at, at[at > 0] - 1))
        changed = changed[~last[changed]]
        ranks[changed] = merges.ranks(symbols[changed], symbols[changed + 1])
