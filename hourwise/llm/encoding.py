"""Token ids of whole texts from a public tokenizer file.

These tokenizers never join characters across a single space that stands
between two words, so the ids of a text are the ids of its parts between spaces,
each taken with the space before it. Words repeat: each distinct part of a slice
of texts is encoded once, and kept for later slices. Texts where a space touches
other white space don't split that way and are encoded whole. The ids are the
same as those of encoding every whole text.

Where the file is plain byte-level BPE whose merges are numbered in order, the parts go to
`tiktoken`, which takes a third of the time of the `tokenizers` library. Where the file drops all but words, texts are
normalised and split here and the words merged on arrays. Other files, and texts that hold control
strings or characters too new for Python, go to the `tokenizers` library as they are. The ids are the same each way.
"""

from __future__ import annotations

import json
import re
import struct
import sys
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache, cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from tokenizers import Tokenizer

from hourwise.llm.byte_pairs import Merges, byte_letters, byte_level_split, distinct_bytes, merge_parts, word_split

# Characters with the Unicode property White_Space.
SPACES = r"\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
SPACE_BESIDE_SPACE = f" [{SPACES}]|[{SPACES}] "

# Texts are worked on in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 2 << 20
# Distinct parts whose ids a task keeps, and how many new ones the tokenizer gets at once.
KNOWN_PARTS = 100_000
PARTS_AT_ONCE = 20_000
# Where words are merged on arrays, larger slices repeat fewer of them.
WORD_SLICE_BYTES = 4 << 20
WORDS_AT_ONCE = 600_000


def _byte_level(spec: dict) -> Callable[[str], list[int]] | None:
    """Encoding by ranks, where a tokenizer file allows for it."""
    model, split = spec["model"], byte_level_split(spec)
    if split is None or model["type"] != "BPE" or any(model.get(key) for key in ("dropout", "continuing_subword_prefix", "ignore_merges")):
        return None
    merged = [pair if isinstance(pair, str) else " ".join(pair) for pair in model["merges"]]
    numbers = [model["vocab"].get(pair.replace(" ", "")) for pair in merged]
    if None in numbers or any(a >= b for a, b in zip(numbers, numbers[1:])):
        return None
    special = {token["content"] for token in spec["added_tokens"]}
    byte_of = byte_letters()
    ranks = {bytes(map(byte_of.__getitem__, token)): rank for token, rank in model["vocab"].items() if token not in special}
    return tiktoken.Encoding("by-rank", pat_str=split, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of a column of texts, each of about `most` bytes or one text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
        yield texts.slice(start, stop - start)
        start = stop


def found_parts(pattern: regex.Pattern, text: str, most: int) -> Iterator[list[str]]:
    """All matches in a text, at most `most` at a time."""
    if len(text) <= most:
        yield pattern.findall(text)
        return
    matches = pattern.finditer(text)
    while some := [match.group() for match in islice(matches, most)]:
        yield some


@cache
def _unassigned() -> re.Pattern:
    """Characters that Python's Unicode tables don't know. Newer tables may call them letters, so splits can differ."""
    known = np.array([unicodedata.category(chr(code)) != "Cn" for code in range(sys.maxunicode + 1)])
    edges = np.flatnonzero(np.diff(known, prepend=True, append=True))
    return re.compile("[" + "".join(f"{chr(a)}-{chr(b - 1)}" for a, b in zip(edges[::2], edges[1::2])) + "]")


def _runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length says, one run after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


class Encoder:
    """Encodes columns of texts as the tokenizer's plain call does.

    A control string inside a text becomes its own id; with `ordinary` it is text like any other.
    """

    def __init__(self, path: str, ordinary: bool = False):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self._path, self._ordinary = path, ordinary
        self.vocabulary = 1 + max(*spec["model"]["vocab"].values(), *(token["id"] for token in spec["added_tokens"]), 0)
        self._control = [] if ordinary else [token["content"] for token in spec["added_tokens"]]
        self._by_rank = _byte_level(spec)
        words = word_split(spec)
        self._words = regex.compile(words) if words else None
        self._merges = Merges(path) if words else None
        self._known: dict[str, bytes] = {}

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        """The library's tokenizer, which few texts need."""
        found = Tokenizer.from_file(self._path)
        found.encode_special_tokens = self._ordinary
        return found

    def _whole(self, text: str, control: bool) -> np.ndarray:
        if control or not self._by_rank:
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        return np.array(self._by_rank(text), np.uint32)

    def _encode_parts(self, parts: list[str]) -> list[list[int]]:
        if self._by_rank:
            return list(map(self._by_rank, parts))
        return [found.ids for found in self._tokenizer.encode_batch_fast(parts, add_special_tokens=False)]

    def _ids_of(self, parts: list[str]) -> list[bytes]:
        known = self._known
        new = [part for part in parts if part not in known]
        if len(known) + len(new) > KNOWN_PARTS:
            known.clear()
            new = parts
        for i in range(0, len(new), PARTS_AT_ONCE):
            some = new[i : i + PARTS_AT_ONCE]
            for part, found in zip(some, self._encode_parts(some), strict=True):
                known[part] = struct.pack(f"={len(found)}I", *found)
        return [known[part] for part in parts]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each text in order, as unsigned 32-bit integers; null counts as empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        for some in text_slices(texts, WORD_SLICE_BYTES if self._words else SLICE_BYTES):
            control = np.zeros(len(some), bool)
            for string in self._control:
                control |= pc.match_substring(some, string).to_numpy(zero_copy_only=False)
            yield from self._encode_words(some, control) if self._words else self._encode_slice(some, control)
            pa.default_memory_pool().release_unused()

    def _word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, and how many each has."""
        index, data, sizes = distinct_bytes(words)
        lengths, found = np.zeros(len(sizes), np.int64), []
        for done, left, symbols in merge_parts(self._merges, data, sizes):
            lengths[done] = left
            found.append((done, left, symbols))
        starts = np.cumsum(lengths) - lengths
        flat = np.zeros(lengths.sum(), np.uint32)
        for done, left, symbols in found:
            flat[_runs(starts[done], left)] = symbols
        return flat[_runs(starts[index], lengths[index])], lengths[index]

    def _encode_words(self, texts: pa.Array, control: np.ndarray) -> Iterator[np.ndarray]:
        found: list[list[np.ndarray]] = [[np.empty(0, np.uint32)] for _ in range(len(texts))]
        words: list[str] = []
        spans: list[tuple[int, int]] = []

        def settle() -> None:
            ids, lengths = self._word_ids(words)
            bounds = np.concatenate(([0], np.cumsum(lengths)))
            start = 0
            for i, count in spans:
                found[i].append(ids[bounds[start] : bounds[start + count]])
                start += count
            words.clear()
            spans.clear()

        for i, text in enumerate(texts.to_pylist()):
            # Unassigned characters aren't printable, which is quicker to see.
            plain = text.isascii() or "".join(text.split()).isprintable() or not _unassigned().search(text)
            if control[i] or not plain:
                found[i].append(self._whole(text, True))
                continue
            # Lower case letter by letter, as the tokenizer has it: a sigma that ends a word isn't special.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
            for some in found_parts(self._words, text, WORDS_AT_ONCE):
                words += some
                spans.append((i, len(some)))
                if len(words) >= WORDS_AT_ONCE:
                    settle()
        settle()
        yield from map(np.concatenate, found)

    def _encode_slice(self, texts: pa.Array, control: np.ndarray) -> Iterator[np.ndarray]:
        apart = control | pc.match_substring_regex(texts, SPACE_BESIDE_SPACE).to_numpy(zero_copy_only=False)
        split = pc.split_pattern(pc.if_else(pa.array(apart), "", texts), " ")
        offsets = split.offsets.to_numpy()
        firsts = offsets[:-1]
        parts = split.values.dictionary_encode()
        index = parts.indices.to_numpy().astype(np.int64)
        words = parts.dictionary.to_pylist()
        # A text's first part has no space before it and is looked up as it stands.
        starts, first_index = np.unique(index[firsts], return_inverse=True)
        index[firsts] = len(words) + first_index
        ids = self._ids_of([" " + word for word in words] + [words[i] for i in starts])
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        begins = np.cumsum(lengths) - lengths
        flat = np.frombuffer(b"".join(ids), np.uint32)
        found = flat[_runs(begins[index], lengths[index])]
        bounds = np.concatenate(([0], np.cumsum(lengths[index])))[offsets - offsets[0]]
        for i, whole in enumerate(apart):
            yield self._whole(texts[i].as_py(), control[i]) if whole else found[bounds[i] : bounds[i + 1]]
