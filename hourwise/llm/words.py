"""Words of whole texts as 64-bit hashes, and hashes of runs of words.

A word is a longest run of characters other than space and the control
characters 9 to 13. In UTF-8 those separators never occur inside another
character, so texts are handled as bytes. A word's hash is a polynomial over its
bytes, read off from running sums; runs of words are hashed by repeated
doubling. Both take a few array operations per text, whatever the number of
words. Two different runs share a hash with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Texts are hashed in blocks of about this many bytes, cut between words.
BLOCK_BYTES = 1 << 19

_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
# ASCII characters other than letters and digits.
_NOT_IN_NAMES = np.array([code < 128 and not chr(code).isalnum() for code in range(256)])
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(0, 2**64, 256, np.uint64) | np.uint64(1)


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


_BASE = int(_SPREAD)
_UP = _powers(_BASE, BLOCK_BYTES)
_DOWN = _powers(pow(_BASE, -1, 2**64), BLOCK_BYTES)


def _blocks(data: bytes) -> Iterator[bytes]:
    """Pieces of a text that end between words; one word longer than a block is one piece."""
    start = 0
    while len(data) - start > BLOCK_BYTES:
        piece = data[start : start + BLOCK_BYTES]
        cut = max(map(piece.rfind, (b" ", b"\n", b"\t", b"\r", b"\v", b"\f"))) + 1
        if not cut:
            found = [i for i in (data.find(s, start + BLOCK_BYTES) for s in (b" ", b"\n", b"\t", b"\r", b"\v", b"\f")) if i > 0]
            cut = min(found, default=len(data)) - start
        yield data[start : start + cut]
        start += cut
    yield data[start:]


def _spans(data: bytes, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray, Callable[[np.ndarray, np.ndarray], np.ndarray]]:
    """Where words start and end, and a function that hashes the bytes from starts to ends."""
    codes = np.frombuffer(data, np.uint8)
    size = len(codes)
    up, down = (_UP, _DOWN) if size <= BLOCK_BYTES else (_powers(_BASE, size), _powers(pow(_BASE, -1, 2**64), size))
    outside = np.ones(size + 2, np.int8)
    outside[1:-1] = separator[codes]
    edges = np.flatnonzero(outside[1:] != outside[:-1])
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[codes] * up[:size], out=sums[1:])

    def hashed(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        value = (sums[ends] - sums[starts]) * down[starts]
        value ^= value >> _SHIFT
        value *= _MIX
        value ^= value >> _SHIFT
        return value

    return edges[::2], edges[1::2], hashed


def _hash_block(data: bytes) -> np.ndarray:
    starts, ends, hashed = _spans(data, _SEPARATOR)
    return hashed(starts, ends)


def beginnings(text: str | None, lengths: Sequence[int]) -> Iterator[np.ndarray]:
    """Hashes of whole words and of their first bytes, for each of `lengths` that a word exceeds.

    Here a word is a run of letters and digits, in lower case.
    """
    for piece in _blocks((text or "").lower().encode("utf-8", "surrogatepass")):
        starts, ends, hashed = _spans(piece, _NOT_IN_NAMES)
        yield hashed(starts, ends)
        for length in lengths:
            longer = starts[ends - starts > length]
            yield hashed(longer, longer + length)


def word_hashes(text: str | None, lower: bool = False) -> np.ndarray:
    """Hashes of the words of a text, in order; `lower` folds A-Z only. None has no words."""
    data = (text or "").encode("utf-8", "surrogatepass")
    if lower:
        data = data.lower()
    parts = [_hash_block(piece) for piece in _blocks(data)]
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = (left * _SPREAD) ^ (left >> _SHIFT)
    mixed += right
    mixed *= _MIX
    mixed ^= mixed >> _SHIFT
    return mixed


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of `length` consecutive words, by its first word."""
    runs = len(words) - length + 1
    if runs <= 0:
        return np.empty(0, np.uint64)
    whole, covered, part, size = None, 0, words, 1
    while True:
        if length & size:
            piece = part[covered : covered + runs]
            whole = piece if whole is None else _joined(whole, piece)
            covered += size
        if size * 2 > length:
            return whole
        part = _joined(part[:-size], part[size:])
        size *= 2
