"""Word shingles as sets of 64-bit hashes, and parity sketches of such sets.

A sketch deals the shingles of a set into blocks and keeps, for each block, the exclusive-or
of its hashes. A shingle that only one of two sets has changes one block, so the number of
blocks that differ never exceeds the number of shingles that do.
"""

from __future__ import annotations

import numpy as np

SIZE = 5
# A sketch uses this many of its blocks, which is enough to find every near pair (see `level_keys`).
USED = 48
# Sets of up to so many shingles, and all that may be near to them, have single shingles as keys.
SMALL = 64
# Bits of the short sketch, in 64-bit words, that rules out pairs before their texts are compared.
BITS = 8
# White space in the sense of ASCII only.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
BASE = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit numbers (multiply and shift, twice)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_BYTE = mixed(np.arange(1, 257, dtype=np.uint64))
_IN_WORD = np.isin(np.arange(256), list(WHITE_SPACE), invert=True).astype(np.int8)
_UP, _DOWN = _powers(BASE, 1 << 16), _powers(pow(BASE, -1, 1 << 64), 1 << 16)


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word, A-Z lower-cased: a polynomial of its bytes, read off running sums."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass").lower(), np.uint8)
    edges = np.flatnonzero(np.diff(_IN_WORD[data], prepend=np.int8(0), append=np.int8(0)))
    start, end = edges[::2], edges[1::2]
    up, down = (_UP, _DOWN) if len(data) < len(_UP) else (
        _powers(b, len(data)) for b in (BASE, pow(BASE, -1, 1 << 64))
    )
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * up[: len(data)], out=sums[1:])
    return mixed((sums[end] - sums[start]) * down[start])


def shingles(text: str | None) -> np.ndarray:
    """The sorted distinct hashes of all runs of five words; fewer words make one run, none make none."""
    h = word_hashes(text) if text else ()
    if not len(h):
        return np.empty(0, np.uint64)
    run = min(SIZE, len(h))
    total = np.full(len(h) - run + 1, run, np.uint64)
    for i in range(run):
        total += h[i : i + len(total)] * _UP[i + 1]
    return np.unique(mixed(total))


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """True when the sets share at least ``percent`` of their union."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def level_keys(s: np.ndarray) -> np.ndarray:
    """Keys of a sorted set, so that two sets with a similarity of 0.75 or more share one.

    Small sets have their lowest shingles as keys, one more than may be missing from a near
    set. Of the shingles that two near sets share, the lowest is then a key of both, always.

    Larger sets have one key for each used, filled block of their sketches. Sketches have a
    size band each, from 2^k to 8/3 * 2^k shingles, so that any two near sets have a band in
    common. There a block holds about one to five shingles, and at a similarity of 0.75 each
    block is equal with a chance of a quarter or more. That none of the 48 is happens to less
    than one pair in a million at the very threshold, and to fewer as sets get closer.
    """
    n = len(s)
    out = [s[: n // 4 + 1]] if 3 * n <= 4 * SMALL else []
    top = n.bit_length() - 1
    levels = [] if n <= SMALL else [top, top - 1] if 3 * n < 8 << (top - 1) else [top]
    for level in levels:
        blocks = max(64, 1 << (level - 1))
        block = mixed(s + np.uint64(level)) & np.uint64(blocks - 1)
        used = block < USED
        block, members = block[used].astype(np.uint8), s[used]
        if len(block):
            order = np.argsort(block, kind="stable")
            block, members = block[order], members[order]
            first = np.flatnonzero(np.diff(block, prepend=np.uint8(255)))
            names = mixed(block[first].astype(np.uint64) * np.uint64(64) + np.uint64(level))
            out.append(mixed(np.bitwise_xor.reduceat(members, first) ^ names))
    return np.unique(np.concatenate(out)).view(np.int64)


def parity_bits(s: np.ndarray) -> np.ndarray:
    """A sketch of one bit a block: the Hamming distance of two is at most the size of the sets' difference."""
    places = mixed(s + np.uint64(1 << 20)) % np.uint64(64 * BITS)
    odd = np.bincount(places.astype(np.int64), minlength=64 * BITS) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def wide_bits(s: np.ndarray) -> bytes:
    """A parity sketch of at least two bits a shingle, so that it tells sets of any size apart.

    Its number of bits is a power of two. The exclusive-or of its halves is the sketch that the
    set has at half the width, so sketches of different widths can be compared.
    """
    width = max(64, 1 << (2 * len(s) - 1).bit_length()) if len(s) else 64
    places = mixed(s + np.uint64(1 << 21)) & np.uint64(width - 1)
    return np.packbits((np.bincount(places.astype(np.int64), minlength=width) % 2).astype(np.uint8)).tobytes()


def folded(sketches: np.ndarray) -> np.ndarray:
    """Sketches (one a row, in 64-bit words) at half their width."""
    half = sketches.shape[1] // 2
    return sketches[:, :half] ^ sketches[:, half:]
