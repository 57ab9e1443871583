"""Word shingle sets of whole texts as sorted 64-bit hashes, computed on byte arrays.

Words are the runs of bytes other than space and 0x09-0x0D in the UTF-8 text,
with A-Z lower-cased. A text's set holds its distinct ``k``-word shingles; a text
with fewer words has its whole word sequence as the only shingle; a text without
words, or a null, has the empty set.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

BLOCK_BYTES = 2 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LOWER = np.arange(256)
_LOWER[65:91] += 32
_CODES = mix((_LOWER + 1).astype(np.uint64) * _BASE)
_EXACT_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _word_hashes(data: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start offset and hash of every word in a byte array that ends with a space."""
    inside = ~_IS_SPACE[data]
    turns = np.flatnonzero(np.diff(inside, prepend=False))
    starts, lengths = turns[::2], turns[1::2] - turns[::2]
    if not len(starts):
        return starts, np.empty(0, np.uint64)
    first = np.cumsum(lengths) - lengths
    powers = np.cumprod(np.full(lengths.max(), _BASE))
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    return starts, mix(np.add.reduceat(codes[data[inside]] * powers[place], first))


def word_blocks(texts: Sequence[str | None], fold_case: bool = True) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word hashes of successive texts, a few MB at a time, with each text's end among them.

    ``fold_case=False`` tells A-Z from a-z.
    """
    codes = _CODES if fold_case else _EXACT_CODES
    block: list[bytes] = []
    size = 0
    for i, text in enumerate(texts):
        block.append((text or "").encode("utf-8", "replace"))
        size += len(block[-1])
        if size >= BLOCK_BYTES or i == len(texts) - 1:
            starts, words = _word_hashes(np.frombuffer(b" ".join(block) + b" ", np.uint8), codes)
            yield words, np.searchsorted(starts, np.cumsum([len(t) + 1 for t in block]))
            block, size = [], 0


def shingle_sets(texts: Sequence[str | None], k: int = 5) -> Iterator[np.ndarray]:
    """One sorted array of distinct shingle hashes per text, in order."""
    factors = mix(np.arange(1, k + 1, dtype=np.uint64)) | np.uint64(1)
    for words, last in word_blocks(texts):
        full = np.zeros(max(0, len(words) - k + 1), np.uint64)
        for j in range(k):
            full += words[j : j + len(full)] * factors[j]
        full = mix(full)
        for a, b in zip([0, *last[:-1]], last):
            if b - a >= k:
                yield np.unique(full[a : b - k + 1])
            elif b > a:
                yield mix((words[a:b] * factors[: b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield np.empty(0, np.uint64)
