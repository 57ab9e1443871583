"""Fast tokenization of whole texts, with the results of the ``tokenizers`` library.

Words repeat, so their tokens are kept per Python worker in a memo of bounded size. The
tokenizer file travels as a string of a few megabytes, because executors need not
have it on their own disks.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Sequence
from functools import lru_cache

import numpy as np

#: Entries of a memo before it starts afresh: about 100 MB.
MEMO_ENTRIES = 250_000
#: How the byte-level tokenizers split a text before they merge.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACE_BESIDE_SPACE = re.compile(r" \s|\s ")


def read_tokenizer(path: str) -> str:
    """The text of a tokenizer file, read by Spark's driver."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _official(source: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
    from tokenizers import Tokenizer

    return Tokenizer.from_str(source)


def _byte_ranks(source: str) -> dict[bytes, int]:
    """The vocabulary of a byte-level tokenizer as bytes.

    Its file writes printable bytes as themselves and the others, in order, from U+0100.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    content = json.loads(source)
    special = {t["content"] for t in content["added_tokens"]}
    return {bytes(byte[c] for c in token): rank for token, rank in content["model"]["vocab"].items() if token not in special}


class ByteLevelIds:
    """Ids of texts under a byte-level BPE tokenizer, as little-endian 32-bit byte strings.

    Where single spaces part the words of a text, its split pattern never joins a word with
    the next, so words with their leading space are encoded one by one. Texts with
    other runs of white space or with special strings are encoded whole.
    """

    def __init__(self, source: str):
        import tiktoken

        ranks = _byte_ranks(source)
        self.official = _official(source)
        self.special = [t["content"] for t in json.loads(source)["added_tokens"]]
        self.fast = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.lengths[rank] = len(token)
        self.first: dict[str, bytes] = {}
        self.later: dict[str, bytes] = {}

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.official.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Encode words with a leading space as one text; the tokens' lengths show where each ends."""
        ids = np.array(self.fast.encode_ordinary(" " + " ".join(words)), "<u4")
        ends = np.cumsum([len(w.encode("utf-8", "replace")) + 1 for w in words])
        cuts = np.searchsorted(np.cumsum(self.lengths[ids]), ends) + 1
        for word, a, b in zip(words, [0, *cuts[:-1]], cuts):
            self.later[word] = ids[a:b].tobytes()

    def __call__(self, texts: Sequence[str]) -> list[bytes]:
        out: list[bytes] = [b""] * len(texts)
        whole, split = [], []
        for i, text in enumerate(texts):
            if _SPACE_BESIDE_SPACE.search(text) or any(s in text for s in self.special) or text[-1:] == " ":
                whole.append(i)
            elif text:
                split.append((i, text.split(" ")))
        for i, ids in zip(whole, self._whole([texts[i] for i in whole])):
            out[i] = ids
        if len(self.later) + len(self.first) > MEMO_ENTRIES:
            self.later, self.first = {}, {}
        new = list({words[0] for _, words in split} - self.first.keys())
        self.first.update(zip(new, self._whole(new)))
        new = list({w for _, words in split for w in words[1:]} - self.later.keys())
        if new:
            self._learn(new)
        for i, (first, *rest) in split:
            out[i] = self.first[first] + b"".join(map(self.later.__getitem__, rest))
        return out


class WordCounts:
    """Number of tokens of texts under a tokenizer whose tokens never span white space."""

    def __init__(self, source: str):
        self.official = _official(source)
        self.memo: dict[str, int] = {}

    def _whole(self, texts: list[str]) -> list[int]:
        return [len(e.ids) for e in self.official.encode_batch_fast(texts, add_special_tokens=False)]

    def __call__(self, texts: Sequence[str]) -> list[int]:
        if len(self.memo) > MEMO_ENTRIES:
            self.memo = {}
        # Python also splits at four control characters that the tokenizer counts as symbols.
        words = [None if re.search("[\x1c-\x1f]", t) else t.split() for t in texts]
        new = list({w for ws in words if ws for w in ws} - self.memo.keys())
        self.memo.update(zip(new, self._whole(new)))
        whole = iter(self._whole([t for t, ws in zip(texts, words) if ws is None]))
        return [next(whole) if ws is None else sum(map(self.memo.__getitem__, ws)) for ws in words]


@lru_cache(maxsize=2)
def encoder(kind: Callable, source: str):
    """One encoder per Python worker and tokenizer; its memo lasts from task to task."""
    return kind(source)
