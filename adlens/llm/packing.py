"""Packing tokenized texts into training sequences under several limits at once.

A sequence has a limit on tokens, on segments (pieces of examples) and on tokens that
bear loss. This is vector bin packing: the next example for an open sequence is the one
whose needs have the largest dot product with what the sequence has left. When no
example fits any more, the longest is cut to fill the sequence, so hardly any padding remains.

Each task packs its own rows, so nothing is shuffled. Only a task's last sequences
could stay part full; they are cut at powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.token_ids import ByteLevelIds, encoder, read_tokenizer

#: Examples among which the packer chooses.
BLOCK = 1024


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold. By default segments do not bind: a limit on them leaves padding among very short texts."""

    tokens: int = 2048
    segments: int = 2048
    loss_tokens: int = 2048


class Packer:
    """Places examples one sequence at a time.

    An example is a range of token places of its text; tokens from place ``loss_from`` on
    bear loss. ``place`` calls get the example's number, its first place, its length, the
    sequence and the offset there.
    """

    def __init__(self, limits: Limits):
        self.limits = limits
        self.sequence = -1
        self.waiting = np.empty((0, 4), np.int64)  # number, first place, end, loss_from

    def add(self, examples: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int, int, int]]:
        """Take (number, length, loss_from) in; place all but what one sequence may still need."""
        new = np.array([(n, 0, length, loss) for n, length, loss in examples], np.int64).reshape(-1, 4)
        for block in range(0, len(new), BLOCK):
            self.waiting = np.concatenate([self.waiting, new[block : block + BLOCK]])
            while self._left() >= self.limits.tokens:
                yield from self._fill(self.limits.tokens)

    def finish(self) -> Iterator[tuple[int, int, int, int, int]]:
        """Place the rest into sequences whose lengths are powers of two."""
        while left := self._left():
            yield from self._fill(min(self.limits.tokens, 1 << (left.bit_length() - 1)))

    def _left(self) -> int:
        return int((self.waiting[:, 2] - self.waiting[:, 1]).sum())

    def _fill(self, capacity: int) -> Iterator[tuple[int, int, int, int, int]]:
        self.sequence += 1
        full = np.array([capacity, self.limits.segments, self.limits.loss_tokens])
        free = full.copy()
        while len(self.waiting) and free[0] and free[1]:
            _, first, end, loss_from = self.waiting.T
            needs = np.stack([end - first, np.ones_like(end), np.maximum(0, end - np.maximum(first, loss_from))], 1)
            fits = (needs <= free).all(1)
            if fits.any():
                best = int(np.argmax(np.where(fits, (needs / full) @ (free / full), -1)))
                length = needs[best, 0]
            else:
                # The piece may take the tokens before its loss starts and then as many as bear loss.
                cut = np.minimum(free[0], np.maximum(0, loss_from - first) + free[2])
                best = int(np.argmax(np.where(cut > 0, end - first, -1)))
                length = cut[best]
                if not length:
                    break
            number, start, stop, loss_from = map(int, self.waiting[best])
            yield number, start, int(length), self.sequence, int(capacity - free[0])
            free -= [length, 1, max(0, start + length - max(start, loss_from))]
            if start + length == stop:
                self.waiting = np.delete(self.waiting, best, 0)
            else:
                self.waiting[best, 1] += length


PIECES = "id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack_texts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
               prompt_col: str | None = None, end_id: int = 1, limits: Limits = Limits()) -> DataFrame:
    """The pieces of all texts, each with its place in a training sequence.

    ``tokenizer`` is the file of a byte-level tokenizer. A text becomes its ids and then
    ``end_id``. With ``prompt_col`` the ids of that column come first and bear no loss.
    Returns ``id_col``, ``start`` (ids of the text before the piece), ``length``,
    ``doc_tokens`` (ids of the whole text), ``sequence_id``, ``offset`` in the sequence and
    ``ids`` (little-endian 32-bit). Null and empty texts consist of ``end_id`` alone.
    Repeated rows are packed each, null ids stay null, other columns are ignored.
    """
    source = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))
    end = np.array([end_id], "<u4").tobytes()

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(ByteLevelIds, source.value)
        packer = Packer(limits)
        base = TaskContext.get().partitionId() << 40
        held: dict[int, tuple[int | None, bytes]] = {}
        count = 0

        def frame(pieces: Iterator[tuple[int, int, int, int, int]]) -> pd.DataFrame:
            out = []
            for number, start, length, sequence, offset in pieces:
                doc, ids = held[number]
                out.append((doc, start, length, len(ids) // 4, base + sequence, offset, ids[4 * start : 4 * (start + length)]))
            result = pd.DataFrame(out, columns=["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
            return result.astype({"id": "Int64"})

        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.iloc[at : at + BLOCK]
                prompts = encode(part["prompt"].fillna("").tolist())
                texts = encode(part["text"].fillna("").tolist())
                examples = []
                for doc, prompt, text in zip(part["id"].tolist(), prompts, texts):
                    held[count] = (None if pd.isna(doc) else int(doc), prompt + text + end)
                    examples.append((count, len(held[count][1]) // 4, len(prompt) // 4))
                    count += 1
                yield frame(packer.add(examples))
                waiting = set(packer.waiting[:, 0].tolist())
                held = {n: x for n, x in held.items() if n in waiting}
        yield frame(packer.finish())

    prompt = F.col(prompt_col) if prompt_col else F.lit("")
    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), prompt.alias("prompt"))
            .mapInPandas(rows, PIECES).withColumnRenamed("id", id_col))
