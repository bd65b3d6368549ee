"""Exact token ids of long texts, joined from the ids of their halves.

A byte-pair encoder handles a text as a whole, however long it is. Here a long
text is cut in halves until they are short, the parts are encoded side by side,
and neighbours are joined again in pairs. Only what lies around a join can
differ from the encoding of the whole text, so that is encoded anew, in a window
that grows until it meets a token of its left and one of its right neighbour.

Two tokens may stand side by side in an encoding if, and only if, encoding them
together gives the same two; so a sequence in which all neighbours may is the
encoding of its text. Where the window has a token in common with each
neighbour, the joined sequence has only such neighbours.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.common import bound_arrow_batches, slices
from orderlens.llm.packing import TextEncoder

#: Characters on each side of a join that are encoded first.
FIRST_WINDOW = 64


def _parts_evenly(text: str, at: int) -> bool:
    """Whether what follows ``at`` is split into words without regard to what precedes.

    Not so within an apostrophe's ending ('s, 're) or before a character that
    normalisation may unite with the one before it.
    """
    after = text[at]
    return "'" not in text[at - 1 : at + 1] and unicodedata.category(after)[0] != "M" and not "ᅠ" <= after <= "ᇿ"


class TreeEncoder:
    """Encodes texts with a byte-pair tokeniser that splits at white space,
    letters, digits and punctuation; ids as unsigned 32-bit integers."""

    def __init__(self, tokenizer_json: str, longest_part: int):
        self.short = TextEncoder(tokenizer_json)
        self.tokenizer = self.short.tokenizer
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.longest_part = max(longest_part, 1)
        # A special token is found as a whole; none reaches further than this.
        self.margin = max([len(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()], default=0) + 3

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self._encode_long(t) if len(t) > self.longest_part else np.frombuffer(self.short.encode(t.encode()), "<u4") for t in texts]

    def _encode_long(self, text: str) -> np.ndarray:
        ends = self._cuts(0, len(text))
        spans = list(zip(ends, ends[1:]))
        encoded = self.tokenizer.encode_batch_fast([text[a:b] for a, b in spans], add_special_tokens=False)
        return self._join(text, [(a, b, np.array(part.ids, "<u4")) for (a, b), part in zip(spans, encoded, strict=True)])

    def decode(self, ids: np.ndarray) -> str:
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)

    def _cuts(self, begin: int, end: int) -> list[int]:
        """Ends of the parts into which halving cuts a text."""
        if end - begin <= self.longest_part:
            return [begin, end]
        middle = (begin + end) // 2
        return self._cuts(begin, middle)[:-1] + self._cuts(middle, end)

    def _join(self, text: str, parts: list[tuple[int, int, np.ndarray]]) -> np.ndarray:
        while len(parts) > 1:
            pairs = [
                (left[0], right[1], self._join_two(text, left[0], right[0], right[1], left[2], right[2]))
                for left, right in zip(parts[::2], parts[1::2])
            ]
            parts = pairs + parts[len(pairs) * 2 :]
        return parts[0][2]

    def _join_two(self, text: str, begin: int, cut: int, end: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        width = FIRST_WINDOW
        while True:
            first, last = max(begin, cut - width), min(end, cut + width)
            window = self._tokens(text, first, last)
            before, after = (0, 0), (0, len(window))
            if first > begin:
                before = self._agreed(text, self._tokens(text, first, cut), window, (first, cut), left, from_end=True)
            if last < end:
                after = self._agreed(text, self._tokens(text, cut, last), window, (cut, last), right, from_end=False)
            if before and after and before[1] <= after[1]:
                middle = np.array([token for token, _, _ in window[before[1] : after[1]]], "<u4")
                kept = right[after[0] :] if last < end else right[:0]
                return np.concatenate([left[: before[0]], middle, kept])
            width *= 2

    def _tokens(self, text: str, begin: int, end: int) -> list[tuple[int, int, int]]:
        """Tokens of a stretch of the text: id, begin and end."""
        found = self.tokenizer.encode(text[begin:end], add_special_tokens=False)
        return [(token, begin + a, begin + b) for token, (a, b) in zip(found.ids, found.offsets, strict=True)]

    def _agreed(
        self, text: str, alone: list[tuple[int, int, int]], window: list[tuple[int, int, int]], span: tuple[int, int], ids: np.ndarray, from_end: bool
    ) -> tuple[int, int] | None:
        """A token that the window has in common with a neighbour: its place in the
        neighbour's ``ids`` and in ``window``.

        ``alone`` is the neighbour's share of the window, ``span``, encoded by
        itself; it tells where the neighbour's tokens near the join lie.
        """
        places = {token: i for i, token in enumerate(window)}
        order = range(len(alone)) if from_end else range(len(alone) - 1, -1, -1)
        for i in order:
            _, start, stop = alone[i]
            if start < span[0] + self.margin or stop > span[1] - self.margin or alone[i] not in places:
                continue
            whole = (i == 0 or alone[i - 1][2] <= start) and stop > start and _parts_evenly(text, start)
            at = places[alone[i]]
            if not whole or (at and window[at - 1][2] > start):
                continue
            own = np.array([token for token, _, _ in (alone[i:] if from_end else alone[: i + 1])], "<u4")
            stored = ids[len(ids) - len(own) :] if from_end else ids[: len(own)]
            if np.array_equal(own, stored):
                return (len(ids) - len(own) if from_end else i), at
        return None


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str, longest_part: int) -> TreeEncoder:
    return TreeEncoder(tokenizer_json, longest_part)


def encode_texts(docs: DataFrame, tokenizer_file: str, longest_part: int = 65_536) -> DataFrame:
    """Token ids of every whole text, and the text that they decode to.

    ``docs`` has ``doc_id`` and ``text``; other columns are left out. Returns
    ``doc_id``, ``ids`` (little-endian unsigned 32-bit integers) and ``decoded``,
    both exactly as the tokeniser gives them for the whole text without adding
    special tokens. Texts longer than ``longest_part`` characters are encoded in
    parts. NULL and empty texts have no ids. Repeated rows are encoded alike.
    """
    bound_arrow_batches(docs.sparkSession)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json, longest_part)
        for batch in batches:
            done = 0
            for texts in slices(batch.column("text"), 256):
                ids = encoder.encode([text or "" for text in texts])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(done, len(texts)),
                        pa.array([i.tobytes() for i in ids], pa.binary()),
                        pa.array([encoder.decode(i) for i in ids], pa.string()),
                    ],
                    ["doc_id", "ids", "decoded"],
                )
                done += len(texts)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text")).mapInArrow(encode, f"doc_id {id_type}, ids binary, decoded string")
