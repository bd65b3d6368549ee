"""Pack tokenised documents into as few fixed-length sequences as possible.

Bin packing depends on the lengths only, and there are at most ``capacity``
different ones. So the table of counts per length is all that has to meet in
one place: it is packed there with the reduction of Martello and Toth followed
by best fit, and the result, a short list of fillings with their numbers of
copies, tells every piece its place from its length and its rank among the
pieces of that length.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.common import bound_arrow_batches, utf8
from orderlens.session import checkpointed

#: Words whose ids a task remembers, to hold its memory near 40 MB.
REMEMBERED_WORDS = 200_000

#: Rows ranked together in one group; lengths shared by more rows are split.
RANKED_TOGETHER = 100_000

#: Punctuation that the pre-tokeniser parts from the letters before it.
TRAILING = ".,;:!?|$%&*#"

#: One filling: how many sequences have it, and its (length, pieces) pairs.
Filling = tuple[int, list[tuple[int, int]]]


class TextEncoder:
    """Token ids of whole texts as little-endian unsigned 32-bit integers.

    A tokeniser that marks word ends and drops white space gives a word the
    same ids wherever it stands, so each word is encoded once and remembered.
    Texts with special tokens, and tokenisers of other kinds, are encoded
    whole.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        suffix = json.loads(tokenizer_json)["model"].get("end_of_word_suffix")
        self.by_word = bool(suffix) and not self._ids(" \n")
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.special = [t.content.encode().lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[bytes, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: bytes) -> bytes:
        lowered = text.lower()
        if not self.by_word or any(token in lowered for token in self.special):
            return self._ids(text.decode())
        words = lowered.split()
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            if len(self.known) > REMEMBERED_WORDS:
                self.known.clear()
            self._learn({word for word in words if word not in self.known})
        return b"".join(map(self.known.__getitem__, words))

    def _learn(self, words: set[bytes]) -> None:
        parted, stems = [], set()
        for word in words:
            text = word.decode()
            stem = text.rstrip(TRAILING)
            if stem.lower().isalpha():  # lower-casing may add a mark, which joins the punctuation
                tail = text[len(stem) :].encode()
                if tail and tail not in self.known:
                    self.known[tail] = self._ids(tail.decode())
                parted.append((word, stem.encode(), tail))
                stems.add(stem)
            else:
                self.known[word] = self._ids(text)
        unseen = [stem for stem in stems if stem.encode() not in self.known]
        if unseen:
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(unseen)], add_special_tokens=False)[0].ids, "<u4")
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(unseen):
                start = 0
                for stem, end in zip(unseen, ends.tolist(), strict=True):
                    self.known[stem.encode()] = ids[start:end].tobytes()
                    start = end
            else:  # lower-casing put a mark that is no letter into some word
                self.known.update((stem.encode(), self._ids(stem)) for stem in unseen)
        for word, stem, tail in parted:
            if tail:
                self.known[word] = self.known[stem] + self.known[tail]


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> TextEncoder:
    return TextEncoder(tokenizer_json)


def token_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text", end_id: int = 0
) -> DataFrame:
    """Tokenise every text and cut only those longer than ``capacity``.

    Returns ``id_col``, ``piece`` (from 0), ``start`` (the document's tokens
    before the piece), ``length`` and ``ids`` (little-endian unsigned 32-bit).
    Each document ends with ``end_id``, so an empty or NULL text is one piece
    of one token. Other columns are left out; repeated rows give repeated
    pieces.
    """
    bound_arrow_batches(docs.sparkSession)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    source = docs.select(F.col(id_col), F.col(text_col).alias("__text"))
    id_type = source.schema[0].dataType.simpleString()
    width = 4 * capacity
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json)
        for batch in batches:
            rows, starts, pieces = [], [], []
            for row, text in enumerate(utf8(batch, "__text")):
                ids = encoder.encode(text) + end
                for start in range(0, len(ids), width):
                    rows.append(row)
                    starts.append(start // 4)
                    pieces.append(ids[start : start + width])
            start = np.array(starts, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows, pa.int64())),
                    pa.array((start // capacity).astype(np.int32)),
                    pa.array(start),
                    pa.array(np.array([len(p) // 4 for p in pieces], np.int64)),
                    pa.array(pieces, pa.binary()),
                ],
                [id_col, "piece", "start", "length", "ids"],
            )
        encoder.known.clear()

    return source.mapInArrow(cut, f"`{id_col}` {id_type}, piece int, start long, length long, ids binary")


def _dominating_partners(counts: np.ndarray, size: int, capacity: int) -> tuple[int, ...] | None:
    """Partners of one item of ``size`` that no other choice can beat.

    A set of partners dominates another if the other's items can be parted
    into groups that each fit into one of its own items: swapping them then
    never costs a sequence. None if no set of up to two partners is proven.
    """
    room = capacity - size
    left = counts[: room + 1].copy()
    if size <= room:
        left[size] -= 1
    sizes = np.flatnonzero(left)
    if not len(sizes):
        return ()
    largest = int(sizes[-1])
    smallest = np.repeat(sizes[:3], np.minimum(left[sizes[:3]], 3))[:3]
    if largest == room or len(smallest) < 2 or smallest[:2].sum() > room:
        return (largest,)
    if len(smallest) == 3 and smallest.sum() <= room:
        return None
    # Two partners fit at most. One alone wins if no pair is larger than it.
    mates = np.searchsorted(sizes, room - sizes, side="right") - 1
    if (sizes + sizes[mates])[mates >= 0].max() <= largest:
        return (largest,)
    # A pair wins if it holds the largest partner and no pair has a larger second.
    left[largest] -= 1
    fitting = np.flatnonzero(left[: room - largest + 1])
    left[largest] += 1
    after = np.where(left[sizes] > 1, sizes, np.append(sizes[1:], room + 1))
    seconds = sizes[sizes + after <= room]
    if len(fitting) and len(seconds) and seconds[-1] <= fitting[-1]:
        return (largest, int(fitting[-1]))
    return None


def fix_dominating(counts: np.ndarray, capacity: int) -> tuple[list[Filling], np.ndarray]:
    """Martello-Toth reduction: fix fillings that some best packing must hold.

    ``counts[length]`` items are given; returns the fixed fillings and the
    counts of what remains. Sizes are taken from the largest down, again and
    again until nothing more can be fixed.
    """
    counts, fixed, changed = counts.copy(), [], True
    while changed:
        changed = False
        for size in np.flatnonzero(counts)[::-1].tolist():
            while counts[size] and (partners := _dominating_partners(counts, size, capacity)) is not None:
                need = Counter((size, *partners))
                copies = int(min(counts[s] // n for s, n in need.items()))
                for s, n in need.items():
                    counts[s] -= copies * n
                fixed.append((copies, list(need.items())))
                changed = True
    return fixed, counts


def best_fit(counts: np.ndarray, capacity: int) -> list[Filling]:
    """Best fit by decreasing length, all equal sequences at once."""
    by_room: dict[int, list[Filling]] = defaultdict(list)
    rooms = np.zeros(capacity + 1, bool)

    def put(room: int, filling: Filling) -> None:
        if filling[0]:
            by_room[room].append(filling)
            rooms[room] = True

    for size in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[size])
        while left:
            fitting = np.flatnonzero(rooms[size:])
            if len(fitting):
                room = size + int(fitting[0])
                copies, items = by_room[room].pop()
                rooms[room] = bool(by_room[room])
            else:
                room, copies, items = capacity, left, []
            each = room // size
            full = min(copies, left // each)
            put(room - each * size, (full, [*items, (size, each)]))
            left -= full * each
            rest = copies - full
            if left and rest:  # fewer than fill one more sequence
                put(room - left * size, (1, [*items, (size, left)]))
                left, rest = 0, rest - 1
            if items:
                put(room, (rest, items))
    return [filling for group in by_room.values() for filling in group]


def plan_packing(counts: dict[int, int], capacity: int) -> list[Filling]:
    """Fillings that hold all items: fixed ones first, then best fit."""
    table = np.zeros(capacity + 1, np.int64)
    for size, n in counts.items():
        if not 0 < size <= capacity:
            raise ValueError(f"length {size} is not between 1 and {capacity}")
        table[size] = n
    fixed, rest = fix_dominating(table, capacity)
    return fixed + best_fit(rest, capacity)


def _places(fillings: list[Filling]) -> dict[int, np.ndarray]:
    """Per length, rows of (first rank, pieces per sequence, first sequence, offset)."""
    ranks: Counter[int] = Counter()
    places: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)
    sequence = 0
    for copies, items in fillings:
        offset = 0
        for size, each in items:
            places[size].append((ranks[size], each, sequence, offset))
            ranks[size] += copies * each
            offset += size * each
        sequence += copies
    return {size: np.array(rows, np.int64) for size, rows in places.items()}


def pack(pieces: DataFrame, order_by: list[str], capacity: int = 2048) -> DataFrame:
    """Give every row of ``pieces`` a ``sequence_id`` and an ``offset`` in it.

    ``length`` (1 to ``capacity``) says how much room a row takes; the other
    columns are kept, so leave large ones out. Sequences are filled without
    gaps from offset 0. ``order_by`` names columns that tell rows apart; rows
    that agree on all of them may swap places. An empty table stays empty.
    The rows are computed once and only these narrow rows are shuffled.
    """
    pieces = checkpointed(pieces)
    sizes = pieces.groupBy("length").count()
    counts = {row[0]: row[1] for row in sizes.collect()}  # at most `capacity` rows
    places = _places(plan_packing(counts, capacity))

    # Ranks within a length, without one task for a length that many rows share.
    shards = F.broadcast(sizes.select("length", F.ceil(F.col("count") / RANKED_TOGETHER).alias("__shards")))
    sharded = pieces.join(shards, "length").withColumn(
        "__shard", F.pmod(F.xxhash64(*order_by), F.col("__shards"))
    )
    group = Window.partitionBy("length", "__shard")
    before = (
        sharded.groupBy("length", "__shard")
        .count()
        .select(
            "length",
            "__shard",
            (F.sum("count").over(Window.partitionBy("length").orderBy("__shard")) - F.col("count")).alias("__before"),
        )
    )
    ranked = (
        sharded.withColumn("__row", F.row_number().over(group.orderBy(*order_by)))
        .join(before, ["length", "__shard"])
        .withColumn("__rank", F.col("__before") + F.col("__row") - 1)
    )

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
        for size, rows in length.groupby(length).indices.items():
            first, each, start, at = places[size][
                np.searchsorted(places[size][:, 0], rank.to_numpy()[rows], side="right") - 1
            ].T
            nth = rank.to_numpy()[rows] - first
            sequence[rows], offset[rows] = start + nth // each, at + nth % each * size
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    return ranked.withColumn("__place", place("length", "__rank")).select(*pieces.columns, "__place.*")


def sequences(placed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and its token ``ids``.

    ``placed`` needs the pieces' ``ids`` beside their places; each group holds
    one sequence, so its size is bounded by the capacity.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(F.col("parts.ids"), F.lit(b""), lambda all_ids, ids: F.concat(all_ids, ids))
    return placed.groupBy("sequence_id").agg(parts.alias("parts")).select("sequence_id", joined.alias("ids"))
