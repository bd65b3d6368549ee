"""Phrases whose words occur together far more often than apart.

Every run of two to four words is counted exactly, in counting quotient filters:
a phrase is the packed ids of its words, which are permuted so that they spread
evenly. The first bits, the quotient, say in which part of the filter a phrase
is counted; only the remaining bits are stored with the count. The permutation
can be undone, so no two phrases are ever mixed up and the words can be read back.
Tasks fill filters of their own, which are merged quotient by quotient.

Only words that are frequent enough to be in a phrase get ids. Each shard of the
corpus gets the ids of its own words, so no task ever holds the vocabulary.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.common import bound_arrow_batches, utf8
from orderlens.session import checkpointed

LENGTHS = (2, 3, 4)

#: A piece of text ends at each of these.
ENDS = re.compile(rb"[.,;:!?\n-\r]+")

#: Word ids are dealt out in so many groups side by side.
ID_GROUPS = 256

#: Phrases that a task counts before it hands on a filter.
COUNTED_TOGETHER = 1 << 22

#: Words of the corpus for each quotient of the merged filter.
FOR_EACH_QUOTIENT = 1 << 20

#: A shard is closed after the text with which it has so many different words.
SHARD_WORDS = 48_000

U64 = np.uint64


def _bits(n: int) -> np.uint64:
    return U64((1 << n) - 1)


class Filter(NamedTuple):
    """How phrases of so many words, with ids of so many ``bits``, are stored."""

    words: int
    bits: int
    quotient: int

    def _halves(self) -> tuple[int, int]:
        return (self.words + 1) // 2 * self.bits, self.words // 2 * self.bits

    def _mixed(self, half: np.ndarray, turn: int) -> np.ndarray:
        x = (half + U64(turn)) * U64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> U64(32))) * U64(0xD6E8FEB86659FD93)
        return x ^ (x >> U64(32))

    def split(self, ids: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Quotients and remainders (upper and lower 64 bits) of phrases, given word by word."""
        wide, narrow = self._halves()
        middle = (self.words + 1) // 2
        left, right = np.zeros(len(ids[0]), U64), np.zeros(len(ids[0]), U64)
        for word in ids[:middle]:
            left = left << U64(self.bits) | word.astype(U64)
        for word in ids[middle:]:
            right = right << U64(self.bits) | word.astype(U64)
        # Each half is changed by the other, which undoes itself in reverse order.
        left = left ^ self._mixed(right, 1) & _bits(wide)
        right = right ^ self._mixed(left, 2) & _bits(narrow)
        left = left ^ self._mixed(right, 3) & _bits(wide)
        kept = wide - self.quotient
        rest = left & _bits(kept)
        return left >> U64(kept), rest >> U64(64 - narrow), rest << U64(narrow) | right

    def join(self, quotient: int, upper: np.ndarray, lower: np.ndarray) -> np.ndarray:
        """The word ids of phrases as [phrase, word]."""
        wide, narrow = self._halves()
        right = lower & _bits(narrow)
        left = U64(quotient) << U64(wide - self.quotient) | upper << U64(64 - narrow) | lower >> U64(narrow)
        left = left ^ self._mixed(right, 3) & _bits(wide)
        right = right ^ self._mixed(left, 2) & _bits(narrow)
        left = left ^ self._mixed(right, 1) & _bits(wide)
        middle = (self.words + 1) // 2
        halves = [(left, middle - 1 - i) for i in range(middle)] + [(right, self.words - middle - 1 - i) for i in range(self.words - middle)]
        return np.stack([half >> U64(place * self.bits) & _bits(self.bits) for half, place in halves], axis=1).astype(np.int32)

    @property
    def width(self) -> int:
        """Bytes of a stored remainder."""
        return max(-(-(self.words * self.bits - self.quotient) // 8), 1)

    def pack(self, upper: np.ndarray, lower: np.ndarray) -> np.ndarray:
        """Remainders as [byte, phrase]: of sorted ones, the upper bytes are alike and compress well."""
        return np.stack([lower, upper], axis=1).astype("<u8").view(np.uint8)[:, : self.width].T

    def unpack(self, stored: bytes) -> tuple[np.ndarray, np.ndarray]:
        full = np.zeros((len(stored) // self.width, 16), np.uint8)
        full[:, : self.width] = np.frombuffer(stored, np.uint8).reshape(self.width, -1).T
        both = full.view("<u8")
        return both[:, 1], both[:, 0]


def _counted(keys: tuple[np.ndarray, ...], counts: np.ndarray | None = None) -> tuple[list[np.ndarray], np.ndarray]:
    """Different keys in order, each with its number or the sum of its ``counts``."""
    varied = [k for k in keys if len(k) and k.min() != k.max()]
    order = np.lexsort(varied[::-1]) if varied else np.arange(len(keys[0]))
    keys = [k[order] for k in keys]
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    starts = np.flatnonzero(new)
    numbers = np.diff(np.append(starts, len(order))) if counts is None else np.add.reduceat(counts[order], starts) if len(starts) else counts
    return [k[starts] for k in keys], numbers


def index_words(docs: DataFrame) -> DataFrame:
    """The corpus in shards, with their words listed once.

    ``docs`` has ``text`` and ``lang``. Columns: ``shard``, ``lang``, ``words``
    (``word, n``) and ``places``: for each word of the texts in order its number
    in ``words``, where 0 stands for the end of a piece.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = count(TaskContext.get().partitionId() << 32)
        open_shards: dict[str, tuple[defaultdict[bytes, int], list[np.ndarray]]] = {}

        def closed(lang: str) -> pa.RecordBatch:
            numbers, texts = open_shards.pop(lang)
            place_type = np.dtype("<u2" if len(numbers) <= 1 << 16 else "<u4")
            places = np.concatenate(texts)
            counts = np.bincount(places, minlength=len(numbers))[1:]
            words = pa.StructArray.from_arrays([pa.array(list(numbers)[1:], pa.binary()), pa.array(counts, pa.int64())], ["word", "n"])
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([next(shards)], pa.int64()),
                    pa.array([lang]),
                    pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words),
                    pa.array([places.astype(place_type).tobytes()], pa.binary()),
                    pa.array([place_type.itemsize], pa.int32()),
                ],
                ["shard", "lang", "words", "places", "place_bytes"],
            )

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), utf8(batch, "text"), strict=True):
                if lang not in open_shards:
                    open_shards[lang] = (defaultdict(), [])
                    open_shards[lang][0].default_factory = open_shards[lang][0].__len__
                numbers, texts = open_shards[lang]
                texts.append(np.fromiter(map(numbers.__getitem__, [b".", *ENDS.sub(b" . ", text.lower()).split()]), np.uint32))
                if len(numbers) >= SHARD_WORDS:
                    yield closed(lang)
        for lang in list(open_shards):
            yield closed(lang)

    return docs.select("lang", "text").mapInArrow(
        index, "shard long, lang string, words array<struct<word:binary,n:long>>, places binary, place_bytes int"
    )


def number_words(shards: DataFrame, least: int) -> DataFrame:
    """``lang, word, n, id`` of all words that occur ``least`` times in their language.

    Ids are close together, from 1 in each language, without sorting all words in
    one place: they are dealt out in groups side by side.
    """
    counts = shards.select("lang", F.explode("words").alias("w")).groupBy("lang", "w.word").agg(F.sum("w.n").alias("n"))
    group = F.pmod(F.xxhash64("word"), F.lit(ID_GROUPS))
    place = F.row_number().over(Window.partitionBy("lang", "group").orderBy("word"))
    numbered = counts.where(F.col("n") >= least).withColumn("group", group)
    return numbered.select("lang", "word", "n", ((place - 1) * ID_GROUPS + F.col("group") + 1).cast("int").alias("id"))


def count_phrases(shards: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """``lang, gram`` (word ids), ``n``: phrases that occur ``least`` times."""
    size = words.agg(F.max("id").alias("id"), F.sum("n").alias("n")).first()
    bits = max(int(size["id"] or 1).bit_length(), 4)
    if bits > 31:
        raise ValueError("too many frequent words for ids of 31 bits; raise the least count")
    quotient = min(max(int((size["n"] or 1) // FOR_EACH_QUOTIENT).bit_length(), 8), bits)
    filters = {k: Filter(k, bits, quotient) for k in LENGTHS}

    listed = shards.select("shard", "lang", F.posexplode("words").alias("at", "w")).select("shard", "lang", "at", "w.word")
    own = listed.join(words.select("lang", "word", "id"), ["lang", "word"]).groupBy("shard").agg(F.collect_list(F.struct("at", "id")).alias("ids"))
    known = shards.select("shard", "lang", F.size("words").alias("size"), "places", "place_bytes").join(own, "shard")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[tuple[str, int], list] = defaultdict(list)
        held = 0

        def handed_on() -> Iterator[pa.RecordBatch]:
            for (lang, k), parts in waiting.items():
                (quotients, upper, lower), counts = _counted(tuple(np.concatenate(x) for x in zip(*parts, strict=True)))
                stored = filters[k].pack(upper, lower)
                starts = np.flatnonzero(np.diff(quotients, prepend=quotients[:1] + U64(1)))
                ends = np.append(starts[1:], len(quotients))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([lang] * len(starts), pa.string()),
                        pa.array([k] * len(starts), pa.int32()),
                        pa.array(quotients[starts].astype(np.int32)),
                        pa.array([stored[:, a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()),
                        pa.array([counts[a:b].astype(np.min_scalar_type(counts[a:b].max())).tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()),
                    ],
                    ["lang", "words", "quotient", "remainders", "counts"],
                )
            waiting.clear()

        for batch in batches:
            for row in range(batch.num_rows):
                column = {name: batch.column(name)[row] for name in batch.schema.names}
                ids = np.zeros(column["size"].as_py() + 1, np.int32)  # 0: end of a piece, or too rare
                found = column["ids"].values
                ids[found.field("at").to_numpy() + 1] = found.field("id").to_numpy()
                places = np.frombuffer(column["places"].as_buffer(), f"<u{column['place_bytes'].as_py()}")
                text = ids[places]
                for k in LENGTHS:
                    starts = np.flatnonzero(np.logical_and.reduce([text[i : len(text) - k + 1 + i] > 0 for i in range(k)]))
                    if len(starts):
                        waiting[column["lang"].as_py(), k].append(filters[k].split([text[starts + i] for i in range(k)]))
                        held += len(starts)
                if held >= COUNTED_TOGETHER:
                    yield from handed_on()
                    held = 0
        yield from handed_on()

    def merge(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lang, k, quotient = (value.as_py() for value in key)
        upper, lower, counts = [], [], []
        for part in parts:
            for remainders, numbers in zip(part.column("remainders").to_pylist(), part.column("counts").to_pylist(), strict=True):
                high, low = filters[k].unpack(remainders)
                upper.append(high)
                lower.append(low)
                counts.append(np.frombuffer(numbers, f"<u{len(numbers) // len(high)}").astype(np.int64))
        (high, low), total = _counted((np.concatenate(upper), np.concatenate(lower)), np.concatenate(counts))
        often = total >= least
        grams = filters[k].join(quotient, high[often], low[often])
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(grams), pa.string()), pa.array(list(grams), pa.list_(pa.int32())), pa.array(total[often], pa.int64())],
            ["lang", "gram", "n"],
        )

    filled = known.select("lang", "size", "places", "place_bytes", "ids").mapInArrow(
        fill, "lang string, words int, quotient int, remainders binary, counts binary"
    )
    return filled.groupBy("lang", "words", "quotient").applyInArrow(merge, "lang string, gram array<int>, n long")


def score_phrases(grams: DataFrame) -> DataFrame:
    """Each phrase of two words or more at its weakest cut: ``lang, gram, a, l, r, score``.

    ``grams`` has the counts ``n`` of phrases and of all their parts.
    """
    wide = "decimal(38,0)"
    cuts = grams.where(F.size("gram") > 1).select("lang", "gram", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("gram") - 1)).alias("k"))
    parts = cuts.select("*", F.slice("gram", F.lit(1), F.col("k")).alias("first"), F.expr("slice(gram, k + 1, size(gram) - k)").alias("rest"))
    first = grams.select("lang", F.col("gram").alias("first"), F.col("n").alias("l"))
    rest = grams.select("lang", F.col("gram").alias("rest"), F.col("n").alias("r"))
    whole = F.expr(f"(cast(2000000 as {wide}) * cast(a as {wide})) div (cast(l as {wide}) + cast(r as {wide}))")
    scored = parts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"]).withColumn("score", whole.cast("long"))
    weakest = F.min(F.struct("score", "k", "l", "r"))
    return scored.groupBy("lang", "gram", "a").agg(weakest.alias("cut")).select("lang", "gram", "a", "cut.l", "cut.r", "cut.score")


def not_covered(scored: DataFrame, covered: int) -> DataFrame:
    """Without phrases that, in ``covered`` of 100 cases or more, are part of one longer phrase."""
    inner = F.expr(
        "flatten(transform(sequence(2, size(gram) - 1), k -> transform(sequence(1, size(gram) - k + 1), i -> slice(gram, i, k))))"
    )
    longer = scored.where(F.size("gram") > 2).select("lang", F.explode(inner).alias("gram"), "a")
    longest = longer.groupBy("lang", "gram").agg(F.max("a").alias("within"))
    part = F.coalesce(F.col("within").cast("decimal(38,0)") * 100 >= F.col("a").cast("decimal(38,0)") * covered, F.lit(False))
    return scored.join(longest, ["lang", "gram"], "left").where(~part).drop("within")


def collocations(docs: DataFrame, least: int = 30, most: int = 2000, covered: int = 80) -> DataFrame:
    """The ``most`` strongest phrases of two to four words in each language.

    ``docs`` has ``text`` and ``lang``; other columns are left out. A to Z are
    lower-cased. Phrases don't reach over punctuation, line ends or texts. NULL
    texts are empty, a NULL ``lang`` is ``und``, and repeated rows count as often
    as they occur.

    A phrase occurs at least ``least`` times (``a``). At each cut in two, it
    scores two million times ``a`` by the counts of its parts, ``l`` and ``r``,
    together, rounded down; the lowest counts, of equal ones the first. A phrase
    is left out if a longer one that holds it makes up ``covered`` per cent of its
    occurrences. Ties in rank go to the more frequent phrase, then to the smaller
    in byte order. Columns: ``lang, rank, phrase, a, l, r, n`` (all words of the
    language), ``score``.
    """
    bound_arrow_batches(docs.sparkSession)
    shards = checkpointed(index_words(docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))))
    words = checkpointed(number_words(shards, least))
    single = words.select("lang", F.array("id").alias("gram"), "n")
    grams = checkpointed(count_phrases(shards, words, least).unionByName(single))
    kept = not_covered(score_phrases(grams), covered).withColumn("row", F.struct("gram", "a", "l", "r", "score"))

    spelled = (
        kept.select("lang", "row", F.posexplode("gram").alias("at", "id"))
        .join(words.select("lang", "id", "word"), ["lang", "id"])
        .groupBy("lang", "row")
        .agg(F.sort_array(F.collect_list(F.struct("at", F.col("word").cast("string").alias("word")))).alias("words"))
        .select("lang", "row.*", F.array_join("words.word", " ").alias("phrase"))
    )
    best = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    totals = shards.groupBy("lang").agg(F.sum(F.aggregate("words", F.lit(0).cast("long"), lambda n, w: n + w["n"])).alias("n"))
    ranked = spelled.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
