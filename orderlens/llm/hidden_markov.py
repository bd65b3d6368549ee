"""Hidden Markov language model, trained by Baum-Welch on all partitions.

Frequent words are symbols of their own. Every other word emits the symbol of
its class, given by its last letters, times its share of that class in each
state, so any word has a probability and all of them sum to one. A text's
likelihood is the exact forward recursion over its words.

Every word of the training texts has learned emissions of its own. Those of the
frequent words are sent to the tasks. Those of rarer words, of which there is
no bound, go only to the shards of the corpus that have them. A shard lists each
of its rare words once, and stays where it is from round to round.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from orderlens.llm.common import bound_arrow_batches, released_shuffles, utf8
from orderlens.session import checkpointed

#: Words whose emissions are sent to every task, at most; with the classes, symbols
#: fit in 16 bits. Emissions of all other words are sent to the shards that have them.
FREQUENT = 60_000
CLASSES = 256

#: Training cuts texts into windows of so many tokens.
WINDOW = 128

#: Windows for the first guess of the model.
STARTING_WINDOWS = 3000

#: Windows, or texts, that go through the recursions side by side.
ABREAST = 2048

#: A shard is closed after the text with which it has so many rare words, or tokens.
SHARD_WORDS = 400_000
SHARD_TOKENS = 1 << 22

#: Bits for a word's number within its shard. One text alone may pass ``SHARD_WORDS``.
WORD_BITS = 28

#: Bits for a shard's number within its task.
SHARD_BITS = 14

#: Stands for a rare word until its class is filled in.
UNLISTED = 0xFFFF

#: A share of one, in 16 bits.
FULL = 0xFFFF

#: Sums by symbol reach the driver in so many rows.
SYMBOL_GROUPS = 64

#: Tokens of prior evidence with which a state emits words as the corpus does.
PRIOR = 200.0


class Vocabulary(NamedTuple):
    """What tasks need to know: frequent words with counts, and the classes' sizes."""

    symbols: dict[bytes, int]
    counts: np.ndarray  # of frequent words
    class_tokens: np.ndarray
    class_words: np.ndarray
    tokens: int
    words: int


class Model(NamedTuple):
    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray  # [symbol, state]; a last row of ones stands for no token


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased words and the end of the text, which is the empty word."""
    return [*text.lower().split(), b""]


def _class_of(word: bytes) -> int:
    return zlib.crc32(word[-3:]) % CLASSES


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (bytes), ``n``: how often each word occurs in the column ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[bytes] = Counter()
            for text in utf8(batch, "text"):
                found.update(words_of(text))
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    """The frequent words, and the sizes of the classes of all others.

    The least count of a frequent word is chosen from a histogram, so that at
    most ``FREQUENT`` words have it.
    """
    band = F.floor(F.log2("n") * 16).cast("int")
    bands = sorted(counts.groupBy(band.alias("band")).agg(F.count("*").alias("words")).collect(), reverse=True)
    least, taken = 1 << 30, 0
    for row in bands:
        taken += row["words"]
        if taken > FREQUENT:
            break
        least = row["band"]
    frequent = sorted((bytes(row["word"]), row["n"]) for row in counts.where(band >= least).collect())
    rare = counts.where(band < least)
    group = (F.crc32(F.substring("word", -3, 3)) % CLASSES).alias("class")
    class_tokens, class_words = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in rare.groupBy(group).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        class_tokens[row["class"]], class_words[row["class"]] = row["n"], row["words"]
    return Vocabulary(
        {word: i for i, (word, _) in enumerate(frequent)},
        np.array([n for _, n in frequent], np.int64),
        class_tokens,
        class_words,
        int(sum(n for _, n in frequent) + class_tokens.sum()),
        int(len(frequent) + class_words.sum()),
    )


def _is_rare(model: Model, symbols: np.ndarray) -> np.ndarray:
    """Where symbols are classes, which stand for rare words."""
    nothing = len(model.emits) - 1
    return (symbols >= nothing - CLASSES) & (symbols < nothing)


def _emitted(model: Model, symbols: np.ndarray, leans: np.ndarray | None) -> np.ndarray:
    """Emissions as [time, text, state] for [text, time] symbols.

    ``leans`` has a row for each rare word, text by text: by what factor each
    state emits it more often than its share of its class.
    """
    emitted = model.emits[symbols.T]
    if leans is not None:
        by_text = emitted.transpose(1, 0, 2)
        by_text[_is_rare(model, symbols)] *= leans
    return emitted


def _forward(model: Model, symbols: np.ndarray, leans: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Emissions, scaled forward probabilities and scales, for [text, time] symbols."""
    emitted = _emitted(model, symbols, leans)
    forward, scales = np.empty_like(emitted), np.empty(symbols.T.shape, np.float32)
    state = np.broadcast_to(model.start, emitted[0].shape)
    for t in range(len(emitted)):
        state = (state @ model.moves if t else state) * emitted[t]
        scales[t] = state.sum(axis=1)
        state = state / scales[t][:, None]
        forward[t] = state
    return emitted, forward, scales


def expected_counts(
    model: Model, symbols: np.ndarray, leans: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch: expected starts, moves and emissions over windows of symbols,
    and the probability of each state as [text, time, state]."""
    nothing = len(model.emits) - 1
    emitted, forward, scales = _forward(model, symbols, leans)
    moves = np.zeros_like(model.moves, np.float64)
    backward = np.ones_like(emitted[0])
    for t in range(len(emitted) - 1, 0, -1):
        ahead = emitted[t] * backward / scales[t][:, None]
        moves += forward[t - 1].T @ (ahead * (symbols[:, t] != nothing)[:, None])
        forward[t] *= backward
        backward = ahead @ model.moves.T
    forward[0] *= backward
    flat = symbols.T.ravel()
    emissions = np.stack([np.bincount(flat, forward[..., k].ravel(), nothing + 1)[:nothing] for k in range(len(model.start))], axis=1)
    return forward[0].sum(axis=0), moves * model.moves, emissions, forward.transpose(1, 0, 2)


def _windows(texts: list[np.ndarray], nothing: int) -> np.ndarray:
    """All texts cut into rows of ``WINDOW`` symbols, the last of each filled up."""
    rows = [np.append(text, np.full(-len(text) % WINDOW, nothing, "<u2")).reshape(-1, WINDOW) for text in texts]
    return np.concatenate(rows) if rows else np.empty((0, WINDOW), "<u2")


def _estimate(starts: np.ndarray, moves: np.ndarray, emissions: np.ndarray, corpus: np.ndarray) -> Model:
    """Model from expected counts; the corpus's own word shares fill the gaps."""
    emits = emissions + PRIOR * corpus[:, None]
    return Model(
        ((starts + 1) / (starts + 1).sum()).astype(np.float32),
        ((moves + 0.1) / (moves + 0.1).sum(axis=1, keepdims=True)).astype(np.float32),
        np.vstack([emits / emits.sum(axis=0), np.ones(len(starts))]).astype(np.float32),
    )


def _corpus_shares(vocabulary: Vocabulary) -> np.ndarray:
    counts = np.append(vocabulary.counts, vocabulary.class_tokens) + 0.5
    return counts / counts.sum()


def first_model(windows: np.ndarray, corpus: np.ndarray, states: int, rounds: int = 20, seed: int = 0) -> Model:
    """A first guess from a few windows, starting with states that seldom change."""
    random = np.random.default_rng(seed)
    stay = np.full((states, states), 0.02 / max(states - 1, 1)) + np.eye(states) * 0.98
    model = _estimate(np.ones(states), stay * 1000, corpus[:, None] * random.uniform(0.2, 1.8, (len(corpus), states)) * 1e6, corpus)
    for _ in range(rounds if len(windows) else 0):
        model = _estimate(*expected_counts(model, windows)[:3], corpus)
    return model


class Shard(NamedTuple):
    """Texts of a task, with the rare words among them listed once."""

    texts: list[np.ndarray]  # symbols
    training: np.ndarray
    words: list[bytes]
    places: np.ndarray  # of each rare word of the texts, text by text, among ``words``
    text_of: np.ndarray  # which text each of them is in
    classes: np.ndarray  # of ``words``


def _packed(values: np.ndarray) -> bytes:
    return zlib.compress(values.tobytes(), 1)


def _unpacked(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), kind)


def make_shards(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Texts as symbols, many to a row, dealt out by ``shard`` for all later rounds."""
    known, first_class = vocabulary.symbols, len(vocabulary.symbols)
    id_type = docs.schema["doc_id"].dataType

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, tokens = TaskContext.get().partitionId() << SHARD_BITS, 0
        ids, training, texts, places = [], [], [], []
        listed: dict[bytes, int] = {}

        def close() -> pa.RecordBatch:
            at = np.array(places, "<u4")
            symbols = np.concatenate(texts)
            classes = np.array([_class_of(word) for word in listed], np.int64)
            symbols[symbols == UNLISTED] = first_class + classes[at]
            columns = {
                "shard": pa.array([shard]),
                "ids": pa.array([ids], pa.list_(to_arrow_type(id_type))),
                "training": pa.array([_packed(np.array(training, bool))]),
                "sizes": pa.array([_packed(np.array([len(text) for text in texts], "<i8"))]),
                "symbols": pa.array([_packed(symbols)]),
                "places": pa.array([_packed(at)]),
                "words": pa.array([zlib.compress(b"".join(word + b" " for word in listed), 1)]),
            }
            return pa.RecordBatch.from_pydict(columns)

        for batch in batches:
            for doc_id, trains, text in zip(batch.column("doc_id").to_pylist(), batch.column("training").to_pylist(), utf8(batch, "text"), strict=True):
                words = words_of(text)
                found = np.array([known.get(word, UNLISTED) for word in words], "<u2")
                places += [listed.setdefault(words[i], len(listed)) for i in np.flatnonzero(found == UNLISTED).tolist()]
                ids.append(doc_id)
                training.append(trains)
                texts.append(found)
                tokens += len(found)
                if len(listed) >= SHARD_WORDS or tokens >= SHARD_TOKENS:
                    yield close()
                    shard, tokens = shard + 1, 0
                    for gathered in (ids, training, texts, places, listed):
                        gathered.clear()
        if texts:
            yield close()

    schema = f"shard long, ids array<{id_type.simpleString()}>, training binary, sizes binary, symbols binary, places binary, words binary"
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return checkpointed(docs.select("doc_id", "training", "text").mapInArrow(encode, schema).repartition(partitions, "shard"))


def _read_shard(row: dict, first_class: int) -> Shard:
    symbols, sizes, places = _unpacked(row["symbols"], "<u2"), _unpacked(row["sizes"], "<i8"), _unpacked(row["places"], "<u4")
    words = zlib.decompress(row["words"]).split(b" ")[:-1]
    rare = np.flatnonzero(symbols >= first_class)
    ends = np.cumsum(sizes)
    classes = np.zeros(len(words), np.int64)
    classes[places] = symbols[rare] - first_class
    texts = np.split(symbols, ends[:-1])
    return Shard(texts, _unpacked(row["training"], "?"), words, places, np.searchsorted(ends, rare, "right"), classes)


class ClassCounts(NamedTuple):
    """Expected emissions of the classes of rare words, as [class, state]."""

    prior: np.ndarray
    total: np.ndarray
    tokens: np.ndarray


def _learned(row: dict, shard: Shard, classes: ClassCounts | None, states: int) -> tuple[np.ndarray, np.ndarray]:
    """Training count of each word of a shard, and its lean: by what factor each
    state emits it more often than its share of its class."""
    if classes is None or not shard.words:
        return np.zeros(len(shard.words)), np.ones((len(shard.words), states), np.float32)
    n, shares = _unpacked(row["n"], "<f8"), _unpacked(row["shares"], "<u2").reshape(-1, states)
    tokens = np.maximum(classes.tokens[shard.classes], 1)[:, None]
    counts = shares * (n / FULL)[:, None] + classes.prior[shard.classes] * n[:, None] / tokens
    return n, ((tokens * counts / classes.total[shard.classes] + 0.5) / (n[:, None] + 0.5)).astype(np.float32)


def _with_learned(shards: DataFrame, learned: DataFrame | None) -> DataFrame:
    return shards if learned is None else shards.join(learned, "shard", "left")


def improve(
    shards: DataFrame, model: Model, vocabulary: Vocabulary, learned: DataFrame | None = None, classes: ClassCounts | None = None
) -> tuple[Model, DataFrame, ClassCounts]:
    """One round of Baum-Welch over all training texts.

    Each task sums expected counts by symbol, and by rare word of each shard.
    The sums over all shards return to the shards that have the word, so that
    no task needs the whole vocabulary. Counts travel as the total and each
    state's share of it in 16 bits. Returns the model and what the next round
    needs: ``shard, n, shares`` with an item for each word, and class counts.
    """
    states, nothing = len(model.start), len(model.emits) - 1
    first_class, corpus = nothing - CLASSES, _corpus_shares(vocabulary)
    packs = [f"p{i}" for i in range(-(-states // 4))]

    def rows(symbols: np.ndarray, words: pa.Array, places: np.ndarray, counts: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        shares = np.zeros((len(n), 4 * len(packs)), "<u2")
        shares[:, :states] = np.rint(FULL * np.minimum(counts / np.maximum(n, 1e-300)[:, None], 1))
        packed = shares.view("<i8")
        columns = [pa.array(symbols.astype(np.int32)), words, pa.array(places.astype(np.int64)), pa.array(n.astype(np.float64))]
        return pa.RecordBatch.from_arrays([*columns, *[pa.array(packed[:, i]) for i in range(len(packs))]], ["symbol", "word", "place", "n", *packs])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((nothing + states + 1, states))  # emissions, then moves, then starts
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                shard = _read_shard(row, first_class)
                leans = _learned(row, shard, classes, states)[1]
                places = shard.places[shard.training[shard.text_of]]
                windows = _windows([text for text, trains in zip(shard.texts, shard.training, strict=True) if trains], nothing)
                counts, done = np.zeros((len(shard.words), states)), 0
                for at in range(0, len(windows), ABREAST):
                    part = windows[at : at + ABREAST]
                    is_rare = _is_rare(model, part)
                    here = places[done : done + int(is_rare.sum())]
                    starts, moves, emissions, by_state = expected_counts(model, part, leans[here])
                    total += np.vstack([emissions, moves, starts])
                    met, inverse = np.unique(here, return_inverse=True)
                    found = by_state[is_rare]
                    counts[met] += np.stack([np.bincount(inverse, found[:, k], len(met)) for k in range(states)], axis=1)
                    done += len(here)
                n = np.bincount(places, minlength=len(shard.words))
                yield rows(first_class + shard.classes, pa.array(shard.words, pa.binary()), (row["shard"] << WORD_BITS) + np.arange(len(n)), counts, n)
        met = np.flatnonzero(total.any(axis=1))
        task = np.full(len(met), TaskContext.get().partitionId())
        yield rows(met, pa.nulls(len(met), pa.binary()), task, total[met], total[met].sum(axis=1))

    def gather(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        at = table.column("at").to_numpy()
        n, shares = np.zeros(at.max() + 1), np.zeros((at.max() + 1, states), "<u2")
        n[at] = table.column("n").to_numpy()
        shares[at] = np.stack([table.column(p).to_numpy() for p in packs], axis=1).astype("<i8").view("<u2")[:, :states]
        return pa.table({"shard": pa.array([key[0].as_py()]), "n": pa.array([_packed(n)]), "shares": pa.array([_packed(shares)])})

    schema = ", ".join(["symbol int, word binary, place long, n double", *[f"{p} long" for p in packs]])
    counted = _with_learned(shards, learned).mapInArrow(count, schema)
    everywhere = Window.partitionBy("symbol", "word")
    n = F.sum("n").over(everywhere)
    sums = [F.sum(F.col("n") * F.shiftrightunsigned(packs[k // 4], 16 * (k % 4)).bitwiseAND(FULL)).over(everywhere) for k in range(states)]
    merged = counted.select(
        "symbol", "word", "place", n.alias("n"), F.min("place").over(everywhere).alias("first"), *[total.alias(f"s{k}") for k, total in enumerate(sums)]
    )
    shares = [F.shiftleft(F.coalesce(F.round(F.try_divide(f"s{k}", "n")), F.lit(0)).cast("long"), 16 * (k % 4)) for k in range(states)]
    is_word = F.col("word").isNotNull()
    returned = merged.where(is_word | (F.col("place") == F.col("first"))).select(
        # Sums by symbol go to the driver, in a few groups with negative numbers.
        F.when(is_word, F.shiftright("place", WORD_BITS)).otherwise(-1 - F.col("symbol") % SYMBOL_GROUPS).alias("shard"),
        F.when(is_word, F.col("place").bitwiseAND((1 << WORD_BITS) - 1)).otherwise(F.floor(F.col("symbol") / SYMBOL_GROUPS)).cast("int").alias("at"),
        "n",
        *[reduce(Column.bitwiseOR, shares[4 * i : 4 * i + 4]).alias(p) for i, p in enumerate(packs)],
    )
    learned = checkpointed(returned.groupBy("shard").applyInArrow(gather, "shard long, n binary, shares binary"))
    total = np.zeros((nothing + states + 1, states))
    for row in learned.where("shard < 0").collect():
        of_symbols = _unpacked(row["n"], "<f8")[:, None] * _unpacked(row["shares"], "<u2").reshape(-1, states) / FULL
        total[-1 - row["shard"] :: SYMBOL_GROUPS][: len(of_symbols)] = of_symbols
    prior = PRIOR * corpus[first_class:, None]
    next_classes = ClassCounts(prior, total[first_class:nothing] + prior, vocabulary.class_tokens)
    return _estimate(total[-1], total[nothing:-1], total[:nothing], corpus), learned, next_classes


def log_likelihoods(model: Model, texts: list[np.ndarray], leans: np.ndarray | None = None, first: np.ndarray | None = None) -> np.ndarray:
    """Exact log10 likelihood of whole symbol sequences by the scaled forward recursion.

    ``leans`` has a row for each rare word; those of a text begin at ``first``.
    """
    result = np.zeros(len(texts))
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    for at in range(0, len(order), ABREAST):
        rows = order[at : at + ABREAST]
        lengths = np.array([len(texts[i]) for i in rows])
        state = np.tile(model.start, (len(rows), 1))
        total = np.zeros(len(rows))
        upcoming = None if leans is None else first[rows]
        for begin in range(0, lengths[0], WINDOW):  # all texts that reach so far
            active = int((lengths > begin).sum())
            part = _windows([texts[i][begin : begin + WINDOW] for i in rows[:active]], len(model.emits) - 1)
            state = state[:active]
            here = None
            if leans is not None:
                sizes = _is_rare(model, part).sum(axis=1)
                here = leans[np.arange(sizes.sum()) + np.repeat(upcoming[:active] - np.cumsum(sizes) + sizes, sizes)]
                upcoming[:active] += sizes
            emitted = _emitted(model, part, here)
            scales = np.empty(part.T.shape, np.float32)
            for t in range(WINDOW):
                state = (state @ model.moves if begin or t else state) * emitted[t]
                scales[t] = state.sum(axis=1)
                state = state / scales[t][:, None]
            # Filled-up places emit with probability one; rounding there is no part of the text.
            scales[part.T == len(model.emits) - 1] = 1
            total[:active] += np.log10(scales.astype(np.float64)).sum(axis=0)
        result[rows] = total
    return result


def score_texts(docs: DataFrame, training: Column, states: int = 8, rounds: int = 2) -> DataFrame:
    """Train on the rows where ``training`` holds and score every row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``. Tokens are the words, A to Z in lower
    case, and one end; NULL texts are empty. Returns ``doc_id``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10
    probability when every token is drawn by its smoothed count) and ``score``
    (log10 probability under the hidden Markov model).

    A first guess on a few windows is followed by ``rounds`` rounds over all
    training texts. Scores use whole texts. Repeated rows are scored alike.
    Without training rows, all words are unknown and equally likely.
    """
    bound_arrow_batches(docs.sparkSession)
    docs = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))
    with released_shuffles(docs.sparkSession):
        counts = count_words(docs.where("training")).persist(StorageLevel.DISK_ONLY)
        vocabulary = build_vocabulary(counts)
        counts.unpersist()
    corpus, first_class = _corpus_shares(vocabulary), len(vocabulary.symbols)
    nothing = first_class + CLASSES
    with released_shuffles(docs.sparkSession):
        shards = make_shards(docs, vocabulary)

    share = min(STARTING_WINDOWS * WINDOW / max(vocabulary.tokens, 1), 1.0)

    def draw_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = _read_shard(row, first_class)
                windows = _windows([text for text, trains in zip(shard.texts, shard.training, strict=True) if trains], nothing)
                drawn = [w for w in map(bytes, windows) if zlib.crc32(w) < share * 2**32]
                yield pa.RecordBatch.from_arrays([pa.array(drawn, pa.binary())], ["symbols"])

    drawn = sorted(bytes(row[0]) for row in shards.mapInArrow(draw_windows, "symbols binary").distinct().collect())
    model = first_model(_windows([np.frombuffer(w, "<u2") for w in drawn], nothing), corpus, states)
    learned, classes = None, None
    with released_shuffles(docs.sparkSession):
        for _ in range(max(rounds, 1)):
            model, learned, classes = improve(shards, model, vocabulary, learned, classes)

    log_class = np.log10(vocabulary.class_tokens + 0.5 * (vocabulary.class_words + 1))
    log_count = np.append(np.log10(vocabulary.counts + 0.5), np.zeros(CLASSES))
    log_share = np.append(np.zeros(first_class), -log_class)
    all_log = float(np.log10(vocabulary.tokens + 0.5 * (vocabulary.words + 1)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                fields = row.drop_columns(["ids"]).to_pylist()[0]
                shard = _read_shard(fields, first_class)
                n, leans = _learned(fields, shard, classes, states)
                texts, rare = shard.texts, np.bincount(shard.text_of, minlength=len(shard.texts))
                rare_log = np.bincount(shard.text_of, np.log10(n + 0.5)[shard.places], len(texts))
                rare_known = np.bincount(shard.text_of, (n > 0)[shard.places], len(texts)).astype(np.int64)
                likelihoods = log_likelihoods(model, texts, leans[shard.places], np.cumsum(rare) - rare)
                sizes = np.array([len(text) for text in texts], np.int64)
                columns = {
                    "doc_id": row.column("ids").flatten(),
                    "n_tokens": sizes,
                    "n_known": sizes - rare + rare_known,
                    "train_tokens": np.full(len(texts), vocabulary.tokens, np.int64),
                    "base_score": np.array([log_count[text].sum() for text in texts]) + rare_log - sizes * all_log,
                    "score": likelihoods + rare_log + np.array([log_share[text].sum() for text in texts]),
                }
                yield pa.RecordBatch.from_pydict(columns)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return _with_learned(shards, learned).mapInArrow(score, schema)
