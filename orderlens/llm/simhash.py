"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints that differ in few bits also have similar bit counts in every
segment: the Manhattan distance of their segment counts is at most their
Hamming distance. So each fingerprint becomes a point on a small integer grid,
near points are found by an equi-join on grid cells, and only those pairs are
compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.common import bound_arrow_batches, utf8
from orderlens.llm.components import connected_components
from orderlens.session import checkpointed

#: One bit in each byte of a 64-bit word.
ONE_PER_BYTE = np.uint64(0x0101010101010101)

#: Hashes whose bits are summed in one pass, in bytes that can't overflow.
SUMMED_TOGETHER = 255


def majority_bits(hashes: np.ndarray) -> int:
    """64-bit number whose bits are 1 where over half of the hashes have a 1."""
    if not len(hashes):
        return 0
    rows = np.zeros(-(-len(hashes) // SUMMED_TOGETHER) * SUMMED_TOGETHER, np.uint64)
    rows[: len(hashes)] = hashes
    ones = np.empty((8, 8), np.int64)  # [byte, bit in it], little-endian
    for bit in range(8):
        sums = ((rows >> np.uint64(bit)) & ONE_PER_BYTE).reshape(-1, SUMMED_TOGETHER).sum(axis=1, dtype=np.uint64)
        ones[:, bit] = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes), bitorder="little").tobytes(), "little")


def simhash(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """Fingerprint of a text's word shingles, repeats included; 0 without words."""
    words = text.lower().split()
    count = max(len(words) - shingle + 1, min(len(words), 1))
    spaced = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = [0, *ends[: count - 1].tolist()] if count else []
    stops = (ends[-count:] - 1).tolist() if count else []
    digest = xxhash.xxh64_intdigest
    return majority_bits(np.fromiter((digest(spaced[i:j], seed) for i, j in zip(starts, stops, strict=True)), np.uint64, count))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``id_col`` and the 64-bit ``fingerprint`` of every whole text, as a long."""
    bound_arrow_batches(docs.sparkSession)
    source = docs.select(F.col(id_col), F.col(text_col).alias("__text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([simhash(text, shingle) for text in utf8(batch, "__text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], [id_col, "fingerprint"])

    return source.mapInArrow(hashed, f"`{id_col}` {source.schema[0].dataType.simpleString()}, fingerprint long")


def _cells(fingerprint: Column, segments: int, steps: int) -> Column:
    """Grid cells within ``steps`` of a fingerprint's segment bit counts.

    The counts are digits of one number. The digits' base leaves room for
    steps off the grid, so that these don't run into another cell.
    """
    width = 64 // segments
    base = width + 1 + 2 * steps
    offsets = {0}
    for _ in range(steps):
        offsets |= {near + sign * base**i for near in offsets for i in range(segments) for sign in (-1, 1)}
    return F.array(*[fingerprint + offset for offset in sorted(offsets)])


def _grid_point(fingerprint: Column, segments: int, steps: int) -> Column:
    width = 64 // segments
    base = width + 1 + 2 * steps
    point = F.lit(0).cast("long")
    for i in range(segments):
        segment = F.shiftrightunsigned(fingerprint, i * width).bitwiseAND(F.lit((1 << width) - 1))
        point = point + F.bit_count(segment).cast("long") * base**i
    return point


def near_pairs(distinct: DataFrame, max_bits: int = 2, segments: int = 16) -> DataFrame:
    """Pairs ``a < b`` of different fingerprints within ``max_bits`` bits.

    ``distinct`` has each ``fingerprint`` once. Two points at Manhattan
    distance d have a cell between them that is at most ceil(d / 2) steps from
    both, so each point enters the cells that near and pairs meet there. A
    fingerprint has few neighbours within two bits, whatever the input.

    The cells are many times as large as the fingerprints, from which Spark
    estimates their size. So it is told to merge the two sides and not to
    broadcast one, which would have to fit in the driver's memory.
    """
    if segments not in (4, 8, 16) or not 0 < max_bits <= 4:
        raise ValueError("segments must be 4, 8 or 16 and max_bits 1 to 4")
    steps = -(-max_bits // 2)
    points = distinct.select("fingerprint", _grid_point(F.col("fingerprint"), segments, steps).alias("point"))
    cells = points.select("fingerprint", F.explode(_cells(F.col("point"), segments, steps)).alias("cell"))
    left, right = cells.toDF("a", "cell").hint("merge"), cells.toDF("b", "cell")
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return left.join(right, (left["cell"] == right["cell"]) & near).select("a", "b").distinct()


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 2
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of ``max_bits`` bits.

    Returns ``id_col``, ``fingerprint`` (long) and ``component_id``, the
    smallest id in the group, for every row of ``docs``. Texts without words,
    NULL ones included, have fingerprint 0 and are grouped like any other.
    Copies share a fingerprint, which is compared once however many there are.
    """
    prints = checkpointed(fingerprints(docs, id_col, text_col, shingle))
    distinct = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id"))
    roots = connected_components(near_pairs(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.join(groups, "root").select("fingerprint", "component_id"), "fingerprint").select(
        id_col, "fingerprint", "component_id"
    )


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, that with the smallest id.

    All columns are kept. Rows are told apart by id and text, so texts that
    share an id, or have none, are kept unless they resemble another.
    """
    key = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("print"))
    keyed = docs.withColumn("__row", key)
    groups = near_duplicate_groups(keyed, "__row", text_col, **options)
    kept = groups.where(F.col("__row") == F.col("component_id")).select("__row").distinct()
    return keyed.join(kept, "__row", "left_semi").dropDuplicates(["__row"]).drop("__row")
