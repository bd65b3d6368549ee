"""From raw documents to packed training sequences.

    run(spark, "/data/corpus")

applies the stages below to ``documents.parquet`` in that folder. Each stage
takes (spark, docs, data_dir) and returns the documents that go on, which are
written to the shared work folder and read again, so a stage never recomputes
an earlier one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import language, mixing, packing, quality, simhash
from orderlens.llm.common import read_columns
from orderlens.session import new_run_dir


#: Columns that the operators work on.
NEEDED = ("doc_id", "text", "lang", "source")


def set_others_aside(docs: DataFrame) -> DataFrame:
    """Other columns in one struct, so that their names can't clash with results."""
    return docs.select(*NEEDED, F.struct(F.lit(0), *[F.col(f"`{c}`") for c in docs.columns if c not in NEEDED]).alias("__others"))


def with_others(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select(*[F.col(c) if c in NEEDED else F.col(f"__others.`{c}`") for c in columns])


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely bad than good by their text and site."""
    labels = read_columns(spark, data_dir, "labels", "doc_id", "quality")
    model = quality.fit_quality(docs, labels)
    scored = quality.score_quality(set_others_aside(docs), model, host=F.col("source"), path=F.col("lang"))
    return with_others(scored.where(F.col("site_quality.score") >= 0.5), docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters or far from every language of the corpus."""
    model = language.fit_languages(docs)
    return docs.where(~language.detect_language(F.col("text"), model)["rejected"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs, shingle=3, max_bits=2)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target weights."""
    mixed = mixing.mix_sources(set_others_aside(docs), weights=(3, 1, 2), total_share=1.5, max_copies=2)
    return with_others(mixing.repeat_copies(mixed), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document, cut only if longer, in sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(docs, tokenizer, capacity=2048)
    narrow = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(narrow, ["doc_id", "piece", "ids_crc32"], capacity=2048)


STAGES = [
    ("quality classifier", keep_good),
    ("language identification", keep_known_languages),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; returns the packed pieces."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
