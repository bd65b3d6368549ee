"""Named jobs over the tables of a data folder, one per operator.

Each takes (spark, data_dir), applies its operator to the whole table and
returns the operator's decisions as narrow columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import (
    bpe,
    embedding_dedup,
    exact_search,
    filter_audit,
    hidden_markov,
    language,
    mixing,
    packing,
    phrases,
    quality,
    simhash,
    toxicity,
    web_pages,
)
from orderlens.llm.common import id_fold, read_columns


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, one row per piece."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(docs, tokenizer, capacity=2048)
    narrow = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(narrow, ["doc_id", "piece", "ids_crc32"], capacity=2048)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix with source weights 3, 1, 2 takes from every document."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "source", "text")
    mixed = mixing.mix_sources(docs, weights=(3, 1, 2), total_share=1.5, max_copies=2)
    return mixed.select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best inner products for every 50th vector, after rounding
    components down to multiples of 1/256."""
    stored = read_columns(spark, data_dir, "embeddings", "vec_id", "embedding")
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = stored.where(finite).withColumn("embedding", steps)
    return exact_search.top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text")
    groups = simhash.near_duplicate_groups(docs, shingle=3, max_bits=2)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of every vector within its label at a cosine of 0.93 or more."""
    vectors = read_columns(spark, data_dir, "embeddings", "vec_id", "embedding", "label")
    links = embedding_dedup.near_duplicate_vectors(vectors, threshold=0.93)
    return links.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a document is good, from its text and its site.

    Documents carry no address; their source stands for the host and its
    section in one language for the path.
    """
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text", "lang", "source")
    labels = read_columns(spark, data_dir, "labels", "doc_id", "quality")
    model = quality.fit_quality(docs, labels)
    scored = quality.score_quality(docs, model, host=F.col("source"), path=F.col("lang"))
    return scored.select("doc_id", "site_quality.*", (F.col("site_quality.score") >= 0.5).alias("kept"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every text, learned from three quarters of the documents."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text", "lang")
    held_out = id_fold(F.col("doc_id"), 4) == 2
    model = language.fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.detect_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_columns(spark, data_dir, "pages", "page_id", "url", "html")
    found = web_pages.extract_text(pages)
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every text, learned from the labels of four fifths of the documents."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text")
    labels = read_columns(spark, data_dir, "labels", "doc_id", "toxic")
    held_out = id_fold(F.col("doc_id"), 5) == 0
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every text under a hidden Markov model and a unigram
    model, both learned from four fifths of the documents."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text")
    held_out = id_fold(F.col("doc_id"), 5) == 1
    scores = hidden_markov.score_texts(docs, training=~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove per language, in each order of applying them."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text", F.col("lang").alias("part"))
    labels = read_columns(spark, data_dir, "labels", "doc_id", F.expr("int(quality = 1)").alias("good"), F.expr("int(toxic = 1)").alias("toxic"))
    return filter_audit.audit(filter_audit.failed_filters(docs, labels))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every text, with digests of its ids and of the decoded text."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text")
    encoded = bpe.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 most strongly tied phrases of each language."""
    docs = read_columns(spark, data_dir, "documents", "text", "lang")
    return phrases.collocations(docs, least=30, most=2000)
