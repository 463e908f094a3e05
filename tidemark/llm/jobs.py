"""Corpus jobs: each reads its tables from a folder and applies one operator to all their rows."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

from . import language_model
from .contamination import contamination
from .language import fit_language_model, identify_languages
from .near_duplicates import Similarity, near_duplicates
from .neighbours import build_graphs, nearest_neighbours
from .page_text import extract_text
from .pieces import Pieces, decode_pieces, encode_pieces
from .quality import fit_quality_model, score_quality
from .quality_rules import fit_rules, judge, measure_texts
from .source_audit import audit_sources
from .storage import saved
from .token_records import read_token_records, write_token_records
from .toxicity import fit_toxicity_model, score_toxicity
from .whitening import fit_whitening, whiten


def _share(parts: int) -> Column:
    """A document's place in one of ``parts`` fixed shares, by a checksum of its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % parts


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three of four shares of them."""
    docs = read_table(spark, folder, "documents")
    model = fit_language_model(docs.where(_share(4) != 2))
    found = identify_languages(docs, model, ["doc_id"])
    return found.select("doc_id", (_share(4) == 2).alias("held_out"), "lang_pred", "score")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies, by four-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), Similarity(width=4))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of two of three shares of them."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(_share(3) != 1)
    found = score_toxicity(docs, fit_toxicity_model(docs, labels), ["doc_id"])
    return found.select("doc_id", (_share(3) == 1).alias("held_out"), "score", "predicted")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items each document repeats, in windows of ten words."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document as stored token ids: its place among all tokens, its length and a checksum.

    ``tokenizers`` is the folder of tokenizer files, by default the one that TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    written = write_token_records(read_table(spark, folder, "documents"), path, end_id=2)
    return read_token_records(written).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_pieces(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document as SentencePiece ids, with the text that these decode to."""
    pieces = Pieces.load(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return decode_pieces(encode_pieces(read_table(spark, folder, "documents"), pieces, ["doc_id"]), pieces)


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page."""
    found = extract_text(read_table(spark, folder, "pages"), ["page_id", "url"])
    return found.withColumn("n_chars", F.length("text").cast("bigint"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, among all."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(build_graphs(vectors), vectors.where("vec_id % 100 = 0"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned without labels."""
    docs = read_table(spark, folder, "documents")
    return score_quality(docs, fit_quality_model(docs), ["doc_id"])


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a language model of all of them."""
    docs = read_table(spark, folder, "documents")
    return language_model.score_likelihood(docs, language_model.fit_language_model(docs), ["doc_id"])


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's coordinates along the eight directions in which all of them spread most."""
    vectors = read_table(spark, folder, "embeddings")
    found = whiten(vectors, fit_whitening(vectors), ["vec_id"])
    return found.withColumn("deviation", F.col("deviation").try_cast("bigint"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far every two sources of a language differ, and the terms that set each source apart."""
    return audit_sources(read_table(spark, folder, "documents")).ranked()


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document by weighed rules, with the measures that they look at."""
    measured = saved(measure_texts(read_table(spark, folder, "documents"), ["doc_id"]), "text-measures")
    return judge(measured, fit_rules(measured)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")
