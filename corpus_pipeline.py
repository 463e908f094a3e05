"""A training corpus from raw documents, in five stages.

Every stage works on all documents that the one before it kept. Stages but the
last return the columns they were given. Documents without a doc_id pass the
stages that decide by id, and those that share an id share their fate.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.contamination import contamination
from tidemark.llm.language import UNDETERMINED, fit_language_model, identify_languages
from tidemark.llm.near_duplicates import near_duplicates
from tidemark.llm.pieces import Pieces, decode_pieces, encode_pieces
from tidemark.llm.storage import saved
from tidemark.llm.toxicity import fit_toxicity_model, score_toxicity
from tidemark.sources.tables import read_table


def _rows_where(docs: DataFrame, score, condition: str, added: tuple[str, ...]) -> DataFrame:
    """The rows of ``docs`` that meet a condition on columns that ``score`` adds; own columns of these names survive."""
    aside = {c: f"{c} (given)" for c in docs.columns if c in added}
    chosen = score(docs.withColumnsRenamed(aside)).where(condition).drop(*added)
    return chosen.withColumnsRenamed({new: old for old, new in aside.items()}).select(*docs.columns)


def in_a_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents written in one of the languages that ``lang`` names; noise and texts without letters go.

    If no document names its language, all texts with letters stay.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return _rows_where(docs, lambda rows: identify_languages(rows, model),
                       f"lang_pred <> '{UNDETERMINED}' and score >= {model.least_score}", ("lang_pred", "score"))


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity threshold, as learned from the labelled ones."""
    model = fit_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return _rows_where(docs, lambda rows: score_toxicity(rows, model), "predicted = 0", ("score", "predicted"))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return docs.join(near_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no passage of the benchmark."""
    found = contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their piece ids, and with the text that these decode to.

    The ids are stored in between, so that a task runs one Python process at a time and not two.
    """
    pieces = Pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = encode_pieces(docs, pieces).drop("text")
    return decode_pieces(saved(encoded, "piece-ids"), pieces)


STAGES = [
    ("language", in_a_language),
    ("toxicity", not_toxic),
    ("near duplicates", without_copies),
    ("benchmark passages", without_benchmarks),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``; each result is stored before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
