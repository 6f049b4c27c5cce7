"""Score texts for quality: a naive Bayes support vector machine on n-grams.

Indicators of short character n-grams, scaled by class log-count ratios, go into a
linear hinge-loss model fitted by dual coordinate descent; see
``ratio_classifier``.  Words that repeat the word before them are marked first,
since running repetition is a sign of junk that n-grams alone do not show.

Defined results: null and empty texts get the score of a text without n-grams of
either class; repeated rows get equal scores; a row with a null id is scored but
never learnt from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learntrace.llm.ratio_classifier import RatioModel, fit_model, score_texts

SIZES, BITS, COST = (1, 2, 3, 4), 18, 0.01
REPEAT = "\x1e"


def mark_repeats(text: str) -> str:
    """Write a mark in place of every word that equals the word before it."""
    words = text.split(" ")
    return " ".join([w if w != before or not w else REPEAT
                     for before, w in zip(["", *words], words)])


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 8000) -> RatioModel:
    """Learn ``labels.quality`` from at most ``max_rows`` labelled documents."""
    return fit_model(docs, labels, "quality", SIZES, BITS, COST, max_rows, mark_repeats)


def score_quality(docs: DataFrame, model: RatioModel, keep: list[str]) -> DataFrame:
    """Columns ``keep``, then ``score`` (0 to 1, higher: better) and ``predicted``."""
    return score_texts(docs, model, keep, mark_repeats)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, with a third of the ids held out from learning.

    Returns ``doc_id, held_out, score, predicted``.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scored = score_quality(docs, fit_quality(docs, labels.where(~held_out)), ["doc_id"])
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                         "score", "predicted")
