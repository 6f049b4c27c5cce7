"""Score texts for toxicity with a character n-gram classifier.

Six-letter n-grams, scaled by naive Bayes log-count ratios, catch insults in any
language of the labelled texts, also inside longer words.  See
``ratio_classifier`` for the method.

Defined results: null and empty texts get the score of a text without n-grams of
either class; repeated rows get equal scores; a row with a null id is scored but
never learnt from; a score of exactly 0.5 counts as toxic; an empty table gives no
rows; ``drop_toxic`` takes columns of any name.  Texts of any length are scored whole, so a
short toxic passage weighs less in a long clean text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learntrace.llm.ratio_classifier import RatioModel, fit_model, score_texts

SIZES, BITS, COST = (6,), 18, 0.01


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 8000) -> RatioModel:
    """Learn ``labels.toxic`` from at most ``max_rows`` labelled documents."""
    return fit_model(docs, labels, "toxic", SIZES, BITS, COST, max_rows)


def score_toxicity(docs: DataFrame, model: RatioModel, keep: list[str]) -> DataFrame:
    """Columns ``keep``, then ``score`` (0 to 1, higher: more likely toxic) and ``predicted``."""
    return score_texts(docs, model, keep)


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier does not reject, with their own columns, whatever their names."""
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), docs["text"])
    scored = score_toxicity(rows, fit_toxicity(docs, labels), ["row"])
    return scored.where("predicted = 0").select("row.*")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, with a fifth of the ids held out from learning.

    Returns ``doc_id, held_out, score, predicted``.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = score_toxicity(docs, fit_toxicity(docs, labels.where(~held_out)), ["doc_id"])
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                         "score", "predicted")
