"""Service-class classifier for wordings that rules and answers leave UNKNOWN.

A multinomial naive Bayes model over lower-case word tokens, trained on
the distinct wordings the rules or the decision table classify. Training
is two aggregations (class sizes, token counts per class); prediction is
an explode, a join with the token table and an aggregation per wording.
The model is a table of (token, class, log probability).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.functions.service import SERVICE_CLASSES, UNKNOWN


def tokens(text_col: str = "service_text"):
    words = F.split(F.lower(F.col(text_col)), r"[^a-z0-9]+")
    return F.array_distinct(F.filter(words, lambda w: F.length(w) > 1))


def train(labelled: DataFrame, alpha: float = 1.0) -> tuple[DataFrame, DataFrame]:
    """(priors, token log-likelihoods) from (service_text, label) rows."""
    docs = labelled.select("label", tokens().alias("tok"))
    priors_raw = docs.groupBy("label").agg(F.count(F.lit(1)).alias("docs"))
    total = priors_raw.select(F.sum("docs")).scalar()
    priors = priors_raw.select("label", F.log(F.col("docs") / total).alias("log_prior"))
    counts = docs.select("label", F.explode("tok").alias("token")).groupBy("label", "token").agg(
        F.count(F.lit(1)).alias("n"))
    vocab = counts.select(F.count_distinct("token")).scalar()
    per_class = counts.groupBy("label").agg(F.sum("n").alias("class_tokens"))
    likelihood = counts.join(per_class, "label").select(
        "label", "token",
        F.log((F.col("n") + alpha) / (F.col("class_tokens") + alpha * vocab)).alias("log_p"))
    unseen = per_class.select("label", F.log(F.lit(alpha) / (F.col("class_tokens") + alpha * vocab))
                              .alias("log_unseen"))
    return priors.join(unseen, "label"), likelihood


def predict(texts: DataFrame, priors: DataFrame, likelihood: DataFrame) -> DataFrame:
    """Most likely class per distinct wording, with its log score."""
    docs = texts.select("service_text", tokens().alias("tok"))
    # A wording without a token keeps one empty row, so the priors decide.
    pairs = docs.select("service_text", F.explode_outer("tok").alias("token"))
    # Each token is scored under each of the four service classes: a fixed,
    # bounded expansion; classes without training wordings drop out at the
    # join with the priors.
    grid = pairs.withColumn("label", F.explode(F.array(*[F.lit(c) for c in SERVICE_CLASSES])))
    grid = grid.join(priors, "label")
    scored = grid.join(likelihood, ["label", "token"], "left").select(
        "service_text", "label", "log_prior",
        F.when(F.col("token").isNull(), 0.0).otherwise(F.coalesce("log_p", "log_unseen")).alias("lp"))
    sums = scored.groupBy("service_text", "label", "log_prior").agg(F.sum("lp").alias("ll"))
    ranked = sums.withColumn("score", F.col("ll") + F.col("log_prior")).withColumn(
        "_rn", F.row_number().over(Window.partitionBy("service_text").orderBy(F.col("score").desc(),
                                                                              F.col("label"))))
    return ranked.where(F.col("_rn") == 1).select("service_text", F.col("label").alias("predicted"), "score")


def labelled_wordings(classified_texts: DataFrame) -> DataFrame:
    """Distinct wordings with a known class (rules or accepted answers)."""
    return (classified_texts.where(F.col("service_text").isNotNull() & (F.col("modality") != UNKNOWN)
                                   & F.col("modality").isin(SERVICE_CLASSES))
            .select("service_text", F.col("modality").alias("label")))


def classify_unknown(classified_texts: DataFrame) -> DataFrame:
    """Predicted class for wordings both rules and answers leave UNKNOWN."""
    priors, likelihood = train(labelled_wordings(classified_texts))
    unknown = classified_texts.where(F.col("service_text").isNotNull() & (F.col("modality") == UNKNOWN))
    return predict(unknown.select("service_text"), priors, likelihood)
