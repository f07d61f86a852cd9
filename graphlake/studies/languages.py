"""Predict the primary language of unlabeled origins from their file paths."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from graphlake.functions.text import file_extension
from graphlake.operators.joins import lookup_join
from graphlake.storage.scratch import materialize

TRAINING_SITE = "hub"
# Within an origin, an extension's weight is (its file count / the top extension's) ** SHARPNESS.
SHARPNESS = 3


def predict_languages(
    paths: DataFrame, rankings: DataFrame, site: str = TRAINING_SITE
) -> DataFrame:
    """Return the ``file_count`` and predicted ``lang`` of each origin not labeled by ``site``.

    ``paths`` has an ``origin`` and a ``path`` per file. A score for each extension and language is
    learned from the labeled origins, and the prediction is a weighted vote over an origin's
    extensions. Extensions common to all languages contribute little, and origins with no known
    extension default to the most common language.
    """
    extension_counts = materialize(
        paths.groupBy("origin", file_extension("path").alias("extension")).count()
    )
    origin_stats = extension_counts.groupBy("origin").agg(
        F.sum("count").alias("file_count"), F.max("count").alias("most")
    )
    weight = F.pow(col("count") / col("most"), SHARPNESS).cast("decimal(12, 9)")
    extension_weights = extension_counts.join(origin_stats, "origin").select(
        "origin", "extension", weight.alias("voice")
    )
    extension_weights = materialize(extension_weights.where("voice > 0"))
    labels = rankings.where((col("site") == site) & col("lang").isNotNull())
    labels = labels.selectExpr("url AS origin", "lang").distinct()
    labels = materialize(labels.join(extension_counts, "origin", "semi"))

    examples = extension_weights.join(labels, "origin")
    support = examples.groupBy("extension", "lang").agg(F.sum("voice").alias("n"))
    totals = support.groupBy("extension").agg(F.sum("n").alias("total"))
    # Smooth the denominator by one to avoid overconfident scores for rare extensions.
    model = support.join(totals, "extension").selectExpr(
        "extension",
        "lang",
        "CAST(pow(n / (total + 1), 2) AS decimal(12, 9)) AS evidence",
    )
    top_languages = (
        lookup_join(extension_weights, materialize(model), ["extension"])
        .groupBy("origin", "lang")
        .agg(expr("sum(voice * evidence) AS score"))
        .groupBy("origin")
        .agg(expr("min(struct(-score, lang)).lang AS lang"))
    )
    majority_class = (
        labels.groupBy("lang").count().orderBy(desc("count"), "lang").first()
    )
    predictions = (
        origin_stats.drop("most")
        .join(labels, "origin", "anti")
        .join(top_languages, "origin", "left")
    )
    return (
        predictions.fillna({"lang": majority_class.lang})
        if majority_class
        else predictions
    )
