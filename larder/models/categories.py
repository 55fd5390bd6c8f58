"""A naive Bayes classifier that predicts a product's category from its description, manufacturer and size.

The model is a DataFrame of weights per term and category, and scoring is a join, so the vocabulary can
scale with the product catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    log,
    log1p,
    regexp_extract_all,
    struct,
    substring,
    substring_index,
    trim,
    upper,
    when,
)

from larder.operators.joins import join_lookup
from larder.storage import checkpoint

# Labelled products whose UPC ends in one of these digits are held out to measure accuracy.
HOLDOUT_SUFFIXES = ("0", "5")

# Pseudocount added to each term, distributed across categories in proportion to their priors.
SMOOTHING = 1.0


def classify_products(products: DataFrame) -> DataFrame:
    """Return each UPC's ``split`` (train, test or unlabelled), known category and predicted category.

    Products with only out-of-vocabulary terms fall back to the most common category.
    """
    split = (
        when(col("category").isNull(), "unlabelled")
        .when(substring("upc", -1, 1).isin(*HOLDOUT_SUFFIXES), "test")
        .otherwise("train")
    )
    valid_products = products.dropna(subset=["upc"])
    labels = valid_products.groupBy("upc").agg(F.min("category").alias("category"))
    labels = checkpoint(labels.select("upc", split.alias("split"), "category"))
    train_df = labels.filter(col("split") == "train").select("upc", "category")

    class_counts = checkpoint(
        train_df.groupBy("category").agg(count("*").alias("size"))
    )
    n_train, majority_class = class_counts.agg(
        F.sum("size"), F.max(struct("size", "category"))
    ).first()
    if not n_train:
        return labels.withColumn("predicted_category", lit(None).cast("string"))

    terms = checkpoint(_extract_terms(valid_products))
    priors = class_counts.select("category", (col("size") / n_train).alias("prior"))
    predictions = _predict_category(
        terms, _compute_term_weights(terms.join(train_df, "upc"), priors)
    )
    return labels.join(predictions, "upc", "left").fillna(
        majority_class.category, "predicted_category"
    )


def _extract_terms(products: DataFrame) -> DataFrame:
    """Extract distinct terms per UPC: description words plus prefixed manufacturer, size and unit values."""
    words = regexp_extract_all(
        upper(coalesce("description", lit(""))), lit(r"[\p{L}\p{N}]+"), 0
    )
    manufacturer = upper(trim("manufacturer"))
    size = upper(trim("product_size"))
    attributes = {
        "maker:": manufacturer,
        "size:": size,
        "unit:": substring_index(size, " ", -1),
    }
    terms = concat(
        words,
        array(*(concat(lit(prefix), value) for prefix, value in attributes.items())),
    )
    return products.select("upc", explode(terms).alias("term")).dropna().distinct()


def _compute_term_weights(labelled_terms: DataFrame, priors: DataFrame) -> DataFrame:
    """Compute each term's log-likelihood per category, relative to categories where the term never occurs.

    This keeps the model sparse: unseen (term, category) pairs have zero weight and need no row.
    """
    counts = join_lookup(
        labelled_terms.groupBy("term", "category").count(), priors, "category"
    )
    weight = log1p(col("count") / (SMOOTHING * col("prior")))
    return counts.select("term", "category", "prior", weight.alias("evidence"))


def _predict_category(terms: DataFrame, term_weights: DataFrame) -> DataFrame:
    # Round scores so that floating-point summation order does not affect tie-breaking.
    score = F.round(log(F.max("prior")) + F.sum("evidence"), 9)
    scores = (
        join_lookup(terms, term_weights, "term")
        .groupBy("upc", "category")
        .agg(score.alias("score"))
    )
    best_match = F.max(struct("score", "category"))
    return scores.groupBy("upc").agg(best_match["category"].alias("predicted_category"))
