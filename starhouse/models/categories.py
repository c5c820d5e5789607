"""Predict a product's category from the tokens in its name.

Each token votes for the categories it appeared with in training, weighted by each category's squared share.
A token specific to one category, such as the product type, therefore outweighs brands and colours that
occur in all of them. The model is a table applied with a join, so the vocabulary can be any size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    desc,
    explode,
    lit,
    regexp_extract_all,
    substring,
)

from starhouse.functions.columns import ascii_lower, empty_as_null, is_filled
from starhouse.operators.dedup import first_per_key
from starhouse.operators.skew import lookup
from starhouse.sources.scratch import materialize


def predict_categories(train_df: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``predicted_category``, falling back to the most common category for names with no known token."""
    # Adding 1 to the denominator down-weights rare tokens. Decimal votes make the sum order-independent.
    share = col("count") / (F.sum("count").over(Window.partitionBy("word")) + 1)
    token_counts = (
        _tokenize_names(train_df, "category").groupBy("word", "category").count()
    )
    votes = materialize(
        token_counts.select(
            "word", "category", (share * share).cast("decimal(8,7)").alias("vote")
        )
    )

    category_scores = (
        lookup(_tokenize_names(products, "product_id"), votes, "word", "inner")
        .groupBy("product_id", col("category").alias("predicted_category"))
        .agg(F.sum("vote").alias("votes"))
    )
    top_categories = first_per_key(
        category_scores, ["product_id"], [desc("votes"), "predicted_category"]
    ).drop("votes")
    most_common = (
        train_df.groupBy("category").count().orderBy(desc("count"), "category").first()
    )
    prediction = coalesce(
        "predicted_category", lit(most_common.category if most_common else None)
    )
    return products.join(top_categories, "product_id", "left").withColumn(
        "predicted_category", prediction
    )


def impute_and_evaluate(products: DataFrame) -> DataFrame:
    """Predict categories for named products that lack one, and for a 20% holdout of the labelled products.

    Products whose ID ends in 0 or 5 are excluded from training and returned with their ``known_category``.
    """
    named_products = materialize(products.filter(is_filled("product_name")))
    is_train = is_filled("category") & ~substring("product_id", -1, 1).isin("0", "5")
    to_predict = named_products.filter(~is_train).select(
        "product_id", "product_name", empty_as_null("category").alias("known_category")
    )
    return predict_categories(named_products.filter(is_train), to_predict).drop(
        "product_name"
    )


def _tokenize_names(products: DataFrame, passthrough_col: str) -> DataFrame:
    tokens = regexp_extract_all(
        ascii_lower("product_name"), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    return products.select(
        passthrough_col, explode(array_distinct(tokens)).alias("word")
    )
