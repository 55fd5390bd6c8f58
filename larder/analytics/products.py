"""Rankings, market shares and sales trends for products and manufacturers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    desc,
    lit,
    row_number,
    trunc,
    unix_date,
    when,
    year,
)

from larder.analytics.hierarchy import get_product_groups
from larder.functions.dates import DAYS_IN_SALES_YEAR
from larder.functions.sales import has_listing, safe_divide, total
from larder.operators.groups import first_per_key
from larder.operators.joins import join_lookup
from larder.operators.ordering import with_running_totals
from larder.schemas import WEEK
from larder.storage import checkpoint, materialize

# Cumulative percentage of total spend covered by class A, and by classes A and B combined.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def top_products(facts: DataFrame, products: DataFrame, places: int = 5) -> DataFrame:
    """Return the top products by spend per category and week, with their prior-week rank. UPC breaks ties.

    This avoids ranking entire categories: each task emits only its local top N, and the prior-week rank is
    computed by counting the products that ranked higher.
    """
    totals = facts.groupBy(WEEK, "upc").agg(
        total("spend").alias("spend"), total("units").alias("units")
    )
    weekly = materialize(
        totals.join(get_product_groups(products, "category"), "upc"), "weekly-products"
    )
    group_cols = [WEEK, "category"]
    rank = row_number().over(
        Window.partitionBy(*group_cols).orderBy(desc("spend"), "upc")
    )
    top_n = checkpoint(weekly.withColumn("place", rank).filter(col("place") <= places))

    prior_week = weekly.select(
        date_add(WEEK, 7).alias(WEEK), "category", "upc", "spend"
    )
    top_n_prior_spend = join_lookup(
        prior_week, top_n.select(*group_cols, "upc"), [*group_cols, "upc"], reduced=True
    )
    competitors = prior_week.withColumnsRenamed(
        {"upc": "other_upc", "spend": "other_spend"}
    )
    ranks_at_or_above = (col("other_spend") > col("spend")) | (
        (col("other_spend") == col("spend")) & (col("other_upc") <= col("upc"))
    )
    prior_ranks = (
        join_lookup(competitors, top_n_prior_spend, group_cols)
        .filter(ranks_at_or_above)
        .groupBy(*group_cols, "upc")
        .agg(count("*").cast("int").alias("previous_place"))
    )
    return top_n.join(prior_ranks, [*group_cols, "upc"], "left").select(
        *group_cols, "place", "upc", "spend", "units", "previous_place"
    )


def manufacturer_shares(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Return each manufacturer's share of monthly category spend and its store distribution.

    ``weighted_distribution`` is the share of category spend from stores that sold the manufacturer's products.
    """
    attribute_cols = ["category", "manufacturer"]
    manufacturers = first_per_key(
        products.dropna(subset=attribute_cols), "upc", attribute_cols
    )
    sales = join_lookup(
        facts.filter(has_listing() & (col("spend") > 0)), manufacturers, "upc"
    )
    market_keys = ["month_start", "category"]
    by_manufacturer = checkpoint(
        sales.withColumn("month_start", trunc(WEEK, "month"))
        .groupBy(*market_keys, "store_num", "manufacturer")
        .agg(F.sum("spend").alias("spend"))
        .withColumn(
            "store_spend",
            F.sum("spend").over(Window.partitionBy("store_num", *market_keys)),
        )
        .groupBy(*market_keys, "manufacturer")
        .agg(
            F.sum("spend").alias("spend"),
            count("*").alias("stores"),
            F.sum("store_spend").alias("reached_spend"),
        )
    )
    market_totals = by_manufacturer.groupBy(*market_keys).agg(
        F.sum("spend").alias("market_spend")
    )
    return join_lookup(by_manufacturer, market_totals, market_keys).select(
        *market_keys,
        "manufacturer",
        "spend",
        safe_divide("spend", "market_spend").alias("spend_share"),
        "stores",
        safe_divide("reached_spend", "market_spend").alias("weighted_distribution"),
    )


def sales_trends(facts: DataFrame) -> DataFrame:
    """Return weekly spend per product with trailing totals, year-to-date totals and prior-year spend.

    Windows are date-based, so missing weeks contribute nothing and do not extend the window.
    """
    weekly = (
        facts.dropna(subset=["upc"])
        .groupBy("upc", WEEK)
        .agg(total("spend").alias("spend"))
    )
    window = Window.partitionBy("upc").orderBy("day")
    spend = F.sum("spend")
    return weekly.withColumn("day", unix_date(WEEK)).select(
        *weekly.columns,
        spend.over(window.rangeBetween(1 - 4 * 7, 0)).alias("spend_4w"),
        spend.over(window.rangeBetween(1 - 13 * 7, 0)).alias("spend_13w"),
        spend.over(Window.partitionBy("upc", year(WEEK)).orderBy("day")).alias(
            "spend_ytd"
        ),
        spend.over(window.rangeBetween(-DAYS_IN_SALES_YEAR, -DAYS_IN_SALES_YEAR)).alias(
            "spend_year_ago"
        ),
    )


def abc_classes(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Rank all products by spend and classify them as A, B, C or unsold.

    The product whose spend takes the running total past a threshold stays in the higher class.
    """
    product_spend = (
        facts.filter(col("spend") > 0).groupBy("upc").agg(F.sum("spend").alias("spend"))
    )
    assortment = (
        products.select("upc")
        .dropna()
        .distinct()
        .join(product_spend, "upc", "left")
        .withColumn("spend", coalesce("spend", lit(0)))
    )
    ranked = with_running_totals(
        assortment,
        [],
        [desc("spend"), "upc"],
        {"place": lit(1), "running": col("spend")},
    )
    preceding_spend = col("running") - col("spend")
    abc_class = when(col("spend") == 0, "unsold")
    for label, threshold_pct in ABC_THRESHOLDS.items():
        abc_class = abc_class.when(
            preceding_spend * 100 < col("running_total") * threshold_pct, label
        )
    return ranked.select(
        "upc",
        "spend",
        "place",
        safe_divide("running", "running_total").alias("cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )
