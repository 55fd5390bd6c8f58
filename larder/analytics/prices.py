"""Price ranges, unit prices, price changes and price indexes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    lag,
    lit,
    product,
    sqrt,
    unix_date,
    when,
)

from larder.analytics.hierarchy import get_product_groups
from larder.functions.bitmasks import period_and_bit
from larder.functions.sales import has_listing, is_sale, safe_divide, total, valid_price
from larder.functions.sizes import VOLUME_UNITS
from larder.operators.groups import reduce_groups
from larder.operators.joins import choose_join, join_null_safe, join_lookup
from larder.operators.ordering import exact_medians, with_group_median
from larder.schemas import STORE_PRODUCT_KEY, SHELF_PRICE, WEEK
from larder.sources.dumps import with_litres
from larder.storage import materialize


def price_ranges(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Return sales totals and the minimum, maximum and median price per product description across the mart.

    To avoid building the mart, facts are pre-aggregated by UPC and price, then weighted by the number of
    product rows they would have joined to.
    """
    group_col = "product_description"
    match_counts = products.groupBy("upc", col("description").alias(group_col)).agg(
        count("*").alias("matches")
    )
    period, bit = period_and_bit(col(WEEK))
    measures = ("mart_rows", "units", "visits")
    sums = [total(measure).alias(measure) for measure in measures]
    by_price = (
        facts.withColumn("mart_rows", lit(1))
        .groupBy("upc", valid_price().alias("price"), period.alias("period"))
        .agg(bit_or(bit).alias("weeks"), *sums)
    )
    weighted = {measure: col(measure) * col("matches") for measure in measures}
    prices = materialize(
        join_lookup(by_price, match_counts, "upc", reduced=True).withColumns(weighted),
        "price-counts",
    )

    summary = (
        prices.groupBy(group_col, "period")
        .agg(
            bit_or("weeks").alias("weeks"),
            F.min("price").alias("low"),
            F.max("price").alias("high"),
            *sums,
        )
        .groupBy(group_col)
        .agg(
            F.sum("mart_rows").alias("mart_rows"),
            F.sum(bit_count("weeks")).alias("weeks"),
            F.sum("units").alias("units"),
            F.sum("visits").alias("visits"),
            F.min("low").alias("min_price"),
            F.max("high").alias("max_price"),
            (F.max("high") - F.min("low")).cast(SHELF_PRICE).alias("price_range"),
        )
    )
    medians = exact_medians(
        prices, [group_col], "price", "median_price", col("mart_rows")
    )
    return join_null_safe(summary, medians, [group_col], "left")


def price_per_litre(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Return the price paid per litre for each product with a volume, and its ratio to the sub-category median."""
    pack_sizes = with_litres(
        products.select("upc", "sub_category", "product_size").dropna().distinct()
    )
    volumes = pack_sizes.filter(col("unit").isin(*VOLUME_UNITS) & (col("litres") > 0))
    sums = [F.sum(measure).alias(measure) for measure in ("units", "spend")]
    prices = volumes.join(
        facts.filter(is_sale()).groupBy("upc").agg(*sums), "upc"
    ).select(
        "upc",
        "sub_category",
        "product_size",
        "litres",
        "units",
        "spend",
        safe_divide("spend", col("units") * col("litres")).alias("price_per_litre"),
    )
    with_median = with_group_median(
        prices, "sub_category", "price_per_litre", "usual_price"
    )
    return with_median.select(
        *prices.columns,
        safe_divide("price_per_litre", "usual_price").alias("relative_price"),
    )


def base_price_changes(facts: DataFrame) -> DataFrame:
    """Return each base price change per store and product, with the week the old price took effect.

    The weekly base price is the maximum across that week's rows. Weeks without rows are skipped.
    """
    priced = facts.filter(has_listing() & (col("base_price") > 0)).withColumn(
        "new_price", col("base_price")
    )
    weekly = reduce_groups(
        priced,
        [*STORE_PRODUCT_KEY, WEEK],
        {"new_price": F.max},
        together=STORE_PRODUCT_KEY,
    )
    window = Window.partitionBy(*STORE_PRODUCT_KEY).orderBy(WEEK)
    change_points = weekly.withColumn(
        "old_price", lag("new_price").over(window)
    ).filter(~col("old_price").eqNullSafe(col("new_price")))
    return change_points.select(
        *STORE_PRODUCT_KEY,
        WEEK,
        "old_price",
        "new_price",
        safe_divide("new_price", "old_price").alias("price_ratio"),
        lag(WEEK).over(window).alias("old_price_since"),
    ).dropna(subset=["old_price"])


def category_price_index(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Compute a chained Fisher price index per category, starting at 100.

    Each week is compared with the category's previous week using only store-product pairs sold in both, so
    assortment changes are not mistaken for price changes.
    """

    def cost(price_col: str, quantity_col: str) -> Column:
        return F.sum(col(price_col) * col(quantity_col))

    sales = facts.filter(has_listing() & is_sale())
    items = sales.groupBy(*STORE_PRODUCT_KEY, WEEK).agg(
        F.sum("units").alias("q1"),
        safe_divide(F.sum(col("spend").cast("double")), F.sum("units")).alias("p1"),
    )
    item_window = Window.partitionBy(*STORE_PRODUCT_KEY).orderBy(WEEK)
    lag_cols = {"q0": "q1", "p0": "p1", "last_sold": WEEK}
    lagged = items.withColumns(
        {name: lag(source).over(item_window) for name, source in lag_cols.items()}
    )
    join_category = choose_join(facts, get_product_groups(products, "category"), "upc")

    # Pre-aggregate by week pair so the row count per category depends only on the number of weeks. Each
    # category's previous week can then be derived without a second scan of the facts.
    fisher = sqrt(
        cost("p1", "q0") / cost("p0", "q0") * cost("p1", "q1") / cost("p0", "q1")
    ).alias("link")
    week_pairs = (
        join_category(lagged)
        .groupBy("category", WEEK, "last_sold")
        .agg(count("*").alias("items"), fisher)
    )

    category_window = Window.partitionBy("category").orderBy(unix_date(WEEK))
    previous_week = F.max(WEEK).over(
        category_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    is_consecutive = col("last_sold") == col("previous_week")
    return (
        week_pairs.withColumn("previous_week", previous_week)
        .groupBy("category", WEEK)
        .agg(
            total(when(is_consecutive, col("items"))).alias("matched_items"),
            coalesce(F.max(when(is_consecutive, col("link"))), lit(1.0)).alias("link"),
        )
        .withColumn("price_index", 100 * product("link").over(category_window))
    )
