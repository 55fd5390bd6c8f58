"""Promotion cannibalization: the effect of a product's promotions on sales of competing products.

The output has one row per product pair, which requires a self-join within each store and sub-category. To avoid
joining week by week, each store-product's weeks are packed into bitmasks, 64 weeks per row, and products are
compared with a bitwise AND. Units are bit-sliced, one mask per bit position, so they are also summed with bit
counts. Only products promoted at least once count as competitors, and large join groups are salted into tiles
to spread them across tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    getbit,
    length,
    lit,
    pmod,
    sequence,
    shiftleft,
    size,
    struct,
    transform,
    xxhash64,
)

from larder.analytics.hierarchy import get_product_groups
from larder.analytics.promotions import weekly_units
from larder.functions.bitmasks import period_and_bit
from larder.functions.sales import safe_divide
from larder.operators.joins import choose_join, join_lookup
from larder.schemas import STORE_PRODUCT_KEY, WEEK
from larder.session import shuffle_partitions
from larder.storage import materialize

_SHELF_KEYS = ["store_num", "sub_category", "period"]


def cannibalization(
    facts: DataFrame, products: DataFrame, tile_size: int = 128
) -> DataFrame:
    """Compare a product's mean unpromoted units in weeks with and without a competitor's promotion.

    Competitors are products in the same sub-category sold in the same store and week. A pair is reported only
    if it has weeks of both kinds.
    """
    timelines = _build_timelines(facts, products)
    num_bits = timelines.agg(F.max(size("unit_digits"))).first()[0] or 1

    exposed_mask = col("plain").bitwiseAND(col("rival_promoted"))
    baseline_mask = col("plain").bitwiseAND(col("rival_plain"))
    return (
        _join_competitors(timelines, tile_size)
        .filter(exposed_mask.bitwiseOR(baseline_mask) != 0)
        .groupBy(col("upc").alias("affected_upc"), "rival_upc", "sub_category")
        .agg(
            F.sum(bit_count(exposed_mask)).alias("exposed_weeks"),
            F.sum(bit_count(baseline_mask)).alias("quiet_weeks"),
            _mean_units(exposed_mask, num_bits).alias("exposed_units"),
            _mean_units(baseline_mask, num_bits).alias("quiet_units"),
        )
        .filter((col("exposed_weeks") > 0) & (col("quiet_weeks") > 0))
        .withColumn("units_ratio", safe_divide("exposed_units", "quiet_units"))
    )


def _build_timelines(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Build ``promoted`` and ``plain`` (unpromoted) week bitmasks and bit-sliced units per store, product and period.

    ``unit_digits`` holds as many bit slices as the row's maximum weekly units require.
    """
    period, week_bit = period_and_bit(col(WEEK))

    def build_mask(predicate: Callable[[Column], Column]) -> Column:
        return aggregate(
            F.filter("weeks", predicate),
            lit(0).cast("bigint"),
            lambda acc, x: acc.bitwiseOR(x.bit),
        )

    grouped = weekly_units(facts).groupBy(*STORE_PRODUCT_KEY, period.alias("period"))
    bits = sequence(lit(0), length(F.bin(array_max("weeks.units"))) - 1)
    timelines = grouped.agg(
        collect_list(struct(week_bit.alias("bit"), "promoted", "units")).alias("weeks")
    ).select(
        *STORE_PRODUCT_KEY,
        "period",
        build_mask(lambda week: ~week.promoted).alias("plain"),
        build_mask(lambda week: week.promoted).alias("promoted"),
        transform(
            bits, lambda pos: build_mask(lambda week: getbit(week.units, pos) == 1)
        ).alias("unit_digits"),
    )
    join_sub_category = choose_join(
        facts, get_product_groups(products, "sub_category"), "upc"
    )
    return materialize(join_sub_category(timelines), "timelines")


def _join_competitors(timelines: DataFrame, tile_size: int) -> DataFrame:
    """Join each timeline with unpromoted weeks to its competitors in the same store, sub-category and period."""
    tile_counts = timelines.groupBy(*_SHELF_KEYS).agg(
        ceil(F.count("*") / tile_size).alias("tiles")
    )
    tiled = join_lookup(
        timelines, tile_counts.filter(col("tiles") > 1), _SHELF_KEYS, "left"
    ).fillna(1, "tiles")

    affected = tiled.filter(col("plain") != 0).withColumn(
        "tile", pmod(xxhash64("upc"), "tiles")
    )
    promoted_upcs = timelines.filter(col("promoted") != 0).select("upc").distinct()
    competitors = join_lookup(tiled, promoted_upcs, "upc").select(
        *_SHELF_KEYS,
        explode(sequence(lit(0), col("tiles") - 1)).alias("tile"),
        *(col(name).alias(f"rival_{name}") for name in ("upc", "promoted", "plain")),
    )

    # Set the partition count explicitly, since AQE would coalesce partitions based on the small join input.
    keys = [*_SHELF_KEYS, "tile"]
    partitions = shuffle_partitions(timelines.sparkSession)
    pairs = affected.repartition(partitions, *keys).join(
        competitors.repartition(partitions, *keys).hint("merge"), keys
    )
    return pairs.filter(col("upc") != col("rival_upc"))


def _mean_units(week_mask: Column, num_bits: int) -> Column:
    bit_slices = (coalesce(get("unit_digits", pos), lit(0)) for pos in range(num_bits))
    bit_counts = (
        bit_count(week_mask.bitwiseAND(bit_slice)).cast("bigint")
        for bit_slice in bit_slices
    )
    units = sum(shiftleft(count, pos) for pos, count in enumerate(bit_counts))
    return safe_divide(F.sum(units), F.sum(bit_count(week_mask)))
