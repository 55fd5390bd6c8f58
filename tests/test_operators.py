"""Test the generic DataFrame operators against brute-force reference implementations."""

import random
import re
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    length,
    lit,
    spark_partition_id,
    when,
)

from larder.operators.columns import map_column
from larder.operators.components import connected_components
from larder.operators.expectations import Between, expect_between
from larder.operators.groups import (
    first_per_key,
    latest_per_key,
    repeat_rows,
    with_group_aggregate,
)
from larder.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    AdaptiveJoin,
    BroadcastJoin,
    choose_join,
    join_lookup,
)
from larder.operators.ordering import (
    exact_medians,
    with_group_median,
    with_rank,
    with_running_totals,
)
from larder.operators.sampling import sample_per_group
from tests.support import count_row_occurrences, make_df


def create_skewed_df(spark, num_rows: int):
    """Create a DataFrame where a third of the rows have key 0 and a sixth have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 6 != 1, col("id"))
    return spark.range(num_rows, numPartitions=20).select(key.alias("key"), "id")


def get_largest_task_share(df) -> float:
    row_counts = count_row_occurrences(df.select(spark_partition_id(), *df.columns))
    partition_sizes = Counter(row[0] for row in row_counts.elements())
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("adaptive", ["true", "false"])
@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_shuffle_joins_match_plain_join(spark, how, adaptive):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "0")
    session.conf.set("spark.sql.adaptive.enabled", adaptive)
    df = create_skewed_df(session, 300)
    lookup_df = make_df(
        session,
        [(0, "a"), (0, "b"), (2, "c"), (None, "d"), (-1, "e")],
        "key int, name string",
    )
    assert count_row_occurrences(
        join_lookup(df, lookup_df, "key", how)
    ) == count_row_occurrences(df.join(lookup_df, "key", how))


def test_adaptive_join_splits_hot_keys_even_before_aggregation_on_join_key(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "0")
    session.conf.set("spark.sql.shuffle.partitions", "100")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    lookup_df = session.range(600).groupBy(col("id").alias("key")).count()
    joined_df = join_lookup(
        create_skewed_df(session, 600_000), lookup_df, "key", "left"
    ).withColumn("task", spark_partition_id())
    counts_df = joined_df.groupBy("key", "task").agg(
        count("*").alias("rows"), F.sum("id"), F.max("count")
    )
    assert counts_df.orderBy(desc("rows")).first().rows < 0.05 * 600_000


def test_salted_join_distributes_hot_and_null_keys(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "0")
    session.conf.set("spark.sql.shuffle.partitions", "20")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    lookup_df = session.range(6000).select(
        col("id").alias("key"), (col("id") + 1).alias("next")
    )
    assert (
        get_largest_task_share(
            join_lookup(create_skewed_df(session, 6000), lookup_df, "key", "left")
        )
        < 0.15
    )


def test_lookup_is_broadcast_only_within_size_limit(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "10000")
    df = create_skewed_df(session, 100)
    keys_df = session.range(10).toDF("key")
    assert isinstance(
        choose_join(df, keys_df.withColumn("text", lit("x")), "key"), BroadcastJoin
    )
    assert isinstance(
        choose_join(df, keys_df.withColumn("text", lit("x" * 1000)), "key"),
        AdaptiveJoin,
    )


def test_running_totals_accumulate_across_partitions(spread_spark):
    rng = random.Random(2)
    rows = [
        (rng.choice(["hot", "hot", None, "", f"g{n % 9}"]), n, rng.randint(-5, 9))
        for n in range(500)
    ]
    expected = Counter(
        (
            g,
            n,
            w,
            sum(v for h, m, v in rows if h == g and m >= n),
            sum(v for h, _, v in rows if h == g),
        )
        for g, n, w in rows
    )
    df = make_df(spread_spark, rows, "g string, n int, w int")
    assert (
        count_row_occurrences(
            with_running_totals(df, ["g"], [desc("n")], {"sum": col("w")})
        )
        == expected
    )


def test_global_rank_is_distributed_across_tasks(spread_spark):
    ranked_df = with_rank(spread_spark.range(2000), [], [desc("id")], "place")
    assert count_row_occurrences(ranked_df) == Counter(
        (n, 2000 - n) for n in range(2000)
    )
    assert get_largest_task_share(ranked_df) < 0.7


def test_exact_medians(spread_spark):
    rng = random.Random(3)
    rows = [
        (rng.choice([0, 0, None, n % 40]), rng.choice([None, 5, rng.randint(0, 99)]))
        for n in range(400)
    ]
    groups = defaultdict(list)
    for group, value in rows:
        if value is not None:
            groups[group].append(value)
    medians = {group: statistics.median(values) for group, values in groups.items()}
    df = make_df(spread_spark, rows, "g int, value double")
    assert dict(exact_medians(df, ["g"], "value", "median").collect()) == medians
    expected = Counter((group, value, medians.get(group)) for group, value in rows)
    assert (
        count_row_occurrences(with_group_median(df, "g", "value", "median")) == expected
    )


def test_latest_and_first_per_key(spark):
    rows = [
        ("a", 1, "old"),
        ("a", 2, None),
        ("b", None, "x"),
        ("b", 0, "y"),
        (None, 1, "z"),
    ]
    df = make_df(spark, rows, "key string, version int, text string")
    assert set(count_row_occurrences(latest_per_key(df, ["key"], ["version"]))) == {
        rows[1],
        rows[3],
        rows[4],
    }
    assert set(
        count_row_occurrences(first_per_key(df, "key", ["version", "text"]))
    ) == {rows[0], rows[3]}


def test_group_aggregate_is_added_to_every_row_without_skew(spread_spark):
    df = spread_spark.range(3000).select((col("id") % 2).alias("key"), "id")
    with_min_df = with_group_aggregate(df, ["key"], F.min, "id", "smallest")
    assert count_row_occurrences(with_min_df) == Counter(
        (n % 2, n, n % 2) for n in range(3000)
    )
    assert get_largest_task_share(with_min_df) < 0.3


def test_repeat_rows_assigns_index_to_each_copy(spark):
    df = make_df(
        spark, [("none", 0), ("one", 1), ("many", 140_000)], "name string, copies int"
    )
    grouped = repeat_rows(df, "copies", "copy").groupBy("name")
    counts_df = grouped.agg(count("*"), count_distinct("copy"), F.max("copy"))
    assert set(count_row_occurrences(counts_df)) == {
        ("one", 1, 1, 0),
        ("many", 140_000, 140_000, 139_999),
    }


def test_connected_components_on_long_chains_stars_and_cycles(spark):
    shuffled_nodes = random.Random(4).sample(range(100, 200), 100)
    chains = [list(range(100)), shuffled_nodes, [500, 501, 502, 500]]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])]
    edges += [(399, leaf) for leaf in range(300, 399)] + [
        (700, 700),
        (701, None),
        (1, 0),
    ]
    components = [range(100), range(100, 200), range(300, 400), range(500, 503)]
    expected = Counter(
        (node, component[0]) for component in components for node in component[1:]
    )
    assert (
        count_row_occurrences(
            connected_components(make_df(spark, edges, "a int, b int"))
        )
        == expected
    )


def test_sample_has_exact_size_and_is_deterministic_and_unbiased_for_duplicates(
    spark, spread_spark
):
    rows = (
        [(1, "same", None)] * 3000
        + [(1, "other", n) for n in range(6001)]
        + [(2, None, None)]
    )
    rows += [(3, "pair", n // 2) for n in range(100)]
    schema = "week int, kind string, n int"
    sample = count_row_occurrences(
        sample_per_group(make_df(spark, rows, schema), "week", one_in=50)
    )
    assert Counter(week for week, _, _ in sample.elements()) == {1: 181, 2: 1, 3: 2}
    assert sample <= Counter(rows)
    assert 35 <= sample[1, "same", None] <= 85

    # With no oversampling margin, some week is undersampled. This must trigger a second pass, not shrink the sample.
    reordered_df = make_df(spread_spark, rows[::-1], schema).repartition(3)
    assert (
        count_row_occurrences(
            sample_per_group(reordered_df, "week", one_in=50, margin=0)
        )
        == sample
    )


def test_expect_between_allows_nulls_and_uses_inclusive_bounds(spark):
    df = make_df(
        spark, [(0, 1), (2, 1), (None, 9), (3, None), (-1, -1)], "a int, b int"
    )
    results_df = expect_between(
        df, {"a": Between(0, 2), "b": Between(high=col("a") + 1)}
    )
    assert set(count_row_occurrences(results_df)) == {
        ("a", 5, 1, 2, False),
        ("b", 5, 1, 0, True),
    }
    assert set(
        count_row_occurrences(expect_between(df.limit(0), {"a": Between(0, 2)}))
    ) == {("a", 0, 0, 0, True)}


def test_map_column_selects_column_by_position(spark):
    df = make_df(
        spark,
        [("x", 2**60 + 1, "y"), ("x", None, None)],
        "a string, b bigint, c string",
    )
    mapped_df = map_column(
        df.toDF("same", "same", "a.b"), 1, lambda value: f"<{value}>", "string"
    )
    assert mapped_df.columns == ["same", "same", "a.b"]
    assert set(count_row_occurrences(mapped_df)) == {
        ("x", f"<{2**60 + 1}>", "y"),
        ("x", "<None>", None),
    }


@pytest.mark.parametrize(
    ("takes", "function", "node"),
    [
        ("column", length, None),
        ("series", lambda texts: texts.str.len(), "ArrowEvalPython"),
        ("value", lambda text: text and len(text), "ArrowEvalPython"),
    ],
)
def test_map_column_avoids_python_udf_only_for_column_functions(
    spark, capsys, takes, function, node
):
    mapped_df = map_column(
        make_df(spark, [("abc",), (None,)], "a string").repartition(1),
        0,
        function,
        "bigint",
        takes,
    )
    assert mapped_df.dtypes == [("a", "bigint")] and set(
        count_row_occurrences(mapped_df)
    ) == {3, None}
    mapped_df.explain()
    assert set(re.findall(r"\w+Python", capsys.readouterr().out)) == {node} - {None}
