"""Check the Spark query plan properties that the design relies on at scale."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, lit

from reelwise.limits import SETTING_PREFIX, Limits
from reelwise.operators import cleaning, neighbours
from reelwise.operators.co_ratings import Tiling
from reelwise.operators.movie_vectors import (
    DistributedVectors,
    BroadcastVectors,
    movie_vectors,
)
from reelwise.operators.partitioning import (
    join_lookup,
    top_k_per_group,
    repartition_small_scan,
)
from reelwise.plans import inputs
from reelwise.sources.tables import read_table


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def test_latest_ratings_push_down_filters_and_partially_aggregate_before_shuffle(
    spark, odd, configure
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    post_shuffle, pre_shuffle = get_final_plan(
        cleaning.get_latest_ratings(read_table(spark, odd, "ratings"))
    ).split("Exchange")
    assert (
        "partial_max" in pre_shuffle
        and "SortAggregate" not in post_shuffle + pre_shuffle
    )
    assert (
        "GreaterThanOrEqual(user_id,1)" in pre_shuffle
        and "LessThanOrEqual(label,5)" in pre_shuffle
    )


def test_only_scans_with_too_few_partitions_are_repartitioned(spark):
    df = spark.range(100, numPartitions=3)
    assert repartition_small_scan(df) is df
    assert (
        repartition_small_scan(df.coalesce(1)).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )


def test_filtering_parsed_lines_does_not_duplicate_split_expression(spark, odd):
    assert (
        get_final_plan(
            inputs.read_parsed_lines(spark, odd).where("status = 'ok'")
        ).count("split(raw_line")
        == 1
    )


def test_top_k_applies_window_group_limit_before_shuffle(spark):
    df = spark.range(1000, numPartitions=4).withColumn("key", col("id") % 2)
    assert (
        "WindowGroupLimit"
        in get_final_plan(top_k_per_group(df, ["key"], ["id"], 3)).split("Exchange")[1]
    )


def test_join_lookup_broadcasts_small_table_and_otherwise_uses_skew_join(
    spark, configure
):
    facts = spark.range(60_000, numPartitions=8).withColumn(
        "key", expr("if(id % 10 > 0, 0, id)")
    )
    assert "BroadcastHashJoin" in get_final_plan(
        join_lookup(facts, facts.groupBy("key").count(), "key")
    )
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    assert "skew=true" in get_final_plan(
        join_lookup(facts, facts.groupBy("key").count(), "key")
    )


@pytest.mark.parametrize("tiling", [Tiling(4, 1, 1), Tiling(4, 3, 2)], ids=str)
def test_pairings_shuffle_each_side_at_most_once(spark, odd, tiling):
    ratings = inputs.read_matrix(spark, odd).ratings
    assert (
        get_final_plan(tiling.pairings(ratings, ratings, ["label"])).count("- Exchange")
        <= 2
    )


def test_recommendation_score_contributions_are_not_shuffled(spark, odd):
    matrix = inputs.read_matrix(spark, odd)
    neighbours_df = matrix.movies.select(
        "movie_id", lit(1).cast("bigint").alias("neighbour_id"), lit(0.5).alias("score")
    )
    assert (
        "Exchange"
        not in get_final_plan(neighbours.recommend(matrix, neighbours_df, 3)).split(
            "Generate"
        )[0]
    )


def test_movie_vectors_are_broadcast_only_within_the_limit(spark, configure):
    configure({SETTING_PREFIX + "broadcast_bytes": 1000})
    df = spark.range(10).withColumn("vector", array(lit(1.0)))
    assert isinstance(movie_vectors(df, 10, width=1, max_width=11), BroadcastVectors)
    assert isinstance(movie_vectors(df, 10, width=1, max_width=12), DistributedVectors)


def test_limits_reject_fan_in_below_minimum(spark, configure):
    configure({SETTING_PREFIX + "fan_in": 1})
    with pytest.raises(ValueError, match="fan_in must be at least 2"):
        Limits.of(spark)
