"""Jobs that split the latest ratings for training and evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    when,
)

from reelwise.functions import splits
from reelwise.functions.randomness import DEFAULT_SEED
from reelwise.operators.cleaning import RATING_KEY_COLUMNS, dense_core
from reelwise.operators.matrix import collect_user_histories
from reelwise.operators.partitioning import join_lookup, top_k_per_group
from reelwise.plans import inputs
from reelwise.sources.folders import materialize, resolve_new_output, write_table
from reelwise.sources.reports import create_literal_table, write_csv
from reelwise.sources.tables import table_path

# Cold-start category of a test rating, keyed by (user seen in training, movie seen in training).
SITUATIONS = {
    (True, True): "warm",
    (False, True): "cold_user",
    (True, False): "cold_movie",
    (False, False): "cold_both",
}


def _write_splits(
    spark: SparkSession, source: str, folder: str, split: Column
) -> DataFrame:
    return write_table(
        inputs.read_current(spark, source).withColumn("split", split),
        f"{folder}/ratings",
        "split",
    )


def split_ratings(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Deterministically split ratings 64/16/20 into train, validation and test sets.

    Writes ``ratings`` partitioned by split, and the row counts to ``split_sizes``.
    """
    folder = resolve_new_output(spark, output, "split_ratings")
    ratings = _write_splits(spark, source, folder, splits.assign_rating_split())
    inputs.report_split_sizes(ratings, folder, "ratings")
    return ratings.select(*RATING_KEY_COLUMNS, "label", "split")


def split_users(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Split 64/16/20 by user, so that held-out users are unseen in training.

    Writes ``ratings`` partitioned by split. Returns one row per user; ``n_scorable`` counts
    the ratings above 0, which are the ones scored in leave-one-out evaluation.
    """
    folder = resolve_new_output(spark, output, "split_users")
    users = (
        _write_splits(spark, source, folder, splits.by_user())
        .groupBy("user_id", "split")
        .agg(
            count("*").alias("n_ratings"),
            count_if(col("label") > 0).alias("n_scorable"),
        )
    )
    inputs.report_split_sizes(users, folder, "users")
    return users


def seeded_random_split(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly split ratings 80/20, then split the training set 80/20 again for validation.

    The split is reproducible for a given seed, regardless of row order or cluster size. Writes
    ``ratings`` partitioned by split, and the seed to ``settings``.
    """
    folder = resolve_new_output(spark, output, "seeded_random_split")
    ratings = _write_splits(spark, source, folder, splits.assign_rating_split(seed))
    write_csv(
        create_literal_table(spark, [(seed,)], "seed bigint"), f"{folder}/settings"
    )
    return ratings.select(*RATING_KEY_COLUMNS, "label", "split")


def split_by_recency(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Hold out each user's latest rating for test, and the previous one for validation.

    Unlike a random split, this evaluates a model on each user's next interaction. Users with fewer
    than three ratings stay entirely in train. On timestamp ties, the larger movie id counts as
    later. Writes ``ratings`` partitioned by split, and the row counts to ``split_sizes``.
    """
    folder = resolve_new_output(spark, output, "split_by_recency")
    latest_ratings = materialize(inputs.read_current(spark, source))
    last_three = top_k_per_group(
        latest_ratings, ["user_id"], [desc("rated_at"), desc("movie_id")], 3
    )
    held_out = (
        last_three.withColumn("n", count("*").over(Window.partitionBy("user_id")))
        .where((col("n") == 3) & (col("place") < 3))
        .select(
            *RATING_KEY_COLUMNS,
            when(col("place") == 1, splits.TEST)
            .otherwise(splits.VALIDATION)
            .alias("split"),
        )
    )
    ratings_with_split = latest_ratings.join(
        held_out, RATING_KEY_COLUMNS, "left"
    ).fillna(splits.TRAIN, ["split"])
    ratings = write_table(ratings_with_split, f"{folder}/ratings", partition_by="split")
    inputs.report_split_sizes(ratings, folder, "ratings")
    return ratings.select(*RATING_KEY_COLUMNS, "label", "split")


def dense_core_ratings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    per_user: int = 20,
    per_movie: int = 5,
) -> DataFrame:
    """Extract the k-core: the largest subset in which every user and movie meets its minimum rating count.

    Most published recommender benchmarks use such a core, excluding the low-activity users and
    long-tail movies that dominate production data. The result is written as ``ratings.parquet``, so
    ``output`` can be the input of any job that reads only ratings.
    """
    folder = resolve_new_output(spark, output, "dense_core_ratings")
    core = dense_core(inputs.read_current(spark, source), per_user, per_movie)
    return write_table(core, table_path(folder, "ratings"))


def kfold_sizes(
    spark: SparkSession, source: str, output: str | None = None, *, n_folds: int = 10
) -> DataFrame:
    """Assign training ratings to folds, and count how many in each a model fitted on the other folds can score.

    Writes the training ratings with their fold assignments to ``folds``.
    """
    folder = resolve_new_output(spark, output, "kfold_sizes")
    ratings_with_fold = inputs.read_current(spark, source).withColumn(
        "fold", splits.fold(n_folds)
    )
    ratings_with_fold = write_table(
        ratings_with_fold.where(col("fold").isNotNull()), f"{folder}/folds"
    )

    # An id is unseen in training if and only if all its ratings are in the held-out fold.
    def find_exclusive_folds(side: str) -> DataFrame:
        exclusive_fold = when(F.min("fold") == F.max("fold"), F.min("fold"))
        return materialize(
            ratings_with_fold.groupBy(f"{side}_id").agg(
                exclusive_fold.alias(f"{side}_fold")
            )
        )

    def count_excluding_fold(counts: dict, fold: int) -> int:
        return sum(counts.values()) - counts.get(fold, 0)

    users = find_exclusive_folds("user")
    movies = find_exclusive_folds("movie")
    is_scorable = col("user_fold").isNull() & col("movie_fold").isNull()
    by_fold = (
        ratings_with_fold.join(users, "user_id")
        .join(movies, "movie_id")
        .groupBy("fold")
    )
    sizes = by_fold.agg(
        count("*").alias("n"), count_if(is_scorable).alias("n_scorable")
    ).collect()
    rating_counts = {row.fold: row.n for row in sizes}
    scorable_counts = {row.fold: row.n_scorable for row in sizes}
    user_counts = dict(users.groupBy("user_fold").count().collect())
    movie_counts = dict(movies.groupBy("movie_fold").count().collect())
    rows = [
        (
            fold,
            rating_counts.get(fold, 0),
            *[
                count_excluding_fold(counts, fold)
                for counts in (rating_counts, user_counts, movie_counts)
            ],
            scorable_counts.get(fold, 0),
        )
        for fold in range(n_folds)
    ]
    schema = "fold int, n_held_out bigint, n_fit bigint, n_fit_users bigint, n_fit_movies bigint, n_scorable bigint"
    return create_literal_table(spark, rows, schema)


def cold_start_report(spark: SparkSession, source: str) -> DataFrame:
    """Count test ratings in four cold-start categories, by whether the user and movie appear in training."""
    train, test = inputs.split_train_test(inputs.read_matrix(spark, source))
    test = join_lookup(
        test,
        train.users.select("user_id", lit(True).alias("user_known")),
        "user_id",
        "left",
    )
    test = join_lookup(
        test,
        train.movies.select("movie_id", lit(True).alias("movie_known")),
        "movie_id",
        "left",
    )
    counts = (
        test.fillna(False)
        .groupBy("user_known", "movie_known")
        .agg(
            count("*"),
            count_distinct("user_id"),
            count_distinct("movie_id"),
            avg("label"),
        )
    )
    stats = dict.fromkeys(SITUATIONS, (0, 0, 0, None)) | {
        row[:2]: row[2:] for row in counts.collect()
    }
    n_test = sum(values[0] for values in stats.values())
    rows = [
        (SITUATIONS[key], *values, values[0] / n_test if n_test else None)
        for key, values in stats.items()
    ]
    schema = "situation string, n_ratings bigint, n_users bigint, n_movies bigint, mean_label double, share double"
    return create_literal_table(spark, rows, schema)


def holdout_histories(spark: SparkSession, source: str) -> DataFrame:
    """Join each user's held-out ratings to their training history, for users who have both."""
    train, test = inputs.split_train_test(inputs.read_matrix(spark, source))
    return collect_user_histories(train.ratings, "train").join(
        collect_user_histories(test, "test"), "user_id"
    )
