"""ALS recommender jobs: training, hyperparameter tuning, incremental updates and serving."""

from __future__ import annotations

from dataclasses import astuple, replace
from itertools import groupby, islice

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from reelwise.functions import metrics
from reelwise.functions.randomness import DEFAULT_SEED
from reelwise.functions.splits import TEST, TRAIN, VALIDATION
from reelwise.operators import als, cleaning, matching, tuning
from reelwise.operators.als import DEFAULT_SETTINGS, AlsModel, AlsSettings
from reelwise.operators.matrix import RatingMatrix
from reelwise.operators.partitioning import run_concurrently
from reelwise.plans import inputs
from reelwise.sources.folders import (
    materialize,
    resolve_new_output,
    next_numbered_path,
    resolve_resumable_output,
    write_table,
)
from reelwise.sources.models import ALS_SETTINGS_SCHEMA, AlsStore
from reelwise.sources.reports import create_literal_table, union_with_key, write_csv
from reelwise.sources.tables import read_table
from reelwise.sources.versioned import VersionedTable

# Column headers for the hyperparameters in CSV reports.
SETTINGS_HEADER = {
    "num_iterations": "NumIterations",
    "regularization": "Regularization",
    "rank": "Rank",
}

_RECORD_SCHEMA = (
    f"{ALS_SETTINGS_SCHEMA}, attempt int, n_validation bigint, validation_rmse double"
)


def _fit_and_store(
    matrix: RatingMatrix, settings: AlsSettings, seed: int, model_dir: str
) -> AlsModel:
    store = AlsStore(matrix.spark, model_dir)
    store.save(als.fit(matrix, settings, seed))
    return store.load()


def als_factors(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    settings: AlsSettings = DEFAULT_SETTINGS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train an ALS model on all ratings, save it, and return the reloaded user and movie factors."""
    output_dir = resolve_new_output(spark, output, "als_factors")
    model = _fit_and_store(
        inputs.read_matrix(spark, source), settings, seed, output_dir
    )
    user_factors = model.users.withColumnRenamed("user_id", "id")
    movie_factors = model.movies.withColumnRenamed("movie_id", "id")
    return union_with_key("side", {"user": user_factors, "movie": movie_factors})


def als_test_predictions(
    spark: SparkSession,
    source: str,
    *,
    settings: AlsSettings = DEFAULT_SETTINGS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit on the training set and predict each test rating, dropping cold-start users and movies."""
    train, test = inputs.split_train_test(inputs.read_matrix(spark, source))
    return (
        als.fit(train, settings, seed)
        .predict(test)
        .withColumn("squared_error", metrics.squared_error())
    )


def als_score_requests(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    model: str | None = None,
    settings: AlsSettings = DEFAULT_SETTINGS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Score requests with a saved model, flagging cold-start users and movies.

    ``model`` is a directory written by `als_factors`. If omitted, a model is first trained and saved to ``output``.
    """
    if model:
        als_model = AlsStore(spark, model).load()
    else:
        output_dir = resolve_new_output(spark, output, "als_score_requests")
        als_model = _fit_and_store(
            inputs.read_matrix(spark, source), settings, seed, output_dir
        )
    requests = inputs.read_requests(spark, source)
    scored_requests = matching.score_requests(
        requests, als_model.users, als_model.movies, als_model.settings.rank
    )
    return scored_requests.withColumnRenamed("score", "prediction")


def als_recommendations(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    n: int = 10,
    model: str | None = None,
    settings: AlsSettings = DEFAULT_SETTINGS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Recommend the top ``n`` unrated movies for each user and write them to ``recommendations``.

    ``model`` is a directory written by `als_factors` or a tuning job. If omitted, a model is also trained and saved.
    """
    output_dir = resolve_new_output(spark, output, "als_recommendations")
    matrix = inputs.read_matrix(spark, source)
    als_model = (
        AlsStore(spark, model).load()
        if model
        else _fit_and_store(matrix, settings, seed, f"{output_dir}/model")
    )
    recommendations = matching.recommend_movies(
        als_model.users, als_model.movies, matrix.ratings, n
    )
    return write_table(recommendations, f"{output_dir}/recommendations")


def als_movie_audiences(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    n: int = 100,
    model: str | None = None,
    settings: AlsSettings = DEFAULT_SETTINGS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Find the top ``n`` users for each movie by predicted rating, excluding users who already rated it.

    Results are written to ``audiences``. See `als_recommendations` for ``model``.
    """
    output_dir = resolve_new_output(spark, output, "als_movie_audiences")
    matrix = inputs.read_matrix(spark, source)
    als_model = (
        AlsStore(spark, model).load()
        if model
        else _fit_and_store(matrix, settings, seed, f"{output_dir}/model")
    )
    return write_table(
        matching.recommend_users(als_model.users, als_model.movies, matrix.ratings, n),
        f"{output_dir}/audiences",
    )


def als_convergence(
    spark: SparkSession,
    source: str,
    *,
    settings: AlsSettings = DEFAULT_SETTINGS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Report the objective and RMSE after each iteration of a single fit, to show when it converges."""
    iteration_grid = [
        replace(settings, num_iterations=iteration)
        for iteration in range(1, settings.num_iterations + 1)
    ]
    rows = [
        (
            params.num_iterations,
            scores[TRAIN].count,
            scores[TEST].count,
            scores[TRAIN].objective,
            scores[TRAIN].rmse,
            scores[TEST].rmse,
        )
        for params, scores in tuning.assess(
            inputs.read_matrix(spark, source), iteration_grid, seed
        ).items()
    ]
    schema = "iteration int, n_train bigint, n_test bigint, objective double, train_rmse double, test_rmse double"
    return create_literal_table(spark, rows, schema)


def als_regularization_search(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    regularizations: tuple[float, ...] = (0.05, 0.1, 0.2, 0.4, 0.8),
    num_iterations: int = DEFAULT_SETTINGS.num_iterations,
    rank: int = DEFAULT_SETTINGS.rank,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Search regularization values below the default grid, whose values shrink predictions heavily.

    ``baseline_rmse`` is the RMSE of predicting the mean training label on the same validation ratings.
    The best model is saved to ``output``.
    """
    output_dir = resolve_new_output(spark, output, "als_regularization_search")
    matrix = inputs.read_matrix(spark, source)
    scores_by_settings = tuning.validate(
        matrix, als.grid([num_iterations], regularizations, [rank]), seed
    )
    best_settings = tuning.best_on_validation(scores_by_settings)

    train, validation, _ = inputs.split_train_validation_test(matrix)
    predictions = _fit_and_store(train, best_settings, seed, output_dir).predict(
        validation
    )
    baseline_rmse = predictions.agg(
        metrics.rmse(lit(train.mean_label).cast("double"))
    ).first()[0]
    rows = [
        (
            settings.regularization,
            scores[VALIDATION].count,
            baseline_rmse,
            scores[TRAIN].rmse,
            scores[VALIDATION].rmse,
            settings == best_settings,
        )
        for settings, scores in scores_by_settings.items()
    ]
    rmse_schema = "baseline_rmse double, train_rmse double, validation_rmse double"
    return create_literal_table(
        spark,
        rows,
        f"regularization double, n_validation bigint, {rmse_schema}, is_best boolean",
    )


def als_fold_in_users(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    settings: AlsSettings = DEFAULT_SETTINGS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fold new users from the rating feed into a saved model without retraining it.

    ``output`` is the model directory. If it is empty, a model is first trained on the stored ratings.
    New users are added to the user factors idempotently. Returns their factors, the number of ratings
    used and the RMSE on those ratings.
    """
    store = AlsStore(
        spark, resolve_resumable_output(spark, output, "als_fold_in_users")
    )
    existing_matrix = inputs.read_matrix(spark, source)
    if not store.next_version():
        store.save(als.fit(existing_matrix, settings, seed))
    model = store.load()

    new_user_ratings = cleaning.get_latest_ratings(
        read_table(spark, source, "rating_feed")
    ).join(existing_matrix.users, "user_id", "left_anti")
    fold_in_matrix = inputs.materialize_matrix(
        new_user_ratings.join(model.movies, "movie_id", "left_semi")
    )
    new_user_factors = als.fold_in(model, fold_in_matrix)
    store.update(new_user_factors)

    predictions = replace(model, users=new_user_factors).predict(fold_in_matrix.ratings)
    rmse_by_user = predictions.groupBy("user_id").agg(metrics.rmse().alias("fit_rmse"))
    return new_user_factors.withColumnRenamed("n_ratings", "n_used").join(
        rmse_by_user, "user_id"
    )


def als_warm_retrain(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    warm_iterations: int = 5,
    settings: AlsSettings = DEFAULT_SETTINGS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Update a saved model with the rating feed using a warm start, and compare with training from scratch.

    ``output`` is the model directory. If it is empty, a model is first trained on the stored ratings.
    The updated model is saved as a new version, and the previous version is retained.
    """
    store = AlsStore(spark, resolve_resumable_output(spark, output, "als_warm_retrain"))
    if not store.next_version():
        store.save(als.fit(inputs.read_matrix(spark, source), settings, seed))
    previous_model = store.load()
    merged_matrix = inputs.materialize_matrix(inputs.read_merged(spark, source))

    def retrain(
        method: str, num_iterations: int, initial_model: AlsModel | None
    ) -> tuple:
        model = als.fit(
            merged_matrix,
            replace(previous_model.settings, num_iterations=num_iterations),
            seed,
            initial_model,
        )
        if initial_model:
            store.save(model)
        return (
            method,
            merged_matrix.n_ratings,
            model.users.count(),
            model.movies.count(),
            model.objective(merged_matrix.ratings),
        )

    rows = run_concurrently(
        spark,
        lambda: retrain("warm", warm_iterations, previous_model),
        lambda: retrain("fresh", settings.num_iterations, None),
    )
    schema = "method string, n_ratings bigint, n_users bigint, n_movies bigint, objective double"
    return create_literal_table(spark, rows, schema)


def model_promotion_job(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    cutoff: str = "2024-01-22 00:00:00",
    settings: AlsSettings = DEFAULT_SETTINGS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Retrain with new ratings and promote the candidate only if it outperforms the incumbent on later ratings.

    ``<output>/model`` holds the serving model. If it is empty, a model is first trained on the stored ratings. The
    candidate also trains on feed events before ``cutoff`` (UTC) and is saved as a new version. Both models are
    reloaded and compared on the user-movie pairs first seen at or after the cutoff that both can score. Reports
    are written to ``comparison_1``, ``comparison_2``, etc. Previous versions are retained, and a complete model is
    serving at all times.
    """
    output_dir = resolve_resumable_output(spark, output, "model_promotion_job")
    store = AlsStore(spark, f"{output_dir}/model")
    ratings = read_table(spark, source, "ratings")
    if not store.next_version():
        store.save(als.fit(inputs.read_matrix(spark, source), settings, seed))
    versions = {"incumbent": store.serving_version(), "candidate": store.next_version()}
    store.promote(versions["incumbent"])

    feed = read_table(spark, source, "rating_feed")
    is_before_cutoff = col("arrived_at") < lit(cutoff).cast("timestamp_ntz")
    train = inputs.materialize_matrix(
        cleaning.get_latest_ratings(
            ratings.union(feed.where(is_before_cutoff).select(*ratings.columns))
        )
    )
    store.save(als.fit(train, settings, seed))

    models = {name: store.load(version) for name, version in versions.items()}
    scored_holdout = holdout = materialize(
        cleaning.get_latest_ratings(feed.where(~is_before_cutoff)).join(
            train.ratings, cleaning.RATING_KEY_COLUMNS, "left_anti"
        )
    )
    for name, model in models.items():
        predictions = model.predict(
            holdout.select(*cleaning.RATING_KEY_COLUMNS)
        ).withColumnRenamed("prediction", name)
        scored_holdout = scored_holdout.join(
            predictions, cleaning.RATING_KEY_COLUMNS, "left"
        )
    scored_holdout, is_scored_by_both = (
        materialize(scored_holdout),
        col("incumbent").isNotNull() & col("candidate").isNotNull(),
    )

    def evaluate_model(name: str) -> tuple:
        scores = scored_holdout.agg(
            count("*"),
            count(name),
            count_if(is_scored_by_both),
            metrics.rmse(when(is_scored_by_both, col(name))),
        )
        return (
            name,
            models[name].movies.agg(F.sum("n_ratings")).first()[0] or 0,
            *scores.first(),
        )

    rows = [evaluate_model("candidate"), evaluate_model("incumbent")]
    best_model_name = metrics.select_best_candidate({row[0]: row[-1] for row in rows})
    schema = "model string, n_train bigint, n_trial bigint, n_covered bigint, n_common bigint, rmse double"
    report = create_literal_table(spark, rows, schema).withColumn(
        "is_serving", col("model") == best_model_name
    )
    write_csv(report, next_numbered_path(spark, output_dir, "comparison"))
    if best_model_name == "candidate":
        store.promote(versions[best_model_name])
    return report


def _load_completed_fits(
    results_table: VersionedTable, seed: int
) -> dict[AlsSettings, Row]:
    """Return the results of completed fits for this seed, keyed by settings."""
    rows = results_table.read().where(col("seed") == seed).drop("seed").collect()
    return {
        AlsSettings(row.num_iterations, row.regularization, row.rank): row
        for row in rows
    }


def _run_search_attempt(
    matrix: RatingMatrix,
    grid: list[AlsSettings],
    seed: int,
    results_table: VersionedTable,
    max_ranks: int | None,
) -> None:
    """Fit the settings that have no saved result, one rank at a time, saving results after each rank."""
    completed_fits = _load_completed_fits(results_table, seed)
    attempt = 1 + max((row.attempt for row in completed_fits.values()), default=0)
    pending_settings = sorted(
        (settings for settings in grid if settings not in completed_fits),
        key=lambda settings: settings.rank,
    )
    for _, rank_group in islice(
        groupby(pending_settings, key=lambda settings: settings.rank), max_ranks
    ):
        rows = [
            (
                seed,
                *astuple(settings),
                attempt,
                scores[VALIDATION].count,
                scores[VALIDATION].rmse,
            )
            for settings, scores in tuning.validate(
                matrix, list(rank_group), seed
            ).items()
        ]
        results_table.write(
            results_table.next_version(),
            create_literal_table(matrix.spark, rows, results_table.schema).coalesce(1),
        )


def als_grid_resume(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    iterations: tuple[int, ...] = als.GRID_ITERATIONS,
    regularizations: tuple[float, ...] = als.GRID_REGULARIZATIONS,
    ranks: tuple[int, ...] = als.GRID_RANKS,
    pause_after: int = 1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run a grid search that can be stopped and resumed without losing or repeating completed fits.

    Settings are fitted one rank at a time, with results checkpointed to ``records``. Each attempt
    resumes from that table alone and fits only the remaining settings, whether after a failure or a
    pause. The first attempt stops after ``pause_after`` ranks (0 disables the pause), and a second
    completes the search. Each completed run writes the full CSV report to ``report_1``, ``report_2``, etc.
    """
    output_dir = resolve_resumable_output(spark, output, "als_grid_resume")
    results_table = VersionedTable(
        spark, f"{output_dir}/records", f"seed bigint, {_RECORD_SCHEMA}"
    )
    matrix = inputs.read_matrix(spark, source)
    grid = als.grid(iterations, regularizations, ranks)
    if pause_after and not results_table.next_version():
        _run_search_attempt(matrix, grid, seed, results_table, pause_after)
    _run_search_attempt(matrix, grid, seed, results_table, None)

    completed_fits = _load_completed_fits(results_table, seed)
    report = create_literal_table(
        spark, [completed_fits[settings] for settings in grid], _RECORD_SCHEMA
    )
    write_csv(
        report,
        next_numbered_path(spark, output_dir, "report"),
        SETTINGS_HEADER | {"validation_rmse": "RMSE"},
    )
    return report
