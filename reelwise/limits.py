"""Size limits that control task partitioning and broadcasting."""

from __future__ import annotations

from dataclasses import asdict, dataclass, fields

from pyspark.sql import SparkSession

SETTING_PREFIX = "spark.reelwise."
MAX_TASKS_PER_CORE = 4


@dataclass(frozen=True)
class Limits:
    """Per-task size limits. They affect how a result is computed, never the result itself.

    Override a limit with the Spark config ``spark.reelwise.<name>``.

    Attributes:
        ratings_per_shard: Ratings per shard, a group of users processed by the same task.
        ratings_at_once: Ratings a task unpacks at a time when it can process them in chunks.
        ratings_per_user: Rating count above which a user is split across multiple tasks.
        panel_movies: Columns per tile of the movie-by-movie matrix.
        tile_cells: Cells per tile of that matrix, or per batch of per-movie sums merged by a task.
        vectors_per_block: Factor vectors per side in one task of a best-match search.
        broadcast_bytes: Broadcast threshold for the movie vector table; larger tables are joined.
        links_per_task: Graph edges per task when computing connected components.
        fan_in: Partial results merged per task, and copies made per task when replicating.
    """

    ratings_per_shard: int = 4_000_000
    ratings_at_once: int = 400_000
    ratings_per_user: int = 100_000
    panel_movies: int = 8192
    tile_cells: int = 2_000_000
    vectors_per_block: int = 131_072
    broadcast_bytes: int = 128 * 1024 * 1024
    links_per_task: int = 1_000_000
    fan_in: int = 16

    def __post_init__(self) -> None:
        for name, value in asdict(self).items():
            if value < (min_value := {"broadcast_bytes": 0, "fan_in": 2}.get(name, 1)):
                raise ValueError(
                    f"{SETTING_PREFIX}{name} must be at least {min_value}, not {value}"
                )

    @property
    def ratings_per_piece(self) -> int:
        """Ratings per chunk, capped by both ``ratings_at_once`` and ``ratings_per_shard``."""
        return min(self.ratings_at_once, self.ratings_per_shard)

    @classmethod
    def of(cls, spark: SparkSession) -> Limits:
        """Read the limits from the session config, falling back to the defaults."""
        return cls(
            **{
                f.name: int(spark.conf.get(SETTING_PREFIX + f.name, str(f.default)))
                for f in fields(cls)
            }
        )


def pieces(total: int, chunk_size: int) -> int:
    """Return the number of chunks of at most ``chunk_size`` needed for ``total`` items, with a minimum of 1."""
    return max(1, -(-total // chunk_size))


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks the cluster runs concurrently."""
    return spark.sparkContext.defaultParallelism


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Estimate the tasks needed to use all cores with at most one shard of rows each, up to `get_max_tasks`."""
    return max(
        get_parallelism(spark),
        min(pieces(n_rows, Limits.of(spark).ratings_per_shard), get_max_tasks(spark)),
    )


def get_max_tasks(spark: SparkSession) -> int:
    """Most tasks that one stage is cut into; ``spark.sql.shuffle.partitions`` can raise it."""
    return max(
        MAX_TASKS_PER_CORE * get_parallelism(spark),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
