"""In-memory representation of a ratings shard, and the update rule interface that solvers implement."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from copy import copy
from dataclasses import dataclass
from io import BytesIO
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelwise.functions import arrays

# Spark passes many rows to a task at once, so each shard stays a compressed Arrow stream until it is processed.
PACKED_SCHEMA = "group bigint, packed binary"


class GroupedRatings:
    """Ratings grouped by entity (user or movie), each with the index of its counterpart (movie or user)."""

    def __init__(
        self,
        entity_idx: np.ndarray,
        n_entities: int,
        counterpart_idx: np.ndarray,
        labels: np.ndarray,
    ):
        self.sizes = np.bincount(entity_idx, minlength=n_entities)
        self._starts = arrays.get_run_offsets(self.sizes)
        order = np.argsort(
            entity_idx.astype(np.min_scalar_type(n_entities)), kind="stable"
        )
        self._others, self._labels = counterpart_idx, labels = counterpart_idx[
            order
        ], labels[order].astype(float)
        self._rectangles = [
            (
                group_idx,
                np.where(mask, counterpart_idx[positions], -1),
                labels[positions] * mask,
            )
            for group_idx, positions, mask in arrays.iter_padded_runs(
                self._starts, self.sizes
            )
        ]

    def gather(
        self, vectors: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (entity indices, counterpart vectors, labels), with groups zero-padded to equal length."""
        padded_vectors = np.vstack([vectors, np.zeros(vectors.shape[1])])
        for entity_idx, counterpart_idx, labels in self._rectangles:
            chunk_size = max(
                1,
                arrays.MAX_BATCH_ELEMENTS
                // (counterpart_idx.shape[1] * padded_vectors.shape[1]),
            )
            for start in range(0, len(entity_idx), chunk_size):
                chunk = slice(start, start + chunk_size)
                yield entity_idx[chunk], padded_vectors.take(
                    counterpart_idx[chunk], axis=0
                ), labels[chunk]

    def from_size(self, min_size: int) -> GroupedRatings:
        """Return a shallow copy for gathering groups of at least ``min_size`` ratings; smaller groups may be omitted."""
        filtered = copy(self)
        filtered._rectangles = [
            block for block in self._rectangles if block[1].shape[1] >= min_size
        ]
        return filtered

    def listed(self, entity_idx: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Return one row per rating of the given entities, grouped by entity: the counterpart vector, then the label."""
        rating_idx = arrays.concat_ranges(
            self._starts[entity_idx], self.sizes[entity_idx]
        )
        return np.column_stack(
            [vectors[self._others[rating_idx]], self._labels[rating_idx]]
        )


class UpdateInputs(NamedTuple):
    """User or movie ids, their ratings in one shard, and the counterpart vectors."""

    ids: np.ndarray
    runs: GroupedRatings
    others: np.ndarray


class UpdateRule(ABC):
    """Rule for computing user vectors from movie vectors, and vice versa.

    It must depend on the ratings only through sums, so that ratings can span any number of shards.

    Attributes:
        width: Length of a vector.
        sum_width: Number of sums per user or movie.
        held_out: Parts of the ratings to exclude from the update.
    """

    width: int
    sum_width: int
    held_out: tuple[int, ...] = ()

    @abstractmethod
    def sums(
        self, grouped_ratings: GroupedRatings, counterpart_vectors: np.ndarray
    ) -> np.ndarray:
        """Compute each entity's sums over its ratings, given the counterpart vectors."""

    def solve(self, sums: np.ndarray) -> np.ndarray:
        """Compute vectors from fully aggregated sums."""
        return sums

    def apply(
        self, grouped_ratings: GroupedRatings, counterpart_vectors: np.ndarray
    ) -> np.ndarray:
        """Compute vectors for entities whose ratings are all in ``grouped_ratings``."""
        return self.solve(self.sums(grouped_ratings, counterpart_vectors))


def get_rule_slices(rules: Sequence[UpdateRule]) -> list[slice]:
    """Return each rule's slice of the concatenated vectors of all rules."""
    return [
        slice(*bounds)
        for bounds in pairwise(accumulate((rule.width for rule in rules), initial=0))
    ]


def pack(group: int, ratings: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Serialize a shard's ratings into a single `PACKED_SCHEMA` row."""
    ratings = ratings.sort_by([("user_id", "ascending"), ("movie_id", "ascending")])
    user_ids, user_sizes = np.unique(ratings["user_id"].to_numpy(), return_counts=True)
    movie_ids, movie_idx = arrays.factorize(ratings["movie_id"].to_numpy())
    is_split = ratings["is_split"].to_numpy(zero_copy_only=False)[
        arrays.get_run_offsets(user_sizes)
    ]
    columns = {
        "user_ids": user_ids,
        "movie_ids": movie_ids,
        "split_users": np.flatnonzero(is_split).astype(np.int32),
        "user_sizes": user_sizes.astype(np.int32),
        "movies": movie_idx.astype(np.int32),
        "labels": ratings["label"].to_numpy().astype(np.int8),
        "parts": ratings["part"].to_numpy().astype(np.int16),
    }
    row = arrays.to_record_batch(
        **{name: values[None, :] for name, values in columns.items()}
    )
    buffer = BytesIO()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(buffer, row.schema, options=options) as writer:
        writer.write_batch(row)
    yield arrays.to_record_batch(group=[group], packed=[buffer.getvalue()])


class Shard:
    """A packed shard deserialized into NumPy arrays.

    ``users``, ``movies``, ``labels`` and ``parts`` have one entry per rating; the first two index into
    ``user_ids`` and ``movie_ids``. ``split_users`` indexes the users who also have ratings in other shards.
    """

    def __init__(self, number: int, row: pa.RecordBatch):
        options = pa.ipc.IpcReadOptions(use_threads=False)
        row = pa.ipc.open_stream(
            row["packed"][0].as_py(), options=options
        ).read_next_batch()
        self.number = number
        self.user_ids = arrays.flatten_lists(row["user_ids"])
        self.movie_ids = arrays.flatten_lists(row["movie_ids"])
        self.split_users = arrays.flatten_lists(row["split_users"])
        self.users = np.repeat(
            np.arange(len(self.user_ids), dtype=np.int32),
            arrays.flatten_lists(row["user_sizes"]),
        )
        self.movies, self.labels, self.parts = (
            arrays.flatten_lists(row[name]) for name in ("movies", "labels", "parts")
        )
        self._last_runs: dict[
            tuple[int, ...], tuple[GroupedRatings, GroupedRatings]
        ] = {}

    def runs(self, held_out: tuple[int, ...]) -> tuple[GroupedRatings, GroupedRatings]:
        """Return the ratings grouped by user and by movie, excluding the ``held_out`` parts."""
        if held_out not in self._last_runs:
            mask = ~np.isin(self.parts, held_out)
            user_idx = self.users[mask]
            movie_idx = self.movies[mask]
            labels = self.labels[mask]
            by_user = GroupedRatings(user_idx, len(self.user_ids), movie_idx, labels)
            self._last_runs = {
                held_out: (
                    by_user,
                    GroupedRatings(movie_idx, len(self.movie_ids), user_idx, labels),
                )
            }
        return self._last_runs[held_out]

    def split_user_runs(self, held_out: tuple[int, ...]) -> GroupedRatings:
        """Return the split users' ratings, excluding the ``held_out`` parts."""
        split_user_idx = arrays.find_indices(self.split_users, self.users)
        mask = (split_user_idx >= 0) & ~np.isin(self.parts, held_out)
        return GroupedRatings(
            split_user_idx[mask],
            len(self.split_users),
            self.movies[mask],
            self.labels[mask],
        )


@dataclass(frozen=True)
class ShardContext:
    """Context for applying rule number ``index`` to a shard, including its movie and split-user vectors."""

    shard: Shard
    index: int
    rule: UpdateRule
    movie_vectors: np.ndarray
    split_user_vectors: np.ndarray | None

    def user_vectors(self) -> np.ndarray:
        """Compute the vector of each user in the shard."""
        vectors = self.rule.apply(
            self.shard.runs(self.rule.held_out)[0], self.movie_vectors
        )
        if len(self.shard.split_users):
            vectors[self.shard.split_users] = self.split_user_vectors
        return vectors

    def movie_evidence(self) -> UpdateInputs:
        """Return this shard's inputs for updating movie vectors."""
        return UpdateInputs(
            self.shard.movie_ids,
            self.shard.runs(self.rule.held_out)[1],
            self.user_vectors(),
        )

    def split_user_evidence(self) -> UpdateInputs:
        """Return this shard's inputs for updating split-user vectors."""
        user_ids = self.shard.user_ids[self.shard.split_users]
        return UpdateInputs(
            user_ids, self.shard.split_user_runs(self.rule.held_out), self.movie_vectors
        )
