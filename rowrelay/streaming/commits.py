"""Split journal batches into commits to apply to a replica.

A file stream cannot split a backlog itself, because files may arrive out of log order. The journal can instead be
split by log position range, so a failure retries only one range and a run can stop partway through the backlog.
"""

from __future__ import annotations

import math
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowrelay.model import POSITION_COLUMNS
from rowrelay.session import COMMIT_ROWS, get_size_setting
from rowrelay.storage import Folder

_SAMPLE_PER_COMMIT = 200
# Cap the number of commits per batch, because each commit rescans the batch.
_MAX_COMMITS = 64


class Commit(NamedTuple):
    """The changes of one batch from log position `start` (inclusive) to `end` (exclusive). None means unbounded."""

    commit_id: int
    batch_id: int
    start: list[int] | None
    end: list[int] | None

    def covers(self) -> Column:
        """Return a predicate that matches the batch's changes within this commit's range."""
        meets_lower_bound = _at_or_after(*self.start) if self.start else F.lit(True)
        return (
            meets_lower_bound & ~_at_or_after(*self.end)
            if self.end
            else meets_lower_bound
        )


class CommitPlan:
    """All commits of a replication job, numbered from 0. A batch's ranges are persisted before its first commit."""

    def __init__(self, spark: SparkSession, folder: str, least_commits: int = 1):
        self._folder = Folder(spark, folder)
        self._least_commits = least_commits
        self._batch_ids = sorted(map(int, self._folder.names()))

    @property
    def next_id(self) -> int:
        """The next commit id, which equals the number of commits planned so far."""
        return (
            self._commits_of(self._batch_ids[-1])[-1].commit_id + 1
            if self._batch_ids
            else 0
        )

    def add(self, batch_id: int, changes: DataFrame, num_changes: int) -> None:
        """Plan the commits for the next batch of `num_changes` changes, unless it is already planned."""
        if self._batch_ids[-1:] >= [batch_id]:
            return
        num_commits = min(
            _MAX_COMMITS,
            math.ceil(
                num_changes / get_size_setting(changes.sparkSession, COMMIT_ROWS)
            ),
        )
        ranges = pairwise(
            [
                None,
                *_sample_split_points(changes, max(num_commits, self._least_commits)),
                None,
            ]
        )
        commits = [
            Commit(commit_id, batch_id, *bounds)
            for commit_id, bounds in enumerate(ranges, self.next_id)
        ]
        self._folder.save_json(str(batch_id), commits)
        self._batch_ids.append(batch_id)

    def after(self, commit_id: int | None) -> list[Commit]:
        """Return the commits after `commit_id` in order, or all commits if it is None."""
        first_id = 0 if commit_id is None else commit_id + 1
        commits = []
        for batch_id in reversed(self._batch_ids):
            commits.extend(reversed(self._commits_of(batch_id)))
            if commits[-1].commit_id <= first_id:
                break
        return [commit for commit in reversed(commits) if commit.commit_id >= first_id]

    def _commits_of(self, batch_id: int) -> list[Commit]:
        return [Commit(*fields) for fields in self._folder.load_json(str(batch_id))]


def _at_or_after(partition_no: int, offset_no: int) -> Column:
    partition = F.col("partition_no")
    return (partition > partition_no) | (
        (partition == partition_no) & (F.col("offset_no") >= offset_no)
    )


def _sample_split_points(changes: DataFrame, num_ranges: int) -> list[tuple[int, int]]:
    """Return log positions that split the changes into similarly sized ranges, using a fixed-size sample."""
    if num_ranges == 1:
        return []
    sample = sorted(
        changes.select(*POSITION_COLUMNS)
        .orderBy(F.xxhash64(*POSITION_COLUMNS))
        .take(_SAMPLE_PER_COMMIT * num_ranges)
    )
    return sorted(
        {
            tuple(sample[len(sample) * index // num_ranges])
            for index in range(1, num_ranges)
        }
    )
