"""Stream a table's changes into replicas."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rowrelay.functions.changes import KNOWN_OPS, WRITE_OPS, is_complete
from rowrelay.model import DELIVERY, POSITION_COLUMNS, TEXT, replay_schema, struct_of
from rowrelay.operators.decode import decode_avro, decode_with_writer
from rowrelay.operators.envelopes import flatten_envelope
from rowrelay.sinks.append_table import AppendTable
from rowrelay.sinks.replicas import Replica
from rowrelay.sources.registry import is_blocked, latest_schema_text, subject_versions
from rowrelay.sources.topics import Offsets, TopicSource
from rowrelay.storage import scratch_scope
from rowrelay.streaming.commits import CommitPlan
from rowrelay.streaming.job import StreamJob

log = logging.getLogger(__name__)

STATUSES = APPLIED, INCOMPLETE, SKIPPED, UNDECODABLE = (
    "applied",
    "incomplete",
    "skipped",
    "undecodable",
)


class Replication(StreamJob):
    """Replays a change stream into one replica, applying batches sequentially and each batch in log order.

    Every record is first written to the `journal` with a status: `applied`, `incomplete` (missing a row image),
    `skipped` (operation is not replayed) or `undecodable` (`op` is null). The journal serves as an audit trail,
    avoids decoding records twice and, if `repeats_records` is set, is used to deduplicate redelivered records.

    Changes are applied from the journal in the numbered commits of a `CommitPlan`, so a replica that was stopped
    or restored from a backup catches up on startup. Each batch is split into at least `least_commits` commits,
    and a run stops writing to the replica after `max_commits` commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        replica: Replica,
        load_snapshots: bool = False,
        repeats_records: bool = True,
        least_commits: int = 1,
        max_commits: int | None = None,
    ):
        super().__init__(spark, folder)
        self.replica = replica
        self.repeats_records = repeats_records
        self.ops = KNOWN_OPS if load_snapshots else WRITE_OPS
        self.journal = open_journal(spark, folder, replica.image, replica.key)
        self._plan = CommitPlan(spark, self.folder / "commits", least_commits)
        self._commits_left = max_commits
        last_commit_id = replica.last_batch()
        if last_commit_id is not None and last_commit_id >= self._plan.next_id:
            # Commit IDs reset with a new checkpoint, so the replica would treat new commits as already applied.
            raise RuntimeError(
                f"the replica is at batch {last_commit_id} of another checkpoint than {self.folder.path}"
            )

    def prepare(self, stream: DataFrame) -> DataFrame:
        status = (
            F.when(F.col("op").isNull(), UNDECODABLE)
            .when(is_complete(self.replica.key, self.ops), APPLIED)
            .when(F.col("op").isin(*self.ops), INCOMPLETE)
            .otherwise(SKIPPED)
        )
        return (
            stream.filter("op IS NULL OR op <> ''")
            .withColumn("status", status)
            .to(self.journal.schema)
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.repeats_records:
            entries = self.journal.append_new(
                batch_id, batch, POSITION_COLUMNS, "msg_ts"
            )
        else:
            entries = self.journal.append(batch_id, batch)
        status_counts = Counter(dict(entries.groupBy("status").count().collect()))
        self._report(batch_id, status_counts)
        if status_counts[APPLIED]:
            self._plan.add(
                batch_id,
                entries.filter(F.col("status") == APPLIED),
                status_counts[APPLIED],
            )
            self.catch_up()

    def catch_up(self) -> None:
        pending_commits = self._plan.after(self.replica.last_batch())[
            : self._commits_left
        ]
        for commit in pending_commits:
            changes = self.journal.batch(commit.batch_id).filter(
                (F.col("status") == APPLIED) & commit.covers()
            )
            with scratch_scope(self.spark):
                self.replica.apply(commit.commit_id, changes)
        if self._commits_left is not None:
            self._commits_left -= len(pending_commits)

    def _report(self, batch_id: int, status_counts: Counter[str]) -> None:
        journal_path = self.journal.folder.path
        decoded_count = status_counts.total() - status_counts[UNDECODABLE]
        log.info(
            "batch %d received %d changes and applies %d; see %s",
            batch_id,
            decoded_count,
            status_counts[APPLIED],
            journal_path,
        )
        for status in (INCOMPLETE, UNDECODABLE):
            if status_counts[status]:
                log.warning(
                    "batch %d passes over %d %s records; see %s",
                    batch_id,
                    status_counts[status],
                    status,
                    journal_path,
                )


def open_journal(
    spark: SparkSession, folder: str, image_schema: StructType, key: str = "id"
) -> AppendTable:
    """Open the journal table that stores every change received by the replication in `folder`, with its `status`."""
    journal_schema = StructType(
        [*DELIVERY, *replay_schema(image_schema, key), *struct_of(status=TEXT)]
    )
    return AppendTable(spark, f"{folder}/journal", journal_schema)


def replicate_topic(
    source: TopicSource,
    versions: DataFrame,
    topic: str,
    replica: Replica,
    checkpoint: str,
    *,
    load_snapshots: bool = False,
    by_writer_schema: bool = False,
    start: Offsets | None = None,
    interval: str | None = None,
    least_commits: int = 1,
    max_commits: int | None = None,
) -> StreamingQuery | None:
    """Start or resume replicating a topic using the currently registered schemas.

    Records are decoded with the latest value schema, or with their writer schema if `by_writer_schema` is set.
    A new checkpoint begins at the `start` offsets, which default to the earliest retained offsets. If the latest
    schema is missing or unusable, returns None without starting a query, leaving the records for a later run.
    """
    schema_text = latest_schema_text(versions, topic)
    if is_blocked(topic, schema_text):
        return None
    spark = versions.sparkSession
    envelope_schema = replay_schema(replica.image, replica.key)
    records = source.stream(spark, topic, start).filter("msg_value IS NOT NULL")
    if by_writer_schema:
        decoded = decode_with_writer(
            records, subject_versions(versions, topic), envelope_schema
        )
    else:
        decoded = decode_avro(records, schema_text, envelope_schema)
    job = Replication(
        spark,
        checkpoint,
        replica,
        load_snapshots,
        source.repeats_records,
        least_commits,
        max_commits,
    )
    return job.start(flatten_envelope(decoded), interval)


@dataclass(frozen=True)
class FanOut:
    """Replicates one topic to several named replicas. Each runs independently with its own query and checkpoint."""

    source: TopicSource
    versions: DataFrame
    topic: str
    replicas: Mapping[str, Replica]
    checkpoints: str

    def start(self, *names: str, **options: object) -> list[StreamingQuery | None]:
        """Start or resume the named replicas (all by default), passing `options` to `replicate_topic`."""
        replicate = partial(
            replicate_topic, self.source, self.versions, self.topic, **options
        )
        return [
            replicate(self.replicas[name], f"{self.checkpoints}/{name}")
            for name in names or self.replicas
        ]
