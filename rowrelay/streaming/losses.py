"""Record missing stream input files, which Spark skips silently."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import SparkSession

from rowrelay.storage import Folder

log = logging.getLogger(__name__)


def record_lost_files(
    spark: SparkSession, checkpoint: str, batch_id: int, folder: str
) -> None:
    """If any of a batch's input files no longer exist, list them in `<batch id>.json` in `folder` and log a warning."""
    missing_files = [
        path
        for path in _list_batch_files(Folder(spark, checkpoint), batch_id)
        if not Folder(spark, path).holds()
    ]
    if missing_files:
        Folder(spark, folder).save_json(
            f"{batch_id}.json", {"batch_id": batch_id, "files": missing_files}
        )
        log.warning(
            "batch %d may lack the records of %d vanished files; see %s",
            batch_id,
            len(missing_files),
            folder,
        )


def _list_batch_files(checkpoint: Folder, batch_id: int) -> Iterator[str]:
    """Yield a batch's input paths from the file source logs, ignoring earlier entries repeated in compacted logs."""
    previous_offsets = _read_source_log_offsets(checkpoint, batch_id - 1)
    for source_index, end_offset in _read_source_log_offsets(
        checkpoint, batch_id
    ).items():
        for log_offset in range(
            previous_offsets.get(source_index, -1) + 1, end_offset + 1
        ):
            for log_path in filter(
                checkpoint.holds,
                (
                    f"sources/{source_index}/{log_offset}{suffix}"
                    for suffix in ("", ".compact")
                ),
            ):
                entries = map(
                    json.loads, checkpoint.read_text(log_path).splitlines()[1:]
                )
                yield from (
                    unquote(entry["path"])
                    for entry in entries
                    if entry["batchId"] == log_offset
                )


def _read_source_log_offsets(checkpoint: Folder, batch_id: int) -> dict[int, int]:
    """Return the last log offset that a batch reads from each file source, keyed by source index."""
    offsets_path = f"offsets/{batch_id}"
    offset_lines = (
        checkpoint.read_text(offsets_path).splitlines()[2:]
        if checkpoint.holds(offsets_path)
        else []
    )
    return {
        source_index: json.loads(line)["logOffset"]
        for source_index, line in enumerate(offset_lines)
        if line.startswith('{"logOffset"')
    }
