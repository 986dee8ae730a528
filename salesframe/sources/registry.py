"""File registry: which uploaded workbooks are loaded.

Uploads, replacements and removals are replayed in time order.  Files only
interact through their content hash (an upload is refused while a file with
the same bytes is loaded; a replacement unloads those), so the replay is
partitioned by hash: each partition streams its actions in sorted order
through a constant-size state machine, with no group ever held in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UPLOAD, REPLACE, REMOVE = "upload", "replace", "remove"

REPLAY_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])


def file_dedup(files: DataFrame) -> DataFrame:
    """Uploads whose bytes repeat an earlier upload.

    Files are ordered by uploaded_at, then file_id; each file whose
    content_sha256 matches an earlier file's is listed with the first file
    of that hash.  Columns: file_id, first_file_id.
    """
    first = (files.groupBy("content_sha256")
             .agg(F.min(F.struct("uploaded_at", "file_id")).alias("first")))
    return (files.join(first, "content_sha256")
            .where(F.col("file_id") != F.col("first.file_id"))
            .select("file_id", F.col("first.file_id").alias("first_file_id")))


# Reference SQL (DuckDB dialect, table workbook_files) of file_dedup.
FILE_DEDUP_SQL = """
SELECT file_id, first_file_id
FROM (
    SELECT file_id,
           first_value(file_id) OVER (
               PARTITION BY content_sha256 ORDER BY uploaded_at, file_id) AS first_file_id
    FROM workbook_files
)
WHERE file_id <> first_file_id
"""


def clean_actions(actions: DataFrame) -> DataFrame:
    """Collapse client retries: one action per (file_id, action, acted_at)."""
    return (actions.groupBy("file_id", "action", "acted_at")
            .agg(F.min("action_id").alias("action_id")))


def _replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replay sorted actions; at most one file per hash is ever loaded."""
    out_ids: list[int] = []
    out_times: list = []
    current = None
    loaded = None
    loaded_at = None

    def flush():
        if loaded is not None:
            out_ids.append(loaded)
            out_times.append(loaded_at)

    for batch in batches:
        for sha, file_id, action, acted_at, admissible in zip(
                batch["content_sha256"], batch["file_id"], batch["action"],
                batch["acted_at"], batch["admissible"]):
            if sha != current:
                flush()
                current, loaded, loaded_at = sha, None, None
            if action == UPLOAD:
                if admissible and loaded is None:
                    loaded, loaded_at = int(file_id), acted_at
            elif action == REPLACE:
                if admissible:
                    loaded, loaded_at = int(file_id), acted_at
            elif action == REMOVE:
                if loaded == file_id:
                    loaded, loaded_at = None, None
        if len(out_ids) >= 10_000:
            yield pd.DataFrame({"file_id": out_ids, "loaded_at": out_times})
            out_ids, out_times = [], []
    flush()
    if out_ids:
        yield pd.DataFrame({"file_id": out_ids, "loaded_at": out_times})


def loaded_files(actions: DataFrame, files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Workbooks loaded after replaying every action.

    Actions apply in acted_at order (ties by action_id); retried duplicates
    count once; actions on unknown files are ignored.  Columns: file_id,
    file_name, content_sha256, loaded_at.
    """
    known = files.select("file_id", "content_sha256")
    facts = manifest.select("file_id", "admissible")
    steps = (clean_actions(actions)
             .join(known, "file_id")
             .join(facts, "file_id", "left")
             .select("content_sha256", "file_id", "action", "acted_at", "action_id",
                     F.coalesce("admissible", F.lit(False)).alias("admissible")))
    partitions = steps.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ordered = (steps.repartition(int(partitions), "content_sha256")
               .sortWithinPartitions("content_sha256", "acted_at", "action_id"))
    replayed = ordered.mapInPandas(_replay, REPLAY_SCHEMA)
    return (replayed.join(files.select("file_id", "file_name", "content_sha256"), "file_id")
            .select("file_id", "file_name", "content_sha256", "loaded_at"))


NOT_FOUND = "File not found"
ALREADY_LOADED = "This file has already been loaded. Remove it first or choose Replace."


def _outcomes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What became of each of the sorted actions: its message, if refused, and
    by how many files and rows the loaded data changed."""
    current = loaded = None
    loaded_rows = 0
    for batch in batches:
        out = []
        for sha, file_id, action, reason, rows in zip(
                batch["content_sha256"], batch["file_id"], batch["action"], batch["reason"], batch["rows"].fillna(0)):
            if sha != current:
                current, loaded, loaded_rows = sha, None, 0
            had = (int(loaded is not None), loaded_rows)
            message = None
            if action == REMOVE:
                if loaded == file_id:
                    loaded, loaded_rows = None, 0
                else:
                    message = NOT_FOUND
            elif action == UPLOAD and loaded is not None:
                message = ALREADY_LOADED
            elif reason is not None:
                message = reason
            else:
                loaded, loaded_rows = file_id, int(rows)
            out.append((message, int(loaded is not None) - had[0], loaded_rows - had[1]))
        changes = pd.DataFrame(out, columns=["message", "files_change", "rows_change"])
        yield pd.concat([batch[["action_id", "file_id", "action", "acted_at"]].reset_index(drop=True), changes], axis=1)
