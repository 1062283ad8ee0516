"""Shared pieces of the streaming jobs: sources, batch outputs and their replay safety.

Every micro-batch writes only its own changes, reduced to one row per key. Every
few batches, and after the last one, the changes since the last state are
folded into it, and a snapshot is written from the new state. So a batch costs
what it holds, and only a snapshot costs the size of the state. All of this goes
to paths named by batch id, each committed once (:func:`lapse.store.write_once`).
After a failure Spark replays the uncommitted batch with the same id and the
same rows; steps already committed are reused and the others are done again, so
a restart neither loses nor doubles a batch. Progress lives in the query's
checkpoint folder.
"""

from __future__ import annotations

import math
import posixpath
from collections.abc import Callable, Iterator
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from lapse import store

#: Batches from one snapshot to the next.
SNAPSHOT_EVERY = 10
#: Batches at most for the files that wait when a job starts.
BACKLOG_BATCHES = 20


def backlog_share(table: DataFrame) -> int:
    """Files per batch with which all files of ``table`` take BACKLOG_BATCHES batches at most.

    Every batch and every snapshot has costs of its own. With a fixed number of
    files per batch a long backlog would pay them again and again, and rewrite a
    growing state each time.
    """
    return max(1, math.ceil(len(table.inputFiles()) / BACKLOG_BATCHES))


def read_stream(
    spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None
) -> DataFrame:
    """A Parquet file stream over ``path`` (a folder of files, or one file)."""
    src = path
    if not store.fs_is_dir(spark, path):
        parent, name = posixpath.split(path.rstrip("/"))
        src = f"{parent}/{{{name}}}"
    r = spark.readStream.schema(schema)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(src)


def batch_path(root: str, part: str, batch_id: int) -> str:
    return f"{root}/{part}/batch={batch_id:012d}"


def _committed(spark: SparkSession, root: str, part: str, before: int | None = None) -> Iterator[tuple[int, str]]:
    """Committed batches and their folders, newest first; markers are read only as far as asked for."""
    for n in reversed(store.list_dir(spark, f"{root}/{part}")):
        if n.startswith("batch=") and (before is None or int(n.split("=")[1]) < before):
            done = store.committed_path(spark, f"{root}/{part}/{n}")
            if done is not None:
                yield int(n.split("=")[1]), done


def fold(spark: SparkSession, root: str, batch_id: int, reduce: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Commit the state after ``batch_id``: the last state before it with the changes since.

    ``reduce`` turns the union of state and changes into one row per key.
    """
    before = next(_committed(spark, root, "state", batch_id), None)
    since = -1 if before is None else before[0]
    changes = takewhile(lambda batch: batch[0] > since, _committed(spark, root, "changes", batch_id + 1))
    paths = [path for _, path in changes] + ([] if before is None else [before[1]])
    return store.write_once(reduce(spark.read.parquet(*paths)), batch_path(root, "state", batch_id))


def last_committed(spark: SparkSession, root: str, part: str, schema: T.StructType) -> DataFrame | None:
    """The newest committed output under ``part`` (for example the latest snapshot)."""
    done = next(_committed(spark, root, part), None)
    return None if done is None else spark.read.schema(schema).parquet(done[1])


def all_committed(spark: SparkSession, root: str, part: str) -> DataFrame | None:
    """What all batches wrote under ``part``, for outputs that hold only their own batch's rows."""
    paths = [path for _, path in _committed(spark, root, part)]
    return spark.read.parquet(*paths) if paths else None


def run(
    writer: DataStreamWriter,
    root: str,
    changes: Callable[[DataFrame, int], DataFrame],
    reduce: Callable[[DataFrame], DataFrame],
    publish: Callable[[DataFrame, int], None] | None = None,
    snapshot_every: int = SNAPSHOT_EVERY,
) -> DataFrame | None:
    """Consume the available input and return the state after it, or None if no batch ever ran.

    ``changes(rows, batch_id)`` reduces a batch to its changes. ``publish(state,
    batch_id)`` writes a snapshot every ``snapshot_every`` batches and after the last.
    """
    spark = SparkSession.active()

    def settle(batch_id: int) -> DataFrame:
        state = fold(spark, root, batch_id, reduce)
        if publish is not None:
            publish(state, batch_id)
        return state

    def sink(rows: DataFrame, batch_id: int) -> None:
        store.write_once(changes(rows, batch_id), batch_path(root, "changes", batch_id))
        if (batch_id + 1) % snapshot_every == 0:
            settle(batch_id)

    writer.foreachBatch(sink).option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    newest = next(_committed(spark, root, "changes"), None)
    return None if newest is None else settle(newest[0])
