"""Spark session settings and the shared work folder.

Jobs that write tables, stream checkpoints or lineage cuts put them under the
folder the cluster names in ``spark.checkpoint.dir``. It must be shared storage
(HDFS, S3, ...) so that a lost executor or a restarted driver finds it again.
Only a local-mode session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

# Window and de-duplication state can be large on a long-running stream: keep
# it in RocksDB (off-heap, spills to local disk) and checkpoint only the
# changes of each micro-batch. Worth its start-up cost only for large state.
_LARGE_STATE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

#: Temporary folders of local-mode applications that name no shared folder.
_LOCAL_DIRS: dict[str, str] = {}


def build_session(
    master: str | None = None,
    app_name: str = "fanlens",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
    large_state: bool = False,
) -> SparkSession:
    """Create or get a session with the settings the operators assume.

    The session time zone is pinned to UTC: wire times carry a literal ``Z`` and
    every day, hour and bucket boundary in this library is a UTC boundary.
    ``large_state`` keeps streaming state in RocksDB, as a long-running
    detector on a cluster should.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(_SESSION_DEFAULTS, **(_LARGE_STATE if large_state else {}))
    for key, value in settings.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    On a cluster the setting is required. A local-mode session without it gets
    a fresh temporary folder, the same one for as long as its application runs.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so that "
            "checkpoints and written tables survive executor loss"
        )
    application = spark.sparkContext.applicationId
    if application not in _LOCAL_DIRS:
        _LOCAL_DIRS[application] = tempfile.mkdtemp(prefix="fanlens-")
        spark.sparkContext.setCheckpointDir(_LOCAL_DIRS[application])
    return _LOCAL_DIRS[application]


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder under the shared folder that no other run uses."""
    path = f"{shared_dir(spark)}/fanlens/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Queries that run meanwhile hand Python workers at most ``rows`` rows at a time.

    Both the executor and its workers hold whole batches, which are large where
    rows are whole texts.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    if not 0 < int(before) <= rows:
        spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)
