"""Spark session configuration and working directories shared by all executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

from tillstream.sources.folders import Folder

BROADCAST_BYTES = "spark.tillstream.broadcastBytes"
MIN_SLICE_ROWS = "spark.tillstream.minSliceRows"
BATCH_BYTES_PER_CORE = "spark.tillstream.batchBytesPerCore"
PAIRS_PER_TASK = "spark.tillstream.pairsPerTask"

_DEFAULTS = {
    BROADCAST_BYTES: 32 << 20,
    MIN_SLICE_ROWS: 20_000,
    BATCH_BYTES_PER_CORE: 512 << 20,
    PAIRS_PER_TASK: 1_000_000,
}

_temporary_root: ContextVar[str | None] = ContextVar("temporary_root", default=None)


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build the session for a CLI run. Master, memory and packages come from ``spark-submit`` or ``settings``."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Recording the Python call site of every column slows down the planning of each micro-batch.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**defaults, **(settings or {})})
        .getOrCreate()
    )


def get_setting(spark: SparkSession, key: str) -> int:
    """Return the value of a ``spark.tillstream.*`` tuning setting, or its default."""
    return int(spark.conf.get(key, str(_DEFAULTS[key])))


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of shuffle partitions to use: the configured value, or else the number of cores."""
    is_configured = spark.conf.get("spark.sql.shuffle.partitions", None) is not None
    # With dynamic allocation the core count is unreliable, as few executors may have started yet.
    if (
        is_configured
        or spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    ):
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    return spark.sparkContext.defaultParallelism


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillstream-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory. It is cleaned up only inside :func:`temporary_work`."""
    root = _temporary_root.get() or f"{get_shared_dir(spark)}/tillstream"
    return f"{root}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_work(spark: SparkSession) -> Iterator[None]:
    """Delete this context's working directories on exit. Consume any DataFrames backed by them before exiting."""
    shared_dir = Folder(spark, get_shared_dir(spark))
    with shared_dir.scratch() as scratch_name:
        token = _temporary_root.set(f"{shared_dir.path}/{scratch_name}")
        try:
            yield
        finally:
            _temporary_root.reset(token)


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for the config keys that are not already set in the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
