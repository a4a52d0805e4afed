"""SparkSession setup and job helpers for shared storage, checkpointing and parallelism."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_SETTING = "spark.sql.shuffle.partitions"

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if a downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The application uses a single session, and a per-session class loader slows code generation.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("fleetlens")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not _is_local_mode(spark):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="fleetlens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def get_shuffle_partition_count(spark: SparkSession) -> int:
    """Return the partition count for shuffles that adaptive query execution does not resize."""
    if spark.conf.get(SHUFFLE_SETTING, None) is None and _is_local_mode(spark):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_SETTING))


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a unique path under the shared folder."""
    if output is not None:
        return str(output).rstrip("/")
    return f"{get_shared_folder(spark).rstrip('/')}/job-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def run_concurrently(spark: SparkSession, job: Callable, items: Iterable) -> list:
    """Run ``job`` on each item concurrently, so small jobs use cores left idle by large ones."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so it need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
