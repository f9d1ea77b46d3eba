"""Shared storage utilities for checkpoint directories, status markers and table versions.

All paths go through the Hadoop FileSystem API, so they may be local, HDFS or an object store.
Only a run's own scratch directories are ever deleted. A result becomes visible when its marker is
written, which is always the last step.
"""

import json
import logging
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

STATUS_FILE = "_STATUS"
RUNNING = "running"
FINISHED = "finished"

# By default Spark's CSV writer trims strings, which would merge names that differ only in whitespace.
CSV_NO_TRIM_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared folder behind ``DataFrame.checkpoint``, which ``spark.checkpoint.dir`` names.

    Only a local session may leave the setting out: a temporary folder is not visible to other machines.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir:
            if sc.master.split("[")[0] != "local":
                raise ValueError(
                    "Set spark.checkpoint.dir to a folder that all executors can reach."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="cellweave-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the checkpoint directory."""
    checkpoint_dir = ensure_checkpoint_dir(spark)
    return output_dir or f"{checkpoint_dir}/{job_name}-{uuid.uuid4().hex[:12]}"


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a directory for intermediate tables on checkpoint storage, deleted when the application exits."""
    scratch_dir = resolve_output_dir(spark, None, prefix)
    fs, hadoop_path = _get_fs_and_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to checkpoint storage and read it back, for use in iterative self-joins.

    This gives Spark accurate size statistics. A checkpoint keeps the size estimate, which each iteration would square.
    """
    path = f"{create_scratch_dir(df.sparkSession, 'state')}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the existing paths that match a glob pattern, sorted."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        file_status.getPath().toString()
        for file_status in fs.globStatus(hadoop_path) or []
    )


def write_status(spark: SparkSession, directory: str, status: str) -> None:
    """Write the status marker for a multi-table directory, since no single write commits all its tables."""
    fs, marker_path = _get_fs_and_path(spark, f"{directory}/{STATUS_FILE}")
    stream = fs.create(marker_path, True)
    try:
        stream.write(status.encode())
    finally:
        stream.close()


def read_status(spark: SparkSession, directory: str) -> str | None:
    """Return the last status recorded for a directory, or None if it has no marker."""
    fs, marker_path = _get_fs_and_path(spark, f"{directory}/{STATUS_FILE}")
    if not fs.exists(marker_path):
        return None
    stream = fs.open(marker_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def rename_part_file(spark: SparkSession, source_dir: str, target_path: str) -> None:
    """Move the single part file in ``source_dir`` to ``target_path``, where readers expect it."""
    (part_file,) = glob_paths(spark, f"{source_dir}/part-*")
    fs, source_path = _get_fs_and_path(spark, part_file)
    if not fs.rename(source_path, _get_fs_and_path(spark, target_path)[1]):
        raise OSError(f"Could not rename {part_file} to {target_path}.")


def is_up_to_date(
    spark: SparkSession, output_dir: str, input_paths: list[str], status: str = FINISHED
) -> bool:
    """Return whether ``output_dir`` reached ``status`` after the last change to anything under ``input_paths``."""
    if read_status(spark, output_dir) != status:
        return False
    fs, marker_path = _get_fs_and_path(spark, f"{output_dir}/{STATUS_FILE}")
    finished_at = fs.getFileStatus(marker_path).getModificationTime()
    for pattern in input_paths:
        fs, hadoop_path = _get_fs_and_path(spark, pattern)
        pending = list(fs.globStatus(hadoop_path) or [])
        while pending:
            entry = pending.pop()
            if entry.getModificationTime() > finished_at:
                return False
            if entry.isDirectory():
                pending.extend(fs.listStatus(entry.getPath()))
    return True


def run_if_stale(
    spark: SparkSession,
    output_dir: str,
    input_paths: list[str],
    config: object,
    stage: Callable,
) -> None:
    """Run ``stage`` unless its ``output_dir`` was completed with the same ``config`` since the inputs last changed.

    An interrupted stage stays marked as running, so it is rerun from the beginning.
    """
    stage_name = output_dir.rpartition("/")[2]
    finished_status = json.dumps(config, default=repr)
    if is_up_to_date(spark, output_dir, input_paths, finished_status):
        log.info("Stage %s is up to date.", stage_name)
        return
    log.info("Running stage %s.", stage_name)
    write_status(spark, output_dir, RUNNING)
    stage()
    write_status(spark, output_dir, finished_status)


def get_next_version_path(spark: SparkSession, table_path: str) -> str:
    """Return an unused path for a table's next version. Readers see the previous version until the write commits."""
    existing_versions = [
        int(path.rpartition("/v")[2])
        for path in glob_paths(spark, f"{table_path}/v[0-9]*")
    ]
    return f"{table_path}/v{max(existing_versions, default=0) + 1:08d}"


def get_latest_version_path(spark: SparkSession, table_path: str) -> str:
    """Return the path of a table's latest committed version."""
    success_markers = glob_paths(spark, f"{table_path}/v[0-9]*/_SUCCESS")
    if not success_markers:
        raise FileNotFoundError(f"{table_path} has no committed version.")
    return success_markers[-1].removesuffix("/_SUCCESS")
