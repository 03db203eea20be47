"""Session-level helpers: the shared work folder and size-checked broadcasts.

The library never changes the caller's session configuration, with one
exception: when no checkpoint folder is configured at all, a local session (as
in tests) gets a fresh one, because reliable checkpoints and stored
intermediate tables need a folder every executor can reach. On a cluster,
``spark.checkpoint.dir`` must name that shared folder and is used as is.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest lookup, in rows, that joins are allowed to broadcast. Lookups in
# this domain (carriers, airports, aircraft) hold thousands of rows at most;
# anything larger falls back to a shuffle join chosen by the optimizer.
BROADCAST_MAX_ROWS = 200_000


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored intermediate tables."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.partition("[")[0] == "local":
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="tarmac-work-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, pointing it at the work root."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(work_root(spark))


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the work root for one run's outputs."""
    path = f"{work_root(spark)}/tarmac/{purpose}/{uuid.uuid4().hex}"
    _made.append(path)
    return path


_made: list[str] = []


def remove_work(spark: SparkSession) -> None:
    """Delete every folder that ``fresh_dir`` handed out in this process.

    Call it once the results that read those folders are no longer needed.
    """
    while _made:
        remove_dir(spark, _made[-1])


def remove_dir(spark: SparkSession, made: str) -> None:
    """Delete one folder that ``fresh_dir`` handed out in this process, once nothing reads it any more."""
    _made.remove(made)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(made)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def read_if_present(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet table at ``path``, or an empty one if nothing is stored there.

    Any other read error is raised, so a damaged or forbidden table is never
    taken for an empty one.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably and cut its lineage.

    Used where a result is reused by several later steps (a sample before it
    is split, an iteration state) so that each sees the same rows and a lost
    executor does not force recomputation from the raw feed.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # Cached while the checkpoint is written, so the plan runs only once.
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only after proving it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the frame
    is returned unhinted and the optimizer plans a shuffle join instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
