"""Session helpers: where jobs keep durable intermediate and output tables.

Jobs that write (the fact table, reports, streaming state, incremental
merges) keep their files under the shared folder the cluster names in
``spark.checkpoint.dir``.  The same folder backs ``DataFrame.checkpoint``,
which cuts long lineages so that a lost executor only recomputes from the
last written table.  When the setting is absent and Spark runs in local
mode (tests, a laptop), a fresh folder is created once per session; on a
cluster an absent setting is an error, because a machine-local folder would
not survive the loss of that machine.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _context(spark: SparkSession):
    """The SparkContext when this session has one (not under Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def cores(spark: SparkSession) -> int:
    """How many tasks run at once, or 1 where the session can't tell."""
    sc = _context(spark)
    return 1 if sc is None else sc.defaultParallelism


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs."""
    sc = _context(spark)
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path and sc is not None:
        path = sc.getCheckpointDir()
    if not path:
        master = (sc.master if sc is not None else "") or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder every "
                "executor can reach (HDFS, S3, ABFS, ...)"
            )
        path = tempfile.mkdtemp(prefix="orderlens-")
        spark.conf.set(CHECKPOINT_CONF, path)
    if sc is not None and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def job_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A stable output folder for one job over one input folder.

    Re-running the job over the same input replaces the earlier copy; jobs
    over different inputs never collide.
    """
    source = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return "/".join([shared_dir(spark), "orderlens", tag, *parts])


def state_dir(spark: SparkSession, data_dir: str, job: str, tables: Sequence[str], grows: bool = True) -> str:
    """The folder of a job's running state, which holds for the files it was made from.

    A rerun gets the same folder while every file of ``tables`` that an earlier
    run saw is still there unchanged; new files may join them if ``grows``.  When a
    file was replaced or removed, the state describes data that is gone, and the
    job gets a new folder and starts over.
    """
    base = job_dir(spark, data_dir, job)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load([f"{data_dir}/{t}" for t in tables])
    files = files.select("path", "length", "modificationTime")
    schema = "path string, length long, modificationTime timestamp, state string, since timestamp"
    log = f"{base}/inputs"
    spark.createDataFrame([], schema).write.mode("append").parquet(log)
    seen = spark.read.schema(schema).parquet(log)
    last = seen.agg(F.max(F.struct("since", "state")).alias("last")).first()["last"]
    if last is not None:
        known = seen.filter(F.col("state") == last["state"]).select(*files.columns)
        added = files.join(known, files.columns, "left_anti")
        if known.join(files, files.columns, "left_anti").isEmpty() and (grows or added.isEmpty()):
            added.select("*", F.lit(last["state"]).alias("state"), F.lit(last["since"]).alias("since")).write.mode("append").parquet(log)
            return f"{base}/state-{last['state']}"
    state = uuid.uuid4().hex
    files.select("*", F.lit(state).alias("state"), F.current_timestamp().alias("since")).write.mode("append").parquet(log)
    return f"{base}/state-{state}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder.

    Uses a reliable checkpoint (never a local one), so the result survives
    the loss of the executors that computed it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_once(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` into a new folder below the shared folder and reads it from there.

    For tables that several steps read: none of them computes it again.
    """
    path = f"{shared_dir(df.sparkSession)}/orderlens/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
