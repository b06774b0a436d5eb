"""Session helpers: the shared folder for written tables and checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Written tables and checkpoints go there so that they survive the loss of
    an executor.  The setting is read from the session; it is an error when the
    cluster names none.  Only a local session, whose tasks run in this process,
    gets a temporary folder of its own.
    """
    conf = spark.sparkContext.getConf()
    path = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.split("[")[0] == "local":
        path = tempfile.mkdtemp(prefix="fileintake-")
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; it must name a folder shared by the cluster")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder path under the shared folder for one job's outputs."""
    return "/".join([shared_dir(spark), "fileintake", *parts, uuid.uuid4().hex])


def stored_bytes(df: DataFrame) -> int:
    """About how many bytes the files hold that ``df`` reads; 0 when it reads none.

    Of very many files only some are looked up, spread over all of them.
    """
    names = df.inputFiles()
    jvm, conf = df.sparkSession.sparkContext._jvm, df.sparkSession.sparkContext._jsc.hadoopConfiguration()
    paths = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(name)) for name in names[:: 1 + len(names) // 100]]
    sizes = [path.getFileSystem(conf).getFileStatus(path).getLen() for path in paths]
    return sum(sizes) * len(names) // len(sizes) if sizes else 0


def materialize(df: DataFrame, name: str, *shared: Broadcast) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and return the stored table.

    Cuts the lineage like ``checkpoint()``, but computes the rows once: an eager
    checkpoint of an unpersisted frame runs its plan a second time to write it.
    ``shared`` are values that only this frame's tasks use: once the rows are stored,
    the driver and the executors stop holding them.
    """
    path = fresh_dir(df.sparkSession, "work", name)
    df.write.mode("errorifexists").parquet(path)
    for value in shared:
        value.destroy()
    return df.sparkSession.read.parquet(path)
