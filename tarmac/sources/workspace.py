"""Scratch space for jobs that write files (CSV exports, models, streams).

Files go under the shared folder the cluster names in
``spark.checkpoint.dir`` so that every executor sees them; a machine-local
temporary folder would not survive on a cluster. Each call makes a new,
uniquely named folder so a job never touches output it did not create.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder that all executors share.

    It is the one named by ``spark.checkpoint.dir``, else one set on the context
    before, else a new one on the session's default file system. There, a local
    session gets a temporary folder of this machine; a cluster whose default
    file system is each machine's own gets an error.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        home = sc._jvm.org.apache.hadoop.fs.FileSystem.get(sc._jsc.hadoopConfiguration()).getHomeDirectory()
        path = default_dir(sc.master, home.toUri().getScheme(), home.toString())
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def default_dir(master: str, scheme: str, home: str) -> str:
    """A new scratch folder for a session without ``spark.checkpoint.dir``."""
    if scheme != "file":
        return f"{home.rstrip('/')}/tarmac-{uuid.uuid4().hex[:12]}"
    if re.match(r"local(\[[^\]]*\])?$", master):
        return tempfile.mkdtemp(prefix="tarmac-run-")
    raise RuntimeError("spark.checkpoint.dir is not set, and the default file system is local to each machine; "
                       "name a folder shared by all executors")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder path under the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/tarmac-{purpose}-{uuid.uuid4().hex[:12]}"


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete a folder made by ``scratch_dir`` in this run (and nothing else).

    Only paths under the shared folder with this module's prefix are
    accepted, so a caller's own paths are never removed.
    """
    root = shared_dir(spark)
    name = path[len(root) + 1:] if path.startswith(root + "/") else ""
    if not name.startswith("tarmac-") or "/" in name:
        raise ValueError(f"{path} is not a scratch folder of this package")
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def replace_folder(spark: SparkSession, made: str, target: str) -> None:
    """Move a folder to the place of another; both must have been made in this run, on one file system."""
    jvm = spark.sparkContext._jvm
    source, goal = (jvm.org.apache.hadoop.fs.Path(path) for path in (made, target))
    fs = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(goal, True)
    if not fs.rename(source, goal):
        raise OSError(f"{made} could not be moved to {target}")
