"""Small file-system helpers over the Hadoop FileSystem API.

They work on any Hadoop URI (HDFS, object stores, local), so publication and
job folders behave the same on a cluster and on a laptop.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _jvm_path(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names directly under ``path``; empty when it does not exist."""
    fs, hpath = _jvm_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(hpath))


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create ``path`` holding ``text``; readers see the whole file or none.

    The text goes to a hidden temporary name first and is then renamed into
    place, which is atomic on HDFS and POSIX file systems.
    """
    fs, hpath = _jvm_path(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(hpath.getParent(), f"_tmp-{uuid.uuid4().hex}")
    stream = fs.create(tmp, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    if not fs.rename(tmp, hpath):
        fs.delete(tmp, False)
        raise OSError(f"could not commit {path}")


def commit_folder(spark: SparkSession, commits: str, number: int, folder: str) -> None:
    """Make ``folder`` the one that holds run or batch ``number``, by a marker in ``commits`` named after both."""
    write_text_atomically(spark, f"{commits}/{number:012d}.{folder}", folder)


def committed_folders(spark: SparkSession, commits: str) -> dict[int, str]:
    """The committed folder of every run or batch, in order, from one listing of the markers' names.

    If two attempts at one number were both committed, as when a cluster starts a job
    again that still runs, all readers take the one whose name comes first.
    """
    found: dict[int, str] = {}
    for name in list_names(spark, commits):
        number, _, folder = name.partition(".")
        if number.isdigit() and folder:
            found.setdefault(int(number), folder)
    return found


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _jvm_path(spark, path)
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def first_line(spark: SparkSession, uri: str, most: int = 1 << 16) -> str:
    """The first line of a file, or nothing if it has ``most`` bytes or more; the rest is not read."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = jvm.org.apache.hadoop.util.LineReader(fs.open(hpath))
    try:
        line = jvm.org.apache.hadoop.io.Text()
        return str(line.toString()) if reader.readLine(line, most, most) < most else ""
    finally:
        reader.close()


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified URI of ``path`` (scheme and authority filled in)."""
    fs, hpath = _jvm_path(spark, path)
    return str(fs.makeQualified(hpath).toString())


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for job output and lineage cuts.

    It is the folder named by ``spark.checkpoint.dir`` (or the context's
    checkpoint directory). Only a local session without one gets a fresh
    private folder, as tests do; a cluster session without one is an error,
    since a machine-local folder is not visible to every executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="fleetscope-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def new_job_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-used folder under the shared folder for one job run."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def stored(frame: DataFrame, job: str) -> DataFrame:
    """``frame`` written once to the shared folder and read back.

    Later steps then read files that every executor reaches, so a lost executor
    costs a repeated task and never the whole lineage.
    """
    spark = frame.sparkSession
    path = new_job_dir(spark, job)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def same_or_inside(child: str, parent: str) -> bool:
    child = child.rstrip("/")
    parent = parent.rstrip("/")
    return child == parent or child.startswith(parent + "/")

