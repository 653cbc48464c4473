"""Where jobs put the tables they write: the cluster's shared checkpoint folder.

Jobs that write (landing, marts, history, stream checkpoints) need storage every
executor can reach. The cluster names it in ``spark.checkpoint.dir``; this module
reads that setting from the session. Only a local-mode session without the setting
gets a folder of its own, because there every task shares the one machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="conveyance-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/conveyance/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the immediate sub-folders of ``path``; empty if it does not exist."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Name and size of each data file right under ``path``; empty if it does not exist."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(f"{s.getPath().getName()}:{s.getLen()}" for s in fs.listStatus(hpath)
                  if s.isFile() and not s.getPath().getName().startswith(("_", ".")))


def folder_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file, e.g. a publication pointer.

    The text goes to a file of its own that then takes the marker's name in one step, so
    a stop at any point leaves the old marker or the new one.
    """
    draft = f"{path}.{new_run_id()}"
    fs, hdraft = _fs(spark, draft)
    out = fs.create(hdraft, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    kind = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(kind, 1)
    options[0] = kind.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), conf)
    context.rename(hdraft, jvm.org.apache.hadoop.fs.Path(path), options)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job has written itself in this run."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]
