"""Session-level helpers: shared scratch folders and Hadoop file system access.

Intermediate results that must survive the loss of an executor are written below the
folder the cluster names in ``spark.checkpoint.dir``.  Only a local session without that
setting gets a private temporary folder, so tests and notebooks work out of the box.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and scratch tables of this session.

    Reads ``spark.checkpoint.dir`` (the session setting or the one already given to the
    SparkContext).  A local session without one gets a fresh temporary folder; on a
    cluster a missing setting is an error, because a machine-local folder would not be
    visible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
        if not root:
            if not _is_local(spark):
                raise RuntimeError(
                    "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
                )
            root = tempfile.mkdtemp(prefix="stellate-checkpoints-")
            spark.conf.set(_CHECKPOINT_KEY, root)
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path below the checkpoint root (not yet created)."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df, purpose: str = "stage"):
    """Write ``df`` once as Parquet below the checkpoint root and return it read back.

    This cuts the lineage (a lost executor re-reads the files instead of recomputing the
    plan) and computes the input exactly once, unlike an eager reliable checkpoint,
    which evaluates its input a second time to write the files.  The scan of the written
    files also gives Spark exact sizes for its join planning.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def run_concurrently(tasks: Sequence[Callable[[], object]], max_workers: int = 8) -> list:
    """Run independent driver-side steps (each submitting its own Spark jobs) in parallel.

    Small jobs leave most cores idle; submitting independent ones together lets the
    scheduler fill the cluster.  Results come back in task order.  After a failure no further
    task begins, and the first failure is raised when the running ones have ended.
    """
    if len(tasks) <= 1:
        return [t() for t in tasks]
    failed = threading.Event()

    def run(task: Callable[[], object]) -> object:
        if failed.is_set():
            return None
        try:
            return task()
        except BaseException:
            failed.set()
            raise

    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(run, t) for t in tasks]
        errors = [f.exception() for f in futures]
        for err in errors:
            if err is not None:
                raise err
        return [f.result() for f in futures]


class HadoopFS:
    """Minimal file operations through the session's Hadoop file system.

    Works for any scheme Hadoop understands (local, HDFS, object stores), which is what a
    cluster-wide table store needs.
    """

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = self._jvm.org.apache.hadoop.fs.Path  # looked up once: each lookup asks the JVM about every package

    def _fs(self, path):
        return path.getFileSystem(self._conf)

    def qualify(self, path: str) -> str:
        p = self._path(path)
        return str(self._fs(p).makeQualified(p).toString())

    def exists(self, path: str) -> bool:
        p = self._path(path)
        return bool(self._fs(p).exists(p))

    def mkdirs(self, path: str) -> None:
        p = self._path(path)
        self._fs(p).mkdirs(p)

    def delete(self, path: str) -> None:
        p = self._path(path)
        self._fs(p).delete(p, True)

    def rename(self, old: str, new: str) -> None:
        """Give a file another path; fails if that is taken."""
        p = self._path(old)
        if not self._fs(p).rename(p, self._path(new)):
            raise FileExistsError(new)

    def list_names(self, path: str) -> list[str]:
        p = self._path(path)
        fs = self._fs(p)
        if not fs.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))

    def list_files(self, path: str) -> list[str]:
        """Data files below ``path``, recursively, skipping hidden and marker files."""
        p = self._path(path)
        fs = self._fs(p)
        out, found = [], list(fs.listStatus(p))
        while found:
            st = found.pop()
            at = st.getPath()
            if st.isDirectory():
                found.extend(fs.listStatus(at))
            elif not str(at.getName()).startswith(("_", ".")):
                out.append(str(at.toString()))
        return sorted(out)

    def write_text(self, path: str, text: str, overwrite: bool = False) -> None:
        """Write a file that appears under its name only when complete.

        The text goes to a new name beside the folder and is then renamed, so a stop at any point
        leaves either the whole file or none.
        """
        p = self._path(path)
        fs = self._fs(p)
        draft = self._path(f"{p.getParent().toString()}-draft-{uuid.uuid4().hex}")
        out = fs.create(draft, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        fs.mkdirs(p.getParent())
        if overwrite and fs.exists(p):
            fs.delete(p, False)
        if fs.exists(p) or not fs.rename(draft, p):
            fs.delete(draft, False)
            raise FileExistsError(path)

    def read_text(self, path: str) -> str:
        p = self._path(path)
        stream = self._fs(p).open(p)
        try:
            reader = self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(str(line))
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def first_line(self, path: str) -> str | None:
        p = self._path(path)
        stream = self._fs(p).open(p)
        try:
            reader = self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            line = reader.readLine()
            return None if line is None else str(line)
        finally:
            stream.close()
