"""Small file-system helpers over Hadoop's FileSystem API.

They work on any storage Spark is configured for (HDFS, object stores,
local disk). Only tiny marker files are written here; data always goes
through Spark writers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_GLOB_CHARS = "*?[{"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def qualified(spark: SparkSession, path: str) -> str:
    """Fully qualified form of ``path`` (scheme and authority added)."""
    fs, p = _hadoop_path(spark, path)
    return str(fs.makeQualified(p).toString())


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside folder ``path`` ([] if absent)."""
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def _starts_like_parquet(fs, path) -> bool:
    stream = fs.open(path)
    try:
        return bytes(stream.read() for _ in range(4)) == b"PAR1"
    finally:
        stream.close()


def paths_by_format(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """What ``path`` (a file, folder or glob) matches, under ``parquet`` and ``text``.

    Files are told by their first bytes, one of each folder and file ending; empty ones
    count as text. If all are alike the path itself is returned. A single folder that
    holds both is refused, because half of it would be lost.
    """
    fs, p = _hadoop_path(spark, path)
    found: dict[str, list[str]] = {"parquet": [], "text": []}
    for match in fs.globStatus(p) or []:
        formats, files = {}, fs.listFiles(match.getPath(), True)
        while files.hasNext():
            status = files.next()
            name, folder = str(status.getPath().getName()), str(status.getPath().getParent())
            kind = (folder, name.partition(".")[2])
            if status.getLen() >= 4 and kind not in formats and not name.startswith(("_", ".")):
                formats[kind] = "parquet" if _starts_like_parquet(fs, status.getPath()) else "text"
        if len(set(formats.values())) > 1:
            raise ValueError(f"{match.getPath()} holds both Parquet and text files; give their folders one by one")
        found[next(iter(formats.values()), "text")].append(str(match.getPath()))
    if not found["parquet"] or not found["text"]:
        return {"parquet" if found["parquet"] else "text": [path]}
    return found


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file, replacing an older one."""
    fs, p = _hadoop_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst``, replacing a file there (a commit step)."""
    fs, s = _hadoop_path(spark, src)
    _, d = _hadoop_path(spark, dst)
    if fs.exists(d):
        fs.delete(d, False)
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def _static_prefix(path: str) -> str:
    cut = min((i for i, c in enumerate(path) if c in _GLOB_CHARS), default=len(path))
    prefix = path[:cut]
    return prefix if cut == len(path) else prefix.rsplit("/", 1)[0]


def check_no_overlap(spark: SparkSession, output: str, inputs: list[str]) -> None:
    """Refuse an output folder that lies inside an input or contains one.

    Writers replace their output before computing it, so an overlap would
    destroy input data.
    """
    out = qualified(spark, output).rstrip("/") + "/"
    for path in inputs:
        src = qualified(spark, _static_prefix(path)).rstrip("/") + "/"
        if out.startswith(src) or src.startswith(out):
            raise ValueError(f"output {output!r} overlaps input {path!r}")


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: the session's checkpoint dir.

    On a cluster ``spark.checkpoint.dir`` must name shared storage. Only a
    local-mode session without one gets a fresh local folder, since there
    the local disk is the only storage.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local"):
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="audience-tags-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a shared folder for intermediate tables")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder no earlier run has used, under :func:`scratch_root`."""
    return f"{scratch_root(spark)}/audience-tags/{name}-{uuid.uuid4().hex}"


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` computed now and kept under the checkpoint folder, for a table that
    several jobs or several parts of one plan read. It outlives lost executors."""
    scratch_root(df.sparkSession)
    return df.checkpoint()
