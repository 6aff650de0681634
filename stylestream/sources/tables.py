"""Reading input tables and writing stored tables.

Stored tables are Parquet folders that are only ever added, never removed
or rewritten in place:

* ``write_new_table`` writes a table to a path that must not exist yet.
* ``VersionedTable`` keeps numbered version folders plus one small pointer
  file per version; readers take the newest pointer.  A table is "replaced"
  by committing a new version, and a failed write leaves the previous
  version current, because the pointer is created only after the data.
* ``BatchLog`` keeps the outputs of streaming micro-batches: each batch is
  written to a fresh folder and then recorded by a marker named after its
  batch id; a batch re-run after a failure finds its marker and writes
  nothing, so every batch counts exactly once.
* ``JsonLog`` keeps small state records (one file per record).
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = (
    "clickstream",
    "product_catalog",
    "customer_profiles",
    "catalog_changes",
    "chat_requests",
)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def _create_file(spark: SparkSession, path: str, text: str) -> bool:
    """Create ``path`` with ``text`` atomically; False if it already exists.

    The text is written to a uniquely named hidden file first and then
    renamed into place, so readers never see a partial file.
    """
    fs, hpath = _hadoop_fs(spark, path)
    parent = hpath.getParent()
    tmp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(parent, f".{hpath.getName()}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(hpath) or not fs.rename(tmp, hpath):
        fs.delete(tmp, False)
        return False
    return True


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 text file, or None if it does not exist."""
    fs, hpath = _hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def _list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, hpath = _hadoop_fs(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(
        s.getPath().getName() for s in fs.listStatus(hpath) if not s.getPath().getName().startswith((".", "_"))
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def write_new_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table at ``path`` and return it read back.

    ``path`` must not exist; reading the written table back also cuts the
    lineage for later stages.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


class JsonLog:
    """Numbered JSON records under ``root``; the newest one is current."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def latest(self) -> dict | None:
        names = [n for n in _list_names(self.spark, self.root) if n.endswith(".json")]
        if not names:
            return None
        return json.loads(read_text_file(self.spark, f"{self.root}/{names[-1]}"))

    def append(self, record: dict) -> None:
        names = [n for n in _list_names(self.spark, self.root) if n.endswith(".json")]
        number = int(names[-1].split(".")[0]) + 1 if names else 0
        if not _create_file(self.spark, f"{self.root}/{number:09d}.json", json.dumps(record)):
            raise RuntimeError(f"another writer recorded state {number} under {self.root}")


class VersionedTable:
    """A table kept as numbered version folders and one pointer per version.

    ``commit`` writes a new version folder, then creates its pointer; the
    newest pointer names the current version and carries free-form
    properties (for example which embedder made a vector index, or the last
    change-feed version applied).
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = JsonLog(spark, f"{self.root}/_versions")

    def current(self) -> dict | None:
        return self.log.latest()

    def exists(self) -> bool:
        return self.current() is not None

    def read(self) -> DataFrame:
        state = self.current()
        if state is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self.spark.read.parquet(state["path"])

    def read_version(self, version: int) -> DataFrame:
        """The table as it was committed as ``version``, the first being 0."""
        text = read_text_file(self.spark, f"{self.root}/_versions/{version:09d}.json")
        if text is None:
            raise FileNotFoundError(f"no version {version} under {self.root}")
        return self.spark.read.parquet(json.loads(text)["path"])

    def properties(self) -> dict:
        state = self.current() or {}
        return dict(state.get("properties", {}))

    def commit(self, df: DataFrame, properties: dict | None = None, folders: tuple[str, ...] = (), options: dict | None = None) -> DataFrame:
        """Make ``df`` the current version, with a folder per value of the ``folders`` columns and Parquet ``options``."""
        state = self.current()
        version = (state["version"] + 1) if state else 0
        path = f"{self.root}/v{version:09d}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").options(**(options or {})).partitionBy(*folders).parquet(path)
        merged = {**(state or {}).get("properties", {}), **(properties or {})}
        self.log.append({"version": version, "path": path, "properties": merged})
        return self.spark.read.parquet(path)


class BatchLog:
    """Exactly-once outputs of streaming micro-batches under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.commits = f"{self.root}/_commits"

    def _markers(self) -> dict[int, str]:
        out = {}
        for name in _list_names(self.spark, self.commits):
            batch, _, folder = name.partition("=")
            out.setdefault(int(batch), f"{self.root}/{folder}")
        return out

    def recorded(self, batch_id: int) -> bool:
        """True when the batch's rows were already written and recorded."""
        return batch_id in self._markers()

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's rows unless that batch is already recorded.

        A recorded batch's rows are still read: a stream with state can only go
        on after a restart once the repeated batch has brought its state up to date.
        """
        if self.recorded(batch_id):
            df.write.format("noop").mode("overwrite").save()
            return
        folder = f"batch-{batch_id:012d}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(f"{self.root}/{folder}")
        _create_file(self.spark, f"{self.commits}/{batch_id:012d}={folder}", "")

    def paths(self, after: int | None = None) -> list[str]:
        marks = self._markers()
        return [marks[b] for b in sorted(marks) if after is None or b > after]

    def last_batch(self) -> int | None:
        marks = self._markers()
        return max(marks) if marks else None

    def read(self, schema=None, after: int | None = None) -> DataFrame | None:
        """Rows of all recorded batches (or those after ``after``)."""
        paths = self.paths(after)
        if not paths:
            return self.spark.createDataFrame([], schema) if schema is not None else None
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(*paths)
