"""The warehouse: a staging table of numbered loads and a star schema, as Parquet folders.

Layout under the warehouse root::

    staging/load_id=N/...            one partition per load; replaying a load replaces it
    staging_version/N                a compacted staging, in staging_vN, took the place of the one before
    incoming/                        loads, and what they add to the star, before they are let in
    replacing/                       partitions on their way into a table, and those they replaced
    star/g<G>/dim_sector|dim_company|dim_date|fact_prices
    star_generation/                 which star generation readers see (the greatest)
    <other tables>/                  quarantine, page tables, exports, bookkeeping

Parquet has no transactions, so merges are anti-join + append by a single
writer at a time; ``star_lock`` serialises star loads that share a warehouse.
"""

from __future__ import annotations

import threading
import time
import uuid
from contextlib import contextmanager
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotestar import schemas

_PROCESS_LOCKS: dict[str, threading.Lock] = {}
_PROCESS_LOCKS_GUARD = threading.Lock()

_GENERATION = T.StructType([T.StructField("generation", T.LongType())])


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parquet at ``path`` read with ``schema``, or an empty frame when nothing is there yet."""
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def write_counted(df: DataFrame, path: str, mode: str = "append",
                  partition_by: list | None = None, dynamic: bool = False,
                  name: str = "written") -> int:
    """Write ``df`` and return the number of rows written, observed during the write.

    With ``dynamic`` an overwrite replaces only the partitions the rows fall in.
    """
    obs = Observation(name)
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


class Warehouse:
    """Staging and star tables kept as Parquet folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._generation: int | None = None
        self._staging_version: int | None = None
        # Marks this process has already read or written, to spare rereading them.
        self.state: dict = {}

    # ---- generic tables -------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read_table(self, name: str, schema: T.StructType) -> DataFrame:
        return read_or_empty(self.spark, self.path(name), schema)

    def write_table(self, name: str, df: DataFrame, mode: str = "append",
                    partition_by: list | None = None, dynamic: bool = False) -> int:
        return write_counted(df, self.path(name), mode, partition_by, dynamic, name=f"w-{name}")

    # ---- staging --------------------------------------------------------
    @property
    def staging_name(self) -> str:
        if self._staging_version is None:
            fs, versions = self._file("staging_version")
            files = fs.listStatus(versions) if fs.exists(versions) else []
            self._staging_version = max((int(f.getPath().getName()) for f in files), default=0)
        return f"staging_v{self._staging_version}" if self._staging_version else "staging"

    @property
    def staging_path(self) -> str:
        return self.path(self.staging_name)

    def replace_staging(self, df: DataFrame) -> None:
        """Put ``df`` in the place of all of staging.

        It is written beside the old staging, which stays.  One new file then points readers to it, so they see the old staging
        or the new one, and a stop before that changes nothing.  No ingest may run meanwhile.
        """
        version = int(self.staging_name.partition("_v")[2] or 0) + 1
        write_counted(df.select(*schemas.STAGING_COLUMNS, F.lit(0).alias("part")), self.path(f"staging_v{version}"),
                      mode="overwrite", partition_by=["load_id", "part"], name="w-compacted")
        fs, pointer = self._file(f"staging_version/{version}")
        fs.createNewFile(pointer)
        self._staging_version = version

    def read_staging(self) -> DataFrame:
        return read_or_empty(self.spark, self.staging_path, schemas.STAGING).select(*schemas.STAGING_COLUMNS)

    def staged_loads(self) -> list[int]:
        """The numbers of the loads in staging, by its folders."""
        fs, staging = self._file(self.staging_name)
        names = [f.getPath().getName() for f in fs.listStatus(staging)] if fs.exists(staging) else []
        return sorted(int(n.partition("=")[2]) for n in names if n.startswith("load_id="))

    def next_load_id(self) -> int:
        """One more than the greatest load_id in staging, 1 when it is empty."""
        row = self.read_staging().agg(F.max("load_id").alias("m")).first()
        return int(row["m"] or 0) + 1

    def write_loads(self, df: DataFrame, part: int = 0) -> int:
        """Write staged rows carrying their ``load_id``; each load present replaces its own ``part``.

        A load that arrives in several deliveries has one part for each.
        """
        return write_counted(
            df.select(*schemas.STAGING_COLUMNS, F.lit(part).alias("part")), self.staging_path, mode="overwrite",
            partition_by=["load_id", "part"], dynamic=True, name="w-staging",
        )

    def add_load(self, df: DataFrame, load_id: int) -> int:
        """Write staged rows as a new load and move it into staging at once; without rows there is none.

        All rows go to one folder, so they are not sorted by folder first.
        """
        aside = f"incoming/{uuid.uuid4().hex}/load_id={load_id}"
        rows = write_counted(df.select(*schemas.STAGED_COLUMNS), self.path(aside), name="w-staging")
        if rows:
            fs, target = self._file(f"{self.staging_name}/load_id={load_id}/part=0")
            if fs.exists(target):
                raise FileExistsError(f"{target} is there already; another ingest may have added it")
            self._move(fs, self._file(aside)[1], target)
        return rows

    def set_aside_loads(self, df: DataFrame) -> str:
        """Write staged rows by ``load_id`` outside staging; ``admit_load`` then lets them in one load at a time."""
        aside = f"incoming/{uuid.uuid4().hex}"
        write_counted(df.select(*schemas.STAGING_COLUMNS), self.path(aside), partition_by=["load_id"], name="w-incoming")
        return aside

    def admit_load(self, aside: str, load_id: int, part: int) -> None:
        """Move a load that was set aside into staging at once, as its ``part``.

        A part that is there already was admitted before a stop and holds the same rows, so it stays.
        """
        fs, source = self._file(f"{aside}/load_id={load_id}")
        _, target = self._file(f"{self.staging_name}/load_id={load_id}/part={part}")
        if fs.exists(source) and not fs.exists(target):
            self._move(fs, source, target)

    def admit_partition(self, aside: str, table: str, partition: str) -> None:
        """Move a partition that was written aside into a table that lacks it; without rows there is none."""
        fs, source = self._file(f"{aside}/{partition}")
        if fs.exists(source):
            self._move(fs, source, self._file(f"{table}/{partition}")[1])

    @cached_property
    def _hadoop(self) -> tuple:
        """The class of file paths and the file system settings; looking them up takes longer than moving a file."""
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path, self.spark.sparkContext._jsc.hadoopConfiguration()

    def _file(self, name: str):
        make_path, settings = self._hadoop
        path = make_path(self.path(name))
        return path.getFileSystem(settings), path

    def mark_stream_fed(self) -> None:
        """Note that a stream numbers the loads of this staging by its batches."""
        fs, path = self._file("_fed_by_stream")
        fs.createNewFile(path)

    def refuse_stream_fed(self) -> None:
        """Stop a job that would number or move loads which a stream may bring again."""
        fs, path = self._file("_fed_by_stream")
        if fs.exists(path):
            raise RuntimeError(f"{self.staging_path} is fed by a stream; this job needs a staging of its own")

    # ---- star -----------------------------------------------------------
    def current_generation(self) -> int:
        if self._generation is None:
            row = self.read_table("star_generation", _GENERATION).agg(F.max("generation")).first()
            self._generation = int(row[0] or 0)
        return self._generation

    def star_path(self, table: str, generation: int | None = None) -> str:
        g = self.current_generation() if generation is None else generation
        return self.path(f"star/g{g}/{table}")

    def read_star(self, table: str, generation: int | None = None) -> DataFrame:
        return read_or_empty(self.spark, self.star_path(table, generation), schemas.STAR_SCHEMAS[table])

    def read_stored_facts(self, generation: int | None = None) -> DataFrame:
        """The fact with the columns kept beside it, which tell where each bar came from."""
        return read_or_empty(self.spark, self.star_path("fact_prices", generation), schemas.STORED_FACTS)

    def append_star(self, table: str, df: DataFrame, generation: int | None = None) -> int:
        stored = schemas.STORED_FACTS if table == "fact_prices" else schemas.STAR_SCHEMAS[table]
        cols = [f.name for f in stored.fields]
        return write_counted(
            df.select(*cols), self.star_path(table, generation), mode="append",
            partition_by=schemas.STAR_PARTITIONS.get(table), name=f"w-{table}",
        )

    def set_aside_star(self, aside: str, table: str, df: DataFrame) -> DataFrame:
        """Write rows for a star table aside, by the load in ``for_load`` that adds them, and read them back."""
        stored = schemas.STORED_FACTS if table == "fact_prices" else schemas.STAR_SCHEMAS[table]
        folders = ["for_load", *schemas.STAR_PARTITIONS.get(table, [])]
        # Many small files take long to write, so the folders are shared out among tasks.
        rows = df.select(*[f.name for f in stored.fields], F.col("for_load").cast("long")).repartition(*folders)
        write_counted(rows, self.path(f"{aside}/{table}"), partition_by=folders,
                      name=f"w-aside-{table}")
        return self.read_table(f"{aside}/{table}", T.StructType([*stored.fields, T.StructField("for_load", T.LongType())]))

    def admit_star(self, aside: str, table: str, load_id: int) -> None:
        """Move the rows that one load adds to a star table from ``aside`` into the table."""
        fs, source = self._file(f"{aside}/{table}/for_load={load_id}")
        for file in self._files_under(fs, source) if fs.exists(source) else []:
            folder, _, name = file.toString().rpartition("/")
            partition = folder.partition(f"/for_load={load_id}")[2]
            # Files of several loads may have one name, so the load goes before it.
            self._move(fs, file, self._file(f"{self.star_path(table)[len(self.root) + 1:]}{partition}/load-{load_id}-{name}")[1])

    def _files_under(self, fs, folder) -> list:
        """All files below a folder.  ``listFiles`` would also look up the owner of each, which takes longer than moving it."""
        return [file for entry in fs.listStatus(folder)
                for file in (self._files_under(fs, entry.getPath()) if entry.isDirectory() else [entry.getPath()])]

    def replace_partitions(self, tables: dict[str, tuple[DataFrame, str]]) -> None:
        """Replace partitions of several tables together: those that the rows of each frame fall in.

        ``tables`` maps "fact_prices" or a table's name to its frame and partition column.  All partitions are written aside,
        then moved into place one by one, and what they replace is kept under ``replacing/``.  A stop before the moves changes
        nothing.  One amid them is completed by the next holder of the star lock, so no row is lost.  Call it with the lock held.
        """
        run = f"replacing/{uuid.uuid4().hex}"
        for name, (df, column) in tables.items():
            write_counted(df, self.path(f"{run}/new/{name}"), partition_by=[column], name=f"w-{name}")
        fs, ready = self._file(f"{run}/_ready")
        fs.createNewFile(ready)
        self._finish_replacing()

    def _finish_replacing(self) -> None:
        fs, runs = self._file("replacing")
        for run in fs.listStatus(runs) if fs.exists(runs) else []:
            run = f"replacing/{run.getPath().getName()}"
            _, ready = self._file(f"{run}/_ready")
            if not fs.exists(ready):
                continue
            for table in fs.listStatus(self._file(f"{run}/new")[1]):
                name = table.getPath().getName()
                live = self.star_path(name)[len(self.root) + 1:] if name in schemas.STAR_SCHEMAS else name
                for partition in fs.listStatus(table.getPath()):
                    if not partition.isDirectory():
                        continue
                    part = partition.getPath().getName()
                    (_, target), (_, old) = self._file(f"{live}/{part}"), self._file(f"{run}/old/{name}/{part}")
                    if fs.exists(target):
                        self._move(fs, target, old)
                    self._move(fs, partition.getPath(), target)
            self._move(fs, ready, self._file(f"{run}/_done")[1])

    @staticmethod
    def _move(fs, source, target) -> None:
        fs.mkdirs(target.getParent())
        if not fs.rename(source, target):
            raise OSError(f"could not move {source} to {target}")

    def swap_generation(self, generation: int) -> None:
        """Point readers at star generation ``generation`` in one step.

        The pointer is one appended row; readers take the greatest generation,
        so they see the old star or the new one, never a mix.
        """
        row = self.spark.createDataFrame([(int(generation),)], _GENERATION)
        write_counted(row.coalesce(1), self.path("star_generation"), mode="append", name="w-generation")
        self._generation = int(generation)

    @contextmanager
    def star_lock(self, poll_seconds: float = 0.2, wait_seconds: float = 3600):
        """Hold the warehouse's star-load lock: one writer of the star at a time.

        A lock file created atomically in the warehouse guards against other
        processes; a process-wide lock guards threads sharing one session.  A killed
        load leaves its file behind, so waiting ends with an error that names it.
        """
        lock_path = self.path("_star_load.lock")
        with _PROCESS_LOCKS_GUARD:
            local = _PROCESS_LOCKS.setdefault(lock_path, threading.Lock())
        with local:
            fs, p = self._file("_star_load.lock")
            give_up = time.monotonic() + wait_seconds
            while not fs.createNewFile(p):
                if time.monotonic() > give_up:
                    raise TimeoutError(f"another star load holds {lock_path}; delete the file if that load was killed")
                time.sleep(poll_seconds)
            try:
                self._finish_replacing()
                yield
            finally:
                fs.delete(p, False)
