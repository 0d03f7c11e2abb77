"""A star warehouse kept as Parquet tables under one folder.

The folder is the source of truth: `<path>/<table>` holds each table, and
`<path>/_staging/<run>` holds the validated deltas of one load until they
are appended. Loads never rewrite stored rows; they only append rows whose
key the table lacks. Jobs that take rows back out exchange whole files
(`exchange`), which a later run completes if they stop halfway. `publish()`
registers the tables in the session catalog (created only if absent) and
replaces the five report views over them.
"""

from __future__ import annotations

import hashlib
import json
import logging
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopstar.operators.reports import REPORTS
from shopstar.schemas import REJECTED_DIMENSION_ROWS, REJECTED_LINES, STAR_SCHEMAS, USER_VERSIONS
from shopstar.session import new_run_dir

log = logging.getLogger(__name__)

STAR_TABLES = ["dim_users", "dim_products", "dim_time", "fact_sales"]

# Tables besides the star, with their schemas.
SIDE_TABLES: dict[str, StructType] = {
    "rejected_lines": REJECTED_LINES,
    "rejected_dimension_rows": REJECTED_DIMENSION_ROWS,
    "user_versions": USER_VERSIONS,
}

# Largest ids given per table, one row per load.
ID_MARKS = "_id_marks"
ID_MARKS_SCHEMA = "table_name string, column_name string, max_id bigint"

# Exchanges of files that are under way, and after them those completed.
CHANGES = "_changes"
# Files that exchanges took out of the tables, by run. Nothing reads them again.
RETIRED = "_retired"

SMALL_FILE = 32 * 2**20
"""Bytes below which `compact` merges files."""
FEW_FILES = 16
"""Small files that are left as they are."""

# Column order the tables are stored in.
TABLE_SCHEMAS: dict[str, StructType] = {**STAR_SCHEMAS, **SIDE_TABLES}


@cache
def _path_class(jvm):
    """Hadoop's Path; each dot in its name asks the JVM, which takes long when thousands of files are moved."""
    return jvm.org.apache.hadoop.fs.Path


def _fs(spark: SparkSession, path: str):
    p = _path_class(spark.sparkContext._jvm)(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


class Warehouse:
    """A star warehouse rooted at `path`, registered as catalog database `database`."""

    def __init__(self, spark: SparkSession, path: str, database: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.database = database or "star_" + hashlib.sha1(self.path.encode()).hexdigest()[:10]

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str = "warehouse") -> Warehouse:
        """An empty warehouse in a new folder under the session's shared folder."""
        return cls(spark, new_run_dir(spark, purpose))

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.table_path(name))

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """The stored table, or a typed empty table when it does not exist yet."""
        schema = schema or TABLE_SCHEMAS[name]
        if not self.exists(name):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.table_path(name))

    def append(self, name: str, df: DataFrame) -> None:
        schema = TABLE_SCHEMAS.get(name)
        if schema is not None:
            df = df.select([F.col(f.name).cast(f.dataType) for f in schema.fields])
        df.write.mode("append").parquet(self.table_path(name))

    def staged_files(self, staged_path: str) -> dict[str, list[str]]:
        """Names of a staged dataset's data files, by partition folder ('' without partitions)."""
        fs, _ = _fs(self.spark, staged_path)
        found: dict[str, list[str]] = {}
        for pattern in ("part-*", "*=*/part-*"):
            for status in fs.globStatus(_path_class(self.spark.sparkContext._jvm)(f"{staged_path}/{pattern}")) or []:
                folder, name = status.getPath().toString().rsplit("/", 2)[1:]
                found.setdefault(folder if "=" in pattern else "", []).append(name)
        return found

    def commit_staged(self, name: str, staged_path: str, files: dict[str, list[str]] | None = None, folder: str = "") -> int:
        """Append a staged dataset, or one partition `folder` of it, to a table by moving its data files in.

        The staged files already have the table's columns; moving them is a
        metadata operation, so committing costs no second write of the data.
        Part file names carry their write job's unique id and the partition they
        come from, so they never collide with stored files. `files` takes the
        listing of `staged_files` if it is known. Returns the number of files moved.
        """
        names = (self.staged_files(staged_path) if files is None else files).get(folder, [])
        if not names:
            return 0
        fs, target = _fs(self.spark, self.table_path(name))
        fs.mkdirs(target)
        path = _path_class(self.spark.sparkContext._jvm)
        # A job names its files alike in every partition folder.
        source, prefix = (f"{staged_path}/{folder}", f"{folder.replace('=', '-')}-") if folder else (staged_path, "")
        for file in names:
            if not fs.rename(path(f"{source}/{file}"), path(f"{self.table_path(name)}/{prefix}{file}")):
                raise RuntimeError(f"could not move {source}/{file} into {name}")
        return len(names)

    def compact(self, name: str, order: list[str]) -> int:
        """Rewrite a table's small files as few large ones, sorted by `order`; return how many were replaced."""
        fs, folder = _fs(self.spark, self.table_path(name))
        if not fs.exists(folder):
            return 0
        sizes = [(s.getPath().getName(), s.getLen()) for s in fs.listStatus(folder)]
        small = {name: size for name, size in sizes if name[0] not in "_." and size < SMALL_FILE}
        parts = 1 + sum(small.values()) // (4 * SMALL_FILE)
        if len(small) <= 2 * parts + FEW_FILES:
            return 0
        stage = self.new_staging_dir()
        rows = self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(*(f"{self.table_path(name)}/{f}" for f in small))
        rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).write.parquet(f"{stage}/{name}")
        self.exchange(stage.rsplit("/", 1)[-1], {name: f"{stage}/{name}"}, {name: list(small)})
        return len(small)

    def exchange(self, run: str, added: dict[str, str], retired: dict[str, list[str]]) -> None:
        """Move staged datasets into tables and other files out of them, all or nothing.

        `added` maps tables to staged folders, `retired` to names of files in the
        table. The moves are first written down, so that if this call is stopped,
        `finish_exchanges` completes them. Retired files are kept under `_retired`.
        """
        fs, _ = _fs(self.spark, self.path)
        moves = []
        for name, files in retired.items():
            moves += [(f"{self.table_path(name)}/{f}", f"{self.path}/{RETIRED}/{run}/{name}/{f}") for f in files]
        for name, staged in added.items():
            files = [s.getPath().getName() for s in fs.listStatus(_fs(self.spark, staged)[1])]
            moves += [(f"{staged}/{f}", f"{self.table_path(name)}/{f}") for f in files if f[0] not in "_."]
        for folder in ("open", "done"):
            fs.mkdirs(_fs(self.spark, f"{self.path}/{CHANGES}/{folder}")[1])
        self.write_note(f"{CHANGES}/drafts", run, json.dumps(moves))
        # The rename makes the whole note appear at once.
        self._move(f"{self.path}/{CHANGES}/drafts/{run}", f"{self.path}/{CHANGES}/open/{run}")
        self.finish_exchanges()

    def finish_exchanges(self) -> None:
        """Complete exchanges of files that were stopped; every writer calls this first."""
        fs, folder = _fs(self.spark, f"{self.path}/{CHANGES}/open")
        if not fs.exists(folder):
            return
        for status in fs.listStatus(folder):
            run = status.getPath().getName()
            if run.startswith("."):
                continue
            stream = fs.open(status.getPath())
            moves = json.loads(bytes(stream.readAllBytes()))
            stream.close()
            path = _path_class(self.spark.sparkContext._jvm)
            for target in {t.rpartition("/")[0] for _, t in moves}:
                fs.mkdirs(path(target))
            for source, target in moves:
                if fs.exists(path(source)):
                    self._move(source, target)
            self._move(f"{self.path}/{CHANGES}/open/{run}", f"{self.path}/{CHANGES}/done/{run}")
        self.refresh()

    def _move(self, source: str, target: str) -> None:
        fs, src = _fs(self.spark, source)
        if not fs.rename(src, _path_class(self.spark.sparkContext._jvm)(target)):
            raise RuntimeError(f"could not move {source} to {target}")

    def insert_if_absent(self, name: str, batch: DataFrame, keys: list[str], order: str | None = None) -> int:
        """Append the batch rows whose key the table lacks; return how many.

        Within the batch the row with the lowest `order` wins per key (the
        batch's order column must be unique), or any one without `order`; stored rows never change, so
        running the same insert twice adds nothing. Rows with a null key
        part cannot be keyed and are never appended. The delta is staged and
        then committed by moving its files into the table.
        """
        from shopstar.operators.quality import keep_first

        for k in keys:
            batch = batch.filter(F.col(k).isNotNull())
        batch = batch.dropDuplicates(keys) if order is None else keep_first(batch, keys, order)
        delta = batch.join(self.read(name).select(*keys), keys, "left_anti")
        schema = TABLE_SCHEMAS.get(name)
        if schema is not None:
            delta = delta.select([F.col(f.name).cast(f.dataType) for f in schema.fields])
        staged = f"{self.new_staging_dir()}/{name}"
        delta.write.parquet(staged)
        inserted = self.spark.read.parquet(staged).count()
        self.commit_staged(name, staged)
        return inserted

    def discard_staged(self, staging_dir: str, names: list[str]) -> None:
        """Delete intermediates a load wrote under its own staging folder.

        Only folders below `<warehouse>/_staging/` are touched, and only the
        named ones, which the calling load created in this run.
        """
        if not staging_dir.startswith(f"{self.path}/_staging/"):
            raise ValueError(f"{staging_dir} is not a staging folder of this warehouse")
        fs, _ = _fs(self.spark, staging_dir)
        jvm = self.spark.sparkContext._jvm
        for name in names:
            target = jvm.org.apache.hadoop.fs.Path(f"{staging_dir}/{name}")
            if fs.exists(target):
                fs.delete(target, True)

    def write_note(self, folder: str, name: str, text: str) -> None:
        """Write a small text file under the warehouse, for records that need no Spark job."""
        fs, path = _fs(self.spark, f"{self.path}/{folder}/{name}")
        stream = fs.create(path, False)
        stream.write(bytearray(text.encode()))
        stream.close()

    def new_staging_dir(self) -> str:
        return f"{self.path}/_staging/{uuid.uuid4().hex[:12]}"

    def max_id(self, table: str, column: str) -> int:
        """Largest id given so far, 0 for an empty table.

        Read from the id high-water marks each load records before it
        commits, so the stored table is never scanned; a table loaded without
        marks is scanned once.
        """
        if not self.exists(table):
            return 0
        if self.exists(ID_MARKS):
            marks = self.spark.read.schema(ID_MARKS_SCHEMA).parquet(self.table_path(ID_MARKS))
            value = marks.filter((F.col("table_name") == table) & (F.col("column_name") == column)).agg(
                F.max("max_id")
            ).first()[0]
            if value is not None:
                return int(value)
        value = self.read(table).agg(F.max(column)).first()[0]
        return int(value or 0)

    def record_id_mark(self, table: str, column: str, max_id: int) -> None:
        """Record the largest id a load is about to commit."""
        self.spark.createDataFrame([(table, column, int(max_id))], ID_MARKS_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(self.table_path(ID_MARKS))

    def read_audit(self, name: str) -> DataFrame:
        """An audit table written by the load (absent means no load ran)."""
        return self.spark.read.parquet(self.table_path(name))

    def star(self) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in STAR_TABLES}

    # Catalog publication -------------------------------------------------

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def publish(self) -> list[tuple[str, str]]:
        """Create the star tables if absent and replace the report views.

        Returns (name, kind) for the nine objects. Errors propagate.
        """
        spark = self.spark
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
        objects = []
        for name in STAR_TABLES:
            schema = TABLE_SCHEMAS[name]
            if not self.exists(name):
                spark.createDataFrame([], schema).write.mode("append").parquet(self.table_path(name))
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({columns}) "
                f"USING parquet LOCATION '{self.table_path(name)}'"
            )
            spark.catalog.refreshTable(f"{self.database}.{name}")
            objects.append((name, "table"))
        tables = {name: self.qualified(name) for name in STAR_TABLES}
        for report in REPORTS:
            spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(report.view)} AS {report.sql(tables)}")
            objects.append((report.view, "view"))
        return objects

    def refresh(self) -> None:
        """Let published tables and views see files that came or went since they were last read."""
        if self.spark.catalog.databaseExists(self.database):
            for name in STAR_TABLES:
                self.spark.catalog.refreshTable(f"{self.database}.{name}")

    def view(self, name: str) -> DataFrame:
        """All rows of a report view over the tables as they are now; an unknown name raises.

        Views live in the session's catalog. A session that has none of this
        warehouse's publishes them first.
        """
        if self.spark.catalog.databaseExists(self.database):
            self.refresh()
        else:
            self.publish()
        return self.spark.table(f"{self.database}.{name}")
