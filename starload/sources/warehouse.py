"""A warehouse of Parquet tables that changes by whole commits.

Every table is a list of folders under the warehouse's root, and a commit is a small file that
names the folders of all tables.  A load first writes new folders, which no reader sees, and then
adds the next commit.  Readers take the newest commit, so they see either all of a load or none
of it, also when the load stops halfway; running it again starts from the same tables.

One load at a time may change a warehouse.  Folders that no commit names, left by stopped loads,
and those of earlier commits are never deleted here.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.schema import WAREHOUSE_TABLES

COMMITS = "commits"
# A table made of more folders than this is rewritten as one.
MOST_FOLDERS = 64


class Warehouse:
    """Tables of one warehouse under a root folder on storage that the cluster shares."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._read_commit: tuple[int, dict] = (0, {})

    def _files(self, path: str):
        """The file system of a path under the root, and the path for it."""
        place = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{path}")
        return place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), place

    def commit_number(self) -> int:
        """Number of the newest commit; 0 for an empty warehouse."""
        fs, path = self._files(COMMITS)
        if not fs.exists(path):
            return 0
        names = [s.getPath().getName() for s in fs.listStatus(path)]
        return max((int(n[:-5]) for n in names if n.endswith(".json")), default=0)

    def contents(self) -> dict[str, dict]:
        """Schema and folders of every table, as the newest commit names them."""
        number = self.commit_number()
        if number != self._read_commit[0]:
            text = self.spark.read.text(f"{self.root}/{COMMITS}/{number:012d}.json", wholetext=True).first()[0]
            self._read_commit = (number, json.loads(text))
        return dict(self._read_commit[1])

    def exists(self, table: str) -> bool:
        return table in self.contents()

    def read(self, table: str) -> DataFrame:
        """A stored table with the schema it was stored with; a warehouse table without rows if it is absent."""
        stored = self.contents().get(table)
        if stored is None:
            return self.spark.createDataFrame([], WAREHOUSE_TABLES[table])
        folders = [f"{self.root}/{f}" for f in stored["folders"]]
        if stored.get("text"):
            return self.spark.read.text(folders)
        reader = self.spark.read.schema(T.StructType.fromJson(stored["schema"]))
        if stored.get("partitioned"):
            # Folders with partitions of their own cannot be read as one.
            return reduce(DataFrame.unionByName, [reader.parquet(f) for f in folders])
        return reader.parquet(*folders)

    def tables(self) -> dict[str, DataFrame]:
        """The eight warehouse tables."""
        return {t: self.read(t) for t in WAREHOUSE_TABLES}

    def change(self, progress: Callable[[str], None] | None = None) -> "Change":
        """Begin a change of any number of tables; ``progress`` is told the name of each table once it is written."""
        return Change(self, progress)

    def overwrite(self, table: str, df: DataFrame) -> None:
        """Replace one table."""
        change = self.change()
        change.replace(table, df)
        change.commit()

    def append(self, table: str, df: DataFrame) -> None:
        """Add rows to one table."""
        change = self.change()
        change.add(table, df)
        change.commit()

    def create(self) -> None:
        """Create the warehouse tables that are absent, without rows, and leave the others as they are."""
        change = self.change()
        missing = [t for t in WAREHOUSE_TABLES if t not in change.contents]
        for table in missing:
            change.replace(table, self.read(table))
        if missing:
            change.commit()


class Change:
    """New contents of some tables, which :meth:`commit` makes current all at once."""

    def __init__(self, warehouse: Warehouse, progress: Callable[[str], None] | None):
        self.warehouse = warehouse
        self.progress = progress
        self.base = warehouse.commit_number()
        self.contents = warehouse.contents()

    def _write(self, name: str, df: DataFrame, partition_by: list[str]) -> tuple[dict, str]:
        declared = WAREHOUSE_TABLES.get(name)
        if declared is not None:
            df = df.select(*[F.col(f.name).cast(f.dataType) for f in declared.fields])
        folder = f"{name}/{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(f"{self.warehouse.root}/{folder}")
        return (declared or df.schema).jsonValue(), folder

    def _report(self, name: str) -> None:
        if self.progress is not None:
            self.progress(name)

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        """Write the rows that the table will have instead of its present ones."""
        schema, folder = self._write(name, df, partition_by or [])
        self.contents[name] = {"schema": schema, "folders": [folder], "partitioned": bool(partition_by)}
        self._report(name)

    def add(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        """Write rows that the table will have besides its present ones."""
        stored = self.contents.get(name)
        if stored is None or len(stored["folders"]) >= MOST_FOLDERS:
            present = self.warehouse.read(name) if self.warehouse.exists(name) else None
            self.replace(name, df if present is None else present.unionByName(df.select(*present.columns)), partition_by)
            return
        _, folder = self._write(name, df, partition_by or [])
        self.contents[name] = {**stored, "folders": [*stored["folders"], folder]}
        self._report(name)

    def write_text(self, name: str, lines: DataFrame) -> None:
        """Write a text file, such as a report; its folder is named like a table's."""
        folder = f"{name}/{uuid.uuid4().hex}"
        lines.coalesce(1).write.text(f"{self.warehouse.root}/{folder}")
        self.contents[name] = {"schema": lines.schema.jsonValue(), "folders": [folder], "text": True}
        self._report(name)

    def commit(self) -> None:
        """Make everything written by this change current, in one step."""
        if self.warehouse.commit_number() != self.base:
            raise RuntimeError("the warehouse was changed by another load since this one began")
        name = f"{COMMITS}/{self.base + 1:012d}.json"
        # The file gets its name only when it is complete.
        fs, draft = self.warehouse._files(f"{name}.{uuid.uuid4().hex}")
        out = fs.create(draft)
        out.writeBytes(json.dumps(self.contents))
        out.close()
        if not fs.rename(draft, self.warehouse._files(name)[1]):
            raise RuntimeError(f"could not add commit {self.base + 1} to {self.warehouse.root}")
