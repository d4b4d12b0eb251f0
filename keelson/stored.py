"""Stored tables that change as a whole, by pointing the catalog at new folders.

A change first writes the new version of a table next to the old one; nobody reads it yet. One catalog
call then switches the table over. If several tables change together, the namespace first records
which switches are due. A run that stops between two of them leaves that record, and
``StoredTables.finish`` makes the rest, so no row is lost or doubled.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.sinks import write_table


class StoredTables:
    """The tables of one catalog namespace, with their files below ``root`` on storage shared by the cluster.

    Folders of earlier versions stay; whoever owns ``root`` may delete them when no reader needs them. ``purge`` deletes
    those that this object wrote.
    """

    def __init__(self, spark: SparkSession, namespace: str, root: str) -> None:
        self.spark, self.namespace, self.root = spark, namespace, root.rstrip("/")
        self._written: list[tuple[str, str]] = []
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{self.root}/namespace'")
        self.finish()

    def create(self, **tables: DataFrame) -> None:
        """New tables with the rows given."""
        version = self.new_version()
        for name, rows in tables.items():
            self._write(name, version, rows)
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
            self.spark.sql(f"CREATE TABLE {self.namespace}.{name} ({columns}) USING parquet LOCATION '{self.folder(version, name)}'")

    def create_log(self, name: str, like: DataFrame) -> None:
        """An empty table with the columns of ``like`` to which runs add rows, each as a partition ``run``."""
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in like.schema)
        self.spark.sql(f"CREATE TABLE {self.namespace}.{name} ({columns}, run string) USING parquet PARTITIONED BY (run) "
                       f"LOCATION '{self.folder(self.new_version(), name)}'")

    def read(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.namespace}.{name}")

    def snapshot(self, name: str) -> DataFrame:
        """The rows of a table as they are now, whatever happens to it later."""
        return self.spark.read.schema(self.read(name).schema).parquet(self.place(name))

    def replace(self, **tables: DataFrame) -> None:
        """Give tables new rows with the same columns, which may be worked out from the old ones."""
        version = self.new_version()
        for name, rows in tables.items():
            self._write(name, version, rows.select(self.read(name).columns))
        for statement in self.switches(version, list(tables)):
            self.spark.sql(statement)

    def _write(self, name: str, version: str, rows: DataFrame) -> None:
        self._written.append((name, version))
        write_table(rows, self.folder(version, name))

    def place(self, name: str) -> str:
        """The folder that a table reads now."""
        return self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.namespace}.{name}").where("col_name = 'Location'").first().data_type

    def purge(self) -> None:
        """Delete the versions that this object wrote and no table reads any more; snapshots of them end too."""
        self.finish()  # versions that are due must not count as old
        files = self.spark._jvm.org.apache.hadoop.fs
        for name, version in list(self._written):
            if version not in self.place(name):
                old = files.Path(self.folder(version, name))
                old.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(old, True)
                self._written.remove((name, version))

    def new_version(self) -> str:
        return uuid.uuid4().hex

    def folder(self, version: str, name: str) -> str:
        return f"{self.root}/{version}/{name}"

    def switches(self, version: str, replaced: list[str], extended: list[str] = ()) -> list[str]:
        """Statements that put the written folders of a version in force: ``replaced`` tables read theirs instead of
        what they had, ``extended`` logs read theirs too. Running them again changes nothing. The first one is the
        commit; a single replaced table needs no record, its switch is the commit."""
        moves = [f"ALTER TABLE {self.namespace}.{name} SET LOCATION '{self.folder(version, name)}'" for name in replaced]
        moves += [f"ALTER TABLE {self.namespace}.{name} ADD IF NOT EXISTS PARTITION (run = '{version}') LOCATION '{self.folder(version, name)}'"
                  for name in extended]
        if len(moves) == 1:
            return moves
        due = f"{version}:{','.join(replaced)}:{','.join(extended)}"
        return [self._record(due), *moves, self._record("")]

    def _record(self, due: str) -> str:
        return f"ALTER DATABASE {self.namespace} SET DBPROPERTIES ('switches_due' = '{due}')"

    def finish(self) -> None:
        """Make the switches that an earlier run committed but did not get to."""
        properties = self.spark.sql(f"DESCRIBE DATABASE EXTENDED {self.namespace}").where("info_name = 'Properties'")
        found = properties.select(F.regexp_extract("info_value", r"\(switches_due,([^)]+)\)", 1)).first()
        if found and found[0]:
            version, replaced, extended = ([n for n in part.split(",") if n] for part in found[0].split(":"))
            for statement in self.switches(version[0], replaced, extended):
                self.spark.sql(statement)

    def describe(self) -> DataFrame:
        """Table, position, name and type of every column in the namespace."""
        names = [row.tableName for row in self.spark.sql(f"SHOW TABLES IN {self.namespace}").where("not isTemporary").sort("tableName").collect()]
        rows = [(name, n, field.name, field.dataType.simpleString()) for name in names for n, field in enumerate(self.read(name).schema, 1)]
        return self.spark.createDataFrame(rows, "table_name string, position int, column_name string, type string")

    def forget(self) -> None:
        """Take the namespace and its tables out of the catalog; their files stay."""
        for row in self.spark.sql(f"SHOW TABLES IN {self.namespace}").where("not isTemporary").collect():
            self.spark.sql(f"DROP TABLE {self.namespace}.{row.tableName}")
        self.spark.sql(f"DROP DATABASE {self.namespace}")
