"""Warehouse tables: replaced whole, switched atomically.

A write never touches the files a reader is scanning. Each write goes to
a new version folder; only when it has finished does the catalog entry
switch to it (``ALTER TABLE ... SET LOCATION`` when the schema is
unchanged). A reader therefore sees the previous table or the new one,
never a mix, and a job stopped midway leaves the previous version in place.
Only a changed schema, or a view that gives way to a table, needs a drop and
a create; for that moment readers don't find the name. Rerunning a job writes a fresh
version with the same rows.

Older version folders are left for the operator's retention policy; this
module deletes nothing it did not create in the same call.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from martlet.session import made_here


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any storage that Spark reads."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def _columns(schema) -> list[tuple[str, str]]:
    """Names and types, ignoring nullability (stored tables declare every column nullable)."""
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


class Warehouse:
    """Named Parquet tables under one root folder, registered in the catalog.

    Table names are global to the session catalog; ``database`` puts this
    warehouse's tables in their own namespace, so two warehouses (say, a
    production run and a rehearsal) never see each other's tables.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, database: str | None = None):
        self.spark = spark
        base = root or spark.conf.get("spark.sql.warehouse.dir")
        self.root = base.rstrip("/")
        self.database = database
        if database:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)} LOCATION '{self.root}/_catalog'")

    def qualified(self, name: str) -> str:
        return f"{quote(self.database)}.{quote(name)}" if self.database else quote(name)

    def _new_location(self, name: str) -> str:
        version = f"v{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        return made_here(f"{self.root}/{name}/{version}")

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{quote(self.database)}.{quote(name)}" if self.database else name)

    def is_view(self, name: str) -> bool:
        full = f"{self.database}.{name}" if self.database else name
        return self.exists(name) and self.spark.catalog.getTable(full).tableType == "VIEW"

    def drop(self, name: str) -> None:
        """Remove the catalog entry ``name``, a table or a view (table files are kept)."""
        if self.is_view(name):
            self.spark.sql(f"DROP VIEW IF EXISTS {self.qualified(name)}")
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")

    def location(self, name: str) -> str | None:
        if not self.exists(name):
            return None
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").collect()
        for row in rows:
            if row[0] == "Location":
                return row[1]
        return None

    def _point_to(self, name: str, path: str, df: DataFrame, partition_by: list[str] | None) -> None:
        spark = self.spark
        table = self.qualified(name)
        if self.is_view(name):
            self.drop(name)
        if self.exists(name) and _columns(spark.table(table).schema) == _columns(df.schema) and not partition_by:
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        else:
            spark.sql(f"DROP TABLE IF EXISTS {table}")
            parts = f" PARTITIONED BY ({', '.join(quote(p) for p in partition_by)})" if partition_by else ""
            columns = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in df.schema.fields)
            spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet{parts} LOCATION '{path}'")
            if partition_by:
                spark.sql(f"MSCK REPAIR TABLE {table}")
        spark.sql(f"REFRESH TABLE {table}")

    def replace(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the new whole content of table ``name``."""
        path = self._new_location(name)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._point_to(name, path, df, partition_by)
        return self.spark.table(self.qualified(name))

    def append(self, df: DataFrame, name: str) -> None:
        """Add rows to table ``name``, creating it on first use."""
        if not self.exists(name):
            self.replace(df, name)
            return
        df.write.mode("append").parquet(self.location(name))
        self.spark.sql(f"REFRESH TABLE {self.qualified(name)}")

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def expose(self, name: str, path: str, fmt: str = "parquet") -> DataFrame:
        """Name a folder that a streaming job keeps writing, as a view read afresh on every query.

        Reads honour the folder's commit log when a file sink wrote it, and
        discover partitions when the folder is partitioned.
        """
        if self.exists(name) and not self.is_view(name):
            self.drop(name)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS SELECT * FROM {fmt}.`{path}`")
        return self.table(name)
