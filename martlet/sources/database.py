"""Relational databases over JDBC: parallel slice reads and atomic table publishing.

Connection settings (URL, user, password, driver) always come from the
caller as a ``JdbcTarget``; nothing here names a server.

Reading splits a bigint column into ``slices`` ranges between the given
bounds; Spark's JDBC source makes the first range open below and the last
open above, so rows outside the bounds are still read exactly once.

Publishing writes each table under a staging name, then swaps it in with
two renames inside one transaction, so a reader sees the old table or
the new one, never a mix. The swap uses standard ALTER TABLE ... RENAME
statements; dialects that differ can pass their own statements.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass
class JdbcTarget:
    url: str
    properties: dict[str, str] = field(default_factory=dict)
    quote: str = '"'

    def q(self, name: str) -> str:
        return f"{self.quote}{name}{self.quote}"


def read_table_in_slices(spark: SparkSession, target: JdbcTarget, table: str, column: str,
                         lower: int, upper: int, slices: int) -> DataFrame:
    """Every row of ``table``, read as ``slices`` parallel range queries on ``column``."""
    return (spark.read.format("jdbc")
            .option("url", target.url)
            .option("dbtable", target.q(table))
            .option("partitionColumn", column)
            .option("lowerBound", str(lower))
            .option("upperBound", str(upper))
            .option("numPartitions", str(slices))
            .option("preferTimestampNTZ", "true")
            .options(**target.properties)
            .load())


def _connection(spark: SparkSession, target: JdbcTarget):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in target.properties.items():
        if key in ("user", "password"):
            props.setProperty(key, value)
    return jvm.java.sql.DriverManager.getConnection(target.url, props)


def run_in_transaction(spark: SparkSession, target: JdbcTarget, statements: list[str]) -> None:
    """Run DDL statements in one transaction through the JVM's JDBC driver."""
    conn = _connection(spark, target)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.execute(sql)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def publish_table(spark: SparkSession, target: JdbcTarget, df: DataFrame, table: str,
                  batch_size: int = 10_000, swap_statements: list[str] | None = None,
                  execute: Callable[[list[str]], None] | None = None) -> int:
    """Replace ``table`` atomically with ``df``; returns the rows read back from the database.

    ``execute`` runs the swap statements in one transaction; by default
    through the JDBC driver Spark already loaded, or through the caller's
    own database client when given.
    """
    staging, retired = f"{table}__staging", f"{table}__retired"
    (df.write.format("jdbc").mode("overwrite")
     .option("url", target.url).option("dbtable", target.q(staging))
     .option("batchsize", str(batch_size)).option("truncate", "false")
     .options(**target.properties).save())
    statements = swap_statements or [
        f"DROP TABLE IF EXISTS {target.q(retired)}",
        f"ALTER TABLE IF EXISTS {target.q(table)} RENAME TO {target.q(retired)}",
        f"ALTER TABLE {target.q(staging)} RENAME TO {target.q(table)}",
        f"DROP TABLE IF EXISTS {target.q(retired)}",
    ]
    (execute or (lambda sqls: run_in_transaction(spark, target, sqls)))(statements)
    return (spark.read.format("jdbc").option("url", target.url).option("dbtable", target.q(table))
            .options(**target.properties).load().count())


def publish_tables(spark: SparkSession, target: JdbcTarget, tables: dict[str, DataFrame]) -> DataFrame:
    """Publish several tables; one (table_name, row_count) row each, counted in the database."""
    counts = [(name, publish_table(spark, target, df, name)) for name, df in tables.items()]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
