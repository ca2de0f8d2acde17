"""Load the five checked tables into a relational database over JDBC, parents first.

The constraint checks run first and nothing is written on a violation. The tables are created
with their keys, UNIQUE and NOT NULL constraints and the seven foreign keys (the Oracle DDL of
the export, or the portable DDL passed in), then appended in load order with Spark's JDBC
writer, ``batch_size`` rows per batch. Each partition commits on its own, so the load is not one
transaction across tables; the gate before it is what keeps bad data out.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from notaflow.plans.export import ORACLE, create_table_ddl
from notaflow.plans.normalize import Tables
from notaflow.schema import TABLES
from notaflow.sinks.publish import gate


def execute_ddl(spark: SparkSession, url: str, statements: list[str], properties: dict[str, str]) -> None:
    """Run DDL statements on one JDBC connection opened by the Spark driver."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        for s in statements:
            stmt.execute(s.strip().rstrip(";"))
        stmt.close()
    finally:
        conn.close()


def load_jdbc(
    tables: Tables,
    url: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 500,
    ddl: list[str] | None = None,
) -> None:
    """Gate, create and load the five tables into the database at ``url``."""
    spark = tables.schools.sparkSession
    properties = dict(properties or {})
    gate(tables)
    execute_ddl(spark, url, ddl or [create_table_ddl(spec, ORACLE) for spec in TABLES], properties)
    for spec in TABLES:
        df = getattr(tables, spec.name).select(*spec.column_names)
        df.write.jdbc(url, spec.name, mode="append", properties={**properties, "batchsize": str(batch_size)})
