"""Stored tables: Parquet at rest, CSV at the edge, catalog registration."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise import schemas

# Properties of a loaded table: its folder, and the versions of what it was made from.
VERSION, MADE_FROM = "tickwise.version", "tickwise.made_from"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table, ``<root>/<name>.parquet``, in its fixed column order."""
    df = spark.read.parquet(table_path(root, name))
    schema = schemas.TABLES.get(name)
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def read_listings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Listing CSV: quoted fields may hold commas and doubled quotes.

    Text is read as it is; ``clean_listings`` turns unknown sectors and
    industries into NULL, so a ticker or name 'N/A' stays.
    """
    return (spark.read.schema(schemas.LISTINGS)
            .option("header", True).option("quote", '"').option("escape", '"')
            .csv(path))


def _name_rows(spark: SparkSession, name: str, source: str, properties: dict[str, str]) -> DataFrame:
    """Let ``name`` stand for the rows of ``source`` from now on: one step in the catalog."""
    escape = lambda text: text.replace("\\", "\\\\").replace("'", "\\'")
    listed = ", ".join(f"'{k}' = '{escape(v)}'" for k, v in properties.items())
    spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ({listed}) AS {source}")
    return spark.table(name)


def table_version(spark: SparkSession, name: str) -> str | None:
    """The version folder that a loaded table stands for; None if no such table exists."""
    if not spark.catalog.tableExists(name) or spark.catalog.getTable(name).isTemporary:
        return None
    return next((r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect() if r["key"] == VERSION), None)


def load_table(spark: SparkSession, df: DataFrame, name: str, root: str, partition_by: list[str] | None = None,
               made_from: str = "") -> DataFrame:
    """Replace the contents of catalog table ``name`` with the rows of ``df``.

    Every load writes a new folder under ``<root>/<name>`` and only then lets
    the name stand for it, so a reader sees the old rows or the new ones, never
    a mix, and a failed load changes nothing.  Queries that already run keep
    the files they started with: earlier versions stay until someone removes
    their folders.  A name that belongs to a table of another kind is refused.
    """
    folder = f"{root.rstrip('/')}/{name}/{uuid.uuid4().hex}"
    writer = (df.hint("rebalance", *partition_by).write.partitionBy(*partition_by) if partition_by else df.write)
    writer.parquet(folder)
    path = folder.replace("`", "``")
    return _name_rows(spark, name, f"SELECT * FROM parquet.`{path}`", {VERSION: folder, MADE_FROM: made_from})


def materialize_table(spark: SparkSession, build: Callable[[], DataFrame], name: str, root: str,
                      inputs: list[str]) -> DataFrame:
    """Catalog table ``name`` with the result of ``build``, stored once for each state of its inputs.

    ``inputs`` are the loaded tables that ``build`` reads.  The stored rows are
    used again as long as all of these stand for the same versions; after any
    reload the result is built anew.
    """
    versions = [table_version(spark, i) for i in inputs]
    if None in versions:
        raise ValueError(f"not loaded: {', '.join(i for i, v in zip(inputs, versions, strict=True) if v is None)}")
    state = " ".join(f"{i}={v}" for i, v in zip(inputs, versions, strict=True))
    if table_version(spark, name) is not None:
        known = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
        if known.get(MADE_FROM) == state:
            return spark.table(name)
    return load_table(spark, build(), name, root, made_from=state)


def _unregister(spark: SparkSession, name: str) -> None:
    """Forget a catalog entry without touching data: views, loaded tables and
    external tables.  A managed table (whose drop would delete its files) is
    refused."""
    if spark.catalog.tableExists(name):
        table = spark.catalog.getTable(name)
        if table.isTemporary:
            spark.catalog.dropTempView(name)
            return
        if (table.tableType or "").upper() == "MANAGED":
            raise ValueError(f"{name} is a managed table; drop it explicitly if intended")
        kind = "VIEW" if (table.tableType or "").upper() == "VIEW" else "TABLE"
        spark.sql(f"DROP {kind} IF EXISTS {name}")


def external_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
                   schema_ddl: str | None = None, options: dict | None = None) -> DataFrame:
    """Make files queryable in place under a catalog name (no copy).

    An existing external table of that name is re-pointed; the files of
    the old location are left alone.
    """
    cols = f"({schema_ddl}) " if schema_ddl else ""
    opts = ""
    if options:
        opts = " OPTIONS (" + ", ".join(f"'{k}' '{v}'" for k, v in options.items()) + ")"
    _unregister(spark, name)
    spark.sql(f"CREATE TABLE {name} {cols}USING {fmt}{opts} LOCATION '{path}'")
    return spark.table(name)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Name a DataFrame for later SQL in this session."""
    df.createOrReplaceTempView(name)
    return df


def drop_tables(spark: SparkSession, names) -> None:
    """Unregister views, loaded tables and external tables so a rerun sees fresh data.

    Only catalog entries are removed; data files stay where they are.
    """
    for name in names:
        _unregister(spark, name)
