"""Expose results as catalog tables that can be queried with Spark or SQL without this library.

Each stored version of a result becomes an external table, and readers query a view of the current
one. Replacing a result only repoints that view, in a single catalog update. Running queries keep
their version, a failed write has no effect, and no files are deleted. Earlier versions remain in
the catalog as ``<table>_v<number>_<tag>``.

Spark's in-memory catalog loses its tables when the session ends. ``register_table`` and
``register_results`` re-register them from the stored files.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from posixpath import basename

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from pointsieve.parameters import require_choice, require_count
from pointsieve.sources.files import Folder
from pointsieve.sources.results import (
    FORMAT_OPTIONS,
    current_version,
    publish_version,
    require_version,
)


@dataclass(frozen=True)
class TableLayout:
    """The partitioning and bucketing of a table.

    Filters on the ``partition_by`` columns benefit from partition pruning. Joins and aggregations
    on the ``bucket_by`` columns avoid a shuffle; their values are hashed into ``buckets`` buckets.
    """

    partition_by: Sequence[str] = ()
    bucket_by: Sequence[str] = ()
    buckets: int = 1

    def __post_init__(self) -> None:
        require_count("buckets", self.buckets, at_least=1)

    def arrange(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer for this layout. One task writes each bucket, to limit the file count."""
        if not self.bucket_by:
            return df.write.partitionBy(*self.partition_by)
        writer = df.repartition(self.buckets, *self.bucket_by).write
        return writer.partitionBy(*self.partition_by).bucketBy(
            self.buckets, list(self.bucket_by)
        )

    @property
    def clauses(self) -> str:
        """The ``CREATE TABLE`` clauses for this layout."""
        partition_clause = f"PARTITIONED BY ({_quote_columns(self.partition_by)})"
        bucket_clause = f" CLUSTERED BY ({_quote_columns(self.bucket_by)}) INTO {self.buckets} BUCKETS"
        return (partition_clause if self.partition_by else "") + (
            bucket_clause if self.bucket_by else ""
        )


def write_table(
    df: DataFrame,
    output: str,
    name: str,
    table: str,
    format: str = "parquet",
    layout: TableLayout = TableLayout(),
) -> DataFrame:
    """Write ``df`` to ``<output>/<name>``, expose it as ``table``, and return the stored data.

    ``table`` may be qualified with an existing database. Raises ``ValueError`` if it already exists
    and is not a view.
    """
    require_choice("format", format, *FORMAT_OPTIONS)
    spark = df.sparkSession
    _require_view_or_absent(spark, table)
    writer = layout.arrange(df).format(format).options(**FORMAT_OPTIONS[format])

    def write_version(path: str) -> None:
        writer.option("path", path).saveAsTable(_versioned_table_name(table, path))

    metadata = {"format": format, "schema": df.schema.json(), "layout": layout.clauses}
    version = publish_version(spark, output, name, write_version, **metadata)
    return _create_or_replace_view(
        spark, table, _versioned_table_name(table, version["path"]), df.columns
    )


def register_table(
    spark: SparkSession, output: str, name: str, table: str
) -> DataFrame:
    """Register the current ``<output>/<name>`` as ``table``, whichever job or session wrote it."""
    _require_view_or_absent(spark, table)
    version = require_version(spark, f"{output}/{name}")
    versioned_table = _versioned_table_name(table, version["path"])
    schema = StructType.fromJson(json.loads(version["schema"]))
    layout = version.get("layout", "")
    if not spark.catalog.tableExists(versioned_table):
        options = {**FORMAT_OPTIONS[version["format"]], "path": version["path"]}
        placeholders = ", ".join(f"{key} :{key}" for key in options)
        columns_ddl = schema.toNullable().toDDL()
        source = f"{version['format']} OPTIONS ({placeholders})"
        spark.sql(
            f"CREATE TABLE {versioned_table} ({columns_ddl}) USING {source} {layout}",
            options,
        )
        if layout.startswith("PARTITIONED"):
            spark.catalog.recoverPartitions(versioned_table)
    return _create_or_replace_view(spark, table, versioned_table, schema.names)


def register_results(spark: SparkSession, output: str, database: str) -> list[str]:
    """Register every result under ``output`` as a table in ``database``; return the table names."""
    _validate_identifier(database)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    entries = Folder(spark, output).names()
    tables = {
        f"{database}.{n}": n for n in entries if current_version(spark, f"{output}/{n}")
    }
    for table, name in tables.items():
        register_table(spark, output, name, table)
    return list(tables)


def _create_or_replace_view(
    spark: SparkSession, view: str, source_table: str, columns: Sequence[str]
) -> DataFrame:
    # List the columns explicitly to preserve their order, which partitioning would change.
    query = f"SELECT {_quote_columns(columns)} FROM {source_table}"
    spark.sql(f"CREATE VIEW IF NOT EXISTS {view} AS {query}")
    spark.sql(f"ALTER VIEW {view} AS {query}")
    return spark.sql(query)


def _require_view_or_absent(spark: SparkSession, table: str) -> None:
    _validate_identifier(table)
    if (
        spark.catalog.tableExists(table)
        and spark.catalog.getTable(table).tableType != "VIEW"
    ):
        raise ValueError(
            f"{table} exists, and is not a view that could be pointed at a result"
        )


def _validate_identifier(name: str) -> None:
    if not all(part.isascii() and part.isidentifier() for part in name.split(".")):
        raise ValueError(f"a table or database needs a plain name, got {name!r}")


def _versioned_table_name(table: str, path: str) -> str:
    return f"{table}_{basename(path).replace('-', '_')}"


def _quote_columns(columns: Sequence[str]) -> str:
    return ", ".join("`" + name.replace("`", "``") + "`" for name in columns)
