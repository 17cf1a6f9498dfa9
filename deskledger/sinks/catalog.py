"""Publishing tables in a catalog schema, named `schema` or `catalog.schema`."""

from __future__ import annotations

import atexit
import uuid

from pyspark.sql import DataFrame, SparkSession

from deskledger.functions.names import quoted
from deskledger.scratch import ScratchSpace, create_scratch_folder


def qualify_name(schema: str, *name_parts: str) -> str:
    """Return the quoted, qualified SQL identifier of a schema or one of its tables."""
    return ".".join(map(quoted, [*schema.split("."), *name_parts]))


def ensure_schema(spark: SparkSession, schema: str) -> None:
    """Create the schema only if it is missing, since a job may have write permission but not create permission."""
    if not spark.catalog.databaseExists(qualify_name(schema)):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {qualify_name(schema)}")


def create_scratch_schema(spark: SparkSession) -> str:
    """Create a schema in a scratch folder and return its name. It is dropped at exit if a session is still active."""
    schema = f"deskledger_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE SCHEMA {schema} LOCATION :folder",
        {"folder": create_scratch_folder(spark, "schema")},
    )

    def drop_schema() -> None:
        if SparkSession.getActiveSession() is not None:
            spark.sql(f"DROP SCHEMA IF EXISTS {schema} CASCADE")

    if not _uses_in_memory_catalog(spark):
        atexit.register(drop_schema)
    return schema


def publish_table(
    df: DataFrame, schema: str, name: str, mode: str = "overwrite"
) -> DataFrame:
    """Save a DataFrame as a table in an existing schema and return the catalog table.

    On overwrite, Spark drops the table before computing its replacement. The new data is therefore staged
    in a scratch table first, so a failed computation leaves the existing table intact.
    """
    spark = df.sparkSession
    qualified_name = qualify_name(schema, name)
    with ScratchSpace(spark, "publish") as scratch:
        overwrites_existing = mode == "overwrite" and spark.catalog.tableExists(
            qualified_name
        )
        writer = (scratch.table(df) if overwrites_existing else df).write.mode(mode)
        if "." not in schema and _uses_in_memory_catalog(spark):
            # Spark won't create a managed table over orphaned files from a table that is no longer in the catalog.
            writer = writer.option(
                "path", f"{spark.catalog.getDatabase(schema).locationUri}/{name}"
            )
        writer.saveAsTable(qualified_name)
    return spark.table(qualified_name)


def _uses_in_memory_catalog(spark: SparkSession) -> bool:
    in_memory = spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    return in_memory and spark.catalog.currentCatalog() == "spark_catalog"
