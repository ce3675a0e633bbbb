"""A raw table for stores that cannot move a folder in one step, such as object stores.

Each try at a micro-batch writes its files where they stay, in a folder of its
own. Only then does the batch become a partition of the table, in one catalog
statement. So the catalog holds the list of committed batches, and whoever reads
the table follows it: files of a try that failed halfway are never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.maintenance import table_location
from tidemark.schemas import RAW_SCHEMA, RAW_TABLE
from tidemark.sources.tables import join, qualified

BATCH = "ingest_batch"


def register_batch_table(spark: SparkSession, namespace: str, path: str, format: str = "parquet") -> str:
    """Creates the raw table with a partition for each batch, if it is missing,
    and returns its name."""
    name = qualified(namespace, RAW_TABLE)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in RAW_SCHEMA.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}, {BATCH} string) USING {format} PARTITIONED BY ({BATCH}) LOCATION '{path}'")
    return name


def add_batch(rows: DataFrame, name: str, batch: str, format: str = "parquet") -> bool:
    """Appends ``rows`` as the batch called ``batch``. Does nothing, and returns
    False, if the table has that batch already.

    Of two writers of the same batch one commits; the other gets an error."""
    spark = rows.sparkSession
    partition = f"PARTITION ({BATCH} = '{batch}')"
    if not spark.sql(f"SHOW PARTITIONS {name} {partition}").isEmpty():
        return False
    folder = join(table_location(spark, name), f"{batch}-{uuid.uuid4().hex}")
    rows.select(*RAW_SCHEMA.fieldNames()).write.format(format).mode("errorifexists").save(folder)
    spark.sql(f"ALTER TABLE {name} ADD {partition} LOCATION '{folder}'")
    spark.sql(f"REFRESH TABLE {name}")
    return True


def read_batch_table(spark: SparkSession, name: str) -> DataFrame:
    """The rows of all committed batches."""
    return spark.table(name).select(*RAW_SCHEMA.fieldNames())
