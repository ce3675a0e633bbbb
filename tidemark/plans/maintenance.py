"""Table upkeep: compacting a raw table's many small files.

Streams and scheduled loads append small files; scans then pay a listing and
open cost per file. Compaction sizes its output from the table's byte size and
merges input partitions down to that many files with ``coalesce``, so it needs
no shuffle. The copy goes to a new folder and the catalog
entry is then pointed at it in one statement: readers resolve the table
either before or after the switch and see the old or the new complete set,
never a mix. The old files are left in place for the owner to remove.

Appenders that name the table (``table:<name>`` in ``streaming.ingest``)
resolve its folder through the catalog for every micro-batch, so they follow
the move; their checkpoints still record what input they consumed, so a
resumed stream lands nothing twice. Run compaction between ingest runs, not
during one: a micro-batch written but not yet committed when the copy is
taken would be copied and then written again by its retry.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

TARGET_FILE_BYTES = 128 * 1024 * 1024


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    for row in rows:
        if row.col_name == "Location":
            return row.data_type
    raise ValueError(f"{name} has no location")


def table_bytes(spark: SparkSession, name: str) -> int:
    """The table's size on disk as the optimizer measures it (file sizes)."""
    stats = spark.table(name)._jdf.queryExecution().optimizedPlan().stats()
    return int(str(stats.sizeInBytes()))


def compact_raw_table(
    spark: SparkSession, name: str, new_location: str, target_file_size: int = TARGET_FILE_BYTES
) -> str:
    """Rewrites table ``name`` into files near ``target_file_size`` at
    ``new_location`` and points the table there. Returns the new location.

    The number of output files is the table's size divided by the target;
    ``coalesce`` merges input partitions down to that count without a
    shuffle. Tables with partitions keep a location for each, so they are refused."""
    if any(column.isPartition for column in spark.catalog.listColumns(name)):
        raise ValueError(f"{name} has partitions; only tables stored in one folder can be compacted")
    spark.sql(f"REFRESH TABLE {name}")
    files = max(1, math.ceil(table_bytes(spark, name) / target_file_size))
    spark.table(name).coalesce(files).write.mode("errorifexists").parquet(new_location)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{new_location}'")
    spark.sql(f"REFRESH TABLE {name}")
    return new_location
