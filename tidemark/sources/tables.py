"""Table namespace, snapshot tables and the shared working folder.

Snapshot tables are replaced as a whole (rows and schema) and always get an
explicit location, so a rerun can overwrite a folder left by an earlier one.
Parquet replaces are not atomic the way a transactional table format is; keep
``format`` a parameter where such a format is available.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

WORKSPACE_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without one
    gets a fresh folder of its own; a cluster must name a shared one.
    """
    root = spark.conf.get(WORKSPACE_CONF, None) or spark.sparkContext.getConf().get(WORKSPACE_CONF, None)
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {WORKSPACE_CONF} to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="tidemark-")
    spark.conf.set(WORKSPACE_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared root for one run."""
    root = shared_root(spark)
    path = join(root, f"{name}-{uuid.uuid4().hex[:12]}")
    store, folder = file_system(spark, path)
    store.mkdirs(folder)
    return path


def file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as that system takes it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    store, target = file_system(spark, path)
    return bool(store.exists(target))


def write_once(df: DataFrame, folder: str, name: str, format: str = "parquet") -> None:
    """Writes ``df`` as the subfolder ``name`` of a table folder, and keeps what is
    there if it is there already.

    The rows are written aside and moved into place in one step, so a micro-batch
    that is run again after a crash neither repeats rows nor gives files that a
    stream has read a second name. Its rows are computed again all the same, as a
    stream's state is only stored with them. Readers skip the folder written to
    at first, as its name starts with an underscore. Object stores without a
    one-step move need a transactional table format instead."""
    aside = join(folder, "_incoming", f"{name}-{uuid.uuid4().hex}")
    df.write.format(format).mode("errorifexists").save(aside)
    store, source = file_system(df.sparkSession, aside)
    final = file_system(df.sparkSession, join(folder, name))[1]
    if store.exists(final):
        store.delete(source, True)
    elif not store.rename(source, final):
        raise OSError(f"could not move {aside} to {final}")


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows``, computed once and read back from a fresh folder under the shared
    root, for work that passes over them several times."""
    spark = rows.sparkSession
    path = join(new_workspace(spark, name), "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def join(*parts: str) -> str:
    return "/".join(p.rstrip("/") for p in parts)


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Creates the namespace if it is missing and makes it current."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quoted(namespace)}{where}")
    spark.sql(f"USE {quoted(namespace)}")


@contextmanager
def current_namespace_kept(spark: SparkSession):
    """Restores the session's current namespace after a block that may
    switch it (``ensure_namespace`` selects the namespace it creates)."""
    catalog, namespace = spark.catalog.currentCatalog(), spark.catalog.currentDatabase()
    try:
        yield
    finally:
        spark.catalog.setCurrentCatalog(catalog)
        spark.catalog.setCurrentDatabase(namespace)


@contextmanager
def settings_kept(spark: SparkSession, settings: dict[str, str]):
    """Applies session settings for the length of a block, then puts back what
    the session had before."""
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def list_tables(spark: SparkSession, namespace: str) -> DataFrame:
    """The namespace's tables, as ``SHOW TABLES`` lists them."""
    return spark.sql(f"SHOW TABLES IN {quoted(namespace)}")


def replace_table(
    df: DataFrame,
    name: str,
    path: str,
    format: str = "parquet",
    partition_by: list[str] | None = None,
) -> None:
    """Replaces a table's rows and schema, stored at ``path``."""
    writer = df.write.format(format).mode("overwrite").option("path", path)
    if format == "delta":
        writer = writer.option("overwriteSchema", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def quoted(namespace: str) -> str:
    """``schema`` or ``catalog.schema`` with each part quoted."""
    return ".".join(f"`{part}`" for part in namespace.split("."))


def qualified(namespace: str, table: str) -> str:
    return f"{quoted(namespace)}.`{table}`"
