"""A folder of Parquet tables laid out by layer (bronze, silver, gold, monitoring).

Writes go through four verbs that match how the layers change:

* ``replace`` - the table is rebuilt whole (dimensions in a full load, reports);
* ``append`` - rows are added to a partition of their own (raw layer, facts);
* ``replace_partitions`` - only the partitions present in the new rows are rewritten
  (dynamic partition overwrite), e.g. one day of the check log;
* ``publish`` - a report gets a new edition, which takes over whole once it is written, and a
  catalog entry carrying a table description.

A pointer names the edition that counts.  It lives in two places that are written in turn, so a
reader finds the old or the new one at every moment, and a job that fails half-way changes
nothing.  Earlier editions stay readable; how long they are kept is up to the storage's rules.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinlake.session import new_run_dir

LAYERS = ("bronze", "silver", "gold", "monitoring", "state")
LAYER_DESCRIPTIONS = {
    "bronze": "Raw review records as loaded from landing files, with file name and load time.",
    "silver": "Star schema: country, region, assessor and product dimensions and the review fact.",
    "gold": "Reporting tables rebuilt from the star schema.",
    "monitoring": "Data-quality check log.",
    "state": "Job bookkeeping: stream epochs and staged rewrites.",
}


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table exists at ``path`` on any file system Spark can read.

    A missing folder and a folder without data files both count as absent.
    """
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


class Warehouse:
    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or new_run_dir(spark, "warehouse")).rstrip("/")

    def path(self, layer: str, name: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        return f"{self.root}/{layer}/{name}"

    def exists(self, layer: str, name: str) -> bool:
        """Whether the table has been written (and holds data files)."""
        return path_exists(self.spark, self.current_path(layer, name))

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.current_path(layer, name))

    def current_path(self, layer: str, name: str) -> str:
        """Where the table's rows are: a published report's current edition, else its only folder."""
        current = self.pointer(f"{name}_edition") if layer == "gold" else None
        return self.edition_path(name, current[1]) if current else self.path(layer, name)

    def edition_path(self, name: str, edition: str) -> str:
        return f"{self.path('gold', f'{name}_editions')}/edition={edition}"

    def editions(self, name: str) -> DataFrame:
        """All rows of all published editions of a report, with the number of their ``edition``."""
        current = self.pointer(f"{name}_edition")[1]
        return (self.spark.read.parquet(self.path("gold", f"{name}_editions"))
                .where(F.col("edition") <= int(current)))

    def pointer(self, name: str) -> tuple[int, str] | None:
        """How often the pointer has moved, and its value; None if it was never set."""
        try:
            stored = (self.spark.read.schema("moves long, value string").option("ignoreMissingFiles", "true")
                      .parquet(self.path("state", f"{name}_pointer")))
        except AnalysisException:
            return None
        found = stored.agg(F.max(F.struct("moves", "value")).alias("last")).first()["last"]
        return found and (found["moves"], found["value"])

    def move_pointer(self, name: str, value: str) -> None:
        """Set the pointer; the value before it stays in place until the next move."""
        moves = (self.pointer(name) or (0,))[0] + 1
        row = self.spark.range(0, 1, 1, 1).select(
            F.lit(moves).cast("long").alias("moves"), F.lit(value).alias("value"), F.lit(moves % 2).alias("place"))
        self.replace_partitions(row, "state", f"{name}_pointer", ["place"])

    def replace(self, df: DataFrame, layer: str, name: str,
                partition_by: list[str] | None = None, schema=None) -> DataFrame:
        """Rebuild a table whole; with ``schema``, rows are first conformed to it
        (columns matched by name, types cast, missing nullable columns added)."""
        if schema is not None:
            df = df.to(schema)
        # Static mode: every partition is replaced, whatever the session default.
        w = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(layer, name))
        # An empty partitioned table has no file to take the schema from.
        return self.spark.read.schema(df.schema).parquet(self.path(layer, name)) if partition_by else self.read(layer, name)

    def append(self, df: DataFrame, layer: str, name: str,
               partition_by: list[str] | None = None) -> None:
        w = df.write.mode("append")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(layer, name))

    def replace_partitions(self, df: DataFrame, layer: str, name: str,
                           partition_by: list[str]) -> None:
        """Rewrite only the partitions that occur in ``df``; others stay as they are."""
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by).parquet(self.path(layer, name)))

    def next_batch(self, *tables: tuple[str, str]) -> int:
        """One more than the greatest ``batch_id`` in any of ``tables`` (layer, name); 0 if none."""
        found = [self.read(layer, name).agg({"batch_id": "max"}).first()[0]
                 for layer, name in tables if self.exists(layer, name)]
        return max((int(b) for b in found if b is not None), default=-1) + 1

    def publish(self, df: DataFrame, layer: str, name: str, comment: str) -> DataFrame:
        """Write a report's next edition, let it take over and register it with a description."""
        last = self.pointer(f"{name}_edition")
        edition = str(int(last[1]) + 1 if last else 1)
        folder = self.edition_path(name, edition)
        df.write.mode("overwrite").parquet(folder)  # a failed attempt may have left files
        self.move_pointer(f"{name}_edition", edition)
        out = self.spark.read.parquet(folder)
        table = f"{layer}.{name}"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} COMMENT '{LAYER_DESCRIPTIONS[layer]}'")
        if self.spark.catalog.tableExists(table) and self.spark.table(table).schema == out.schema:
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
            self.spark.catalog.refreshTable(table)
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
            self.spark.catalog.createTable(table, path=folder, source="parquet", description=comment)
        return out
