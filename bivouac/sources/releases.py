"""Named databases whose tables change together.

Every table keeps its releases as partitions, and the name that users query is a view of the release
in use. Which release that is stands in one small record table, so a single appended row switches all
tables of all databases at once: readers never see half a release, and a run that fails before that
row leaves everything as it was.

One job at a time may publish. Earlier releases stay stored until someone drops their partitions.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bivouac.sources.catalog import create_namespace

RECORD = "releases"


class Release:
    """New contents for tables of some databases, which readers see once it is committed.

    Databases that don't exist yet are created below ``root``; the first one holds the record.
    """

    def __init__(self, spark: SparkSession, databases: Sequence[str], root: str) -> None:
        self.spark = spark
        for database in databases:
            create_namespace(spark, database, f"{root.rstrip('/')}/{database}")
        self.record = f"{databases[0]}.{RECORD}"
        self._declare(self.record, "release string, tables map<string,string>", "")
        latest = spark.table(self.record).agg(F.max("release"), F.max_by("tables", "release")).first()
        number = int(latest[0].split("-")[0]) + 1 if latest[0] else 1
        self.id = f"{number:08d}-{uuid.uuid4().hex[:12]}"
        self.tables: dict[str, str] = latest[1] or {}
        self._views: list[str] = []

    def _declare(self, table: str, columns: str, partition_by: str) -> bool:
        """Declare a table unless it exists; whether it is new to the catalog."""
        if self.spark.catalog.tableExists(table):
            return False
        database, name = table.split(".")
        folder = f"{self.spark.catalog.getDatabase(database).locationUri}/{name}"
        self.spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet {partition_by} LOCATION '{folder}'")
        return True

    def write(self, database: str, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Store ``df`` as the table's rows in this release and return the stored rows."""
        stored_as = f"{database}.{name}_{RECORD}"
        types = {f.name: f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema}
        partitions = f"PARTITIONED BY ({', '.join(['release', *partition_by])})"
        new = self._declare(stored_as, ", ".join([*types.values(), "release string"]), partitions)
        held = self.spark.table(stored_as)
        if added := [kind for column, kind in types.items() if column not in held.columns]:
            self.spark.sql(f"ALTER TABLE {stored_as} ADD COLUMNS ({', '.join(added)})")
            held = self.spark.table(stored_as)
        if partition_by:
            df = df.hint("rebalance", *partition_by)
        df.withColumn("release", F.lit(self.id)).to(held.schema).write.insertInto(stored_as)
        if new:  # a session without a lasting catalog finds the releases of earlier ones
            self.spark.sql(f"ALTER TABLE {stored_as} RECOVER PARTITIONS")
        self.tables = self.tables | {f"{database}.{name}": self.id}
        in_use = f"element_at((SELECT max_by(tables, release) FROM {self.record}), '{database}.{name}')"
        columns = ", ".join(f"`{c}`" for c in df.columns)
        self._views.append(f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT {columns} FROM {stored_as} WHERE release = {in_use}")
        return self.spark.table(stored_as).where(F.col("release") == self.id).drop("release")

    def commit(self) -> None:
        """Put all tables of this release into use together; other tables stay as they are."""
        for view in self._views:
            self.spark.sql(view)
        row = self.spark.createDataFrame([(self.id, self.tables)], "release string, tables map<string,string>")
        row.coalesce(1).write.insertInto(self.record)
