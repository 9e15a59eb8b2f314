"""The landing table and its load ledger as Parquet folders.

The landing table is a folder partitioned by ``day``; a catalog table over it
records the key columns in its properties.  The ledger is an append-only folder
with one row per finished load.  Both are plain Parquet, so any engine can read
them; the write protocol in :mod:`skyledger.plans.ingest` keeps them consistent.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.operators.landing import LANDING_SCHEMA, ZONE_KEY
from skyledger.sources.files import exists

LEDGER_SCHEMA = T.StructType([
    T.StructField("job_id", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("days", T.LongType()),
])

KEY_PROPERTY = "skyledger.key"


@dataclass
class LandingTable:
    """A day-partitioned Parquet folder holding one row per key."""

    path: str
    key: tuple = ZONE_KEY
    partition_by: str = "day"
    schema: T.StructType = field(default_factory=lambda: LANDING_SCHEMA)
    name: str | None = None

    def exists(self, spark: SparkSession) -> bool:
        return exists(spark, self.path)

    def create(self, spark: SparkSession, name: str | None = None) -> bool:
        """Create the table when it is missing; an existing one is left untouched.

        With ``name``, a catalog table over the folder records the key columns
        in its properties (``CREATE TABLE IF NOT EXISTS`` never alters an
        existing one).  Returns True when the folder was created.
        """
        created, self.name = False, name or self.name
        if not self.exists(spark):
            (spark.createDataFrame([], self.schema).write.mode("errorifexists")
             .partitionBy(self.partition_by).parquet(self.path))
            created = True
        if self.name:
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}) USING parquet "
                f"PARTITIONED BY ({self.partition_by}) LOCATION '{self.path}' "
                f"TBLPROPERTIES ('{KEY_PROPERTY}' = '{','.join(self.key)}')")
            self._register_days(spark)
        return created

    def _register_days(self, spark: SparkSession) -> None:
        """Tell the catalog table, if there is one, of the folder's partitions."""
        if self.name:
            spark.sql(f"ALTER TABLE {self.name} RECOVER PARTITIONS")
            spark.catalog.refreshTable(self.name)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path)

    def rows_of_keys(self, spark: SparkSession, keys: DataFrame) -> DataFrame:
        """The rows among which the given keys must be, if the table has them.

        A row lies in the partition of its key's day, unless a correction moved it to one
        of the days noted for that.  The semi-join prunes the scan to those partitions.
        """
        days = keys.select(F.substring(self.key[0], 1, 10).alias(self.partition_by))
        if exists(spark, self._moved_days):
            moved = spark.read.schema(f"{self.partition_by} string").parquet(self._moved_days)
            days = days.union(moved)
            if not moved.where(F.col(self.partition_by).isNull()).isEmpty():
                return self.read(spark)
        return self.read(spark).join(days.distinct(), self.partition_by, "left_semi")

    @property
    def _moved_days(self) -> str:
        return f"{self.path.rstrip('/')}__moved_days"

    def note_moved_days(self, rows: DataFrame) -> None:
        """Remember the days of rows that lie elsewhere than their keys say."""
        moved = (rows.where(~F.col(self.partition_by).eqNullSafe(F.substring(self.key[0], 1, 10)))
                 .select(self.partition_by).distinct())
        if not moved.isEmpty():
            moved.write.mode("append").parquet(self._moved_days)

    def append(self, rows: DataFrame) -> None:
        """Append rows in the table's layout, one folder per day."""
        (rows.select(*self.schema.fieldNames()).hint("rebalance", self.partition_by)
         .write.mode("append").partitionBy(self.partition_by).parquet(self.path))
        self._register_days(rows.sparkSession)

    def replace_partitions(self, rows: DataFrame) -> None:
        """Rewrite exactly the day partitions present in ``rows``; others stay."""
        (rows.select(*self.schema.fieldNames()).hint("rebalance", self.partition_by)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(self.partition_by).parquet(self.path))
        self._register_days(rows.sparkSession)


    def empty_partition(self, spark: SparkSession, day: str | None) -> None:
        """Replace one day's partition by one without rows, which an overwrite by day can't do."""
        paths = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
        columns = T.StructType([f for f in self.schema.fields if f.name != self.partition_by])
        (spark.createDataFrame([], columns).write.mode("overwrite")
         .parquet(f"{self.path.rstrip('/')}/{paths.getPartitionPathString(self.partition_by, day)}"))


@dataclass
class Ledger:
    """Append-only record of finished loads, one row per job id."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        if not exists(spark, self.path):
            return spark.createDataFrame([], LEDGER_SCHEMA)
        return spark.read.schema(LEDGER_SCHEMA).parquet(self.path)

    def append(self, rows: DataFrame) -> None:
        rows.select(*LEDGER_SCHEMA.fieldNames()).write.mode("append").parquet(self.path)
