"""The delivery ledgers as Spark catalog tables.

Three tables record what was delivered:

* metadata (``address_delivery_metadata``): one row per delivered address with its
  fingerprint and no address text. It decides what is new.
* history (``address_deliveries``): one row per delivered address with its text and
  no fingerprint. It feeds the reports and exports.
* current (``address_delivery_current``): the rows of the latest run, replaced on
  every run, also with no rows.

Metadata and history are partitioned by ``delivery_id``: rolling back a delivery
empties one partition, and every report or export for one delivery reads only its
partition. The partition column is stored last by Spark; reads put every column
back in its documented place.

A store with a location keeps each table in a folder of its own there. A later
program finds the tables again by opening the same location, also where the
catalog lives only as long as the program does.

A store can also stand on ledgers given as DataFrames, which are read in place and
never changed. Its own tables then hold only what was added, and the ids of given
deliveries that were removed or rewritten since.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waymark import schema as S
from waymark.functions.sql_text import text
from waymark.operators.conform import conform_to_schema, missing_copies

_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"

# Deliveries of given ledgers that were removed or rewritten.
WITHDRAWN = "withdrawn_deliveries"
# Metadata rows whose address text is lost.
UNRECOVERABLE = "unrecoverable_deliveries"


def _quote(name: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)


def rebalanced(rows: DataFrame) -> DataFrame:
    """Rows grouped by delivery before a partitioned write.

    Each task then writes few partition folders instead of every task writing to
    every delivery; adaptive execution splits a delivery too large for one task and
    merges small ones, so a hot delivery does not end up in a single writer.
    """
    return rows.hint("rebalance", "delivery_id")


def _stored_schema(spark: SparkSession, folder: str) -> T.StructType | None:
    """The schema of a table folder written earlier; None if it has no files."""
    try:
        fields = spark.read.parquet(folder).schema.fields
    except AnalysisException:
        return None
    # Partition values are read back from folder names, which must not turn ids into numbers.
    return T.StructType([T.StructField(f.name, T.StringType()) if f.name == "delivery_id" else f for f in fields])


def logical_order(df: DataFrame, documented) -> DataFrame:
    """Documented columns first, in documented order, then any others as stored."""
    present = set(df.columns)
    first = [c for c in documented if c in present]
    rest = [c for c in df.columns if c not in set(first)]
    return df.select(*first, *rest)


@dataclass(frozen=True)
class LedgerStore:
    """The three ledger tables of one database."""

    spark: SparkSession
    database: str
    metadata_table: str = S.METADATA_TABLE
    history_table: str = S.HISTORY_TABLE
    current_table: str = S.CURRENT_TABLE
    # Buckets of the metadata ledger by fingerprint; 0 leaves it unbucketed.
    fingerprint_buckets: int = 0
    location: str | None = None
    given: Mapping[str, DataFrame] = field(default_factory=dict)

    # -- naming -------------------------------------------------------------------
    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    @property
    def tables(self) -> dict[str, tuple[str, tuple[str, ...], T.StructType, bool]]:
        """Table name -> (qualified name, documented columns, initial schema, partitioned)."""
        return {
            self.metadata_table: (self.name(self.metadata_table), S.METADATA_COLUMNS, S.METADATA_SCHEMA, True),
            self.history_table: (self.name(self.history_table), S.HISTORY_COLUMNS, S.HISTORY_SCHEMA, True),
            self.current_table: (self.name(self.current_table), S.DELIVERY_COLUMNS, S.CURRENT_INITIAL_SCHEMA, False),
        }

    # -- setup --------------------------------------------------------------------
    @classmethod
    def open(
        cls,
        spark: SparkSession,
        database: str,
        location: str | None = None,
        fingerprint_buckets: int = 0,
        given: Mapping[str, DataFrame] | None = None,
    ) -> "LedgerStore":
        """Open a ledger database, creating it when absent, with the tables found at ``location``.

        With ``fingerprint_buckets`` a metadata ledger created by this store is bucketed by
        fingerprint, so finding new addresses shuffles only the address view. Every append
        then writes a file for each bucket, which suits few, large deliveries. By default the
        ledger has no buckets and a delivery adds few files.

        ``given`` maps table names to ledgers that are only read. Such a store serves one job:
        what it adds is of use only together with the same given tables.
        """
        place = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}{place}")
        store = cls(spark, database, fingerprint_buckets=fingerprint_buckets, location=location, given=given or {})
        if location and not given:
            for table in store.tables:
                schema = None if store.exists(table) else _stored_schema(spark, store._folder(table))
                if schema:
                    store._create(table, schema)
                    if store.tables[table][3]:
                        spark.sql(f"MSCK REPAIR TABLE {_quote(store.name(table))}")
        return store

    def _folder(self, table: str) -> str:
        return f"{self.location.rstrip('/')}/{table}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def _create(self, table: str, schema: T.StructType) -> None:
        layout = " PARTITIONED BY (delivery_id)" if self.tables[table][3] else ""
        if table == self.metadata_table and self.fingerprint_buckets:
            layout += f" CLUSTERED BY (address_hash) INTO {self.fingerprint_buckets} BUCKETS"
        if self.location:
            layout += f" LOCATION '{self._folder(table)}'"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(self.name(table))} ({_ddl(schema)}) USING parquet{layout}")

    def create_tables(self) -> None:
        """Create each missing table empty with its documented columns; keep existing ones."""
        for table, (_, _, schema, partitioned) in self.tables.items():
            if table in self.given and not partitioned:
                continue  # the given rows stay current until a run replaces them
            if not self.exists(table):
                self._create(table, self.given[table].schema if table in self.given else schema)

    def start_from(self, ledgers: Mapping[str, DataFrame]) -> None:
        """Copy existing ledgers into a store that holds none yet; safe to repeat after a failure.

        The current delivery comes last, and its table tells that the copy is complete.
        """
        if self.exists(self.current_table):
            return
        for table in (self.metadata_table, self.history_table):
            if table in ledgers:
                if not self.exists(table):
                    self._create(table, ledgers[table].schema)
                self._insert(table, ledgers[table], overwrite=True)
        if self.current_table in ledgers:
            self.replace_current(ledgers[self.current_table])
        self.create_tables()

    def describe(self) -> DataFrame:
        """One row per column of each table: table_name, position, column_name, data_type."""
        described = []
        for table, (_, documented, _, _) in self.tables.items():
            if not self.exists(table) and table not in self.given:
                continue
            df = self._read(table)
            for i, f in enumerate(df.schema.fields, start=1):
                described.append((table, i, f.name, f.dataType.simpleString()))
        return self.spark.createDataFrame(
            described, "table_name string, position int, column_name string, data_type string"
        )

    # -- reading ------------------------------------------------------------------
    def _read(self, table: str) -> DataFrame:
        qualified, documented, _, partitioned = self.tables[table]
        if table not in self.given or (not partitioned and self.exists(table)):
            return logical_order(self.spark.table(qualified), documented)
        rows = self.given[table]
        if partitioned:
            if self.exists(WITHDRAWN):
                withdrawn = self.spark.table(self.name(WITHDRAWN)).where(F.col("table_name") == table)
                rows = rows.join(withdrawn.select("delivery_id"), "delivery_id", "left_anti").select(*rows.columns)
            if self.exists(table):
                rows = rows.unionByName(self.spark.table(qualified))
        return logical_order(rows, documented)

    def metadata(self) -> DataFrame:
        return self._read(self.metadata_table)

    def history(self) -> DataFrame:
        return self._read(self.history_table)

    def current(self) -> DataFrame:
        return self._read(self.current_table)

    # -- writing ------------------------------------------------------------------
    def _insert(self, table: str, rows: DataFrame, overwrite: bool = False) -> None:
        """Add rows to a partitioned ledger, or replace the deliveries that they belong to."""
        qualified = self.name(table)
        rows = rebalanced(rows.select(*self.spark.table(qualified).columns))
        # Only this mode leaves other deliveries alone and lets the rows come from the same table.
        # The writer's own option doesn't reach tables of the catalog.
        before = self.spark.conf.get(_OVERWRITE_MODE)
        self.spark.conf.set(_OVERWRITE_MODE, "dynamic")
        try:
            rows.write.insertInto(qualified, overwrite=overwrite)
        finally:
            self.spark.conf.set(_OVERWRITE_MODE, before)
        self.spark.catalog.refreshTable(qualified)

    def _withdraw(self, table: str, delivery_ids: DataFrame) -> None:
        """From now on ignore the given ledger's rows of some deliveries."""
        if table in self.given:
            place = {"path": self._folder(WITHDRAWN)} if self.location else {}
            ids = delivery_ids.select(F.lit(table).alias("table_name"), "delivery_id")
            ids.coalesce(1).write.mode("append").format("parquet").options(**place).saveAsTable(self.name(WITHDRAWN))

    def replace_current(self, rows: DataFrame) -> DataFrame:
        """Replace the current delivery with ``rows`` (emptying it when there are none).

        Returns the stored rows read back: later steps must read this snapshot, not
        the lazy query, whose result would change once the ledgers are appended to.
        """
        self._replace(self.current_table, rows)
        return self.current()

    def _replace(self, table: str, rows: DataFrame) -> None:
        place = {"path": self._folder(table)} if self.location else {}
        rows.write.mode("overwrite").format("parquet").options(**place).saveAsTable(self.name(table))
        self.spark.catalog.refreshTable(self.name(table))

    def _rows_of_runs(self, ledger: DataFrame, rows: DataFrame) -> DataFrame:
        """The ledger's rows that can equal some of ``rows``: those of the same deliveries and run times.

        The smallest and largest id prune the ledger's partitions, the run times its files. So a
        stream that adds to one delivery again and again doesn't read all of it each time.
        """
        time = F.unix_micros("delivery_date") if "delivery_date" in rows.columns else F.lit(None)
        least, most, first, last = rows.agg(F.min("delivery_id"), F.max("delivery_id"), F.min(time), F.max(time)).first()
        near = ledger.where(F.col("delivery_id").between(F.lit(least), F.lit(most)))
        if first is not None:
            during = F.col("delivery_date").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last)))
            near = near.where(during | F.col("delivery_date").isNull())
        return near.join(rows.select("delivery_id").distinct(), "delivery_id", "left_semi")

    def missing_rows(self, table: str, current: DataFrame) -> DataFrame:
        """Current rows a ledger still lacks under their delivery id, counted as a multiset.

        Returns the candidate rows: the ledger's columns (conformed by name) followed
        by the current columns the ledger does not hold.
        """
        ledger = self._read(table)
        target = ledger.schema
        passengers = [c for c in current.columns if c not in set(target.names)]
        candidates = conform_to_schema(current, target, keep=passengers)
        existing = self._rows_of_runs(ledger, current)
        return missing_copies(candidates, existing, target.names)

    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows to a ledger, shaped to its columns by name."""
        self._insert(table, conform_to_schema(rows, self._read(table).schema))

    def replace_unrecoverable(self, rows: DataFrame) -> None:
        """Keep the metadata rows whose address text is lost in a table of their own."""
        self._replace(UNRECOVERABLE, rows)

    def append_missing(self, table: str, current: DataFrame) -> DataFrame:
        """Append to a ledger the current rows it lacks; safe to repeat after a failure.

        The rows to append are checkpointed first, so the returned rows are exactly
        those written even though the ledger changes underneath the query.
        """
        missing = self.missing_rows(table, current).checkpoint(eager=True)
        self._insert(table, missing)
        return missing

    def _empty_partition(self, table: str, delivery_id: str) -> None:
        qualified = _quote(self.name(table))
        fields = [f for f in self.spark.table(self.name(table)).schema.fields if f.name != "delivery_id"]
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in fields)
        partition = f"PARTITION (delivery_id = {text(delivery_id)})"
        if not self.spark.sql(f"SHOW PARTITIONS {qualified} {partition}").isEmpty():
            # This removes the files; dropping a partition leaves those of a table with a location.
            self.spark.sql(f"INSERT OVERWRITE TABLE {qualified} {partition} SELECT {nothing} WHERE false")
            self.spark.sql(f"ALTER TABLE {qualified} DROP IF EXISTS {partition}")
            self.spark.catalog.refreshTable(self.name(table))

    def delete_delivery(self, delivery_id: str) -> None:
        """Remove one delivery from metadata and history. An unknown id changes nothing.

        The current table and exported files are left alone.
        """
        for table in (self.metadata_table, self.history_table):
            if self.exists(table):
                self._empty_partition(table, delivery_id)
            self._withdraw(table, self.spark.createDataFrame([(delivery_id,)], "delivery_id string"))

    def remove_people(self, people: DataFrame) -> DataFrame:
        """Erase all rows of some people (``Connect_ID``) from the three tables.

        Only deliveries that hold such rows are written anew; the files of all others stay.
        Returns per table and delivery ``removed_rows``, ``kept_rows`` and ``removed_people``.
        """
        self.create_tables()
        people = people.select("Connect_ID").distinct()
        reports = []
        for table, (_, _, _, partitioned) in self.tables.items():
            rows = self._read(table)
            gone = people.withColumn("_gone", F.lit(True))
            marked = rows.join(gone, "Connect_ID", "left").select(*rows.columns, F.col("_gone").isNotNull().alias("_gone"))
            report = marked.groupBy("delivery_id").agg(
                F.count_if("_gone").alias("removed_rows"),
                F.count_if(~F.col("_gone")).alias("kept_rows"),
                F.count_distinct(F.when(F.col("_gone"), F.col("Connect_ID"))).alias("removed_people"),
            )
            report = report.select(F.lit(table).alias("table_name"), "*").checkpoint()
            reports.append(report)
            hit = report.where("removed_rows > 0").select("delivery_id")
            if hit.isEmpty():
                continue
            kept = marked.where(~F.col("_gone")).drop("_gone")
            if not partitioned:
                # Stored before its table is overwritten.
                self.replace_current(kept.checkpoint())
                continue
            self._insert(table, kept.join(hit, "delivery_id", "left_semi"), overwrite=True)
            for row in report.where("kept_rows = 0").select("delivery_id").collect():
                self._empty_partition(table, row.delivery_id)
            self._withdraw(table, hit)
        return reduce(DataFrame.unionByName, reports)
