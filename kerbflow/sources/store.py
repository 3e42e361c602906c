"""The ride store: the fact table, dimensions, hourly rollup, and audit and quarantine tables."""

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow import schemas
from kerbflow.schemas import BIGINT, VALIDATION_ERRORS, TEXT, record
from kerbflow.sources.table import Table, partition_by_day

MAIN_TABLES = ("riders", "drivers", "rides", "hourly_demand")

FoldersByTable = Mapping[str, Collection[str]]

ISSUED_IDS = record(file_name=TEXT, line_no=BIGINT, line_hash=BIGINT, ride_id=BIGINT)
LOAD_LOG = record(
    file_name=TEXT,
    data_lines=BIGINT,
    invalid_lines=BIGINT,
    repeated_lines=BIGINT,
    rides_loaded=BIGINT,
)


class RideStore:
    """The tables under ``path``. Instantiating a store performs no I/O."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.tables: dict[str, Table] = {}

        self.riders = self._add("riders", schemas.RIDERS)
        self.drivers = self._add("drivers", schemas.DRIVERS)
        self.rides = self._add("rides", schemas.RIDES, partition_by_day("request_ts"))
        self.hourly_demand = self._add(
            "hourly_demand",
            schemas.HOURLY_DEMAND,
            partition_by_day("hour_bucket", small=True),
        )

        self.issued_ids = self._add("issued_ids", ISSUED_IDS)
        self.moved_ids = self._add("moved_ids", record(ISSUED_IDS, former_id=BIGINT))
        self.load_log = self._add("load_log", LOAD_LOG)
        self.corrections = self._add("corrections", schemas.RIDE_UPDATES)

        self.bad_lines = self._add(
            "bad_lines", record(schemas.CSV_LINES, faults=VALIDATION_ERRORS)
        )
        self.bad_records = self._add(
            "bad_records", record(schemas.RIDE_FEED, faults=VALIDATION_ERRORS)
        )
        self.bad_updates = self._add(
            "bad_updates", record(schemas.RIDE_UPDATES, faults=VALIDATION_ERRORS)
        )

    def create(self, **sources: str | None) -> "RideStore":
        """Create any missing main tables, empty or seeded from the Parquet paths in ``sources``."""
        if unknown := sorted({*sources} - {*MAIN_TABLES}):
            raise ValueError(f"the store has no main table named {', '.join(unknown)}")
        for name in MAIN_TABLES:
            table = self.tables[name]
            source = sources.get(name)
            table.create(
                self.spark.read.schema(table.schema).parquet(source) if source else None
            )
        return self

    def sql(self, statement: str, **values) -> DataFrame:
        """Run Spark SQL on the main tables, binding ``values`` to parameters such as ``:city``."""
        for name in MAIN_TABLES:
            self.tables[name].read().createOrReplaceTempView(name)
        return self.spark.sql(statement, args=values)

    def folders(self) -> FoldersByTable:
        """Return a snapshot of each main table's current folders, for later comparison."""
        return {name: self.tables[name].folders() for name in MAIN_TABLES}

    def rides_added_since(self, snapshot: FoldersByTable) -> DataFrame:
        """Read the rides in folders added since ``snapshot``."""
        return self.rides.read_folders({*self.rides.folders()} - {*snapshot["rides"]})

    def rows_added_since(self, snapshot: FoldersByTable) -> DataFrame:
        """Return each table's net change in row count since ``snapshot``.

        Only the Parquet footers in added or removed folders are read.
        """
        current = self.folders()
        removed = {name: {*snapshot[name]} - {*current[name]} for name in MAIN_TABLES}
        added = {name: {*current[name]} - {*snapshot[name]} for name in MAIN_TABLES}
        return self._row_counts(removed, added).select("table_name", "rows_added")

    def growth_since(self, snapshot: FoldersByTable) -> DataFrame:
        """Return each table's row count at ``snapshot``, net change and current row count."""
        return self._row_counts(snapshot, self.folders())

    def _row_counts(self, before: FoldersByTable, after: FoldersByTable) -> DataFrame:
        def flag_rows(
            name: str, folders: Collection[str], in_old: int, in_new: int
        ) -> list[DataFrame]:
            columns = f"'{name}'", str(in_old), str(in_new)
            return (
                [self.tables[name].read_folders(folders).selectExpr(*columns)]
                if folders
                else []
            )

        # Add a zero-count row per table so that empty tables still appear in the report.
        zero_rows = ", ".join(f"('{name}', 0, 0)" for name in MAIN_TABLES)
        dfs = [
            self.spark.sql(f"VALUES {zero_rows} AS tables (table_name, before, after)")
        ]
        for name in MAIN_TABLES:
            old, new = {*before[name]}, {*after[name]}
            dfs += flag_rows(name, old - new, 1, 0) + flag_rows(name, new - old, 0, 1)
            dfs += flag_rows(name, old & new, 1, 1)
        grouped = reduce(DataFrame.union, dfs).groupBy("table_name")
        return grouped.agg(
            F.expr("sum(before) AS rows_before"),
            F.expr("sum(after - before) AS rows_added"),
            F.expr("sum(after) AS rows_after"),
        )

    def _add(self, name: str, *table_args) -> Table:
        self.tables[name] = Table(self.spark, f"{self.path}/{name}", *table_args)
        return self.tables[name]
