"""JDBC access to the rider, driver and ride tables in a relational database.

The JDBC driver jar must be on the classpath of the Spark driver and executors. JDBC converts
timestamps through the JVM's default time zone, so run the JVMs in UTC to avoid DST transitions.
"""

import logging
import re
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from datetime import datetime

from py4j.java_gateway import JavaObject, is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from kerbflow import schemas
from kerbflow.functions.times import seconds_between, timestamp_literal
from kerbflow.operators.filters import ALL_CITIES_VALUES, lookback_start, filter_recent
from kerbflow.support.files import qualify_path
from kerbflow.support.joins import get_existing_keys
from kerbflow.support.reporting import log_report_line
from kerbflow.support.scratch import create_scratch_folder
from kerbflow.support.session import is_local

log = logging.getLogger(__name__)

JDBC_URL_CONF = "spark.kerbflow.jdbc.url"
INSERT_BATCH_SIZE = 5000
MAX_APPEND_ATTEMPTS = 3

# SQLSTATE codes for an unreachable server and for a missing database or table. Authentication
# failures (08004, 28000) are excluded because they indicate misconfiguration, not an outage.
CONNECTION_ERROR_SQLSTATES = {"08000", "08001", "08003", "08006", "08S01"}
NOT_FOUND_SQLSTATES = {"3D000", "42704", "42P01", "42S02", "42X05", "42Y07", "XJ004"}


class DatabaseTable:
    """A database table with a declared schema whose first column is the primary key."""

    def __init__(self, database: "RideDatabase", name: str, schema: StructType):
        if not re.fullmatch(r"[A-Za-z]\w*(\.[A-Za-z]\w*)?", name, re.ASCII):
            raise ValueError(f"{name!r} is not a table name")
        self.database = database
        self.name = name
        self.schema = schema
        self.key = schema.names[0]

    def is_available(self) -> bool:
        """Return whether the database is reachable and the table exists. Other errors propagate."""
        # Check the JDBC driver first: a missing jar has the same SQLSTATE as an unreachable server.
        self.database.spark._jvm.java.sql.DriverManager.getDriver(self.database.url)
        try:
            with self.database.statement() as statement:
                statement.execute(f"SELECT 1 FROM {self.name} WHERE 1 = 0")
        except Py4JJavaError as error:
            cause = error.java_exception
            gateway = self.database.spark.sparkContext._gateway
            state = (
                is_instance_of(gateway, cause, "java.sql.SQLException")
                and cause.getSQLState()
            )
            if state not in CONNECTION_ERROR_SQLSTATES | NOT_FOUND_SQLSTATES:
                raise
            return False
        return True

    def create(self) -> None:
        """Create the table if it does not exist."""
        if not self.is_available():
            columns = [
                *map(self._column_definition, self.schema),
                f'PRIMARY KEY ("{self.key}")',
            ]
            with self.database.statement() as statement:
                statement.execute(f"CREATE TABLE {self.name} ({', '.join(columns)})")

    def append(self, df: DataFrame) -> None:
        """Insert rows whose key is not already in the table, and log the number added.

        Each task inserts in one transaction. If its executor is lost just after the commit, the
        retried task violates the primary key; the append is then retried with the missing rows.
        """
        count_before = self._count()
        for attempt in range(1, MAX_APPEND_ATTEMPTS + 1):
            try:
                self._insert_missing(df.select(*self.schema.names))
                break
            except Py4JJavaError:
                if attempt == MAX_APPEND_ATTEMPTS:
                    raise
                log.warning("Appending to %s failed; starting over", self.name)
        log_report_line(
            "Rows written",
            table_name=self.name,
            rows_added=self._count() - count_before,
        )

    def read(self) -> DataFrame:
        """Read all rows in parallel, partitioned by primary key range."""
        database = self.database
        bounds = (
            self._key_range(below=schemas.MIN_ISSUED_ID) or self._key_range() or (0, 0)
        )
        reader = database.spark.read.options(
            fetchsize=INSERT_BATCH_SIZE, preferTimestampNTZ=True
        )
        partition_args = self.key, *bounds, database.connections
        return reader.jdbc(
            database.url, self.name, *partition_args, properties=database.properties
        )

    def _insert_missing(self, df: DataFrame) -> None:
        database = self.database
        if self._key_range() is not None:
            df = df.join(
                get_existing_keys(self.read(), df, self.key), self.key, "left_anti"
            )
        writer = df.write.options(
            batchsize=INSERT_BATCH_SIZE, numPartitions=database.connections
        )
        writer.jdbc(database.url, self.name, "append", database.properties)

    def _column_definition(self, field: StructField) -> str:
        name = field.name
        is_rides_table = self.schema == schemas.RIDES
        required = (
            name == self.key or is_rides_table and name not in schemas.OPTIONAL_COLUMNS
        )
        max_length = schemas.MAX_TEXT_LENGTHS.get(name) if is_rides_table else None
        if field.dataType != schemas.TEXT:
            sql_type = field.dataType.simpleString().removesuffix("_ntz")
        elif self.database.url.startswith("jdbc:derby:"):
            # Derby counts UTF-16 code units, and accepts Spark's null strings only in CLOB columns.
            sql_type = (
                f"VARCHAR({2 * max_length})" if max_length and required else "CLOB"
            )
        else:
            sql_type = f"VARCHAR({max_length})" if max_length else "TEXT"
        return f'"{name}" {sql_type}{" NOT NULL" if required else ""}'

    def _first_row(self, sql: str, num_columns: int) -> tuple:
        with self.database.statement() as statement:
            result_set = statement.executeQuery(sql)
            result_set.next()
            return tuple(
                result_set.getObject(index + 1) for index in range(num_columns)
            )

    def _count(self) -> int:
        return self._first_row(f"SELECT COUNT(*) FROM {self.name}", 1)[0]

    def _key_range(self, below: int | None = None) -> tuple[int, int] | None:
        sql = f'SELECT MIN("{self.key}"), MAX("{self.key}") FROM {self.name}'
        bounds = self._first_row(
            f'{sql} WHERE "{self.key}" < {below}' if below else sql, 2
        )
        return None if bounds[0] is None else bounds


class RideDatabase:
    """The rider, driver and ride tables at a JDBC ``url``.

    ``max_connections`` limits the number of concurrent connections. ``prefix``, such as
    ``"fleet."``, is prepended to each table name.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        prefix: str = "",
        properties: dict[str, str] | None = None,
        max_connections: int = 8,
    ):
        self.spark, self.url = spark, url
        self.properties = properties or {}
        self.connections = max_connections
        self.riders = DatabaseTable(self, f"{prefix}riders", schemas.RIDERS)
        self.drivers = DatabaseTable(self, f"{prefix}drivers", schemas.DRIVERS)
        self.rides = DatabaseTable(self, f"{prefix}rides", schemas.RIDES)
        self.tables = self.riders, self.drivers, self.rides

    def is_available(self) -> bool:
        """Return whether the database is reachable and all three tables exist."""
        return all(table.is_available() for table in self.tables)

    def write(self, riders: DataFrame, drivers: DataFrame, rides: DataFrame) -> None:
        """Create any missing tables, then append new riders, drivers and rides in that order."""
        for table in self.tables:
            table.create()
        for table, df in zip(self.tables, (riders, drivers, rides)):
            table.append(df)

    def read_rides(
        self,
        city: str | None = None,
        days: int | None = None,
        as_of: datetime | None = None,
    ) -> DataFrame:
        """Read rides, optionally filtered by city and lookback window.

        The filters are pushed down with values escaped by Spark. Spark then reapplies them exactly,
        since a database may ignore case and trailing spaces or assume a time zone.
        """
        rides = self.rides.read()
        if city not in ALL_CITIES_VALUES:
            exact_match = F.col("city").cast("binary") == F.lit(city).cast("binary")
            rides = rides.filter(F.col("city").between(city, city) & exact_match)
        if days is not None:
            start = timestamp_literal(lookback_start(days, as_of))
            rides = filter_recent(rides, days + 1, as_of)
            rides = rides.filter(seconds_between(start, F.col("request_ts")) >= 0)
        return rides

    @contextmanager
    def statement(self) -> Iterator[JavaObject]:
        """Yield a JDBC statement on a dedicated connection that is closed on exit."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self.properties)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield connection.createStatement()
        finally:
            connection.close()


def get_configured_database(spark: SparkSession) -> RideDatabase | None:
    """Return the database configured by ``spark.kerbflow.jdbc.url``, or None if it is unset."""
    url = spark.conf.get(JDBC_URL_CONF, None)
    return RideDatabase(spark, url) if url else None


@contextmanager
def session_database(spark: SparkSession) -> Iterator[RideDatabase]:
    """Yield the session's configured database.

    If none is configured, a local session falls back to a new embedded Derby database in a scratch
    folder, which is shut down on exit. It needs no server, but is visible only to this process, so
    it cannot be used on a cluster.
    """
    if database := get_configured_database(spark):
        yield database
        return
    scheme, _, folder = qualify_path(
        spark, create_scratch_folder(spark, "derby")
    ).partition(":")
    if not is_local(spark) or scheme != "file":
        raise RuntimeError(
            f"set {JDBC_URL_CONF} to a database that all executors can reach"
        )
    java = spark._jvm.java
    # Prevent Derby from writing a log file to the working directory.
    java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:{folder}/rides"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield RideDatabase(spark, url)
    finally:
        # Derby raises an exception even on a successful shutdown.
        with suppress(Py4JJavaError):
            java.sql.DriverManager.getConnection(f"{url};shutdown=true")
