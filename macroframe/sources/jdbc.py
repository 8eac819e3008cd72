"""Parallel JDBC reads and writes for the three daily tables and the business cycles table."""

import logging
import threading
import uuid
from contextlib import closing
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from macroframe.schemas import DAILY_TABLES, DAY_KEY, NUMBERED_CYCLES_SCHEMA
from macroframe.session import is_local_session
from macroframe.sources.scratch import materialize

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.macroframe.jdbc."
WRITE_ATTEMPTS = 3
ROWS_PER_BATCH = "10000"

# Connections that look up, create and drop tables concurrently can deadlock on the database's catalog.
_catalog_lock = threading.Lock()


@dataclass(frozen=True)
class Database:
    """Connection settings. ``properties`` takes ``user``, ``password`` and any other JDBC option."""

    url: str
    properties: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8


def default_database(spark: SparkSession) -> Database:
    """Return the database configured by ``spark.macroframe.jdbc.url``, ``.user``, ``.password`` and so on.

    If no URL is set, a local session falls back to a temporary in-memory Derby database for trial runs.
    """
    settings = {
        name.removeprefix(SETTINGS_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(SETTINGS_PREFIX)
    }
    if "url" in settings:
        return Database(settings.pop("url"), settings)
    if not is_local_session(spark):
        raise ValueError(
            f"executors cannot reach an embedded database; set {SETTINGS_PREFIX}url"
        )
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return Database(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")


class DatabaseTable:
    """A JDBC table whose primary key begins with ``area_id``.

    Spark tasks cannot share a transaction, so they write to a staging table that is then applied in one commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        name: str,
        schema: StructType,
        key: list[str],
    ):
        self._spark = spark
        self._database = database
        self._name = name
        self._schema = schema
        self.key = key

    def create(self) -> "DatabaseTable":
        """Create the table if it does not exist. Spark's own ``CREATE TABLE`` cannot declare a primary key."""
        jvm_sql = self._spark._jvm.org.apache.spark.sql
        dialect = jvm_sql.jdbc.JdbcDialects.get(self._database.url)
        columns = []
        for column in self._schema:
            spark_type = self._spark._jsparkSession.parseDataType(
                column.dataType.json()
            )
            jdbc_type = jvm_sql.execution.datasources.jdbc.JdbcUtils.getJdbcType(
                spark_type, dialect
            )
            constraint = " NOT NULL" if column.name in self.key else ""
            columns.append(
                f"{column.name} {jdbc_type.databaseTypeDefinition()}{constraint}"
            )
        with _catalog_lock, closing(self._connect()) as connection:
            metadata = connection.getMetaData()
            name = (
                self._name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else self._name
            )
            exists = metadata.getTables(
                connection.getCatalog(), connection.getSchema(), name, None
            ).next()
        if not exists:
            self._commit(
                [
                    f"CREATE TABLE {name} ({', '.join(columns)}, PRIMARY KEY ({', '.join(self.key)}))"
                ]
            )
        return self

    def read(self) -> DataFrame:
        """Read the table partitioned by ``area_id`` range, so that each query can use the primary key index.

        Predicate pushdown is disabled for tables with string columns, as some databases cannot compare their text type.
        """
        bounds_query = (
            f"SELECT MIN(area_id) AS lowest, MAX(area_id) AS highest FROM {self._name}"
        )
        lower_bound, upper_bound = self._load(query=bounds_query).first()
        df = self._load(
            dbtable=self._name,
            partitionColumn="area_id",
            lowerBound=lower_bound or 0,
            upperBound=upper_bound or 0,
            numPartitions=self._database.connections,
            pushDownPredicate=all(
                column.dataType != StringType() for column in self._schema
            ),
        )
        return df.toDF(*(name.lower() for name in df.columns))

    def insert_missing(self, df: DataFrame) -> None:
        """Insert the rows whose primary key is not already in the table."""
        self._apply(df.join(self.read().select(self.key), self.key, "left_anti"))

    def upsert(self, df: DataFrame) -> None:
        """Upsert rows by primary key. Only new or changed rows are written."""
        key_condition = " AND ".join(
            f"staged.{name} = {self._name}.{name}" for name in self.key
        )
        delete_sql = f"DELETE FROM {self._name} WHERE EXISTS (SELECT 1 FROM {{staging}} staged WHERE {key_condition})"
        self._apply(df.select(self._schema.names).subtract(self.read()), delete_sql)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table's contents with ``df``."""
        self._apply(df, f"DELETE FROM {self._name}")

    def _apply(self, df: DataFrame, *delete_statements: str) -> None:
        df = materialize(df.select(self._schema.names))
        staging_name = f"{self._name}_{uuid.uuid4().hex[:8]}"
        staging = DatabaseTable(
            self._spark, self._database, staging_name, self._schema, self.key
        ).create()
        try:
            staging._fill(df)
            columns = ", ".join(self._schema.names)
            insert_sql = f"INSERT INTO {self._name} ({columns}) SELECT {columns} FROM {staging_name}"
            self._commit(
                [
                    *(sql.format(staging=staging_name) for sql in delete_statements),
                    insert_sql,
                ]
            )
        finally:
            self._commit([f"DROP TABLE {staging_name}"])

    def _fill(self, df: DataFrame) -> None:
        """Append ``df`` with one transaction per task. If an executor is lost just after committing, the retried
        task fails with a primary key violation, so the next attempt skips the rows already written.
        """
        for attempt in range(1, WRITE_ATTEMPTS + 1):
            sorted_df = df.repartition(
                self._database.connections, "area_id"
            ).sortWithinPartitions(self.key)
            try:
                sorted_df.write.format("jdbc").options(**self._options()).save(
                    mode="append", dbtable=self._name
                )
                return
            except (Py4JJavaError, PySparkException):
                if attempt == WRITE_ATTEMPTS:
                    raise
                log.warning(
                    "attempt %d to write %s failed; trying again", attempt, self._name
                )
                df = df.join(self.read().select(self.key), self.key, "left_anti")

    def _commit(self, statements: list[str]) -> None:
        with _catalog_lock, closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                for sql in statements:
                    connection.createStatement().executeUpdate(sql)
                connection.commit()
            finally:
                connection.rollback()

    def _options(self) -> dict[str, str]:
        batch_options = {"batchsize": ROWS_PER_BATCH, "fetchsize": ROWS_PER_BATCH}
        return {"url": self._database.url, **batch_options, **self._database.properties}

    def _load(self, **read_options) -> DataFrame:
        return (
            self._spark.read.format("jdbc")
            .options(**self._options(), **read_options)
            .load()
        )

    def _connect(self):
        properties = self._spark._jvm.java.util.Properties()
        for name, value in self._database.properties.items():
            properties.setProperty(name, value)
        return self._spark._jvm.java.sql.DriverManager.getConnection(
            self._database.url, properties
        )


def database_tables(
    spark: SparkSession, database: Database
) -> dict[str, DatabaseTable]:
    """Return the three daily tables and the numbered business cycles table, keyed by name."""
    table_specs = {table.name: (table.schema, DAY_KEY) for table in DAILY_TABLES}
    table_specs["business_cycles"] = NUMBERED_CYCLES_SCHEMA, ["area_id", "cycle_no"]
    return {
        name: DatabaseTable(spark, database, name, StructType.fromDDL(schema), key)
        for name, (schema, key) in table_specs.items()
    }
