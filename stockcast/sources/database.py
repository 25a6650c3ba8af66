"""JDBC access to ledger and stock tables in a relational database."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from stockcast.sources.paths import (
    StorePath,
    materialize,
    is_local_mode,
    create_scratch_folder,
)
from stockcast.sources.tables import CommitMetadata, Table

STAGING_ATTEMPTS = 3


@dataclass(frozen=True)
class DatabaseTable:
    """A JDBC table accessed over at most ``connections`` concurrent connections.

    Writes are atomic: tasks write to a staging table, and a single transaction then applies the change.
    A missing table is created from the schema of the first DataFrame written.

    Attributes:
        url: The JDBC URL.
        name: The table name as used in the database's SQL.
        key: A non-null integer column used to range-partition reads.
        unique: Whether the key is unique. If so, it becomes the primary key of a newly created table.
        connections: The maximum number of concurrent read or write tasks.
        properties: Options for Spark's JDBC source, for example ``user`` and ``password``.
    """

    url: str
    name: str
    key: str = "seq"
    unique: bool = True
    connections: int = 8
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def append(self, rows: DataFrame) -> None:
        """Insert rows. With a unique key, existing keys are skipped, which makes the append idempotent."""
        self._create(rows)
        if self.unique:
            min_key = rows.agg(F.min(self.key)).first()[0]
            existing_keys_df = self.scan(rows.sparkSession, [self.key]).filter(
                col(self.key) >= min_key
            )
            rows = rows.join(existing_keys_df, self.key, "left_anti")
        with self._staged(rows) as insert_sql:
            self._transact(rows.sparkSession, insert_sql)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table's contents with ``rows``, preserving its name and schema."""
        self._create(rows)
        with self._staged(rows) as insert_sql:
            self._transact(rows.sparkSession, f"DELETE FROM {self.name}", insert_sql)

    def scan(
        self,
        spark: SparkSession,
        columns: Sequence[str] | None = None,
        newest_only: bool = False,
    ) -> DataFrame:
        """Read the current key range in parallel partitions, or only the maximum key's rows if ``newest_only``."""
        quoted_key = self._quoted(spark, self.key)
        lower_bound, upper_bound = self._ask(
            spark,
            f"SELECT MIN({quoted_key}) AS lowest, MAX({quoted_key}) AS highest FROM {self.name}",
        )
        lower_bound = (upper_bound if newest_only else lower_bound) or 0
        upper_bound = upper_bound or 0
        options = {"fetchsize": "10000", **self.properties}
        df = spark.read.jdbc(
            self.url,
            self.name,
            self.key,
            lower_bound,
            upper_bound,
            self.connections,
            properties=options,
        )
        return df.filter(col(self.key).between(lower_bound, upper_bound)).select(
            *(columns or df.columns)
        )

    def _create(self, rows: DataFrame) -> None:
        spark = rows.sparkSession
        with self._connection(spark) as connection:
            options = self._jvm_options(spark)
            if _get_jdbc_class(spark, "JdbcUtils").tableExists(connection, options):
                return
        non_null_key_df = rows.withColumn(self.key, coalesce(self.key, lit(0)))
        non_null_key_df.limit(0).write.jdbc(
            self.url, self.name, properties=dict(self.properties)
        )
        if self.unique:
            self._transact(
                spark,
                f"ALTER TABLE {self.name} ADD PRIMARY KEY ({self._quoted(spark, self.key)})",
            )

    @contextmanager
    def _staged(self, rows: DataFrame) -> Iterator[str]:
        """Write rows to a temporary staging table and yield the SQL that inserts them into the target table.

        A task lost right after its commit writes duplicates on retry. A row count check detects this and restarts
        staging.
        """
        spark, rows = rows.sparkSession, materialize(rows, "staged")
        columns = ", ".join(self._quoted(spark, name) for name in rows.columns)
        options = {
            "batchsize": "10000",
            "numPartitions": str(self.connections),
            **self.properties,
        }
        for _ in range(STAGING_ATTEMPTS):
            staging_table = f"staging_{uuid.uuid4().hex[:20]}"
            rows.limit(0).write.jdbc(self.url, staging_table, properties=options)
            try:
                rows.write.jdbc(
                    self.url, staging_table, mode="append", properties=options
                )
                if (
                    self._ask(spark, f"SELECT COUNT(*) AS staged FROM {staging_table}")[
                        0
                    ]
                    == rows.count()
                ):
                    yield f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {staging_table}"
                    return
            finally:
                self._transact(spark, f"DROP TABLE {staging_table}")
        raise RuntimeError(
            f"the rows for {self.name} were staged with repeats {STAGING_ATTEMPTS} times"
        )

    def _ask(self, spark: SparkSession, query: str) -> Row:
        return spark.read.jdbc(
            self.url, f"({query}) answer", properties=dict(self.properties)
        ).first()

    def _transact(self, spark: SparkSession, *statements: str) -> None:
        with self._connection(spark) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            finally:
                connection.rollback()

    def _connection(self, spark: SparkSession) -> closing:
        """Open a connection with the same connection factory as Spark's JDBC source."""
        return closing(
            self._dialect(spark)
            .createConnectionFactory(self._jvm_options(spark))
            .apply(-1)
        )

    def _jvm_options(self, spark: SparkSession):
        options = spark._jvm.PythonUtils.toScalaMap(
            {**self.properties, "url": self.url, "dbtable": self.name}
        )
        return _get_jdbc_class(spark, "JdbcOptionsInWrite")(options)

    def _dialect(self, spark: SparkSession):
        return getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.url
        )

    def _quoted(self, spark: SparkSession, column: str) -> str:
        return self._dialect(spark).quoteIdentifier(column)


class JdbcWarehouseTable(Table):
    """A warehouse table backed by a database. Commit metadata is written to ``path`` after each data change.

    A load interrupted between the two writes reprocesses its export on the next run, which is then a no-op.
    """

    def __init__(
        self, path: StorePath, schema: StructType, rows: DatabaseTable
    ) -> None:
        super().__init__(path, schema)
        self._rows = rows

    def read(self) -> DataFrame:
        return self._rows.scan(self.spark, self.schema.names)

    def latest(self) -> DataFrame:
        return self._rows.scan(self.spark, self.schema.names, newest_only=True)

    def append(self, rows: DataFrame, notes: CommitMetadata | None = None) -> None:
        self._rows.append(rows.select(*self.schema.names))
        self._publish(notes)

    def replace(self, rows: DataFrame, notes: CommitMetadata | None = None) -> None:
        self._rows.replace(rows.select(*self.schema.names))
        self._publish(notes, rewrites=self.commit.rewrites + 1)


def _get_jdbc_class(spark: SparkSession, class_name: str):
    return getattr(
        spark._jvm, f"org.apache.spark.sql.execution.datasources.jdbc.{class_name}"
    )


def create_embedded_database(spark: SparkSession) -> str:
    """Return the URL of a new Derby database in scratch space, for running the JDBC path without a server.

    Only this process can open the database, so it requires local mode.
    """
    if not is_local_mode(spark):
        raise RuntimeError(
            "executors cannot reach an embedded database; pass the address of a shared one"
        )
    folder = create_scratch_folder(spark, "derby")
    java_system = getattr(spark._jvm, "java.lang.System")
    if java_system.getProperty("derby.stream.error.file") is None:
        java_system.setProperty(
            "derby.stream.error.file", (folder / "derby.log").absolute
        )
    return f"jdbc:derby:{(folder / 'ledgers').absolute};create=true"


def resolve_jdbc_url(spark: SparkSession) -> str:
    """Return ``spark.stockcast.jdbc.url`` if set, otherwise the URL of a new embedded database."""
    return spark.conf.get("spark.stockcast.jdbc.url", None) or create_embedded_database(
        spark
    )
