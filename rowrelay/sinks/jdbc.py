"""JDBC sink for replica tables. Uses standard SQL to support both PostgreSQL and SQL Server.

Executors load a batch into staging tables in parallel. A single transaction then applies it to the target and records
the batch id, making commits atomic and idempotent. Row values are never interpolated into SQL.

Existing rows are updated in place and inserts set only the row image's columns, so child rows, defaults and generated
columns behave as they would with row-by-row statements. All key changes in a batch run as one `UPDATE`; to swap keys
under a unique constraint, PostgreSQL requires that constraint to be `DEFERRABLE`.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from rowrelay.functions.changes import CREATE, DELETE, UPDATE
from rowrelay.operators.actions import ACTION, ORIGIN
from rowrelay.sinks.keyed_table import Rewrite
from rowrelay.storage import stage

COMMITS_TABLE = "rowrelay_commits"

# Statement types for staged actions. These are integers because not every database can compare its default text type.
_DELETE, _UPDATE, _MOVE, _INSERT = range(4)


@dataclass(frozen=True)
class Database:
    """A JDBC URL, its connection `properties` such as user and password, and a limit on parallel connections."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8


def quote_name(*parts: str | None) -> str:
    """Quote an optionally qualified SQL identifier, preserving case and special characters."""
    return ".".join(
        '"' + part.replace('"', '""') + '"' for part in parts if part is not None
    )


class JdbcTable:
    """An existing SQL table with the same `edit` and `append` interface as the Parquet tables."""

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        table: str,
        keys: Sequence[str] = ("id",),
        db_schema: str | None = None,
    ):
        self.spark = spark
        self.database = database
        self.keys = keys
        self.db_schema = db_schema
        self.name = quote_name(db_schema, table)
        self._commits = quote_name(db_schema, COMMITS_TABLE)

    @cached_property
    def schema(self) -> StructType:
        """The table's Spark schema."""
        return self._query(self.name).schema

    def read(self) -> DataFrame:
        """Read the full table, using parallel range-partitioned reads if the first key column is an integer."""
        if not self.keys or not isinstance(
            self.schema[self.keys[0]].dataType, IntegralType
        ):
            return self._query(self.name)
        key = quote_name(self.keys[0])
        low, high = self._query(
            f'(SELECT MIN({key}) AS "low", MAX({key}) AS "high" FROM {self.name}) bounds'
        ).first()
        partitioning = {
            "lowerBound": low or 0,
            "upperBound": high or 0,
            "numPartitions": self.database.connections,
        }
        return self._query(self.name, column=key, **partitioning)

    def last_batch(self) -> int | None:
        """Return the id of the last committed batch, or None if there is none."""
        with self._connection() as connection:
            self._ensure_commits_table(connection)
            statement = connection.prepareStatement(
                f"SELECT MAX(batch_id) FROM {self._commits} WHERE target = ?"
            )
            statement.setString(1, self.name)
            return _fetch_scalar(statement.executeQuery())

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Insert a batch of flat rows unless the batch is already committed."""
        if not self._has(batch_id):
            with self._staged(df) as staging_table:
                self._commit(batch_id, [self._insert(df.columns, staging_table)])

    def edit(self, batch_id: int, keys: DataFrame, plan_actions: Rewrite) -> None:
        """Commit the `row_actions` that `plan_actions` builds from the `keys` found in the table. Reads only keys."""
        if self._has(batch_id):
            return
        (key,), actions = self.keys, plan_actions(self._held(keys))
        statement_type = (
            F.when(F.col(ACTION) == DELETE, _DELETE)
            .when(F.col(ACTION) == CREATE, _INSERT)
            .when((F.col(ACTION) == UPDATE) & (F.col(key) == F.col(ORIGIN)), _UPDATE)
            .otherwise(_MOVE)
        )
        with self._staged(
            actions.withColumn(ACTION, statement_type), indexed=ORIGIN
        ) as staging_table:
            self._commit(
                batch_id,
                self._statements(actions.drop(ACTION, ORIGIN).columns, staging_table),
            )

    def _query(self, source: str, **partitioning: object) -> DataFrame:
        properties = {"fetchsize": "10000", **self.database.properties}
        return self.spark.read.jdbc(
            self.database.url, source, properties=properties, **partitioning
        )

    def _held(self, keys: DataFrame) -> DataFrame:
        partition_column = F.pmod(
            F.hash(*self.keys), F.lit(self.database.connections)
        ).alias("rowrelay_slot")
        with self._staged(
            keys.select(*self.keys).distinct().select("*", partition_column)
        ) as staging_table:
            join_condition = " AND ".join(
                f"k.{quote_name(key)} = t.{quote_name(key)}" for key in self.keys
            )
            query = f"(SELECT k.* FROM {staging_table} k WHERE EXISTS (SELECT 1 FROM {self.name} t WHERE {join_condition})) held"
            predicates = [
                f'"rowrelay_slot" = {partition_id}'
                for partition_id in range(self.database.connections)
            ]
            return stage(self._query(query, predicates=predicates).select(*self.keys))

    def _statements(self, columns: Sequence[str], staging_table: str) -> list[str]:
        """Build the batch's DML. Rows are matched on their pre-batch keys, so key changes and inserts run last."""
        key = f"{self.name}.{quote_name(self.keys[0])}"
        action = quote_name(ACTION)
        origin = quote_name(ORIGIN)

        def build_where(statement_type: int) -> str:
            return f"WHERE {key} IN (SELECT s.{origin} FROM {staging_table} s WHERE s.{action} = {statement_type})"

        def build_update(
            update_columns: Sequence[str], statement_type: int
        ) -> list[str]:
            lookup_clause = f"FROM {staging_table} s WHERE s.{origin} = {key}"
            assignments = (
                f"{name} = (SELECT s.{name} {lookup_clause})"
                for name in map(quote_name, update_columns)
            )
            return (
                [
                    f"UPDATE {self.name} SET {', '.join(assignments)} {build_where(statement_type)}"
                ]
                if update_columns
                else []
            )

        return [
            f"DELETE FROM {self.name} {build_where(_DELETE)}",
            *build_update([name for name in columns if name not in self.keys], _UPDATE),
            *build_update(columns, _MOVE),
            f"{self._insert(columns, staging_table)} WHERE {action} = {_INSERT}",
        ]

    def _has(self, batch_id: int) -> bool:
        last_batch_id = self.last_batch()
        return last_batch_id is not None and last_batch_id >= batch_id

    def _insert(self, columns: Sequence[str], staging_table: str) -> str:
        column_list = ", ".join(map(quote_name, columns))
        return f"INSERT INTO {self.name} ({column_list}) SELECT {column_list} FROM {staging_table}"

    @contextmanager
    def _staged(self, df: DataFrame, indexed: str | None = None) -> Iterator[str]:
        """Load `df` into a uniquely named staging table, yield its name and drop it on exit.

        A task retried after committing loads its rows twice. The row count check detects these duplicates.
        """
        staging_table = quote_name(self.db_schema, f"rowrelay_stage_{uuid.uuid4().hex}")
        observation = Observation()
        # Replace the `VARCHAR(n)` metadata added by JDBC reads so the staging table uses the database's default types.
        staging_df = df.select(
            *(
                F.col(column).alias(column, metadata={"staged": True})
                for column in df.columns
            )
        )
        properties = dict(self.database.properties)
        staging_df.limit(0).write.jdbc(
            self.database.url, staging_table, properties=properties
        )
        try:
            repartitioned_df = staging_df.repartition(
                self.database.connections
            ).observe(observation, F.count("*").alias("rows"))
            repartitioned_df.write.jdbc(
                self.database.url, staging_table, "append", properties
            )
            with self._connection() as connection:
                loaded_count = _fetch_scalar(
                    connection.createStatement().executeQuery(
                        f"SELECT COUNT(*) FROM {staging_table}"
                    )
                )
                if indexed:
                    index_definition = f"rowrelay_index_{uuid.uuid4().hex} ON {staging_table} ({quote_name(indexed)})"
                    connection.createStatement().executeUpdate(
                        f"CREATE INDEX {index_definition}"
                    )
            if loaded_count != observation.get["rows"]:
                raise RuntimeError(
                    f"staged {loaded_count} rows in place of {observation.get['rows']}; run the batch again"
                )
            yield staging_table
        finally:
            with self._connection() as connection:
                connection.createStatement().executeUpdate(
                    f"DROP TABLE {staging_table}"
                )

    def _commit(self, batch_id: int, statements: Sequence[str]) -> None:
        """Record and apply a batch in one transaction. The commits table's primary key prevents duplicate commits."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                insert_statement = connection.prepareStatement(
                    f"INSERT INTO {self._commits} (target, batch_id) VALUES (?, ?)"
                )
                insert_statement.setString(1, self.name)
                insert_statement.setLong(2, batch_id)
                insert_statement.executeUpdate()
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _ensure_commits_table(self, connection) -> None:
        """Create the commits table if missing. Routes targeting the same schema share it and may race to create it."""
        if self._has_commits_table(connection):
            return
        columns_ddl = "target VARCHAR(400) NOT NULL, batch_id BIGINT NOT NULL, PRIMARY KEY (target, batch_id)"
        try:
            connection.createStatement().executeUpdate(
                f"CREATE TABLE {self._commits} ({columns_ddl})"
            )
        except Py4JJavaError:
            if not self._has_commits_table(connection):
                raise

    def _has_commits_table(self, connection) -> bool:
        schema = self.db_schema or connection.getSchema()
        with closing(
            connection.getMetaData().getTables(None, schema, COMMITS_TABLE, None)
        ) as result_set:
            return result_set.next()

    def _connection(self):
        """Open a connection in Spark's JVM. Resolving `schema` first makes Spark register the JDBC driver."""
        missing_keys = set(self.keys) - set(self.schema.names)
        if missing_keys:
            raise ValueError(
                f"{self.name} lacks the key columns {sorted(missing_keys)}"
            )
        properties = self.spark._jvm.java.util.Properties()
        for name, value in self.database.properties.items():
            properties.setProperty(name, value)
        return closing(
            self.spark._jvm.java.sql.DriverManager.getConnection(
                self.database.url, properties
            )
        )


def _fetch_scalar(result_set):
    with closing(result_set):
        result_set.next()
        return result_set.getObject(1)
