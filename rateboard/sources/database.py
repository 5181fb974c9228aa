"""JDBC access to keyed tables in a relational database.

Database collations may ignore case or trailing spaces, so each table uses a surrogate primary key,
`row_key`: a byte-exact hash of the key columns. The hash is uniformly distributed, so the index can
also be split into any number of equal ranges for parallel reads and writes.
"""

from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field, replace
from itertools import pairwise
from urllib.parse import urlsplit
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, conv, left, lit, sha2, to_json
from pyspark.sql.functions import col

from rateboard.operators.keyed import anti_join
from rateboard.session import materialize, is_local_mode, new_work_path
from rateboard.sources.literals import column_types

URL_SETTING = "spark.rateboard.database.url"

ROW_KEY = "row_key"
FETCH_SIZE = 10_000
MAX_WRITE_ATTEMPTS = 3
# Range partitioning uses the first eight hexadecimal digits of the key.
KEY_PREFIXES = 16**8


@dataclass(frozen=True)
class DatabaseTable:
    """A database table definition. The `key` and `required` columns are NOT NULL."""

    name: str
    schema: str
    key: tuple[str, ...]
    required: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [name for name, _ in column_types(self.schema)]

    def keyed(self, df: DataFrame) -> DataFrame:
        """Select the computed `row_key` followed by this table's columns."""
        key_hash = sha2(to_json(array(*self.key)), 256)
        return df.select(key_hash.alias(ROW_KEY), *self.columns)


@dataclass(frozen=True)
class Database:
    """A JDBC database client. `properties` holds connection properties, such as the user.

    Reads and writes use `connections` tasks (by default one per cluster core) and transfer
    `fetch_size` rows per batch.
    """

    spark: SparkSession
    url: str = field(repr=False)
    connections: int | None = None
    fetch_size: int = FETCH_SIZE
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def create_if_absent(self, table: DatabaseTable) -> None:
        try:
            self._execute(f"SELECT 1 FROM {table.name} WHERE 1 = 0")
        except Py4JJavaError:
            self._execute(self._definition(table))

    def read(self, table: DatabaseTable) -> DataFrame:
        """Read a table, including `row_key`, with one key range per connection."""
        key = self._quoted(ROW_KEY)
        num_partitions = self._tasks()
        bounds = [
            f"{KEY_PREFIXES * i // num_partitions:08x}" for i in range(num_partitions)
        ]
        predicates = [
            f"{key} >= '{low}' AND {key} < '{high}'"
            for low, high in pairwise([*bounds, "g"])
        ]
        df = self.spark.read.jdbc(
            self.url, table.name, predicates=predicates, properties=self._options()
        )
        types = ((ROW_KEY, "string"), *column_types(table.schema))
        return df.select(
            *(col(name).cast(dtype).alias(name, metadata={}) for name, dtype in types)
        )

    def insert_missing(self, table: DatabaseTable, df: DataFrame) -> None:
        """Insert the rows whose `row_key` is not already in the table.

        Each connection inserts its key range in one transaction. A task that reruns after its
        commit fails with a primary key violation; the missing rows are then recomputed and retried.
        """
        prefix = conv(left(ROW_KEY, lit(8)), 16, 10).cast("long")
        partition_id = (prefix * self._tasks() / KEY_PREFIXES).cast("int")
        for attempts_left in reversed(range(MAX_WRITE_ATTEMPTS)):
            # Materialize first to avoid reading the table while inserting into it.
            df = materialize(anti_join(df, self.read(table), [ROW_KEY]))
            sorted_df = df.repartitionById(
                self._tasks(), partition_id
            ).sortWithinPartitions(ROW_KEY)
            try:
                sorted_df.write.jdbc(self.url, table.name, "append", self._options())
                return
            except Py4JJavaError:
                if not attempts_left:
                    raise

    def exchange(
        self, table: DatabaseTable, deletes: DataFrame, inserts: DataFrame
    ) -> None:
        """Delete the rows matching the keys in `deletes` and add `inserts`, in one transaction."""
        key = self._quoted(ROW_KEY)
        with self._staged(table, deletes) as staged_deletes, self._staged(
            table, inserts
        ) as staged_inserts:
            self._execute(
                f"DELETE FROM {table.name} WHERE {key} IN (SELECT {key} FROM {staged_deletes.name})",
                f"INSERT INTO {table.name} SELECT * FROM {staged_inserts.name}",
            )

    @contextmanager
    def _staged(self, table: DatabaseTable, df: DataFrame) -> Iterator[DatabaseTable]:
        """Load `df` in parallel into a staging table that is dropped on exit."""
        staging_table = replace(table, name=f"stage_{uuid4().hex}")
        self._execute(self._definition(staging_table))
        try:
            self.insert_missing(staging_table, df)
            yield staging_table
        finally:
            self._execute(f"DROP TABLE {staging_table.name}")

    def _definition(self, table: DatabaseTable) -> str:
        text_type = "CLOB" if self.url.startswith("jdbc:derby:") else "TEXT"
        columns = [f"{self._quoted(ROW_KEY)} VARCHAR(64) NOT NULL PRIMARY KEY"]
        for name, dtype in column_types(table.schema):
            constraint = " NOT NULL" if name in table.key + table.required else ""
            columns.append(
                f"{self._quoted(name)} {text_type if dtype == 'string' else dtype}{constraint}"
            )
        return f"CREATE TABLE {table.name} ({', '.join(columns)})"

    def _execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            except Py4JJavaError:
                connection.rollback()
                raise

    def _quoted(self, column: str) -> str:
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return dialect.quoteIdentifier(column)

    def _tasks(self) -> int:
        return self.connections or self.spark.sparkContext.defaultParallelism

    def _options(self) -> dict[str, str]:
        return dict.fromkeys(("fetchsize", "batchsize"), str(self.fetch_size)) | {
            **self.properties
        }


def get_database_url(spark: SparkSession) -> str:
    """Return the configured JDBC URL, falling back to a new embedded Derby database in local mode.

    An embedded database is only visible to the driver process, so a cluster requires the setting.
    """
    url = spark.conf.get(URL_SETTING, None)
    if url:
        return url
    if not is_local_mode(spark):
        raise ValueError(
            f"set {URL_SETTING} to a database that all executors can reach"
        )
    # Prevent Derby from writing its log to the current directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    folder_uri = urlsplit(new_work_path(spark, "database"))
    storage_type = "directory" if folder_uri.scheme in ("", "file") else "memory"
    return f"jdbc:derby:{storage_type}:{folder_uri.path};create=true"
