"""The operational database: catalog reads over JDBC, per-row statements and keyed updates.

Reads go through Spark's JDBC source. A plain ``query`` read is one task; given a numeric
partition column and its bounds, the query is wrapped as a derived table and read in
``num_partitions`` ranges in parallel (Spark rejects partitioning options together with
``query``).

Writes go through DB-API connections opened on the executors by a caller's factory.
``apply_statement`` runs one statement per row in one transaction. A retried task rolls back what
it did before, unless its connection was lost during the commit itself.
``keyed_update`` is all or nothing: partitions load a staging table, then a single
set-based ``UPDATE ... FROM`` applies it in one transaction on the driver, and drops it.
"""

from __future__ import annotations

import re
import sys
import uuid
from collections.abc import Callable, Iterator, Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fleetsync.operators.distribute import materialize
from fleetsync.operators.merge import last_write_wins

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A zero-argument callable returning a DB-API 2.0 connection.
ConnectionFactory = Callable[[], object]

# The catalog as each sync job extracts it: services joined to their application and type,
# keeping rows whose three names are present. Rows come in no particular order; a job that
# needs one sorts the frame.
CATALOG_QUERY_STATUS = """
SELECT a.application AS application, a.id AS application_id, s.id AS service_id,
       s.service_name AS service_name, t.service_type AS service_type,
       t.id AS service_type_id
FROM services s
JOIN applications a ON s.application = a.id
JOIN service_types t ON s.service_type = t.id
WHERE a.application IS NOT NULL AND t.service_type IS NOT NULL AND s.service_name IS NOT NULL
""".strip()

CATALOG_QUERY_LANGUAGES = """
SELECT a.application AS application, a.id AS application_id, s.service_name AS service_name,
       t.service_type AS service_type, t.id AS service_type_id
FROM services s
JOIN applications a ON s.application = a.id
JOIN service_types t ON s.service_type = t.id
WHERE a.application IS NOT NULL AND t.service_type IS NOT NULL AND s.service_name IS NOT NULL
""".strip()

ENVIRONMENTS_QUERY = "SELECT env_pos, environment FROM environments WHERE environment IS NOT NULL"

_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _ident(name: str) -> str:
    if not _IDENTIFIER.match(name):
        raise ValueError(f"not a plain SQL identifier: {name!r}")
    return name


def read_query(spark: SparkSession, url: str, query: str, properties: dict | None = None,
               partition_column: str | None = None, lower_bound: int | None = None,
               upper_bound: int | None = None, num_partitions: int | None = None,
               fetch_size: int = 10_000) -> DataFrame:
    """The rows of ``query`` on the database at ``url``, read in parallel when partitioned.

    With ``partition_column`` (numeric, e.g. a service id) and its bounds, the query becomes
    ``(query) q`` and Spark reads ``num_partitions`` stripes of the column concurrently;
    rows outside the bounds still land in the first or last stripe.
    """
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", str(fetch_size))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is None:
        return reader.option("query", query).load()
    if lower_bound is None or upper_bound is None or not num_partitions:
        raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
    return (reader.option("dbtable", f"({query}) q")
            .option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions)).load())


def read_catalog(spark: SparkSession, url: str, properties: dict | None = None,
                 job: str = "status", num_partitions: int | None = None,
                 id_bounds: tuple[int, int] | None = None) -> DataFrame:
    """The catalog of one sync job, read with that job's query.

    The status catalog can be read in ``num_partitions`` stripes of ``service_id`` within
    ``id_bounds``; the language catalog carries no id and is read as one query.
    """
    if job == "status":
        if num_partitions and id_bounds:
            return read_query(spark, url, CATALOG_QUERY_STATUS, properties, "service_id",
                              id_bounds[0], id_bounds[1], num_partitions)
        return read_query(spark, url, CATALOG_QUERY_STATUS, properties)
    if job == "languages":
        return read_query(spark, url, CATALOG_QUERY_LANGUAGES, properties)
    raise ValueError(f"unknown job {job!r}; expected 'status' or 'languages'")


def read_environments(spark: SparkSession, url: str, properties: dict | None = None) -> DataFrame:
    return read_query(spark, url, ENVIRONMENTS_QUERY, properties)


def _executemany_partition(factory: ConnectionFactory, statement: str, columns: list[str],
                           batch_size: int):
    def run(rows: Iterator[Row]) -> None:
        conn = factory()
        try:
            cur = conn.cursor()
            batch = []
            for row in rows:
                batch.append({c: row[c] for c in columns})
                if len(batch) >= batch_size:
                    cur.executemany(statement, batch)
                    batch = []
            if batch:
                cur.executemany(statement, batch)
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            conn.close()
    return run


def load_rows(df: DataFrame, statement: str, connection_factory: ConnectionFactory,
              batch_size: int = 1_000) -> None:
    """Run ``statement`` per row of ``df`` on one connection per partition, each with its own commit.

    For tables that nobody reads yet, such as a staging table: a failed run may leave rows behind.
    """
    df.foreachPartition(_executemany_partition(connection_factory, statement, df.columns, batch_size))


def apply_statement(df: DataFrame, statement: str, connection_factory: ConnectionFactory,
                    batch_size: int = 1_000) -> None:
    """Run ``statement`` once per row of ``df``, with the row's columns as named parameters.

    Parameters use the placeholder style of the connection's driver (``:name`` for sqlite3,
    ``%(name)s`` for psycopg); columns the statement does not name are ignored. All rows change the
    database in one transaction, or none does: it commits once, after the last row. A transaction
    belongs to one connection, so ``df`` is computed in parallel first and then streamed through one
    task in batches of ``batch_size``.
    """
    rows = materialize(df, "statement_rows")
    load_rows(rows.coalesce(1), statement, connection_factory, batch_size)


def _placeholder(style: str, name: str) -> str:
    if style == "named":
        return f":{name}"
    if style == "pyformat":
        return f"%({name})s"
    raise ValueError(f"unsupported parameter style {style!r}; expected 'named' or 'pyformat'")


def keyed_update(records: DataFrame, connection_factory: ConnectionFactory, table: str,
                 keys: Sequence[str], column: str, order: Sequence[str] | None = None,
                 record_keys: Sequence[str] | None = None, param_style: str = "named",
                 column_type: str = "TEXT") -> int:
    """Set ``table.column`` from ``records`` on every row whose key matches; all or nothing.

    ``records`` holds the key columns (named ``record_keys``, default ``keys``) and the new
    value under ``column``. The newest record per key wins when ``order`` is given. Rows of
    ``table`` with a NULL key part never match and nothing is inserted. Returns the number
    of rows the UPDATE changed.
    """
    table, column = _ident(table), _ident(column)
    keys = [_ident(k) for k in keys]
    record_keys = [_ident(k) for k in (record_keys or keys)]
    rows = records.select(*[F.col(r).alias(k) for r, k in zip(record_keys, keys)], column,
                          *(order or []))
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    if order:
        rows = last_write_wins(rows, keys, column, order)
    else:
        rows = rows.dropDuplicates(keys).select(*keys, column)

    staging = f"{table}_staging_{uuid.uuid4().hex[:12]}"
    key_types = {f.name: f.dataType for f in rows.schema.fields}
    ddl_cols = [f"{k} {'BIGINT' if key_types[k].typeName() in ('long', 'integer') else 'TEXT'}"
                for k in keys] + [f"{column} {column_type}"]
    conn = connection_factory()
    try:
        conn.cursor().execute(f"CREATE TABLE {staging} ({', '.join(ddl_cols)})")
        conn.commit()
    finally:
        conn.close()

    insert = (f"INSERT INTO {staging} ({', '.join([*keys, column])}) VALUES "
              f"({', '.join(_placeholder(param_style, c) for c in [*keys, column])})")
    try:
        load_rows(rows, insert, connection_factory)
        match = " AND ".join(f"{table}.{k} = s.{k}" for k in keys)
        update = (f"UPDATE {table} SET {column} = s.{column} "
                  f"FROM (SELECT DISTINCT {', '.join([*keys, column])} FROM {staging}) s "
                  f"WHERE {match}")
        conn = connection_factory()
        try:
            cur = conn.cursor()
            cur.execute(update)
            changed = cur.rowcount
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            conn.close()
    finally:
        conn = connection_factory()
        try:
            conn.cursor().execute(f"DROP TABLE IF EXISTS {staging}")
            conn.commit()
        finally:
            conn.close()
    return changed
