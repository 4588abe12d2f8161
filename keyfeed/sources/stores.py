"""External keyed stores that the load feeds through Spark's data source writers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from keyfeed import schemas


def keyed_store(format: str, keyspace: str = "spark_streams", table: str = "created_users",
                catalog: str | None = None, **options: str) -> Callable[[DataFrame, object], None]:
    """A store for the ``store`` argument of the load, such as ``keyed_store("org.apache.spark.sql.cassandra")``.

    Rows have the 11 table columns and are upserted by id, so a write that failed and is tried
    again leaves the store as a single one would.  With ``catalog``, the name of a Spark catalog
    over the store, keyspace and table are created if absent and never altered.  ``options`` go
    to the writer, as do ``keyspace`` and ``table``.
    """
    ready = []

    def write(rows: DataFrame, batch_id) -> None:
        if catalog and not ready:
            spark = rows.sparkSession
            spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {catalog}.{keyspace}")
            columns = ", ".join(f"{c} string" for c in schemas.TABLE_COLUMNS)
            spark.sql(f"CREATE TABLE IF NOT EXISTS {catalog}.{keyspace}.{table} ({columns}) PARTITIONED BY (id)")
            ready.append(True)
        rows.select(*schemas.TABLE_COLUMNS).write.format(format).options(keyspace=keyspace, table=table, **options).mode("append").save()

    return write
