"""Database tables through JDBC: partitioned reads, pushed-down queries, writes.

Connection properties (user, password, driver) are passed in and never
logged. Reads of large tables split on a numeric or date column into
``num_partitions`` parallel range queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Scan a table; with ``partition_column`` and bounds, as parallel range queries."""
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    if partition_column is not None:
        return spark.read.jdbc(
            url, table, column=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
            numPartitions=num_partitions, properties=props,
        )
    return spark.read.jdbc(url, table, properties=props)


def read_jdbc_query(spark: SparkSession, url: str, query: str, properties: dict | None = None) -> DataFrame:
    """Run ``query`` in the database and scan its result (the query is pushed down whole)."""
    return spark.read.format("jdbc").options(url=url, query=query, **(properties or {})).load()


def arrays_to_json_text(df: DataFrame) -> DataFrame:
    """Array columns as JSON text, for databases without array types."""
    return df.select(
        *[F.to_json(f.name).alias(f.name) if f.dataType.typeName() == "array" else F.col(f.name) for f in df.schema]
    )


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "append",
    properties: dict | None = None,
    batch_size: int = 10_000,
    create_column_types: str | None = None,
    num_partitions: int | None = None,
) -> int:
    """Append to or overwrite a table; returns the rows written."""
    props = {"batchsize": str(batch_size), **(properties or {})}
    if create_column_types:
        props["createTableColumnTypes"] = create_column_types
    if num_partitions:
        props["numPartitions"] = str(num_partitions)
    obs = Observation("write_jdbc")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.jdbc(url, table, mode=mode, properties=props)
    return int(obs.get["rows"])
