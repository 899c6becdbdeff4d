"""Parquet and JDBC implementations of the flight table."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when
from pyspark.sql.types import StructType

from routecast.operators.frames import create_small_dataframe, union_all
from routecast.operators.labelling import lowercase_column_names
from routecast.schema import (
    DOUBLE,
    FLIGHT_SCHEMA,
    KEYED_FLIGHT_SCHEMA,
    LONG,
    MAX_TEXT_LENGTH,
    TEXT,
    build_schema,
)
from routecast.sources import files
from routecast.sources.keyed_table import KeyedTable
from routecast.workspace import is_single_process

DATABASE_CONNECTIONS = 8


class FlightTable(Protocol):
    """A table of the 29 flight columns, which may contain duplicate rows.

    If ``with_ids`` is set, the columns are preceded by ``flight_id``, the row index from the export.
    """

    def create_if_absent(self) -> None:
        """Create an empty table with the flight schema. If it exists, keep its rows and validate its schema."""

    def check_columns(self) -> None:
        """Raise ``ValueError`` unless the stored table has the expected columns and types."""

    def append(self, flights: DataFrame) -> None:
        """Append ``flights``, which must have all the table's columns. Extra columns are dropped."""

    def read(self) -> DataFrame:
        """Read all rows."""


@dataclass(frozen=True)
class ParquetFlightTable:
    """A flight table stored as a folder of Parquet files."""

    spark: SparkSession
    path: str
    with_ids: bool = False

    def create_if_absent(self) -> None:
        if files.find_last_file_name(self.spark, self.path, "[!_.]*") is None:
            self.append(
                create_small_dataframe(
                    self.spark, [], _get_flight_schema(self.with_ids)
                )
            )
        else:
            self.check_columns()

    def check_columns(self) -> None:
        _require_columns(
            self.spark.read.parquet(self.path),
            _get_flight_schema(self.with_ids),
            self.path,
        )

    def append(self, flights: DataFrame) -> None:
        _conform_to_schema(flights, self.with_ids).write.mode("append").parquet(
            self.path
        )

    def read(self) -> DataFrame:
        schema = _get_flight_schema(self.with_ids)
        return self.spark.read.schema(schema).parquet(self.path).select(*schema.names)


@dataclass(frozen=True)
class DatabaseFlightTable:
    """A flight table accessed over JDBC. ``properties`` holds the credentials and any other connection options.

    Reads use about ``connections`` parallel range partitions: by month, then by id, so that even a single busy day is
    spread across partitions. An index on the id avoids a full table scan per partition. A table without ids is
    partitioned by month and day instead. Writes use at most ``connections`` connections, with one transaction each.
    """

    spark: SparkSession
    url: str = field(repr=False)
    table: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    with_ids: bool = False
    connections: int = DATABASE_CONNECTIONS
    rows_per_fetch: int = 10_000

    def create_if_absent(self) -> None:
        self._write(
            create_small_dataframe(self.spark, [], _get_flight_schema(self.with_ids)),
            mode="ignore",
        )
        self.check_columns()

    def check_columns(self) -> None:
        _require_columns(
            self._reader().load(), _get_flight_schema(self.with_ids), self.table
        )

    def append(self, flights: DataFrame) -> None:
        df = _conform_to_schema(flights, self.with_ids)
        if self._is_derby:
            # Derby supports neither NaN nor infinity, so write them as null.
            double_columns = [
                column.name for column in FLIGHT_SCHEMA if column.dataType == DOUBLE
            ]
            df = df.withColumns(
                {
                    name: expr(f"if(abs({name}) < double('inf'), {name}, NULL)")
                    for name in double_columns
                }
            )
        self._write(df, mode="append")

    def read(self) -> DataFrame:
        num_month_ranges = min(12, self.connections // math.isqrt(self.connections))
        # The outer ranges are unbounded and the first includes nulls, so rows with invalid dates are read too.
        month_predicates = _build_range_predicates(
            "month",
            [1 + 12 * i // num_month_ranges for i in range(1, num_month_ranges)],
        )
        if self.with_ids:
            return self._read_by_id(month_predicates)
        num_day_ranges = min(31, self.connections // num_month_ranges)
        scan = self._reader().load(
            partitionColumn="month",
            lowerBound=1,
            upperBound=13,
            numPartitions=num_month_ranges,
        )
        day_predicates = _build_range_predicates(
            "dayofmonth",
            [1 + 31 * i // num_day_ranges for i in range(1, num_day_ranges)],
        )
        return union_all(
            _conform_to_schema(scan, with_ids=False).filter(predicate)
            for predicate in day_predicates
        )

    def _read_by_id(self, month_predicates: list[Column]) -> DataFrame:
        """Read each month range in equal-width id partitions, allocating connections in proportion to its row count."""
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        quoted_names = {
            name.lower(): dialect.quoteIdentifier(name)
            for name in self._reader().load().columns
        }
        month = quoted_names["month"]
        key = quoted_names["flight_id"]
        agg_sql = f"count(*) AS n, min({key}) AS low, max({key}) AS high"
        month_stats_df = self._reader().load(
            dbtable=f"(SELECT {month}, {agg_sql} FROM {self.table} GROUP BY {month}) months"
        )
        range_index = coalesce(
            *(
                when(predicate, index)
                for index, predicate in enumerate(month_predicates)
            )
        )
        range_stats_df = month_stats_df.groupBy(range_index).agg(
            F.sum("n"), F.min("low"), F.max("high")
        )
        range_stats = {row[0]: row[1:] for row in range_stats_df.collect()}

        spare_connections = self.connections - len(month_predicates)
        rows_left = sum(row_count for row_count, _, _ in range_stats.values())
        scans = []
        for index, predicate in enumerate(month_predicates):
            row_count, min_id, max_id = (
                value or 0 for value in range_stats.get(index, (0, 0, 0))
            )
            extra_connections = (
                round(spare_connections * row_count / rows_left) if row_count else 0
            )
            spare_connections = spare_connections - extra_connections
            rows_left = rows_left - row_count
            scan = self._reader().load(
                partitionColumn=key,
                lowerBound=min_id,
                upperBound=max_id,
                numPartitions=1 + extra_connections,
            )
            scans.append(_conform_to_schema(scan, with_ids=True).filter(predicate))
        return union_all(scans)

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _reader(self) -> DataFrameReader:
        options = {
            "url": self.url,
            "dbtable": self.table,
            "fetchsize": self.rows_per_fetch,
            **self.properties,
        }
        return self.spark.read.format("jdbc").options(**options)

    def _write(self, df: DataFrame, mode: str) -> None:
        options = {
            "url": self.url,
            "dbtable": self.table,
            "numPartitions": self.connections,
        }
        # Spark sends null strings to Derby as CLOBs, which VARCHAR columns reject.
        if not self._is_derby:
            text_columns = [
                column.name for column in FLIGHT_SCHEMA if column.dataType == TEXT
            ]
            options["createTableColumnTypes"] = ", ".join(
                f"{name} VARCHAR({MAX_TEXT_LENGTH})" for name in text_columns
            )
        df.write.format("jdbc").options(**{**options, **self.properties}).mode(
            mode
        ).save()


def keyed_flight_table(
    spark: SparkSession, path: str, ids_per_run: int = 1 << 20
) -> KeyedTable:
    """Return a flight table with one row per ``flight_id``, tracking the versions that inserted and last updated it.

    Ranges of consecutive ids share a bucket, so upserting recent flights rewrites only a few buckets.
    """
    schema = build_schema(*KEYED_FLIGHT_SCHEMA, inserted_in=LONG, changed_in=LONG)
    return KeyedTable(
        spark,
        path,
        schema,
        ["flight_id"],
        f"flight_id div {ids_per_run}",
        bucket_count=4096,
    )


def embedded_database_url(spark: SparkSession, folder: str) -> str:
    """Return the JDBC URL of a new Derby database in a local folder. It is in-process only and opens no port."""
    if not is_single_process(spark):
        raise RuntimeError(
            "executors can't reach an embedded database; give the address of a database server"
        )
    files.make_folder(spark, folder)
    local_path = files.absolute_path(spark, folder)
    spark.sparkContext.setSystemProperty(
        "derby.stream.error.file", f"{local_path}/derby.log"
    )
    return f"jdbc:derby:{local_path}/database;create=true"


def _get_flight_schema(with_ids: bool) -> StructType:
    return KEYED_FLIGHT_SCHEMA if with_ids else FLIGHT_SCHEMA


def _conform_to_schema(flights: DataFrame, with_ids: bool) -> DataFrame:
    schema = _get_flight_schema(with_ids)
    # Without the explicit select, a missing column would silently be filled with nulls.
    return lowercase_column_names(flights).select(*schema.names).to(schema)


def _require_columns(df: DataFrame, schema: StructType, table_name: str) -> None:
    actual_types = {column.name.lower(): column.dataType for column in df.schema}
    invalid_columns = [
        column.name
        for column in schema
        if actual_types.get(column.name) != column.dataType
    ]
    if invalid_columns:
        raise ValueError(
            f"{table_name} is no flight table; missing or of another type: {', '.join(invalid_columns)}"
        )


def _build_range_predicates(column: str, boundaries: list[int]) -> list[Column]:
    """Build range predicates on ``column`` such that every row matches exactly one."""
    value = col(column)
    if not boundaries:
        return [lit(True)]
    inner_predicates = [
        (value >= low) & (value < high) for low, high in zip(boundaries, boundaries[1:])
    ]
    return [
        value.isNull() | (value < boundaries[0]),
        *inner_predicates,
        value >= boundaries[-1],
    ]
