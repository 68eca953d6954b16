"""Full and partition-level overwrites of published tables."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit
from pyspark.sql.types import StructType

from touchline.functions.paths import path_segment
from touchline.session import (
    checkpoint,
    checkpoint_and_measure,
    is_single_process,
    new_folder,
)
from touchline.sinks.folders import make_directory

JDBC_ATTEMPTS = 3


class Store(Protocol):
    """A storage backend for named tables."""

    def overwrite(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table's data and schema, then read it back from storage.

        The ``partition_by`` columns are excluded from the table. They only name partition directories, if supported.
        """


@dataclass(frozen=True)
class FolderStore:
    """Stores tables as Parquet directories under a common root."""

    root: str

    def overwrite(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        return overwrite_table(df, f"{self.root}/{name}", partition_by).drop(
            *partition_by
        )


@dataclass(frozen=True)
class CatalogStore:
    """Stores tables in one database of the session catalog, which lowercases table names."""

    database: str = "default"

    def overwrite(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        spark = df.sparkSession
        table = f"{self.database}.{name}"
        spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": self.database}
        )
        # Pass the default location explicitly so the overwrite succeeds even if the catalog entry has been lost.
        location = (
            f"{spark.catalog.getDatabase(self.database).locationUri}/{name.lower()}"
        )
        df.drop(*partition_by).write.saveAsTable(table, mode="overwrite", path=location)
        return spark.table(table)


@dataclass(frozen=True)
class DatabaseStore:
    """Stores tables in a SQL database over JDBC. ``properties`` holds the credentials.

    Tables are written and read back one at a time, so the connection limit applies across all of them.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    _turn: threading.Lock = field(
        default_factory=threading.Lock, init=False, repr=False, compare=False
    )

    def overwrite(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        with self._turn:
            return checkpoint(
                overwrite_jdbc(df.drop(*partition_by), self.url, name, self.properties)
            )


@dataclass(frozen=True)
class SeasonTable:
    """A Parquet table partitioned by league and season, so each partition can be overwritten independently.

    Partition directories use an escaped league name; the data files keep the original.
    """

    spark: SparkSession
    path: str
    schema: str

    _FOLDERS = ("league_key", "season")

    def overwrite(self, df: DataFrame) -> None:
        overwrite_table(self._with_folder(df), self.path, self._FOLDERS)

    def replace_seasons(self, df: DataFrame) -> None:
        """Overwrite the league and season partitions present in ``df``."""
        replace_partitions(self._with_folder(df), self.path, self._FOLDERS)

    def read(self) -> DataFrame:
        make_directory(self.spark, self.path)
        df = read_parquet(self.spark, self.path, f"{self.schema}, league_key string")
        return df.select(*StructType.fromDDL(self.schema).names)

    @staticmethod
    def _with_folder(df: DataFrame) -> DataFrame:
        return df.withColumn("league_key", path_segment(df["league"]))


def as_store(spark: SparkSession, target: Store | str | None) -> Store:
    """Resolve a store or path to a ``Store``, defaulting to a new path in the shared directory."""
    if target is None:
        return FolderStore(new_folder(spark, "tables"))
    return FolderStore(target) if isinstance(target, str) else target


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read Parquet with an explicit schema, which avoids a schema inference job and supports empty tables."""
    return spark.read.schema(schema).parquet(path)


def overwrite_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), rebalance: bool = True
) -> DataFrame:
    """Overwrite a Parquet table's data and schema, then read it back.

    Without ``rebalance``, each task writes its own files to every partition, which suits a few large partitions.
    """
    _write_parquet(df, path, partition_by, "static", rebalance)
    return read_parquet(df.sparkSession, path, df.schema)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Dynamically overwrite the partitions present in ``df``, leaving all others untouched."""
    _write_parquet(df, path, partition_by, "dynamic")


def _write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    overwrite_mode: str,
    rebalance: bool = True,
) -> None:
    # Rebalancing avoids one small file per task in every partition, while still splitting large partitions.
    output = df.hint("rebalance", *partition_by) if partition_by and rebalance else df
    output.write.option("partitionOverwriteMode", overwrite_mode).parquet(
        path, "overwrite", list(partition_by)
    )


def overwrite_jdbc(
    df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None
) -> DataFrame:
    """Drop, recreate and load a database table, then read it back.

    Writes and reads use at most ``numPartitions`` connections, so a large cluster does not overload
    the database. Reads are partitioned on the first bigint column. A task that fails just after
    committing inserts duplicates on retry, so the row count is validated and the write repeated on a mismatch.
    """
    options = {
        "batchsize": "10000",
        "fetchsize": "10000",
        "numPartitions": "8",
        **(properties or {}),
    }
    partition_column = next(
        (name for name, data_type in df.dtypes if data_type == "bigint"), None
    )
    partition_values = coalesce(
        df[partition_column] if partition_column else lit(None), lit(0)
    )
    checkpointed, stats = checkpoint_and_measure(
        df, n=count("*"), low=F.min(partition_values), high=F.max(partition_values)
    )
    reader = df.sparkSession.read
    if partition_column and stats["n"]:
        reader = reader.options(
            partitionColumn=partition_column,
            lowerBound=stats["low"],
            upperBound=stats["high"],
        )
    for _ in range(JDBC_ATTEMPTS):
        checkpointed.write.jdbc(
            url, table, "overwrite", {**options, "truncate": "false"}
        )
        written = reader.jdbc(url, table, properties=options)
        if written.count() == stats["n"]:
            return written
    raise RuntimeError(
        f"Table {table} does not hold the {stats['n']} rows that were written to it"
    )


def create_embedded_database(spark: SparkSession) -> str:
    """Return the JDBC URL of a new in-memory database using Spark's bundled Derby engine."""
    if not is_single_process(spark):
        raise ValueError(
            "Executors cannot see an in-process database; give the address of a shared one"
        )
    # Prevent Derby from writing a log file to the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
