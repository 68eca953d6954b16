"""Publish packed rows as tables, including extra columns that are not defined in their layouts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, inline
from pyspark.sql.types import StructType

from touchline.functions.arrays import typed_lit, lookup_by_key
from touchline.session import run_concurrently, new_folder
from touchline.sinks.folders import make_directory
from touchline.sinks.tables import Store, overwrite_table, read_parquet
from touchline.sources.archive import SCOPE_COLUMNS, SCOPE_SCHEMA
from touchline.tables.layouts import ALL_LAYOUTS, TEXT, Layout
from touchline.tables.sheets import unpack_table

# Partition columns used by refreshes and backfills.
SEASON_KEY, SLICE = "season_key", "slice"
EXTRA_COLUMNS_TABLE = "extra_columns"

_EXTRA_COLUMNS_SCHEMA = "table_name string, label string, occurrence int, name string"


class ExtraColumn(NamedTuple):
    """Mapping from a source label that is not in the table's layout to its output column ``name``.

    ``occurrence`` distinguishes columns with the same label on one page.
    """

    table_name: str
    label: str
    occurrence: int
    name: str


def find_extra_columns(
    packed_df: DataFrame, known_columns: Sequence[ExtraColumn] = ()
) -> list[ExtraColumn]:
    """Return the extra columns in the packed rows that are not already in ``known_columns``.

    Each column is named after its label, with a numeric suffix if the name is already in use.
    """
    occurrence_sql = "at - size(array_remove(slice(labels, 1, at), label))"
    labels_df = (
        packed_df.filter("size(extras) > 0")
        .selectExpr("table_name", "extras.label AS labels")
        .distinct()
        .selectExpr(
            "table_name",
            f"inline(transform(labels, (label, at) -> (label, {occurrence_sql} AS occurrence)))",
        )
    )
    new_keys = set(map(tuple, labels_df.distinct().collect())) - {
        extra[:3] for extra in known_columns
    }
    reserved = (*SCOPE_COLUMNS, SEASON_KEY, SLICE, "extras")
    used_names = {
        layout.table_name: {name.lower() for name in (*reserved, *layout.names)}
        for layout in ALL_LAYOUTS
    }
    for extra in known_columns:
        used_names[extra.table_name].add(extra.name.lower())
    return [
        ExtraColumn(
            table_name,
            label,
            occurrence,
            _reserve_unique_name(label or "unlabelled", used_names[table_name]),
        )
        for table_name, label, occurrence in sorted(
            new_keys, key=lambda column_key: column_key[::-1]
        )
    ]


def build_extra_columns_table(
    spark: SparkSession, extras: Sequence[ExtraColumn]
) -> DataFrame:
    extras_array = typed_lit(
        [extra._asdict() for extra in extras], f"array<struct<{_EXTRA_COLUMNS_SCHEMA}>>"
    )
    return spark.range(0, 1, 1, 1).select(inline(extras_array))


def build_published_table(
    packed_df: DataFrame,
    layout: Layout,
    extras: Sequence[ExtraColumn],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build an output table with the scope columns, ``keep`` columns, layout fields and extra columns, in that order.

    Extra columns are always strings, so their type does not depend on which runs are written together.
    """

    def extract_value(extra: ExtraColumn) -> Column:
        if extra.occurrence == 0:
            return lookup_by_key(col("extras.label"), col("extras.value"), extra.label)
        return get(
            F.filter("extras", lambda cell: cell["label"] == extra.label),
            extra.occurrence,
        )["value"]

    columns = (
        extract_value(extra).alias(extra.name)
        for extra in extras
        if extra.table_name == layout.table_name
    )
    return (
        unpack_table(packed_df, layout, keep=(*SCOPE_COLUMNS, *keep, "extras"))
        .select("*", *columns)
        .drop("extras")
    )


def stage_packed_rows(packed_df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize packed rows, partitioned by table so that each downstream reader scans only its own partition."""
    return overwrite_table(
        packed_df,
        path or new_folder(packed_df.sparkSession, "packed"),
        ["table_name"],
        rebalance=False,
    )


def publish_tables(
    staged_df: DataFrame, layouts: Sequence[Layout], store: Store
) -> Mapping[str, DataFrame]:
    """Overwrite each layout's table from already materialized packed rows, then read back and return the tables."""
    extras = find_extra_columns(staged_df)
    return overwrite_tables(
        {
            layout.table_name: build_published_table(staged_df, layout, extras)
            for layout in layouts
        },
        store,
    )


def overwrite_tables(
    tables: Mapping[str, DataFrame], store: Store, partition_by: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Overwrite the named tables concurrently, then read back and return them."""
    spark = next(iter(tables.values())).sparkSession
    write_tasks = [
        partial(store.overwrite, df, name, partition_by) for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, write_tasks)))


@dataclass(frozen=True)
class IncrementalPublisher:
    """Manage tables under one root directory that are written incrementally by partition.

    The ``extra_columns`` table records the column name assigned to each unknown label, which keeps
    names consistent across partitions.
    """

    spark: SparkSession
    root: str

    def extra_columns(self) -> list[ExtraColumn]:
        return sorted(
            ExtraColumn(*row)
            for row in self.read(EXTRA_COLUMNS_TABLE, _EXTRA_COLUMNS_SCHEMA).collect()
        )

    def record_extra_columns(self, packed_df: DataFrame) -> list[ExtraColumn]:
        """Register column names for any new unknown labels in the packed rows, and return all extra columns."""
        known_columns = self.extra_columns()
        if new_columns := find_extra_columns(packed_df, known_columns):
            build_extra_columns_table(self.spark, new_columns).write.parquet(
                f"{self.root}/{EXTRA_COLUMNS_TABLE}", "append"
            )
        return known_columns + new_columns

    def tables(self) -> dict[str, DataFrame]:
        """Return all fifteen tables, keyed by name. An extra column is null in partitions that lack it."""
        extras = self.extra_columns()

        def read_table(layout: Layout) -> DataFrame:
            schema = StructType.fromDDL(SCOPE_SCHEMA)
            columns = [(field.name, field.data_type) for field in layout.fields]
            for name, data_type in columns + [
                (e.name, TEXT) for e in extras if e.table_name == layout.table_name
            ]:
                schema.add(name, StructType.fromDDL(data_type))
            return self.read(layout.table_name, schema)

        table_dfs = run_concurrently(
            self.spark, [partial(read_table, layout) for layout in ALL_LAYOUTS]
        )
        return {layout.table_name: df for layout, df in zip(ALL_LAYOUTS, table_dfs)}

    def read(self, name: str, schema: StructType | str) -> DataFrame:
        """Read all partitions of a table, returning an empty DataFrame if none have been written yet."""
        make_directory(self.spark, f"{self.root}/{name}")
        return read_parquet(self.spark, f"{self.root}/{name}", schema).drop(
            SEASON_KEY, SLICE
        )


def _reserve_unique_name(label: str, used_names: set[str]) -> str:
    """Return a unique column name for ``label`` and add its lowercase form to ``used_names``.

    The comparison is case-insensitive because Spark and most databases ignore case in column names.
    """
    candidates = (label if suffix == 1 else f"{label}_{suffix}" for suffix in count(1))
    name = next(
        candidate for candidate in candidates if candidate.lower() not in used_names
    )
    used_names.add(name.lower())
    return name
