"""Strict, typed readers for the raw tables.

Every table is read with its declared schema. A missing table, a missing column
or a column of another type stops the job before any row is produced, so that
schema drift in an upstream extract can never turn into silently wrong figures.
Extra columns are ignored.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderflow.errors import SchemaDrift
from orderflow.sources.schemas import COPIES_SHARE_ID, EXTRACT_TABLES, TABLE_NAMES, TABLE_SCHEMAS, UNIQUE_FIRST_COLUMN


def _table_paths(folder: str, name: str) -> list[str]:
    base = folder.rstrip("/")
    return [f"{base}/{name}.parquet", f"{base}/{name}"]


def check_schema(name: str, found: StructType, declared: StructType) -> None:
    """Raise SchemaDrift when a declared column is missing or has another type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaDrift(f"table {name}: " + "; ".join(problems))


def read_table(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one table from ``folder`` with its declared schema, failing on drift.

    The table may be one Parquet file ``<name>.parquet`` or a folder of Parquet
    files named ``<name>.parquet`` or ``<name>``.
    """
    declared = schema or TABLE_SCHEMAS[name]
    last_error: Exception | None = None
    for path in _table_paths(folder, name):
        try:
            found = spark.read.parquet(path).schema
        except AnalysisException as exc:
            last_error = exc
            continue
        check_schema(name, found, declared)
        return spark.read.schema(declared).parquet(path)
    raise SchemaDrift(f"table {name} not found under {folder}: {last_error}")


def table_path(spark: SparkSession, folder: str, name: str) -> str:
    """The path the table is read from, checked like ``read_table``."""
    for path in _table_paths(folder, name):
        try:
            found = spark.read.parquet(path).schema
        except AnalysisException:
            continue
        check_schema(name, found, TABLE_SCHEMAS[name])
        return path
    raise SchemaDrift(f"table {name} not found under {folder}")


class Tables:
    """The raw tables of one folder, read lazily.

    ``raw(name)`` is the table as stored; ``distinct(name)`` collapses exact
    repeated rows, which is how every job counts its input. It relies on each
    table's guarantee: copies share their id, or the first column is unique.
    ``exact(name)`` collapses on all columns and relies on nothing; integrity
    checks use it. Attribute access (``t.food_orders``) gives the distinct form.
    """

    # A folder holding this marker was written with every table already collapsed (see ``write_tables``).
    COLLAPSED_MARKER = "_collapsed"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._stored: dict[str, DataFrame] = {}
        self._collapsed: bool | None = None

    @property
    def collapsed(self) -> bool:
        """Whether the folder is a snapshot whose tables hold each row once already."""
        if self._collapsed is None:
            from orderflow.sources.sinks import path_exists

            self._collapsed = path_exists(self.spark, f"{self.folder.rstrip('/')}/{self.COLLAPSED_MARKER}")
        return self._collapsed

    def _read(self, name: str) -> DataFrame:
        if name not in self._stored:
            self._stored[name] = read_table(self.spark, self.folder, name)
        return self._stored[name]

    def raw(self, name: str) -> DataFrame:
        """The stored table with its declared columns only; a snapshot also has a month column."""
        return self._read(name).select(*TABLE_SCHEMAS[name].names)

    def months(self, name: str, first: str, last: str) -> DataFrame:
        """The stored table restricted to partitions month between ``first`` and ``last`` (yyyy-MM), when the
        folder is partitioned by month; otherwise the whole table."""
        df = self._read(name)
        if "month" in df.columns:
            df = df.where(F.col("month").between(first, last))
        return df.select(*TABLE_SCHEMAS[name].names)

    def distinct(self, name: str, *columns: str, months: tuple[str, str] | None = None) -> DataFrame:
        """The table with exact repeats collapsed, optionally projected to ``columns`` first.

        Collapsing on all (projected) columns keeps every column a grouping key,
        so filters on any of them still reach the Parquet scan. Projecting first
        is exact only where copies share their id (the id must be kept) or the
        first column is unique; other tables are always collapsed whole.
        """
        df = self.raw(name) if months is None else self.months(name, *months)
        if columns:
            key = TABLE_SCHEMAS[name].names[0]
            if name in COPIES_SHARE_ID and "id" not in columns:
                raise ValueError(f"a projection of {name} must keep id")
            if name not in COPIES_SHARE_ID and name not in UNIQUE_FIRST_COLUMN:
                raise ValueError(f"{name} can only be collapsed whole")
            df = df.select(*columns)
            if name in UNIQUE_FIRST_COLUMN and key not in columns:
                return df
        return self.once(name, df)

    def once(self, name: str, rows: DataFrame) -> DataFrame:
        """``rows`` made from the stored table, with exact repeats collapsed where it may have any."""
        return rows if name in UNIQUE_FIRST_COLUMN or self.collapsed else rows.dropDuplicates()

    def exact(self, name: str) -> DataFrame:
        return self.raw(name).dropDuplicates()

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return self.distinct(name)
        raise AttributeError(name)

    @cached_property
    def names(self) -> tuple[str, ...]:
        return TABLE_NAMES


def load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read every table strictly and report rows read, distinct rows and null first values.

    All tables of an order system's extract are checked before anything runs; the counts are then
    computed by one aggregate per table, unioned into a frame of one row per table.
    """
    tables = Tables(spark, folder)
    # Footers are read concurrently; any drift fails the job before counting starts.
    with ThreadPoolExecutor(max_workers=len(EXTRACT_TABLES)) as pool:
        frames = list(pool.map(tables.raw, EXTRACT_TABLES))
    parts = []
    for name, df in zip(EXTRACT_TABLES, frames):
        first = df.columns[0]
        # Exact repeats collapse on all columns; nulls compare equal in grouping.
        grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        parts.append(
            grouped.agg(
                F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("rows_read"),
                F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
                F.coalesce(F.sum(F.when(F.col(first).isNull(), F.col("_copies"))), F.lit(0))
                .cast("bigint")
                .alias("null_first"),
            ).select(F.lit(name).alias("table_name"), "rows_read", "distinct_rows", "null_first")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
