"""Versioned Parquet table storage with atomic multi-table commits.

Every write goes to a new folder, ``<root>/<table>/<time>-<id>``. Publishing commits a manifest,
``<root>/_versions/<number>.json``, that lists the current folders of each table. As a result, a
failed job leaves no visible changes, readers keep the snapshot they opened, and stored files are
never overwritten or deleted.
"""

import json
import re
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import UTC, date, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from waitmart.session import (
    enable_concurrent_writers,
    run_concurrently,
    create_small_df,
)
from waitmart.sources.files import Folder, escape_glob
from waitmart.sources.scratch import new_scratch_path

VERSION_FILES = "_versions/*.json"
_WRITE_FOLDER_PATTERN = re.compile(r"\d{8}T\d{6}-[0-9a-f]{12}")


class ConcurrentChange(RuntimeError):
    """Another job committed first. None of this job's writes are visible, so it can be retried."""


@dataclass(frozen=True)
class TablePart:
    """A data folder or file that belongs to a table.

    If ``months`` is set, only rows in those months are current. Otherwise all rows outside the
    ``replaced`` months are current, including rows added later.
    """

    path: str
    months: list[str] | None = None
    replaced: list[str] = field(default_factory=list)

    def is_current(self) -> Column:
        in_months = col("period_date").isin(
            *map(date.fromisoformat, self.months or self.replaced)
        )
        return ~in_months if self.months is None else in_months


@dataclass(frozen=True)
class Table:
    schema: str
    parts: list[TablePart]


class TableStore:
    """The latest snapshot of the tables under ``root``, plus this instance's uncommitted writes.

    ``notes`` holds JSON metadata that must be committed atomically with the tables.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.version = 0
        self.tables: dict[str, Table] = {}
        self.notes: dict = {}
        if latest_file := self.folder.last_match(VERSION_FILES):
            with self.folder.lines(f"_versions/{latest_file}") as lines:
                manifest = json.loads("".join(lines))
            self.version = int(latest_file.removesuffix(".json"))
            self.notes = manifest["notes"]
            for name, table in manifest["tables"].items():
                self.tables[name] = Table(
                    table["schema"], [TablePart(**p) for p in table["parts"]]
                )

    def read(self, name: str) -> DataFrame:
        if name not in self.tables:
            raise FileNotFoundError(
                f"there is no table {name} under {self.folder.path}"
            )
        return self.scan(self.tables[name])

    def scan(self, table: Table) -> DataFrame:
        """Read the current rows from a table's parts."""
        schema = StructType.fromDDL(table.schema)

        def read_parts(*parts: TablePart) -> DataFrame:
            paths = (escape_glob(self.folder.path_of(part.path)) for part in parts)
            # Restore column order: Spark puts partition columns last regardless of the schema.
            return self.spark.read.schema(schema).parquet(*paths).to(schema)

        if table.parts and all(part == TablePart(part.path) for part in table.parts):
            return read_parts(*table.parts)
        part_dfs = [
            read_parts(part).filter(part.is_current())
            for part in table.parts
            if part.months != []
        ]
        return reduce(
            DataFrame.union, part_dfs or [create_small_df(self.spark, [], table.schema)]
        )

    def create_views(self) -> None:
        """Register the current snapshot of each table as a temporary view with the same name."""
        for name in self.tables:
            self.read(name).createOrReplaceTempView(name)

    def replace(self, **dfs: DataFrame) -> None:
        """Overwrite the table named by each keyword argument with the given DataFrame."""
        writes = (partial(self._write, name, df) for name, df in dfs.items())
        for (name, df), path in zip(dfs.items(), run_concurrently(self.spark, writes)):
            self.tables[name] = Table(_schema_ddl(df), [TablePart(path)])

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a table and return them as read back from storage."""
        schema = _schema_ddl(df)
        part = TablePart(self._write(name, df))
        self.tables[name] = Table(schema, [*self._parts(name), part])
        return self.scan(Table(schema, [part]))

    def replace_months(
        self,
        name: str,
        df: DataFrame,
        months: Collection[date],
        new_months: Collection[date] = (),
    ) -> DataFrame:
        """Overwrite the given month partitions with ``df`` and return the stored rows.

        ``new_months`` have no rows to replace, so their late-arriving rows are not filtered out.
        """
        written_months = {month.isoformat() for month in months}
        replaced_months = written_months - {month.isoformat() for month in new_months}

        def exclude_overwritten(old_part: TablePart) -> TablePart:
            if old_part.months is None:
                return TablePart(
                    old_part.path,
                    replaced=sorted({*old_part.replaced, *replaced_months}),
                )
            return TablePart(
                old_part.path, sorted(set(old_part.months) - written_months)
            )

        schema = _schema_ddl(df)
        part = TablePart(self._write(name, df, "period_date"), sorted(written_months))
        retained_parts = (
            p for p in map(exclude_overwritten, self._parts(name)) if p.months != []
        )
        self.tables[name] = Table(schema, [*retained_parts, part])
        return self.scan(Table(schema, [part]))

    def split(
        self, df: DataFrame, route: Column, tables: Mapping[str, Sequence[str]]
    ) -> None:
        """Overwrite several tables in one pass, writing each row to the table named by ``route``.

        ``tables`` maps each table name to its columns.
        """
        enable_concurrent_writers(self.spark, len(tables))
        all_cols = dict.fromkeys(
            column for columns in tables.values() for column in columns
        )
        path = self._write(
            "-".join(tables), df.select(*all_cols, route.alias("table")), "table"
        )
        for name, columns in tables.items():
            partition_path = f"{path}/table={name}"
            parts = (
                [TablePart(partition_path)]
                if self.folder.exists(partition_path)
                else []
            )
            self.tables[name] = Table(_schema_ddl(df.select(*columns)), parts)

    def publish(self) -> None:
        """Atomically commit this instance's writes, making them visible to other readers."""
        tables = {name: asdict(table) for name, table in self.tables.items()}
        manifest = json.dumps({"tables": tables, "notes": self.notes})
        try:
            self.folder.create_text(f"_versions/{self.version + 1:012d}.json", manifest)
        except FileExistsError as exc:
            raise ConcurrentChange(
                f"{self.folder.path} changed while this job ran"
            ) from exc
        self.version += 1

    def unused_folders(self) -> list[str]:
        """List the data folders that no current table references, for manual cleanup.

        They may still be in use by a running job or by a copy of an earlier snapshot.
        """
        referenced = {
            tuple(p.path.split("/")[:2])
            for table in self.tables.values()
            for p in table.parts
        }
        return sorted(
            data_dir.path
            for table in self.folder.entries()
            if table.is_folder and not table.name.endswith(".parquet")
            for data_dir in self.folder.entries(table.path)
            if _WRITE_FOLDER_PATTERN.fullmatch(data_dir.name)
            and (table.name, data_dir.name) not in referenced
        )

    def _parts(self, name: str) -> list[TablePart]:
        return self.tables[name].parts if name in self.tables else []

    def _write(self, name: str, df: DataFrame, *partition_by: str) -> str:
        path = f"{name}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        df.write.partitionBy(*partition_by).parquet(self.folder.path_of(path))
        return path


def _schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)


def open_output_store(
    spark: SparkSession, output: str | None, prefix: str
) -> TableStore:
    """Open the store at ``output``, defaulting to a new store in the shared scratch directory."""
    return TableStore(spark, output or new_scratch_path(spark, prefix))
