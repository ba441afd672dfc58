"""Read the shop's tables by name, using their declared schemas."""

import os
from abc import abstractmethod
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schema import DATABASE, TABLES, Table
from tallyhouse.sources import files
from tallyhouse.sources.outputs import Location, OutputFolder, Version

Shop = Mapping[str, DataFrame]
Source = Location | Shop

# Labels of published versions that hold, respectively, a full database load, an incremental delivery
# appended to one, and all eleven tables with whatever schema they were written with.
DATABASE_LABEL = "database"
DELIVERY_LABEL = "delivery-"
TABLES_LABEL = "tables"


def open_shop(spark: SparkSession, source: Source) -> Shop:
    """Return the tables of a source, which is one of:

    - a folder of landed tables, each a file or folder named like `stores.parquet` or `stores.csv`;
    - an output folder that holds a database, which is read as of its latest published version;
    - a mapping from table name to DataFrame, for tables that live in a catalog or anywhere else.
    """
    if isinstance(source, Mapping):
        return source
    path = os.fspath(source).rstrip("/")
    folder = OutputFolder(spark, path)
    if not folder.versions():
        return _LandedShop(spark, path)
    if folder.latest().label == TABLES_LABEL:
        return _PublishedShop(folder, [folder.latest()], is_loaded=False)
    return _PublishedShop(folder, loaded_versions(folder), is_loaded=True)


def loaded_versions(folder: OutputFolder) -> list[Version]:
    """Return the versions that make up a loaded database: the latest full load, if any, and later deliveries."""
    versions = []
    for version in folder.versions():
        if version.label == DATABASE_LABEL:
            versions.clear()
        elif not version.label.startswith(DELIVERY_LABEL):
            raise ValueError(
                f"{folder.path} holds the output of '{version.label}', not a database that was loaded"
            )
        versions.append(version)
    return versions


def register_views(shop: Shop) -> None:
    """Register each table as a temporary view of the same name, for ad hoc queries through `spark.sql`."""
    for name, df in shop.items():
        df.createOrReplaceTempView(name)


def with_declared_columns(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's declared columns. Missing columns get their default or null; existing nulls are preserved."""
    present = set(df.columns)
    missing = {
        f.name: f"CAST({f.default or 'NULL'} AS {f.landed_type})"
        for f in table.fields
        if f.name not in present
    }
    return df.selectExpr(
        *(f"{missing.get(name, name)} AS {name}" for name in table.columns)
    )


class _StoredShop(Mapping[str, DataFrame]):
    """Tables stored at a path. Each is opened lazily, so only the tables that a job reads need to exist."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            if not self._has(TABLES[name]):
                raise FileNotFoundError(f"table '{name}' is missing from {self._path}")
            self._opened[name] = self._read(TABLES[name])
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        return name in TABLES and self._has(TABLES[name])

    def __iter__(self) -> Iterator[str]:
        return (name for name in TABLES if name in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    @abstractmethod
    def _has(self, table: Table) -> bool: ...

    @abstractmethod
    def _read(self, table: Table) -> DataFrame: ...


class _PublishedShop(_StoredShop):
    def __init__(self, folder: OutputFolder, versions: list[Version], is_loaded: bool):
        super().__init__(folder.spark, folder.path)
        self._folder = folder
        self._versions = versions
        self._is_loaded = is_loaded

    def _has(self, table: Table) -> bool:
        return table in DATABASE

    def _read(self, table: Table) -> DataFrame:
        return self._folder.read_versions(
            table.name, self._versions, table.loaded_schema if self._is_loaded else None
        )


class _LandedShop(_StoredShop):
    def _has(self, table: Table) -> bool:
        return any(
            files.exists(self._spark, f"{self._path}/{table.name}.{ext}")
            for ext in ("parquet", "csv")
        )

    def _read(self, table: Table) -> DataFrame:
        base_path = f"{self._path}/{table.name}"
        reader = self._spark.read
        if files.exists(self._spark, f"{base_path}.parquet"):
            return reader.schema(table.landed_schema).parquet(f"{base_path}.parquet")
        raw_df = reader.csv(
            f"{base_path}.csv",
            header=True,
            enforceSchema=False,
            multiLine=True,
            escape='"',
        )
        return _parse_text_columns(raw_df, table)


def _parse_text_columns(raw_df: DataFrame, table: Table) -> DataFrame:
    """Cast string columns to their landed types. Columns are matched by name, and unparseable values become null."""
    casts = (
        f"try_cast({field.name} AS {field.landed_type}) AS {field.name}"
        for field in table.fields
    )
    return with_declared_columns(raw_df, table).selectExpr(*casts)
