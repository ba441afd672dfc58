"""Publish multiple Parquet tables atomically, so that readers see all of a run's output or none.

Each run writes into a new version folder and then creates an empty commit marker of the same name::

    <output>/00000001.database.3fa85f64/stores.parquet/...
    <output>/_published/00000001.database.3fa85f64

Readers only see versions with a marker, so an interrupted run exposes no partial output. Published data is never
overwritten, renamed or deleted. An output folder belongs to one job and has one writer at a time.
"""

import logging
import os
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.operators.parallel import map_in_parallel
from tallyhouse.sources import files
from tallyhouse.sources.scratch import new_scratch_path

Location = str | os.PathLike

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Version:
    """The tables written by one run. `label` identifies the run."""

    folder: "OutputFolder"
    path: str
    number: int
    label: str

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"

    def write(self, name: str, rows: DataFrame, **options: int) -> DataFrame:
        """Write a table and return a DataFrame that reads the written files."""
        rows.write.options(**options).parquet(self.table_path(name), compression="zstd")
        return self.folder.read_versions(name, [self], rows.schema)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables in parallel."""
        return map_in_parallel(
            self.folder.spark, lambda name: self.write(name, tables[name]), tables
        )


class OutputFolder:
    """A folder of published versions."""

    def __init__(self, spark: SparkSession, path: Location):
        self.spark = spark
        self.path = os.fspath(path).rstrip("/")
        self._known: list[Version] = []

    @classmethod
    def at(
        cls, spark: SparkSession, path: Location | None, prefix: str
    ) -> "OutputFolder":
        """Return the folder at `path`, or a new scratch folder on shared storage for a one-off run with no path."""
        return cls(spark, path or new_scratch_path(spark, prefix))

    def versions(self) -> list[Version]:
        """Return the published versions, oldest first. Versions are immutable, so only uncached ones are fetched."""
        versions = self._known or self._published("*")
        while versions and (
            next_versions := self._published(f"{versions[-1].number + 1:08d}.*")
        ):
            versions = versions + next_versions
        self._known = versions
        return versions

    def latest(self) -> Version | None:
        """Return the latest published version, if any."""
        versions = self.versions()
        return versions[-1] if versions else None

    def read(self, name: str) -> DataFrame:
        """Read the latest snapshot of a table that each version fully replaces."""
        return self.read_versions(name, self.versions()[-1:])

    def read_appended(
        self, name: str, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read an append-only table across all versions."""
        return self.read_versions(name, self.versions(), schema)

    def read_versions(
        self,
        name: str,
        versions: Sequence[Version],
        schema: StructType | str | None = None,
    ) -> DataFrame:
        """Read a table from the given versions. With a schema but no versions, return an empty DataFrame."""
        if not versions and schema is None:
            raise FileNotFoundError(f"nothing has been published in {self.path}")
        if not versions:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(*[version.table_path(name) for version in versions])

    @contextmanager
    def publish(self, label: str) -> Iterator[Version]:
        """Yield a new version to write into, and publish it if the block exits without an error."""
        number = self._next_number()
        name = f"{number:08d}.{label}.{uuid4().hex[:8]}"
        yield self._version(name)
        if self._next_number() != number:
            raise RuntimeError(
                f"another run published to {self.path} in the meantime; run again"
            )
        files.create_marker(self.spark, f"{self.path}/_published/{name}")
        log.info("published %s/%s", self.path, name)

    def _published(self, pattern: str) -> list[Version]:
        return [
            self._version(name)
            for name in files.list_names(self.spark, f"{self.path}/_published", pattern)
        ]

    def _next_number(self) -> int:
        latest = self.latest()
        return latest.number + 1 if latest else 0

    def _version(self, name: str) -> Version:
        number, _, label = name.rpartition(".")[0].partition(".")
        return Version(self, f"{self.path}/{name}", int(number), label)
