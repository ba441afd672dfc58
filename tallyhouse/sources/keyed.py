"""Merge-on-read upserts into a Parquet table, with cost proportional to the changed rows, not the table size."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import named_columns
from tallyhouse.operators.rows import build_id_range_predicate
from tallyhouse.sources.outputs import OutputFolder, Version

MERGE_EVERY = 8
# Parquet skips data at page level, so a point lookup reads one page of this many rows per scanned version.
PAGE_ROWS = 1000


@dataclass(frozen=True)
class KeyedTable:
    """A table in an output folder with one current row per key. Keys are never null.

    A version holds only the changed rows, sorted by key, and reads return the latest row for each key.
    Every 8th version compacts the previous 7, every 64th the previous 63, and so on. Readers therefore
    scan few versions, and a row is rewritten only each time the history has grown eightfold.
    This requires every version of the folder to upsert the table, even if there are no changes.
    """

    name: str
    key: tuple[str, ...]
    schema: str

    def read(self, folder: OutputFolder, keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally only those that match `keys` on the first key column."""
        versions = _covering_versions(folder, since=0)
        rows = self._stored(folder, versions)
        if keys is not None and versions:
            candidates = rows.filter(build_id_range_predicate(keys, self.key[0]))
            rows = candidates.join(
                keys.select(self.key[0]).distinct(), self.key[0], "left_semi"
            )
        if len(versions) > 1:
            rows = self._newest(rows)
        return rows.filter("NOT _withdrawn").select(
            StructType.fromDDL(self.schema).names
        )

    def upsert(
        self, version: Version, changes: DataFrame, withdraw_if: str = "FALSE"
    ) -> None:
        """Upsert one row per key. Rows that match `withdraw_if` become tombstones that delete their key."""
        casts = {
            f.name: f"CAST({f.name} AS {f.dataType.simpleString()})"
            for f in StructType.fromDDL(self.schema)
        }
        rows = changes.select(
            *named_columns(
                **casts, _withdrawn=withdraw_if, _version=str(version.number)
            )
        )
        since = version.number + 1 - _version_span(version.number)
        if versions_to_compact := _covering_versions(version.folder, since):
            compacted = self._newest(
                rows.unionByName(self._stored(version.folder, versions_to_compact))
            )
            rows = (
                compacted if since else compacted.filter("NOT _withdrawn")
            ).repartitionByRange(*self.key)
        page_options = dict.fromkeys(
            ("parquet.page.row.count.limit", "parquet.page.size.row.check.min"),
            PAGE_ROWS,
        )
        version.write(self.name, rows.sortWithinPartitions(*self.key), **page_options)

    def _stored(self, folder: OutputFolder, versions: list[Version]) -> DataFrame:
        return folder.read_versions(
            self.name, versions, f"{self.schema}, _withdrawn boolean, _version int"
        )

    def _newest(self, rows: DataFrame) -> DataFrame:
        value_columns = ", ".join(name for name in rows.columns if name not in self.key)
        latest = rows.groupBy(*self.key).agg(
            *named_columns(newest=f"max_by(struct({value_columns}), _version)")
        )
        return latest.select(*self.key, "newest.*")


def _version_span(version_number: int) -> int:
    """Return how many versions this version covers after compaction, including itself."""
    span = 1
    while (version_number + 1) % (span * MERGE_EVERY) == 0:
        span *= MERGE_EVERY
    return span


def _covering_versions(folder: OutputFolder, since: int) -> list[Version]:
    """Return the minimal set of versions that covers all changes from version `since` onward."""
    versions, covering = folder.versions(), []
    version_number = len(versions) - 1
    while version_number >= since:
        covering.append(versions[version_number])
        version_number -= _version_span(version_number)
    return covering
