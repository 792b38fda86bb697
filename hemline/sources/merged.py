"""A merge-on-read Parquet table whose upsert cost scales with batch size rather than table size."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hemline.operators.relational import empty_dataframe
from hemline.sources.datasets import Dataset
from hemline.sources.files import Location, ManagedFolder

_COMMITTED = "_COMMITTED"


class _TableSegment(NamedTuple):
    """One version's directory, containing either a full snapshot or only that version's batch."""

    version: int
    whole: bool

    @classmethod
    def parse(cls, dir_name: str) -> _TableSegment:
        _, version, segment_type = dir_name.split("-")
        return cls(int(version), segment_type == "table")

    @property
    def folder(self) -> str:
        return f"version-{self.version:010d}-{'table' if self.whole else 'batch'}"


@dataclass(frozen=True)
class MergedTable:
    """A table whose content is the result of applying ``merge`` to all added batches.

    ``merge`` must be associative, like sum, max or last-write-wins. Batches are stored as deltas
    and merged on read; after ``max_batches`` deltas, the next write compacts the table into a new
    snapshot. Nothing is modified in place, so readers see the previous version until a write is
    committed.
    """

    location: Location
    schema: StructType
    merge: Callable[[DataFrame], DataFrame]
    max_batches: int = 16
    _own: dict[_TableSegment, ManagedFolder] = field(
        default_factory=dict, init=False, repr=False
    )

    def exists(self) -> bool:
        return bool(self._parts())

    def read(self) -> DataFrame:
        segments = self._live(self._parts())
        return (
            self.merge(self._scan(segments))
            if len(segments) > 1
            else self._scan(segments)
        )

    def add(self, batch_df: DataFrame, version: int | None = None) -> None:
        """Upsert a batch whose own rows have already been merged.

        Streaming queries pass their batch ID as ``version``. Replaying the latest version, as
        happens after a restart, leaves the table unchanged.
        """
        segments = self._live(self._parts())
        latest = segments[-1].version if segments else -1
        version = latest + 1 if version is None else version
        if version < latest:
            raise ValueError(
                f"{self.location.path} is at version {latest}, ahead of {version}"
            )
        if version == latest:
            # The batch must still be evaluated so the streaming query can commit its state.
            batch_df.write.format("noop").mode("overwrite").save()
            return
        segment = _TableSegment(
            version, whole=not segments or len(segments) > self.max_batches
        )
        if segments and segment.whole:
            batch_df = self.merge(self._scan(segments).unionByName(batch_df))
        self._commit(segment, batch_df)
        if segments and segment.whole:
            # Retain the previously active segments for in-flight readers.
            self._remove_own_before(segments[0])

    def superseded(self) -> list[str]:
        """Return the paths that new readers no longer need, for a retention job to delete."""
        segments = self._parts()
        obsolete = segments[: len(segments) - len(self._live(segments))]
        return [(self.location / segment.folder).path for segment in obsolete]

    def _commit(self, segment: _TableSegment, df: DataFrame) -> None:
        segment_dir = self.location / segment.folder
        if not segment_dir.exists():
            self._own[segment] = ManagedFolder(segment_dir)
        Dataset(segment_dir).replace(df)
        (segment_dir / _COMMITTED).write_text()

    def _remove_own_before(self, oldest_retained: _TableSegment) -> None:
        """Delete older segments this instance wrote, so a long-running stream can't fill the disk."""
        for segment in [segment for segment in self._own if segment < oldest_retained]:
            self._own.pop(segment).remove()

    def _parts(self) -> list[_TableSegment]:
        return [
            _TableSegment.parse(name)
            for name in self.location.folders_with(_COMMITTED, "version-")
        ]

    @staticmethod
    def _live(segments: list[_TableSegment]) -> list[_TableSegment]:
        snapshot_index = max(
            (i for i, segment in enumerate(segments) if segment.whole), default=0
        )
        return segments[snapshot_index:]

    def _scan(self, segments: list[_TableSegment]) -> DataFrame:
        spark = self.location.spark
        if not segments:
            return empty_dataframe(spark, self.schema)
        return spark.read.schema(self.schema).parquet(
            *((self.location / segment.folder).path for segment in segments)
        )
