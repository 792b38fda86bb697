"""An append-only Parquet table with one row per key, compacted to limit its directory count."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from heapq import nlargest
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright
from pyspark.sql.types import IntegralType, StructType

from hemline.operators.relational import empty_dataframe
from hemline.sources.datasets import Dataset
from hemline.sources.files import SUCCESS_MARKER, Location, ManagedFolder

_MAX_RANGES = 64
_MAX_CLUSTERS = 20_000


@dataclass(frozen=True)
class KeyedLog:
    """A table optimized for frequent small appends and range scans on the ``order`` column.

    Appends are numbered from 1, and each writes one segment directory. Compaction is tiered: every
    ``fan_in``-th append compacts the last ``fan_in`` appends, every ``fan_in ** 2``-th compacts the
    last ``fan_in ** 2``, and so on. After ``n`` appends, a row has been written ``log(n)`` times
    and fewer than ``fan_in * log(n)`` segments are active. Rows with the same ``key`` must have the
    same ``order`` value.
    """

    location: Location
    schema: StructType
    key: str
    order: str
    fan_in: int = 8
    _own: dict[int, ManagedFolder] = field(default_factory=dict, init=False, repr=False)

    def exists(self) -> bool:
        return bool(self._parts())

    def read(self) -> DataFrame:
        return self._scan(self._live(self._latest()))

    def append_new(self, df: DataFrame, scan_filter: Column | None = None) -> None:
        """Append rows with new keys from a deduplicated ``df``. A failed append adds nothing.

        If ``range_of(df)`` has already been computed, pass it as ``scan_filter``.
        """
        segment_id = self._latest() + 1
        if active := self._live(segment_id - 1):
            scan_filter = self.range_of(df) if scan_filter is None else scan_filter
            if scan_filter is None:
                return
            df = df.join(self._scan(active).filter(scan_filter), self.key, "left_anti")
        elif scan_filter is None and df.filter(col(self.order).isNotNull()).isEmpty():
            return
        if to_compact := [
            seg for seg in active if seg > segment_id - self._span(segment_id)
        ]:
            df = (
                self._scan(to_compact)
                .unionByName(df)
                .repartitionByRange(self.order, self.key)
            )
        segment_dir = self._folder(segment_id)
        if not segment_dir.exists():
            self._own[segment_id] = ManagedFolder(segment_dir)
        Dataset(segment_dir).replace(df.sortWithinPartitions(self.order))
        # Retain the previously active segments for in-flight readers.
        for seg in self._own.keys() - {*active, segment_id}:
            self._own.pop(seg).remove()

    def range_of(self, df: DataFrame) -> Column | None:
        """Return a filter for the existing rows that could match ``df``, or None if it is empty.

        Integer columns use a bounded number of ranges that exclude the widest gaps, so an outlier
        doesn't force a scan of everything between it and the other values.
        """
        column = col(self.order)
        if not isinstance(self.schema[self.order].dataType, IntegralType):
            low, high = df.agg(F.min(column), F.max(column)).first()
            return None if low is None else column.between(low, high)
        ranges = [
            column.between(*bounds)
            for bounds in _merge_clusters_into_ranges(_compute_key_clusters(df, column))
        ]
        return reduce(or_, ranges) if ranges else None

    def superseded(self) -> list[str]:
        """Return the paths that new readers no longer need, for a retention job to delete."""
        active = self._live(self._latest())
        return [self._folder(seg).path for seg in self._parts() if seg not in active]

    def _span(self, segment_id: int) -> int:
        """Return the number of appends contained in a segment."""
        return (
            1
            if segment_id % self.fan_in
            else self.fan_in * self._span(segment_id // self.fan_in)
        )

    def _live(self, latest_id: int) -> list[int]:
        return (
            [*self._live(latest_id - self._span(latest_id)), latest_id]
            if latest_id
            else []
        )

    def _latest(self) -> int:
        return max(self._parts(), default=0)

    def _parts(self) -> list[int]:
        dir_names = self.location.folders_with(SUCCESS_MARKER, "append-")
        return [int(name.removeprefix("append-")) for name in dir_names]

    def _folder(self, segment_id: int) -> Location:
        return self.location / f"append-{segment_id:010d}"

    def _scan(self, segments: list[int]) -> DataFrame:
        spark = self.location.spark
        if not segments:
            return empty_dataframe(spark, self.schema)
        return spark.read.schema(self.schema).parquet(
            *(self._folder(seg).path for seg in segments)
        )


def _compute_key_clusters(df: DataFrame, column: Column) -> list[tuple[int, int]]:
    """Return sorted (min, max) bounds per bin, widening bins until within ``_MAX_CLUSTERS``."""
    for bits in range(6, 64, 6):
        bins = df.filter(column.isNotNull()).groupBy(
            shiftright(column.cast("long"), bits)
        )
        bounds = bins.agg(F.min(column), F.max(column)).head(_MAX_CLUSTERS + 1)
        if len(bounds) <= _MAX_CLUSTERS:
            break
    return sorted((low, high) for _, low, high in bounds)


def _merge_clusters_into_ranges(
    clusters: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Merge adjacent clusters into at most ``_MAX_RANGES`` ranges, splitting at the widest gaps."""
    gaps = {
        i: right[0] - left[1] for i, (left, right) in enumerate(pairwise(clusters), 1)
    }
    split_points = sorted(
        {0, *nlargest(_MAX_RANGES - 1, gaps, gaps.get), len(clusters)}
    )
    return [
        (clusters[start][0], clusters[end - 1][1])
        for start, end in pairwise(split_points)
    ]
