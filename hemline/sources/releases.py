"""Atomic blue/green publishing of a bundle of datasets.

A bundle has two deployment slots, ``blue`` and ``green``. A new version is written to the inactive
slot and goes live when its numbered manifest is committed under ``_releases``. Readers load the
highest-numbered manifest and read the slot it points to. Live data is never moved or modified, so
this is also safe on object stores, and in-flight reads stay valid until the next write after a switch.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hemline.sources.datasets import Dataset
from hemline.sources.files import SUCCESS_MARKER, Location

_DEPLOYMENT_SLOTS = ("blue", "green")
_RELEASE_PREFIX = "release-"


class ReleaseError(RuntimeError):
    """Raised when a bundle has no complete version to read or switch to."""


@dataclass(frozen=True)
class Release:
    """Manifest for one bundle version: its slot, and each dataset's schema and fingerprint."""

    number: int
    label: str
    side: str
    file_format: str
    schemas: Mapping[str, str]
    stamps: Mapping[str, str]


@dataclass(frozen=True)
class ReleasedBundle:
    """Manages the releases in one folder. Concurrent publishers are not supported."""

    location: Location
    file_format: str = "parquet"

    def live(self) -> Release | None:
        return next(iter(self.latest(1)), None)

    def latest(self, count: int) -> list[Release]:
        """Return the latest ``count`` releases, starting with the live one."""
        manifest_names = self._manifests.names_starting(_RELEASE_PREFIX)[::-1][:count]
        return [
            Release(**json.loads((self._manifests / name).read_text()))
            for name in manifest_names
        ]

    def read(self, release: Release | None = None) -> dict[str, DataFrame]:
        """Read the datasets of ``release``, defaulting to the live release."""
        release = release or self.live()
        if release is None:
            raise ReleaseError(f"nothing has been released in {self.location.path}")
        self._require_intact(release)
        slot_folder = self.location / release.side
        return {
            name: Dataset(slot_folder / name, release.file_format).read(
                StructType.fromDDL(schema)
            )
            for name, schema in release.schemas.items()
        }

    def publish(
        self, label: str, write_fn: Callable[[Location], Mapping[str, DataFrame]]
    ) -> Release:
        """Write a new version to the inactive slot and make it the live release.

        ``write_fn`` must write one subfolder for each dataset it returns. If it fails or is
        interrupted, the live release is unchanged and a retry reuses the same slot.
        """
        live_release = self.live()
        slot = next(
            name
            for name in _DEPLOYMENT_SLOTS
            if live_release is None or name != live_release.side
        )
        datasets = write_fn(self.location / slot)
        folders = {name: self.location / slot / name for name in datasets}
        if incomplete := [
            name
            for name, folder in folders.items()
            if not (folder / SUCCESS_MARKER).exists()
        ]:
            raise ReleaseError(f"not completely written: {', '.join(incomplete)}")
        release = Release(
            number=live_release.number + 1 if live_release else 1,
            label=label,
            side=slot,
            file_format=self.file_format,
            schemas={name: df.schema.toDDL() for name, df in datasets.items()},
            stamps={name: folder.stamp() for name, folder in folders.items()},
        )
        return self._switch(release)

    def roll_back(self) -> Release:
        """Republish the previous release, failing if a later write has modified its data."""
        releases = self.latest(2)
        if len(releases) < 2:
            raise ReleaseError(f"there is no earlier release in {self.location.path}")
        live_release, previous_release = releases
        self._require_intact(previous_release)
        return self._switch(replace(previous_release, number=live_release.number + 1))

    @property
    def _manifests(self) -> Location:
        return self.location / "_releases"

    def _switch(self, release: Release) -> Release:
        manifest = self._manifests / f"{_RELEASE_PREFIX}{release.number:08d}.json"
        manifest.create_text(json.dumps(asdict(release), indent=2))
        return release

    def _require_intact(self, release: Release) -> None:
        if release == self.live():
            return
        for name, fingerprint in release.stamps.items():
            folder = self.location / release.side / name
            if not folder.exists() or folder.stamp() != fingerprint:
                raise ReleaseError(
                    f"{name} of release {release.number} has been written over"
                )
