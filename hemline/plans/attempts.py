"""Progress checkpoints for resuming an interrupted weekly run."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from hemline.sources.datasets import Dataset
from hemline.sources.files import Location

_PREFIX = "attempt-"
_FINGERPRINT = "fingerprint"
_REPORT = "report.json"


@dataclass(frozen=True)
class Attempt:
    """A folder holding a run's input fingerprint and a marker file for each dataset written."""

    folder: Location

    @classmethod
    def open(
        cls, attempts_dir: Location, fingerprint: str, restart: bool = False
    ) -> Attempt:
        """Resume the latest attempt if it is unfinished with the same inputs, or start a new one."""
        attempt_names = attempts_dir.folders_with(_FINGERPRINT, _PREFIX)
        if attempt_names and not restart:
            latest = attempts_dir / attempt_names[-1]
            same_inputs = (latest / _FINGERPRINT).read_text() == fingerprint
            if same_inputs and not (latest / _REPORT).exists():
                return cls(latest)
        attempt_number = (
            int(attempt_names[-1].removeprefix(_PREFIX)) + 1 if attempt_names else 1
        )
        folder = attempts_dir / f"{_PREFIX}{attempt_number:06d}"
        (folder / _FINGERPRINT).write_text(fingerprint)
        return cls(folder)

    def write(self, step: str, dataset: Dataset, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to ``dataset`` and return the result read back from storage.

        The write is skipped if this attempt already wrote the dataset and it hasn't changed since.
        """
        marker = self.folder / f"{step}.written"
        target = dataset.location
        if marker.exists() and target.exists() and marker.read_text() == target.stamp():
            return dataset.read(rows.schema)
        stored = dataset.replace(rows)
        marker.write_text(target.stamp())
        return stored

    def finish(self, report: str) -> None:
        """Write the report to mark this attempt complete, so the next run starts a new one."""
        (self.folder / _REPORT).write_text(report)
