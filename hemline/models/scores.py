"""Container for model predictions and their evaluation metrics."""

from __future__ import annotations

import json
import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from hemline.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)


class ScoredPredictions(NamedTuple):
    """Predictions and their metrics on held-out data. A metric is None if it can't be computed."""

    predictions: DataFrame
    scores: dict[str, str | float | None]

    def report(self, name: str, output_dir: str | None) -> DataFrame:
        """Log the scores, write them to ``scores/<name>.json`` and return the predictions."""
        log.info("%s: %s", name, self.scores)
        folder = resolve_output_folder(self.predictions.sparkSession, output_dir)
        (folder / "scores" / f"{name}.json").write_text(json.dumps(self.scores))
        return self.predictions
