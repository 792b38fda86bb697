"""Step the margins of last season's and older stock towards their sell-through band's target."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, greatest, when

from hemline.functions.choices import typed_literal, first_match
from hemline.functions.numeric import at_most
from hemline.rules import BandPolicy

_BAND_SCHEMA = "struct<below: double, margin: double, step: double>"

# Every band policy ends with a catch-all band for sell-through up to and including 100%.
_SOLD_OUT = {"below": math.nextafter(1.0, math.inf), "margin": None, "step": 0.0}
_DEFAULT_BAND = {"margin": 0.0, "step": 0.0}


def with_band(stock: DataFrame, ladders: Mapping[str, BandPolicy]) -> DataFrame:
    """Add ``band`` (the ``margin`` and ``step`` for the row's sell-through) and ``band_lifts``.

    The band margin is null for nearly sold-out stock, which keeps its current margin. Rows that
    match no band, due to an unknown group or invalid sell-through, default to a margin and step of
    0. Cohorts missing from ``ladders`` get a null band.
    """
    band_lookup = {
        cohort: {
            group: [*map(asdict, bands), _SOLD_OUT]
            for group, bands in policy.bands.items()
        }
        for cohort, policy in ladders.items()
    }
    max_bands = max(
        (len(bands) for groups in band_lookup.values() for bands in groups.values()),
        default=0,
    )
    raisable_cohorts = [cohort for cohort, policy in ladders.items() if policy.lifts]

    cohort = col("cohort")
    bands = typed_literal(
        band_lookup, f"map<string, map<string, array<{_BAND_SCHEMA}>>>"
    )
    candidate_bands = [get("_bands", index) for index in range(max_bands)]
    cases = [(col("actual_st") < band["below"], band) for band in candidate_bands]
    fallback = (cohort.isin(*ladders), typed_literal(_DEFAULT_BAND, _BAND_SCHEMA))
    return (
        stock.withColumn("_bands", bands[cohort][col("season_group")])
        .withColumns(
            {
                "band": first_match([*cases, fallback]),
                "band_lifts": cohort.isin(raisable_cohorts),
            }
        )
        .drop("_bands")
    )


def band_target(margin: Column) -> Column:
    """Return the band's target margin, falling back to the current ``margin``."""
    return coalesce(col("band.margin"), margin)


def banded_margin(price: Column, margin: Column, step: Column) -> Column:
    """Move ``margin`` one ``step`` towards the band target. Unpriced articles get the target."""
    target = band_target(margin)
    stepped_margin = greatest(target, margin + step)
    should_raise = col("band_lifts") & (margin < target)
    new_margin = when(should_raise, stepped_margin).otherwise(
        at_most(margin, stepped_margin)
    )
    return when(price > 0, new_margin).otherwise(target)


def with_banded_margin(
    stock: DataFrame, ladders: Mapping[str, BandPolicy], step_scale: Column | float
) -> DataFrame:
    """Add the band's target margin (``calculated_tm``), its step and the resulting ``new_tm``."""
    margin = col("actual_gm_im")
    band_columns = {
        "calculated_tm": when(col("band").isNotNull(), band_target(margin)),
        "max_reduction": col("band.step") * step_scale,
    }
    return (
        with_band(stock, ladders)
        .withColumns(band_columns)
        .withColumn("new_tm", banded_margin(col("pb_im"), margin, col("max_reduction")))
        .drop("band", "band_lifts")
    )
