"""Season calendar and stock cohort definitions."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

NEW = "new"
CURRENT = "current"
LAST = "last"
OLD = "old"
CARRYOVER = "carryover"

IN_SEASON_COHORTS = (NEW, CURRENT)
AGED_COHORTS = (LAST, OLD)
SEASONAL_COHORTS = (*IN_SEASON_COHORTS, *AGED_COHORTS)
COHORTS = (*SEASONAL_COHORTS, CARRYOVER)

# The season code of stock that is not tied to a season.
CARRYOVER_SEASON = "CO"

# The month in which each subcategory starts selling, for spring-summer and autumn-winter.
START_MONTHS = {
    "SS": {
        2: ("scarves", "gloves", "coats"),
        3: ("jackets", "sweatshirts", "knitwear", "pullovers", "boots"),
        4: ("shirts", "dresses", "blazers", "heels", "lace ups", "platforms"),
        5: (
            "hats",
            "t-shirts",
            "tops",
            "shorts",
            "polo shirts",
            "track pants",
            "slip ons",
            "flats",
            "sandals",
            "slides",
            "loafers",
        ),
        6: ("sunglasses", "swimwear"),
    },
    "AW": {
        9: ("sunglasses", "shorts", "swimwear", "slides"),
        10: (
            "t-shirts",
            "tops",
            "shirts",
            "sweatshirts",
            "dresses",
            "polo shirts",
            "track pants",
            "blazers",
            "slip ons",
            "flats",
            "sandals",
            "loafers",
            "platforms",
        ),
        11: (
            "hats",
            "scarves",
            "gloves",
            "jackets",
            "knitwear",
            "coats",
            "pullovers",
            "boots",
            "heels",
            "lace ups",
        ),
    },
}


@dataclass(frozen=True)
class Season:
    """A selling season, defined by its code (such as ``SS26``) and end date.

    The code determines the year and each subcategory's default start month. Set ``start_months``
    to replace the defaults.
    """

    code: str
    ends: date
    start_months: Mapping[int, tuple[str, ...]] | None = None

    def __post_init__(self) -> None:
        if not re.fullmatch(r"(SS|AW)[0-9]{2}", self.code):
            raise ValueError(
                f"season code {self.code!r} is not of the form SS26 or AW26"
            )

    def start_dates(self) -> dict[str, date]:
        """Return the sales start date of each listed subcategory, keyed by lowercase name."""
        season_type = self.code[:2]
        year = 2000 + int(self.code[2:])
        months = (
            START_MONTHS[season_type]
            if self.start_months is None
            else self.start_months
        )
        return {
            name.lower(): date(year, month, 1)
            for month in months
            for name in months[month]
        }


@dataclass(frozen=True)
class SeasonCalendar:
    """The new, current, last and future seasons as of a run date. Other seasons count as old."""

    run_date: date
    new: Season
    current: Season
    last: str
    future: str

    def __post_init__(self) -> None:
        codes = [*self.season_codes().values(), self.future]
        if len(set(codes)) < len(codes):
            raise ValueError(
                f"new, current, last and future seasons must differ, got {codes}"
            )

    def in_season(self) -> dict[str, Season]:
        """Return the active selling seasons, keyed by cohort."""
        return {NEW: self.new, CURRENT: self.current}

    def season_codes(self) -> dict[str, str]:
        """Return the season code of each single-season cohort, newest first."""
        return {NEW: self.new.code, CURRENT: self.current.code, LAST: self.last}


SPRING_2026 = SeasonCalendar(
    run_date=date(2026, 2, 3),
    new=Season("SS26", ends=date(2026, 5, 1)),
    current=Season("AW25", ends=date(2026, 4, 1)),
    last="SS25",
    future="AW26",
)

AUTUMN_2026 = SeasonCalendar(
    run_date=date(2026, 8, 4),
    new=Season("AW26", ends=date(2026, 11, 1)),
    current=Season("SS26", ends=date(2026, 10, 1)),
    last="AW25",
    future="SS27",
)
