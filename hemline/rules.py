"""Immutable business rule configuration for a pricing run.

Margins are fractions of the price. A *step* is the maximum margin change in one run.
Customize the rules with ``dataclasses.replace`` or load them with ``hemline.settings``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import StrEnum

from hemline.seasons import (
    AGED_COHORTS,
    CARRYOVER,
    COHORTS,
    CURRENT,
    IN_SEASON_COHORTS,
    LAST,
    NEW,
    OLD,
    SPRING_2026,
    SeasonCalendar,
)

# Valid values of ``season_group`` in the feeds.
CARRYOVER_GROUP = "1. Carry-Overs"
NO_MARKDOWN_GROUP = "2. Seasonal no MD"
SEASONAL_GROUP = "3. Seasonal"
RESTRICTED_GROUP = "4. Restricted"
RESTRICTED_CATEGORIES_GROUP = "4. Restricted Categories"
SEASON_GROUPS = (
    CARRYOVER_GROUP,
    NO_MARKDOWN_GROUP,
    SEASONAL_GROUP,
    RESTRICTED_GROUP,
    RESTRICTED_CATEGORIES_GROUP,
)


@dataclass(frozen=True)
class Scope:
    """Repricing eligibility. Articles must have been online for more than ``min_age_days``."""

    excluded_groups: tuple[str, ...] = (RESTRICTED_GROUP,)
    excluded_brands: tuple[str, ...] = ("Norvask Outlet",)
    min_age_days: int = 14


@dataclass(frozen=True)
class SeasonGoal:
    """End-of-season sell-through target, with the margin floor and step that limit markdowns."""

    sell_through: float | None
    margin_floor: float
    step: float


@dataclass(frozen=True)
class PacingPolicy:
    """Goals for an in-season cohort, keyed by season group.

    The margin above the floor is spread over the remaining weeks of the ``horizon`` cohort's
    season.
    """

    goals: Mapping[str, SeasonGoal]
    other_groups: SeasonGoal
    horizon: str = CURRENT

    def __post_init__(self) -> None:
        if self.horizon not in IN_SEASON_COHORTS:
            raise ValueError(f"horizon must be one of {', '.join(IN_SEASON_COHORTS)}")


@dataclass(frozen=True)
class Band:
    """Target margin and step that apply while sell-through is less than ``below``."""

    below: float
    margin: float
    step: float


@dataclass(frozen=True)
class BandPolicy:
    """Ascending sell-through bands for an aged cohort, keyed by season group.

    Stock with sell-through beyond the highest band keeps its current margin. If ``lifts`` is set,
    a margin below the band's target is raised to that target.
    """

    bands: Mapping[str, tuple[Band, ...]]
    lifts: bool


@dataclass(frozen=True)
class CoverRule:
    """Target margin for carry-over stock matching a status and weeks-of-cover and quantity limits.

    If ``margin`` is None, the target is the current margin plus the step. A target above the
    current margin applies only if ``may_raise`` is set.
    """

    status: str
    step: float
    margin: float | None = None
    cover_above: float | None = None
    cover_below: float | None = None
    qty_above: int | None = None
    may_raise: bool = False


@dataclass(frozen=True)
class ChannelTerms:
    """Gross-to-net retail price ratio and the two-tier fee for the CE channel."""

    gross_to_net: float = 1.22
    fee_threshold: float = 600.0
    low_fee_factor: float = 1.01
    low_fee: float = 7.5
    high_fee: float = 17.0


@dataclass(frozen=True)
class Market:
    """A reseller market with its two pricebooks, variable cost key and euro exchange rate."""

    name: str
    reseller_book: str
    retail_book: str
    cost_key: str
    fx: float = 1.0

    @property
    def reseller_column(self) -> str:
        return f"{self.name}_ab"

    @property
    def retail_column(self) -> str:
        # ROW is a reserved word in SQL.
        return "row_" if self.name == "row" else self.name


# Sell-through goals, margin floors and weekly steps for the two in-season cohorts.
PACING = {
    NEW: PacingPolicy(
        goals={
            SEASONAL_GROUP: SeasonGoal(sell_through=0.60, margin_floor=0.0, step=0.05),
            NO_MARKDOWN_GROUP: SeasonGoal(
                sell_through=0.55, margin_floor=0.10, step=0.05
            ),
        },
        other_groups=SeasonGoal(sell_through=None, margin_floor=0.10, step=0.05),
    ),
    CURRENT: PacingPolicy(
        goals={
            SEASONAL_GROUP: SeasonGoal(
                sell_through=0.85, margin_floor=-0.05, step=0.10
            ),
            NO_MARKDOWN_GROUP: SeasonGoal(
                sell_through=0.75, margin_floor=0.05, step=0.10
            ),
        },
        other_groups=SeasonGoal(sell_through=None, margin_floor=0.05, step=0.10),
    ),
}

# Sell-through bands for last season's and older stock.
BAND_POLICIES = {
    LAST: BandPolicy(
        bands={
            SEASONAL_GROUP: (
                Band(below=0.30, margin=-0.15, step=-0.15),
                Band(below=0.60, margin=-0.13, step=-0.10),
                Band(below=0.95, margin=-0.10, step=-0.10),
            ),
            NO_MARKDOWN_GROUP: (
                Band(below=0.25, margin=-0.07, step=-0.10),
                Band(below=0.40, margin=-0.05, step=-0.10),
                Band(below=0.85, margin=-0.02, step=-0.10),
            ),
        },
        lifts=False,
    ),
    OLD: BandPolicy(
        bands={
            SEASONAL_GROUP: (
                Band(below=0.30, margin=-0.35, step=-0.15),
                Band(below=0.60, margin=-0.30, step=-0.15),
                Band(below=0.95, margin=-0.25, step=-0.10),
            ),
            NO_MARKDOWN_GROUP: (
                Band(below=0.25, margin=-0.25, step=-0.15),
                Band(below=0.40, margin=-0.20, step=-0.10),
                Band(below=0.85, margin=-0.15, step=-0.10),
            ),
        },
        lifts=True,
    ),
}

# Carry-over margins by status and weeks of cover. The first matching rule applies.
COVER_RULES = (
    CoverRule("Existing CO", qty_above=2, cover_above=56, margin=0.05, step=-0.10),
    CoverRule("Existing CO", qty_above=2, cover_above=36, margin=0.15, step=-0.10),
    CoverRule("Existing CO", cover_below=20, step=0.05, may_raise=True),
    CoverRule("New CO", qty_above=2, cover_above=56, margin=0.05, step=-0.10),
    CoverRule("New CO", qty_above=2, cover_above=36, margin=0.15, step=-0.10),
    CoverRule("New CO", cover_below=20, step=0.05),
    CoverRule("LS Existing CO", qty_above=2, cover_above=56, margin=0.0, step=-0.10),
    CoverRule("LS Existing CO", qty_above=2, cover_above=36, margin=0.05, step=-0.10),
    CoverRule("LS New CO", cover_above=56, margin=-0.05, step=-0.10),
    CoverRule("LS New CO", cover_above=36, margin=0.0, step=-0.10),
    CoverRule("Discontinued CO", cover_above=56, margin=-0.20, step=-0.15),
    CoverRule("Discontinued CO", cover_above=36, margin=-0.15, step=-0.15),
)

# Reseller markets. Exchange rates are in units of local currency per euro.
MARKETS = (
    Market("row1", "09ROW1_AB", "09ROW1", "ROW1"),
    Market("row", "09ROW_AB", "09ROW", "ROW"),
    Market("au", "09AU_AB", "09AU", "AU"),
    Market("kr", "09KR_AB", "09KR", "KR"),
    Market("cn", "09CN_AB", "09CN", "CN"),
    Market("gb", "09GB_AB", "09GB", "GB", fx=0.86),
    Market("us", "09US_AB", "09US", "US", fx=1.08),
    Market("jp", "09JP_AB", "09JP", "JP", fx=165.0),
    Market("hk", "09HK_AB", "09HKMO", "HKMO"),
)


@dataclass(frozen=True)
class ResellerTerms:
    """Pricing terms for resellers.

    The reseller margin is ``margin_gap`` below the channel margin, and prices are capped at
    ``retail_share`` of retail. The LNBX price list copies its prices from ``lnbx_market``.
    """

    markets: tuple[Market, ...] = MARKETS
    cohorts: tuple[str, ...] = (NEW, CURRENT, OLD, CARRYOVER)
    margin_gap: float = 0.05
    retail_share: float = 0.85
    lnbx_market: str = "hk"

    def __post_init__(self) -> None:
        if unknown := set(self.cohorts) - set(COHORTS):
            raise ValueError(f"unknown cohorts: {', '.join(sorted(unknown))}")
        if self.lnbx_market not in (market.name for market in self.markets):
            raise ValueError(
                f"lnbx_market {self.lnbx_market!r} is not one of the markets"
            )


class CarryoverExemption(StrEnum):
    """Strategies for excluding continuing carry-over lines from a run."""

    DROP_CONTINUING = "drop_continuing"
    OVERSTOCKED_EXISTING = "overstocked_existing"


@dataclass(frozen=True)
class PriceOverride:
    """Replace prices that are at least ``threshold`` below retail with ``factor`` times retail."""

    threshold: float
    factor: float
    ce_fee: float = 15.0


@dataclass(frozen=True)
class OptionalRules:
    """Opt-in rules, disabled by default. See ``hemline.operators.optional`` for details.

    ``drop_infinite_margins`` leaves aged stock with an infinite margin unpriced. Such margins come
    from a current price of 0, so this affects the cohort summaries but never the catalogue.
    """

    drop_infinite_margins: bool = False
    price_ratchet: bool = False
    carryover_shield: CarryoverExemption | None = None
    reset_from_sell_through: float | None = None
    restricted_override: PriceOverride | None = None


@dataclass(frozen=True)
class Rules:
    """The complete pricing configuration. Together with the input tables, it determines prices."""

    calendar: SeasonCalendar = SPRING_2026
    scope: Scope = Scope()
    pacing: Mapping[str, PacingPolicy] = field(default_factory=PACING.copy)
    ladders: Mapping[str, BandPolicy] = field(default_factory=BAND_POLICIES.copy)
    cover_rules: tuple[CoverRule, ...] = COVER_RULES
    carryover_floor: float = -0.25
    restricted_retail_share: float = 0.8
    ideal_margin: float = 0.25
    protected_ideal_margin: float = 0.30
    reduced_brands: tuple[str, ...] = ()
    channels: ChannelTerms = ChannelTerms()
    resellers: ResellerTerms = ResellerTerms()
    optional: OptionalRules = OptionalRules()

    def __post_init__(self) -> None:
        for name, cohorts in (("pacing", IN_SEASON_COHORTS), ("ladders", AGED_COHORTS)):
            if getattr(self, name).keys() != set(cohorts):
                raise ValueError(
                    f"{name} must be given for exactly {' and '.join(cohorts)}"
                )


DEFAULT_RULES = Rules()
