"""Reduce in-season margins according to how far sell-through lags a linear plan."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lower, rint, when

from hemline.functions.choices import typed_literal
from hemline.functions.dates import weeks_between
from hemline.functions.numeric import at_most, nan_to_null, divide, round_half_even
from hemline.rules import Rules
from hemline.seasons import SeasonCalendar

_GOAL_SCHEMA = "struct<sell_through: double, margin_floor: double, step: double>"
_POLICY_SCHEMA = f"struct<goals: map<string, {_GOAL_SCHEMA}>, other_groups: {_GOAL_SCHEMA}, ends: date, horizon: date>"


def with_start_date(stock: DataFrame, calendar: SeasonCalendar) -> DataFrame:
    """Add ``adjusted_date``, the date from which an article is expected to sell.

    This is the later of the publishing date and the subcategory's start date, so that, for example,
    swimwear published in January doesn't count as behind plan in February.
    """
    starts_by_cohort = {
        cohort: season.start_dates() for cohort, season in calendar.in_season().items()
    }
    subcat_starts = typed_literal(starts_by_cohort, "map<string, map<string, date>>")[
        col("cohort")
    ]
    start_date = greatest("publishing_date", subcat_starts[lower("subcat")])
    return stock.withColumn(
        "adjusted_date", when(subcat_starts.isNotNull(), start_date)
    )


def with_season_goals(stock: DataFrame, rules: Rules) -> DataFrame:
    """Add the sell-through goal, margin floor (``eos_tm``), step and dates of a row's season."""
    end_dates = {
        cohort: season.ends for cohort, season in rules.calendar.in_season().items()
    }
    policies = {
        cohort: asdict(policy)
        | {"ends": end_dates[cohort], "horizon": end_dates[policy.horizon]}
        for cohort, policy in rules.pacing.items()
    }
    policy, goal = col("_policy"), col("_goal")
    group_goal = coalesce(policy["goals"][col("season_group")], policy["other_groups"])
    columns = {
        "eos_st_goal": goal["sell_through"],
        "eos_tm": goal["margin_floor"],
        "max_reduction": goal["step"],
        "eos_date": policy["ends"],
        "horizon_date": policy["horizon"],
    }
    return (
        stock.withColumn(
            "_policy",
            typed_literal(policies, f"map<string, {_POLICY_SCHEMA}>")[col("cohort")],
        )
        .withColumn("_goal", group_goal)
        .withColumns(columns)
        .drop("_policy", "_goal")
    )


def weeks_online(run_date: Column) -> Column:
    """Return the rounded number of weeks since ``adjusted_date``; negative before that date."""
    return rint(weeks_between(col("adjusted_date"), run_date))


def planned_sell_through(weeks: Column) -> Column:
    """Return the planned sell-through after ``weeks``."""
    return nan_to_null(col("goal_perc_st_weekly") * weeks)


def weeks_behind(planned: Column) -> Column:
    """Return the shortfall against ``planned`` in weeks of planned sales, or 0 if ahead of plan."""
    actual = col("actual_st")
    shortfall = divide(planned - actual, col("goal_perc_st_weekly"))
    return when(actual > planned, 0.0).otherwise(shortfall)


def with_pacing(stock: DataFrame, rules: Rules) -> DataFrame:
    """Add each article's sell-through plan and ``weeks_behind_st``, its lag behind that plan."""
    week_columns = {
        "possible_weeks": weeks_between(col("adjusted_date"), col("eos_date")),
        "online_weeks": weeks_online(col("calc_date")),
    }
    return (
        stock.transform(with_start_date, rules.calendar)
        .transform(with_season_goals, rules)
        .withColumns(week_columns)
        .withColumn(
            "goal_perc_st_weekly", divide(col("eos_st_goal"), col("possible_weeks"))
        )
        .withColumn("target", planned_sell_through(col("online_weeks")))
        .withColumn("weeks_behind_st", weeks_behind(col("target")))
    )


def margin_headroom(margin: Column) -> Column:
    """Return ``margin`` minus the season's margin floor."""
    return margin - col("eos_tm")


def weekly_allowance(headroom: Column, run_date: Column) -> Column:
    """Divide the margin ``headroom`` by the weeks remaining until ``horizon_date``."""
    return divide(headroom, weeks_between(run_date, col("horizon_date")))


def margin_cut(lag_weeks: Column, allowance: Column) -> Column:
    """Return the margin reduction: one ``allowance`` per week of lag, capped at ``max_reduction``."""
    return at_most(nan_to_null(lag_weeks * allowance), col("max_reduction"))


def paced_margin(margin: Column, reduction: Column) -> Column:
    """Subtract ``reduction`` from ``margin``. Only the floor can raise a margin or fill a null one."""
    reduced_margin = round_half_even(nan_to_null(margin - reduction), places=3)
    return greatest(least(reduced_margin, margin), col("eos_tm"))


def with_paced_margin(
    stock: DataFrame, rules: Rules, step_scale: Column | float
) -> DataFrame:
    """Add the pacing columns, the resulting margin reduction and the new margin, ``new_tm``."""
    margin = col("actual_gm_im")
    limit_columns = {
        "max_reduction": col("max_reduction") * step_scale,
        "tm_margin": margin_headroom(margin),
    }
    return (
        with_pacing(stock, rules)
        .withColumns(limit_columns)
        .withColumn(
            "tm_margin_week", weekly_allowance(col("tm_margin"), col("calc_date"))
        )
        .withColumn(
            "tm_reduction", margin_cut(col("weeks_behind_st"), col("tm_margin_week"))
        )
        .withColumn("new_tm", paced_margin(margin, col("tm_reduction")))
    )
