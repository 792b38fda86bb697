"""Weekly markdown pricing for fashion retail, on Spark."""

from hemline.rules import DEFAULT_RULES, Rules
from hemline.seasons import Season, SeasonCalendar
from hemline.sources.tables import Tables

__all__ = ["DEFAULT_RULES", "Rules", "Season", "SeasonCalendar", "Tables"]
