"""Business constants of the replenishment reports, gathered in one frozen object.

Every operator takes a ``Policy`` so that status sets, window lengths and the
decision constants are stated once and can be changed per run.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Countries in the order in which regional reports place them side by side.
DEFAULT_COUNTRIES = ("MY", "TH", "TW", "ID", "VN", "PH")

DEFAULT_RUN_DATE = dt.date(2026, 6, 1)


@dataclass(frozen=True)
class Policy:
    # Purchase request statuses: open (approved or waiting), dead (rejected,
    # deleted, withdrawn), and the set the "cancelled" flag looks for.
    active_pr: tuple[int, ...] = (1, 3, 4)
    dead_pr: tuple[int, ...] = (2, 5, 6)
    cancelled_pr: tuple[int, ...] = (2, 4, 5, 6)
    approved_pr: int = 4
    # Purchase order statuses: live orders and those that can be received.
    live_po: tuple[int, ...] = (1, 2, 3, 5)
    receivable_po: tuple[int, ...] = (2, 3, 5)
    # Contract types whose daily rows are read.
    contracts: tuple[str, ...] = ("B2C", "B2B2C")
    # Ledger reason that is not a replenishment and is left out everywhere.
    excluded_reason: str = "Re-Inbound"
    # Stock colours that mark a problem.
    problem_colors: tuple[str, ...] = ("Grey", "Black", "Red")
    # Days of history each extract reads, counted back from the run date.
    core_lookback: int = 91
    supply_lookback: int = 42
    mart_lookback: int = 91
    # Demand windows, in days including the as-of day.
    demand_days: int = 30
    volatility_days: int = 85
    organic_days: int = 31
    sales_total_days: int = 90
    spike_sigmas: int = 2
    volatility_cap: float = 7.0
    # Coverage given to positive stock with zero demand: a marker, not a cap.
    no_demand_coverage: float = 91.0
    internal_lead_time: int = 3
    # Procurement windows.
    in_progress_days: int = 15
    document_days: int = 85
    cancelled_days: int = 14
    color_days: int = 7
    no_order_age: int = 90
    stockout_recent_days: int = 14
    onset_days: int = 28
    # Weekly demand readings.
    weeks: int = 12
    eight_weeks: int = 8
    # Replayed reorder history, in days ending yesterday.
    history_days: int = 56


DEFAULT_POLICY = Policy()


def report_dates(run_date: dt.date) -> dict[str, dt.date]:
    """The as-of dates of a run: four weeks, two weeks and one day back."""
    return {
        "W4": run_date - dt.timedelta(days=28),
        "W2": run_date - dt.timedelta(days=14),
        "Y": run_date - dt.timedelta(days=1),
    }


def week_offset(run_date: dt.date, as_of: dt.date) -> int:
    """Week offset of a report date: 4 at T-28, 2 at T-14, 0 at T-1."""
    return {28: 4, 14: 2, 1: 0}[(run_date - as_of).days]
