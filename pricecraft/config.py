"""Business constants shared by the jobs.

They are plain defaults; every job takes them as keyword arguments so a team can
run another calendar or other bands without editing code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Decision day of the current pricing run (a Friday, pricing four days ahead).
DECISION_DATE = dt.date(2024, 7, 26)

# Demand model training and scoring windows used by the model reports.
TRAIN_BEFORE = dt.date(2024, 7, 9)
SCORE_FROM = dt.date(2024, 7, 9)
SCORE_TO = dt.date(2024, 7, 22)

# Store type codes as they arrive in the drops, and the cohort each maps to.
COHORT_CODES = {"PILOTO": "pilot", "CONTROL": "control", "DIGITAL": "digital"}

# Index base: a series' first credit offer price is rescaled to this value.
INDEX_BASE = 1000.0

# Model inputs, in the order the demand model sees them.
MODEL_INPUTS = (
    "index_d1",
    "index_d2",
    "index_d3",
    "index_d4",
    "age",
    "change",
    "month",
    "store_day",
    "credit_day",
)

# Promotion names used as model flags; any other day is a regular day.
STORE_DAY = "Store Day"
CREDIT_DAY = "Credit Day"
REGULAR_DAY = "Regular Day"


@dataclass(frozen=True)
class PricingRules:
    """Bands and tiers of the price optimizer, in percent of the national price."""

    options: int = 100  # candidate prices per product
    grid_low: float = 0.85  # first candidate as a share of the national price
    grid_step: float = 0.003  # step between candidates as a share of national
    top_tier_share: float = 0.3  # share of a segment that gets the wide band
    top_band: tuple[int, int] = (90, 100)
    other_band: tuple[int, int] = (97, 102)
    wide_segment: int = 10  # segment whose products all get the wide band
    fallback_share: float = 0.97  # fallback offer as a share of national
    demand_credit_band: tuple[float, float] = (0.95, 1.05)
    demand_cash_band: tuple[float, float] = (0.90, 1.10)


@dataclass(frozen=True)
class DecisionDays:
    """Weekdays that start a pricing period and the days each one prices."""

    tuesday_horizon: int = 3
    friday_horizon: int = 4


DEFAULT_RULES = PricingRules()
