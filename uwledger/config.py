"""Business settings of the underwriting-result jobs.

Every rate, list and threshold the jobs use lives here, so a new valuation
year, a new key account or a new expense rate is a settings change rather than
a code change.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    # Marketing name of the key account: its business is reported under its own
    # name and keeps its product package; all other business is reported under
    # the reporting intermediary and has no package.
    key_account: str = "Kalvoran Group"

    # Calendar years over which cover days are spread (both ends included).
    exposure_first_year: int = 2022
    exposure_last_year: int = 2030

    # Engineering class and the line-of-business phrases that make it heavy
    # equipment (matched case-sensitively anywhere in the line).
    equipment_cob: str = "EA"
    equipment_lob_phrases: tuple[str, ...] = ("CONSTRUCTION PLANT", "HEAVY EQUIPMENT")
    equipment_labels: tuple[str, str, str] = ("CPM HE", "NON HE", "other COB (non EA)")

    # Marketing group whose business is re-labelled as its own channel.
    partnership_group: str = "Partnership"
    partnership_channel: str = "PARTNERSHIP"

    # Cover longer than this many days is long-term; one more day is allowed
    # when the cover contains one of the listed leap days.
    long_term_days: int = 366
    leap_days: tuple[dt.date, ...] = (dt.date(2024, 2, 29),)

    # Scope of the segment table: first underwriting year and minimum premium.
    first_uw_year: int = 2022
    min_premium: int = 1

    # Fronting business in these classes has its RI commission restated to a
    # flat share of ceded premium, up to and including this underwriting year.
    restated_ri_comm_rate: float = 0.985 / 100
    restated_ri_comm_cobs: tuple[str, ...] = ("LB", "MS")
    restated_ri_comm_last_year: int = 2025

    # Expense loading on earned gross premium.
    opex_non_fronting: float = 12 / 100
    opex_fronting: float = 0.1 / 100

    # Lines containing this phrase (any case) earn premium and commission at once.
    credit_phrase: str = "CREDIT INSURANCE"

    # Flag values of the fronting column.
    fronting: str = "FRONTING"
    non_fronting: str = "NON_FRONTING"

    # Yearly statements: years and the order of the class columns.
    statement_years: tuple[int, ...] = (2025, 2024, 2023, 2022)
    statement_cobs: tuple[str, ...] = ("FR", "MV", "MC", "AV", "EA", "LB", "PA", "MS")

    # Agent-channel pack: channel, report year, first trend year.
    agent_channel: str = "AGENT"
    report_year: int = 2025
    trend_first_year: int = 2023

    # Years of the result KPIs.
    kpi_years: tuple[int, ...] = (2025, 2026)

    # Corrections that change results, all off by default.
    # Apply corrected cover dates before year, term, scope and exposure are
    # set (by default only earning uses them).
    correct_dates_first: bool = False
    # 'keep': every register listing of a policy gives a fact row.
    # 'reject': exact copies count once, and a policy listed with differing
    # dates keeps its own cover dates.
    date_fix_listings: str = "keep"
    # Spread a policy's recovery over its segments in proportion to their net
    # claims, instead of giving each segment the whole recovery.
    allocate_xol: bool = False


DEFAULT = Settings()
