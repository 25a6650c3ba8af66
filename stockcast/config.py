"""Configuration for the forecast and its downstream reports."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

# The 0.80 and 0.90 quantiles of Student's t with 3 degrees of freedom, for a five-year fit.
FIVE_YEAR_T_TREND = 0.978
FIVE_YEAR_T_MEAN = 1.638

# Item ID prefixes excluded from forecasts and purchasing reports.
EXCLUDED_PREFIXES = ("TST", "LBL", "LRS", "BRP", "CYL", "ISS")

# Purchasing report sections as (section name, vendor ID prefix) pairs.
REPORT_SECTIONS = (
    ("Inv_All", ""),
    ("Inv_RFD", "RFD"),
    ("Inv_LSA", "LSA"),
    ("Inv_ACR", "ACR"),
)


@dataclass(frozen=True)
class ForecastConfig:
    """Settings for the history window, the forecast bounds, and the item and vendor filters.

    Attributes:
        first_year: First calendar year of the history window.
        n_periods: Number of years in the history window.
        horizon: Number of years to forecast beyond the history window.
        t_trend: Number of standard errors by which the slope is varied for the forecast bounds.
        t_mean: Number of slope standard errors used for the band around mean demand.
        days_per_period: Number of days used to convert a yearly bound to a daily rate.
        excluded_prefixes: Item ID prefixes to exclude, matched case-insensitively.
        invoice_start: 1-based position of the invoice number in an issue's comment.
        invoice_length: Number of characters to search for the invoice number.
        sections: Report sections as ``(name, vendor prefix)``; an empty prefix matches every item.
        as_of: Date of the stock snapshot.
    """

    first_year: int = 2017
    n_periods: int = 5
    horizon: int = 1
    t_trend: float = FIVE_YEAR_T_TREND
    t_mean: float = FIVE_YEAR_T_MEAN
    days_per_period: int = 365
    excluded_prefixes: tuple[str, ...] = EXCLUDED_PREFIXES
    invoice_start: int = 11
    invoice_length: int = 15
    sections: tuple[tuple[str, str], ...] = REPORT_SECTIONS
    as_of: date = date(2022, 2, 15)

    def __post_init__(self) -> None:
        if self.n_periods < 3:
            raise ValueError(
                "a trend with a standard error needs n_periods of at least 3"
            )
        if self.n_periods != 5 and (
            self.t_trend == FIVE_YEAR_T_TREND or self.t_mean == FIVE_YEAR_T_MEAN
        ):
            raise ValueError(
                f"pass t_trend and t_mean for {self.n_periods - 2} degrees of freedom"
            )
        if isinstance(self.excluded_prefixes, str):
            raise ValueError(
                "excluded_prefixes is a sequence of prefixes, not one text"
            )
        if self.invoice_start < 1 or not 1 <= self.invoice_length <= 18:
            raise ValueError(
                "invoice_start counts from 1, and invoice_length must be 1 to 18 to fit a bigint"
            )

    @property
    def years(self) -> range:
        """The calendar years in the history window."""
        return range(self.first_year, self.first_year + self.n_periods)

    @property
    def last_year(self) -> int:
        """The most recent year in the history window."""
        return self.years[-1]

    @property
    def forecast_year(self) -> int:
        """The year that the forecast applies to."""
        return self.last_year + self.horizon

    @property
    def days_in_last_year(self) -> int:
        """Number of calendar days in the most recent year of the history window."""
        return date(self.last_year, 12, 31).timetuple().tm_yday

    @property
    def n_months(self) -> int:
        """Length of the history window in months."""
        return 12 * self.n_periods

    def columns(self, measure: str) -> list[str]:
        """Return the yearly column names for a measure, such as ``demand_2017``, oldest first."""
        return [f"{measure}_{year}" for year in self.years]


DEFAULT_CONFIG = ForecastConfig()
