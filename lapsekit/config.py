"""Parameters of the churn recipe and the ledger schemas.

Everything the feature and model jobs treat as a constant lives in one frozen
``ChurnConfig`` so that a back-test (the default) and a forward-looking scoring
run differ only in ``as_of``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

# Text values that mean "missing" in the semicolon-separated export: the usual
# CSV reader null list plus the ``NaT`` token of date columns. Matching is exact
# (case-sensitive, untrimmed).
NULL_TOKENS = (
    "", "NaT", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
    "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Field order of one export line (the header names them in this order).
EXPORT_FIELDS = (
    "customer_key", "registration_date", "year_of_birth", "gender",
    "acquisition_channel_id", "transaction_date", "bet_nb", "bet_amount",
    "profit_loss", "deposit_nb", "deposit_amount", "segment",
)

DATE_COLUMNS = ("registration_date", "transaction_date")
TEXT_COLUMNS = ("year_of_birth", "gender", "acquisition_channel_id", "profit_loss", "segment")
DOUBLE_COLUMNS = ("bet_nb", "bet_amount", "deposit_nb", "deposit_amount")

# Column order of the typed ledger (null tokens removed, dates parsed).
TYPED_LEDGER_COLUMNS = (
    "line_no", "customer_key", "registration_date", "year_of_birth", "gender",
    "acquisition_channel_id", "transaction_date", "profit_loss", "segment",
    "bet_nb", "bet_amount", "deposit_nb", "deposit_amount",
)

# The classifier's input, in model order.
FEATURES = (
    "acquisition_channel_id", "year_of_birth", "customer_fidelity",
    "ndays_last_transaction", "frequency_transactions", "total_bet_nb",
    "total_deposit_nb", "mean_bet_amount",
)
LABEL = "target"
KEY = "customer_key"
ORDER = "line_no"

# Acquisition channels that count as frequent; compared as exact text.
FREQUENT_CHANNELS = ("10", "11", "12", "14", "16", "17", "20")


@dataclass(frozen=True)
class ChurnConfig:
    """Dates, band edges and sampling settings of one feature/model run.

    ``as_of`` is the observation date; records up to ``cutoff`` (``as_of`` minus
    the horizon) are observed, and a customer whose last record is more than
    ``horizon_days`` before ``as_of`` is labelled inactive.
    """

    as_of: dt.date = dt.date(2019, 7, 23)
    horizon_days: int = 90
    # Customers born earlier are in no band.
    oldest_birth_year: int = 1900
    # Ages in the year of ``as_of`` at which one birth band ends and the next begins.
    age_edges: tuple[int, ...] = (60, 35, 18)
    # Tenure band edges in days from registration to the cutoff.
    tenure_edges: tuple[int, ...] = (-100, 365, 730, 1095)
    frequent_channels: tuple[str, ...] = field(default=FREQUENT_CHANNELS)
    train_fraction: float = 0.7
    seed: int = 123

    @property
    def cutoff(self) -> dt.date:
        return self.as_of - dt.timedelta(days=self.horizon_days)

    @property
    def birth_edges(self) -> tuple[int, ...]:
        """Right-closed birth-band edges: 1900, 1959, 1984 and 2001 in 2019."""
        return (self.oldest_birth_year, *(self.as_of.year - age for age in self.age_edges))

    def shifted(self, days: int) -> "ChurnConfig":
        """The same recipe observed ``days`` later (for forward-looking scoring)."""
        return replace(self, as_of=self.as_of + dt.timedelta(days=days))


DEFAULT_CONFIG = ChurnConfig()
