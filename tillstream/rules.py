"""Business rule thresholds for order validation, anomaly detection and alerting."""

from dataclasses import dataclass
from datetime import timedelta


@dataclass(frozen=True)
class Rules:
    """Validation and anomaly thresholds. The checks are independent: a large order can be valid and anomalous.

    `accepted_currencies` and `late_after` are audit-only: violations are reported, but the orders are not rejected.
    """

    max_order_amount: float = 10_000.0
    amount_tolerance: float = 0.05
    high_quantity: int = 20
    high_amount: float = 5_000.0
    accepted_currencies: tuple[str, ...] = ("USD", "GBP", "EUR")
    late_after: timedelta = timedelta(minutes=10)


@dataclass(frozen=True)
class AlertLimits:
    """Per-period thresholds. Exceeding either triggers an alert; the rate check needs at least `min_events` events."""

    invalid_rate: float
    anomaly_count: int
    min_events: int = 1


DEFAULT_RULES = Rules()
HOURLY_ALERT_LIMITS = AlertLimits(invalid_rate=0.2, anomaly_count=40)
LIVE_ALERT_LIMITS = AlertLimits(invalid_rate=0.2, anomaly_count=10, min_events=5)
