"""The two scoring rules, shared by every batch and streaming job.

Both use a strict comparison on doubles: 3.45 hours billed for 3.0 worked is flagged because 3.0 * 1.15
evaluates to slightly less than 3.45, while 4.6 billed for 4.0 worked is not flagged.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from fieldtally.functions.columns import ColumnOrName, as_column, is_true

# Score added per rule violation, and the mean score at or above which a biller is high-risk.
RULE_WEIGHT = 0.5
HIGH_RISK_SCORE = 0.5


@dataclass(frozen=True)
class Rules:
    """Factors by which billed hours and rates may exceed actual hours and contract rates before being flagged."""

    hours_factor: float = 1.15
    rate_factor: float = 1.10

    def overbilling(
        self,
        billed: ColumnOrName = "billed_duration",
        worked: ColumnOrName = "real_duration",
    ) -> Column:
        """Check whether billed hours exceed the threshold; null if either input is null."""
        return as_column(billed) > as_column(worked) * self.hours_factor

    def wrong_rate(
        self,
        applied: ColumnOrName = "rate_applied",
        agreed: ColumnOrName = "contract_rate",
    ) -> Column:
        """Check whether the applied rate exceeds the threshold; null if either input is null."""
        return as_column(applied) > as_column(agreed) * self.rate_factor

    def flagged(self) -> Column:
        """Check whether an invoice violates at least one rule. Never returns null."""
        return is_true(self.overbilling() | self.wrong_rate())

    def anomaly_score(self) -> Column:
        """Score an invoice 0, 0.5 or 1 for zero, one or two rule violations. Never returns null."""
        is_overbilling = is_true(self.overbilling())
        is_wrong_rate = is_true(self.wrong_rate())
        return (is_overbilling.cast("int") + is_wrong_rate.cast("int")) * RULE_WEIGHT

    def score(self, invoices: DataFrame) -> DataFrame:
        """Add both rule flags and the anomaly score to batch or streaming invoices, keeping every row."""
        return invoices.withColumns(
            {
                "is_overbilling": self.overbilling(),
                "is_wrong_rate": self.wrong_rate(),
                "anomaly_score": self.anomaly_score(),
            }
        )


DEFAULT_THRESHOLDS = Rules()
