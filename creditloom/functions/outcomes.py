"""Evaluation metrics computed from the confusion matrix columns ``tn``, ``fp``, ``fn`` and ``tp``."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

CONFUSION_MATRIX_CELLS = ("tn", "fp", "fn", "tp")


@dataclass(frozen=True)
class PayoffMatrix:
    """The lender's payoff for each outcome, in units of the profit on one repaid loan."""

    granted_and_repaid: int = 1
    wrongly_refused: int = -1
    granted_and_defaulted: int = -10
    rightly_refused: int = 0

    def gain(self) -> Column:
        """Return the total payoff across all decisions."""
        return self._worth(*map(F.col, CONFUSION_MATRIX_CELLS))

    def worth_of(self, defaulted: Column, refused: Column) -> Column:
        """Return the payoff of a single decision, given its binary label and prediction."""
        repaid, granted = 1 - defaulted, 1 - refused
        return self._worth(
            repaid * granted, repaid * refused, defaulted * granted, defaulted * refused
        )

    def business_score(self) -> Column:
        """Return the gain, normalized so that granting every loan scores 0 and a perfect classifier scores 1.

        The score is negative if the decisions are worse than granting every loan, and null if there are no defaults.
        """
        tn, fp, fn, tp = map(F.col, CONFUSION_MATRIX_CELLS)
        baseline_gain = self._worth(tn + fp, 0, fn + tp, 0)
        perfect_gain = self._worth(tn + fp, 0, 0, fn + tp)
        return F.try_divide(self.gain() - baseline_gain, perfect_gain - baseline_gain)

    def _worth(
        self, tn: Column, fp: Column | int, fn: Column | int, tp: Column | int
    ) -> Column:
        granted_payoff = tn * self.granted_and_repaid + fn * self.granted_and_defaulted
        return granted_payoff + fp * self.wrongly_refused + tp * self.rightly_refused


def f_beta(beta: float = 2) -> Column:
    """Return the F-score that weights recall ``beta`` times as much as precision, or 0 if both are undefined."""
    _, fp, fn, tp = map(F.col, CONFUSION_MATRIX_CELLS)
    weighted_tp = (1 + beta**2) * tp
    return F.coalesce(
        F.try_divide(weighted_tp, weighted_tp + beta**2 * fn + fp), F.lit(0.0)
    )


def balanced_accuracy() -> Column:
    """Return the mean per-class recall, which equals the AUC of binary predictions, or null if a class is absent."""
    tn, fp, fn, tp = (F.col(cell).cast("double") for cell in CONFUSION_MATRIX_CELLS)
    return F.try_divide(tp * (tn + fp) + tn * (tp + fn), 2 * (tp + fn) * (tn + fp))
