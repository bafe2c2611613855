"""A model of which keys send their events late, for choosing watermark delays and alerts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidegate.arguments import require_positive
from tidegate.plans.joins import lookup_join
from tidegate.storage import materialize

_PRIOR_WEIGHTS = (1, 2, 5, 10, 20, 50)


@dataclass(frozen=True)
class LagRiskModel:
    """Per-key slow-event rate, smoothed towards the global rate.

    The global rate acts as a prior worth ``prior_weight`` pseudo-observations per key, so a key
    with little history scores close to the global rate, and an unseen key scores exactly that.
    """

    key: str
    history: DataFrame
    overall_share: float
    prior_weight: int

    @classmethod
    def fit(
        cls,
        training_df: DataFrame,
        key: str,
        label_col: str,
        prior_weight: int | None = 5,
    ) -> LagRiskModel:
        """Fit the model on rows whose boolean ``label_col`` marks slow events.

        If ``prior_weight`` is ``None``, select the weight with the lowest leave-one-out squared
        error, which is computed from the per-key counts alone.
        """
        require_positive(prior_weight=prior_weight)
        counts = [expr("count(*) AS _seen"), expr(f"count_if(`{label_col}`) AS _slow")]
        history = materialize(training_df.groupBy(key).agg(*counts), "lag-history")
        total_count, slow_count = history.selectExpr("sum(_seen)", "sum(_slow)").first()
        global_rate = slow_count / total_count if total_count else 0.0
        if prior_weight:
            return cls(key, history, global_rate, prior_weight)

        def build_error_expr(weight: int) -> str:
            prior = f"double({weight * global_rate!r})"
            denominator = f"(_seen - 1 + {weight})"
            return f"""sum(_slow * pow(1 - (_slow - 1 + {prior}) / {denominator}, 2)
                           + (_seen - _slow) * pow((_slow + {prior}) / {denominator}, 2))"""

        errors = history.selectExpr(*map(build_error_expr, _PRIOR_WEIGHTS)).first()
        return cls(key, history, global_rate, min(zip(errors, _PRIOR_WEIGHTS))[1])

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``risk``, the probability that a row's event is slow."""
        prior = f"double({self.prior_weight * self.overall_share!r})"
        risk = f"(coalesce(_slow, 0) + {prior}) / (coalesce(_seen, 0) + {self.prior_weight})"
        with_history = lookup_join(df, self.history, [self.key], "left")
        return with_history.select(*df.columns, expr(f"{risk} AS risk"))
