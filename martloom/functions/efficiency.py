"""Advertising efficiency metrics, using the column names shared by the ad marts."""

from pyspark.sql import Column

from martloom.functions.columns import or_zero
from martloom.functions.ratios import percent, ratio, rounded


class EfficiencyMetrics:
    """Builds ratios from aggregated ``impressions``, ``clicks`` and configurable cost, orders and revenue columns."""

    def __init__(
        self, cost: str, orders: str = "purchases", revenue: str = "revenue"
    ) -> None:
        self._formulas = {
            "ctr_pct": (percent, "clicks", "impressions"),
            "click_cvr_pct": (percent, orders, "clicks"),
            "cvr_pct": (percent, orders, "clicks"),
            "cpc_krw": (ratio, cost, "clicks"),
            "cpm_krw": (ratio, cost, "impressions", 1000),
            "cpa_krw": (ratio, cost, orders),
            "roas": (ratio, revenue, cost),
        }

    def exact(self, *names: str) -> dict[str, Column]:
        """Return the named metrics unrounded, with null for a zero denominator."""
        formulas = (self._formulas[name] for name in names)
        return {
            name: divide(*args)
            for name, (divide, *args) in zip(names, formulas, strict=True)
        }

    def or_zero(self, *names: str) -> dict[str, Column]:
        """Return the named metrics unrounded, with 0 for a zero denominator."""
        return {name: or_zero(value) for name, value in self.exact(*names).items()}

    def rounded(self, *names: str) -> dict[str, Column]:
        """Return the named metrics, rounding KRW amounts to whole won and the rest to two decimal places."""
        return {
            name: rounded(value, 0 if name.endswith("_krw") else 2)
            for name, value in self.exact(*names).items()
        }
