"""Clinical thresholds, classes and the app's wording.

The wording is the app's own (Turkish), kept verbatim because the pages and
exports show it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from glucose_engine.settings import HIGH_MG_DL, LOW_MG_DL

# Risk class names by class index 0 (hypo), 1 (in range), 2 (hyper).
RISK_LABELS = ["Hipoglisemi riski", "Kontrol altında", "Hiperglisemi riski"]
# One-line advice shown with each risk class, same order.
RISK_DESCRIPTIONS = [
    "Kan şekerin düşebilir, dikkatli ol.",
    "30 dk içinde değerler normal aralıkta görünüyor.",
    "Kan şekerin yükselebilir, yakın takipte kal.",
]
# Trend wording for rising, falling and stable forecasts.
TREND_DESCRIPTIONS = {
    "rising": "Değerler artış eğiliminde 📈",
    "falling": "Değerler düşüş eğiliminde 📉",
    "stable": "Şu an sabit bir seyir var ⚖️",
}
# Shown when a user has too few readings for a forecast.
NO_WINDOW_RISK = "Henüz yeterli veri yok, risk tespit edilmedi."
# Name shown when an account has no name.
DEFAULT_USER_NAME = "Kullanıcı"
# What-if scenario titles and subtitle templates (carbohydrate, exercise).
CARBS_SCENARIO_TITLE = "-%20 karbonhidrat"
CARBS_SCENARIO_SUBTITLE = "Mevcut KH ~ {} g"
EXERCISE_SCENARIO_TITLE = "+%50 ek egzersiz süresi"
EXERCISE_SCENARIO_SUBTITLE = "Mevcut süre ~ {} dk"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def risk_class(glucose: Column | str) -> Column:
    """0 below range, 1 in range (inclusive), 2 above; null for null."""
    g = _c(glucose)
    return (
        F.when(g < LOW_MG_DL, F.lit(0))
        .when(g <= HIGH_MG_DL, F.lit(1))
        .when(g > HIGH_MG_DL, F.lit(2))
        .cast("int")
    )


def hypo_flag(glucose: Column | str) -> Column:
    return F.when(_c(glucose) < LOW_MG_DL, F.lit(1.0)).otherwise(F.lit(0.0))


def hyper_flag(glucose: Column | str) -> Column:
    return F.when(_c(glucose) > HIGH_MG_DL, F.lit(1.0)).otherwise(F.lit(0.0))


def change_direction(
    delta: Column | str, up: str = "up", down: str = "down", same: str = "same", threshold: float = 5.0
) -> Column:
    """``up`` above +threshold, ``down`` below -threshold, else ``same``; null for null."""
    d = _c(delta)
    return F.when(d > threshold, F.lit(up)).when(d < -threshold, F.lit(down)).when(d.isNotNull(), F.lit(same))


def trend(delta: Column | str) -> Column:
    return change_direction(delta, "rising", "falling", "stable")


def hba1c_estimate(mean_glucose: Column | str) -> Column:
    """Estimated HbA1c in percent from mean glucose in mg/dL."""
    return (_c(mean_glucose) + F.lit(46.7)) / F.lit(28.7)


def pick(index: Column | str, values: list[str]) -> Column:
    """The string at ``index`` (0-based) of ``values``; null outside."""
    i = _c(index)
    expr = None
    for k, v in enumerate(values):
        expr = (F.when(i == k, F.lit(v)) if expr is None else expr.when(i == k, F.lit(v)))
    return expr


def trend_description(trend_col: Column | str) -> Column:
    t = _c(trend_col)
    return (
        F.when(t == "rising", F.lit(TREND_DESCRIPTIONS["rising"]))
        .when(t == "falling", F.lit(TREND_DESCRIPTIONS["falling"]))
        .otherwise(F.lit(TREND_DESCRIPTIONS["stable"]))
    )
