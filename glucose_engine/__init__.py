"""Spark-native glucose analytics.

Diary reports, device time-series features, training sets, model training and
cohort scoring, and streaming refresh, all expressed as DataFrame jobs that
run over every user or patient at once.  Outputs are for analysis, not
medical advice.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "models"]
