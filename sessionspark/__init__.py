"""sessionspark: intraday session analytics on Spark DataFrames.

The library turns raw delivered price bars into clean trading sessions,
quantised training samples and empirical quantile forecasts, scores and ranks
those forecasts, explores sample features and normalises training-run metric
logs.  Every job is a lazy DataFrame plan; nothing passes whole through the
Spark driver.
"""

from sessionspark.config import SampleSpec, SessionGrid, QUANTILES

__all__ = ["SampleSpec", "SessionGrid", "QUANTILES"]
