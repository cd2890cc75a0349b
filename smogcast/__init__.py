"""smogcast: air-quality analytics and forecasting as Spark DataFrame operators.

Raw provider responses and stored readings from many monitoring stations are
turned into hourly index scores, health alerts, weather-aligned feature tables,
data-quality and profiling reports, trained regressors and recursive
forecasts.  Every operator is a ``DataFrame -> DataFrame`` function that works
per series (``station_id``) so that the same code runs for one station or for
millions of them.
"""

__version__ = "0.1.0"
