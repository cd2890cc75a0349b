"""Column names shared by the tables and the model."""

KEY = "station_id"
TIME = "event_time"

# Provider pollutant components, in model input order (µg/m³).
POLLUTANTS = ["co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3"]
# Pollutants that have index bands, in tie-break order for the primary pollutant.
SCORED_POLLUTANTS = ["pm2_5", "pm10", "o3", "co", "no2", "so2"]
# Pollutants summarised in profiles (`no` is left out).
SUMMARY_POLLUTANTS = ["co", "no2", "o3", "so2", "pm2_5", "pm10", "nh3"]
WEATHER = ["temp", "feels_like", "pressure", "humidity", "wind_speed", "wind_deg", "clouds"]
CALENDAR = ["hour", "day", "month", "weekday", "is_weekend"]
LAGS = ["aqi_lag_1h", "aqi_rolling_3h", "aqi_rolling_24h", "aqi_change_rate"]
HORIZON = "forecast_horizon"
# The 25 model inputs in their fixed order.
MODEL_FEATURES = POLLUTANTS + WEATHER + CALENDAR + LAGS + [HORIZON]
TARGET = "aqi_score"
