"""Domain constants. Every job takes these as parameters with these defaults."""

from __future__ import annotations

# Satellite feeds landed every day, one raw file per feed and run day.
DETECTION_FEEDS = ("VIIRS_NOAA20_NRT", "VIIRS_NOAA21_NRT", "VIIRS_SNPP_NRT")

# National landing box as (west, south, east, north) in degrees; edges count as inside.
LANDING_BOX = (-124.8, 24.5, -66.9, 49.4)

# Confidence values that count a detection as a fire. Case-sensitive, no trimming.
TRUSTED_CONFIDENCE = ("H", "h", "M", "n")

# Gazetteer state codes left out of the county list (territories and non-contiguous states).
EXCLUDED_STATES = ("AK", "HI", "PR", "GU", "VI", "MP", "AS")

# Counties per forecast request.
FORECAST_BATCH_SIZE = 100

# Daily forecast variables requested per county, in request order.
FORECAST_DAILY_VARIABLES = (
    "temperature_2m_max",
    "temperature_2m_min",
    "rain_sum",
    "wind_speed_10m_max",
    "wind_gusts_10m_max",
    "sunshine_duration",
)

# Units and time zone of every forecast request.
FORECAST_TEMPERATURE_UNIT = "fahrenheit"
FORECAST_WIND_SPEED_UNIT = "mph"
FORECAST_PRECIPITATION_UNIT = "inch"
FORECAST_TIMEZONE = "America/Los_Angeles"
FORECAST_DAYS = 1

# Forecast response field -> weather column.
FORECAST_FIELD_TO_COLUMN = (
    ("temperature_2m_max", "temp_max_f"),
    ("temperature_2m_min", "temp_min_f"),
    ("rain_sum", "rain_sum_in"),
    ("wind_speed_10m_max", "wind_speed_max_mph"),
    ("wind_gusts_10m_max", "wind_gusts_max_mph"),
    ("sunshine_duration", "sunshine_duration_s"),
)

# Risk weights: feature column, normalised name, weight, NULL counted as 0 before scaling.
# Summed in this order, then rounded to 4 places.
RISK_FEATURES = (
    ("temp_max_f", "n_temp_max", 0.20, False),
    ("wind_gusts_max_mph", "n_wind_gust", 0.20, False),
    ("sunshine_duration_s", "n_sunshine", 0.10, False),
    ("num_fires", "n_fires", 0.10, True),
    ("avg_frp", "n_frp", 0.05, True),
    ("avg_bright", "n_bright", 0.05, True),
    ("rain_sum_in", "n_rain", -0.20, False),
    ("temp_min_f", "n_temp_min", -0.10, False),
)

# Ingest status codes: all units succeeded, some failed, all failed.
STATUS_OK = 200
STATUS_PARTIAL = 207
STATUS_FAILED = 500

# Storage buckets of the landing events listing.
DETECTION_BUCKET = "fw-landing-detections"
FORECAST_BUCKET = "fw-landing-forecasts"
