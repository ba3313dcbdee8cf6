"""Fire-weather analytics on Spark.

Turns satellite fire detections, daily county weather forecasts and county
boundaries into a daily fire-risk index per county: landing and loading files,
assigning each detection to a county, removing repeats, summarising by county
and day, and scoring normalised weather and fire features.
"""

__version__ = "0.1.0"
