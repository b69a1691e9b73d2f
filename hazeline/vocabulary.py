"""Column names, dataset codes and thresholds of the monitoring network, shared by all layers."""

SERIES_KEYS = ("pollutant", "site_code")
SITE_HOUR_KEYS = ("site_code", "local_ts")
SERIES_HOUR_KEYS = (*SERIES_KEYS, "local_ts")

# Wildcard key value for report rows that roll up all values of that key.
ALL = "*"

WEATHER = ("wind_dir", "wind_speed", "temperature", "pressure", "rel_hum")
RAW_WEATHER_COLUMNS = (*WEATHER, "dew_point")

# Parameter names as they appear in the hourly files; the trailing space in the humidity name is intentional.
WEATHER_PARAMETERS = {
    "wind_dir": "Wind Direction - Resultant",
    "wind_speed": "Wind Speed - Resultant",
    "temperature": "Outdoor Temperature",
    "pressure": "Barometric pressure",
    "rel_hum": "Relative Humidity ",
}

# Columns supplied by each weather dataset.
WEATHER_DATASETS = {
    "WIND": ("wind_dir", "wind_speed"),
    "TEMP": ("temperature",),
    "PRESS": ("pressure",),
    "RH_DP": ("rel_hum",),
}

# File-name tokens and their measurement labels, by measurement group.
MEASUREMENT_GROUPS = {
    "CRITERIA_GASES": {"44201": "Ozone", "42401": "SO2", "42101": "CO", "42602": "NO2"},
    "PARTICULATES": {
        "88101": "PM2.5/FEM Mass",
        "88502": "PM2.5 non FRM/FEM Mass",
        "81102": "PM10 Mass",
        "SPEC": "PM2.5 Speciation",
    },
    "WEATHER": {"WIND": "WIND", "TEMP": "TEMP", "PRESS": "PRESS", "RH": "RelHumPress"},
    "TPL": {"HAPS": "HAPS", "VOCS": "VOCS", "NONOxNoy": "NONOxNoy", "LEAD": "LEAD"},
}
DEFAULT_MEASUREMENTS = ("CRITERIA_GASES", "PARTICULATES", "WEATHER")
POLLUTANT_DATASETS = (
    *MEASUREMENT_GROUPS["CRITERIA_GASES"],
    *MEASUREMENT_GROUPS["PARTICULATES"],
)

# Study period (inclusive).
FIRST_YEAR = 2010
LAST_YEAR = 2017

# A site-year must exceed COVERAGE_HOURS (about 90% of a year) to count as covered; long-running sites need MIN_YEARS.
COVERAGE_HOURS = 7888
MIN_YEARS = 4

# Weather readings outside these limits are treated as sensor faults.
MIN_PRESSURE_MBAR = 725
MAX_WIND_KNOTS = 47.582

# Outlier threshold for concentrations, in standard deviations above the mean.
CLIP_SIGMAS = 10

SEED = 23
