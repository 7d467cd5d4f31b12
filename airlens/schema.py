"""Column names shared by the readings, series and report tables."""

# The eleven analysis columns of a raw delivery line, in delivery order.
TEXT_COLUMNS = (
    "state", "state_code", "county", "county_code", "city", "site_num",
    "date_local", "no2_aqi", "o3_aqi", "so2_aqi", "co_aqi",
)

# Pollutant labels and the AQI column that carries each one.
POLLUTANTS = ("NO2", "O3", "SO2", "CO")
AQI_COLUMNS = ("no2_aqi", "o3_aqi", "so2_aqi", "co_aqi")
POLLUTANT_COLUMN = dict(zip(POLLUTANTS, AQI_COLUMNS))
# Short measure names used by wide daily tables (date, no2, o3, so2, co).
MEASURES = ("no2", "o3", "so2", "co")

SITE_KEYS = ("state_code", "county_code", "site_num")

# Column order of the cleaned readings table.
CLEAN_COLUMNS = TEXT_COLUMNS + ("year", "month", "day")

CLEAN_SCHEMA = (
    "state string, state_code string, county string, county_code string, "
    "city string, site_num string, date_local date, no2_aqi double, "
    "o3_aqi double, so2_aqi double, co_aqi double, year int, month int, day int"
)

# All 29 columns of the raw delivery, in file order.
RAW_COLUMNS = (
    "record_no", "state_code", "county_code", "site_num", "address", "state",
    "county", "city", "date_local",
    "no2_units", "no2_mean", "no2_max_value", "no2_max_hour", "no2_aqi",
    "o3_units", "o3_mean", "o3_max_value", "o3_max_hour", "o3_aqi",
    "so2_units", "so2_mean", "so2_max_value", "so2_max_hour", "so2_aqi",
    "co_units", "co_mean", "co_max_value", "co_max_hour", "co_aqi",
)
