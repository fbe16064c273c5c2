"""Column names shared by the weekly panel tables."""

KEY = ["city", "year", "weekofyear"]

# The 20 weekly measurements of the weather feeds, in feed order.
MEASUREMENTS = [
    "ndvi_ne",
    "ndvi_nw",
    "ndvi_se",
    "ndvi_sw",
    "precipitation_amt_mm",
    "reanalysis_air_temp_k",
    "reanalysis_avg_temp_k",
    "reanalysis_dew_point_temp_k",
    "reanalysis_max_air_temp_k",
    "reanalysis_min_air_temp_k",
    "reanalysis_precip_amt_kg_per_m2",
    "reanalysis_relative_humidity_percent",
    "reanalysis_sat_precip_amt_mm",
    "reanalysis_specific_humidity_g_per_kg",
    "reanalysis_tdtr_k",
    "station_avg_temp_c",
    "station_diur_temp_rng_c",
    "station_max_temp_c",
    "station_min_temp_c",
    "station_precip_mm",
]

# Measurements that get lag and rolling features: all but ndvi_ne.
LAGGED = [m for m in MEASUREMENTS if m != "ndvi_ne"]

# Predictors of the pooled models: calendar keys and the lagged measurements.
POOLED_PREDICTORS = ["year", "weekofyear"] + LAGGED

TARGET = "total_cases"

# The four readings of the seasonal feature set and the two five-row means.
SEASONAL_READINGS = [
    "reanalysis_specific_humidity_g_per_kg",
    "reanalysis_dew_point_temp_k",
    "station_avg_temp_c",
    "precipitation_amt_mm",
]
SEASONAL_AVERAGED = ["station_avg_temp_c", "precipitation_amt_mm"]
QUARTERS = ["quarter_1", "quarter_2", "quarter_3", "quarter_4"]
SEASONAL_FEATURES = (
    SEASONAL_READINGS + [f"{c}_mv_avg" for c in SEASONAL_AVERAGED] + QUARTERS
)

N_LAGS = 4


def lag_name(column: str, k: int) -> str:
    return f"{column}_lag_{k}"


def rolling_mean_name(column: str) -> str:
    return f"rolling_mean_{column}"


def rolling_std_name(column: str) -> str:
    return f"rolling_std_{column}"


LAG_COLUMNS = [lag_name(c, k) for c in LAGGED for k in range(1, N_LAGS + 1)]
ROLLING_COLUMNS = [rolling_mean_name(c) for c in LAGGED] + [
    rolling_std_name(c) for c in LAGGED
]

# Predictors of the per-city lagged forests: keys, raw readings, lags, rolling stats.
LAGGED_PREDICTORS = ["year", "weekofyear"] + MEASUREMENTS + LAG_COLUMNS + ROLLING_COLUMNS
