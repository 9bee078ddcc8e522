"""Column names and the fixed schemas of the input tables."""

# Maps each metric to the flag that marks its value as estimated, in station file column order.
FLAG_BY_METRIC = {
    "tmax_c": "tmax_estimated",
    "tmin_c": "tmin_estimated",
    "air_frost_days": "air_frost_estimated",
    "rain_mm": "rain_estimated",
    "sun_hours": "sun_estimated",
}
METRICS = tuple(FLAG_BY_METRIC)
FLAGS = tuple(FLAG_BY_METRIC.values())
METRICS_AND_FLAGS = tuple(name for pair in FLAG_BY_METRIC.items() for name in pair)
TEMPERATURES = ("tmax_c", "tmin_c")

# Metrics shown in a "latest months" listing, and station metadata columns.
HEADLINE_METRICS = ("tmax_c", "tmin_c", "rain_mm", "sun_hours")
STATION_ATTRIBUTES = ("latitude", "longitude", "elevation_m")

FILE_KEY = ("station", "dropped_at")
LINE_KEY = (*FILE_KEY, "line_no")
MONTH_KEY = ("station", "year", "month")


def metric_fields(flag_type: str) -> str:
    """Return the DDL for the five metric columns, each followed by its flag column."""
    return ", ".join(
        f"{metric} double, {flag} {flag_type}"
        for metric, flag in FLAG_BY_METRIC.items()
    )


_ATTRIBUTE_FIELDS = ", ".join(f"{attribute} double" for attribute in STATION_ATTRIBUTES)

SCHEMAS = {
    "station_lines": "station string, dropped_at timestamp, line_no int, line_text string",
    "tidy_lines": "station string, line_no int, line_text string",
    "station_register": f"entry_id bigint, name string, {_ATTRIBUTE_FIELDS}, entered_at timestamp",
    "report_commands": "command_id bigint, command_text string",
    "locations": f"location_id bigint, name string, {_ATTRIBUTE_FIELDS}",
    "date_time": "date_id bigint, year int, month int, season string",
    "weather_metrics": f"metric_id bigint, {metric_fields('int')}",
    "observations": "observation_id bigint, location_id bigint, date_id bigint, metric_id bigint",
}
