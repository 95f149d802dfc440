"""DuckDB reference queries for the tests, defining each streaming job's output once all input is processed."""

from tabwright.plans.demand.sql import CURRENT_REPORTS_SQL
from tabwright.plans.monitoring.sql import (
    FORECASTS_WITH_ACTUALS_SQL,
    ERROR_AGGREGATES_SQL,
    FORECAST_BLEND_SQL,
    LATEST_FORECAST_ENTRIES_SQL,
)

CURRENT_COUNTS_SQL = f"""
SELECT station_id, datetime, record_id, city_id, casual, registered, "count", received_at FROM ({CURRENT_REPORTS_SQL})
"""

BLEND_PROGRESS_SQL = f"""
SELECT station_id, datetime, arrived, "count"
FROM (
    SELECT station_id, datetime, count(*)::INT AS arrived
    FROM ({LATEST_FORECAST_ENTRIES_SQL})
    WHERE family IN ('forest', 'boosted') AND component IN ('casual', 'registered')
    GROUP BY station_id, datetime
)
LEFT JOIN ({FORECAST_BLEND_SQL}) USING (station_id, datetime)
"""

DAILY_ERRORS_SQL = f"""
SELECT city_id, datetime::DATE AS day, {ERROR_AGGREGATES_SQL} FROM ({FORECASTS_WITH_ACTUALS_SQL}) GROUP BY 1, 2
"""
