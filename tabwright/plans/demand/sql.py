"""DuckDB reference SQL for the demand queries with exact results. Tests compare the Spark output against it."""


def _finite_or_null(column: str) -> str:
    return f"CASE WHEN isfinite({column}) THEN {column} END"


def _log(column: str) -> str:
    return f'CASE WHEN "{column}" >= 0 THEN ln(1 + "{column}"::DOUBLE) END'


_CALENDAR_COLUMNS = """
    month(datetime)::INT AS month, hour(datetime)::INT AS hour, dayofweek(datetime)::INT AS dow,
    day(datetime)::INT AS day, weekofyear(datetime)::INT AS woy, strftime(datetime, '%Y-%m-%d') AS date,
    year(datetime)::INT AS year"""

_WORKINGDAY_EXPR = """
    CASE WHEN workingday IS NULL THEN NULL
         WHEN datetime::DATE IN ('2011-04-15', '2012-04-16') THEN 1
         WHEN datetime::DATE IN ('2011-11-25', '2012-11-23') THEN 0
         WHEN strftime(datetime, '%m-%d') IN ('12-24', '12-31') THEN 0
         ELSE workingday END"""

_HOLIDAY_EXPR = """
    CASE WHEN holiday IS NULL THEN NULL
         WHEN datetime::DATE IN ('2011-04-15', '2012-04-16') THEN 0
         WHEN datetime::DATE IN ('2011-11-25', '2012-11-23', '2012-05-21', '2012-06-01', '2012-10-30') THEN 1
         WHEN strftime(datetime, '%m-%d') IN ('12-24', '12-26', '12-31') THEN 1
         ELSE holiday END"""

_SHARED_COLUMNS = """
    station_id, datetime, season, holiday, workingday, weather, temp, atemp, humidity, windspeed,
    month, hour, dow, day, woy, date, year"""

CURRENT_REPORTS_SQL = """
SELECT * FROM rental_train
QUALIFY row_number() OVER (PARTITION BY station_id, datetime ORDER BY received_at DESC, record_id DESC) = 1
"""

SEASON_TOTALS_SQL = """
SELECT season, count(*) AS row_count, sum("count")::BIGINT AS count_season
FROM rental_train WHERE season IS NOT NULL GROUP BY season
"""


def _hour_features_sql(table: str) -> str:
    return f"""
    SELECT *,
        CASE WHEN workingday = 1 THEN hour IN (8, 12, 17, 18)
             WHEN workingday = 0 THEN hour BETWEEN 10 AND 19
             WHEN workingday IS NOT NULL THEN false END::INT AS peak,
        (temp > 27)::INT * (windspeed < 30)::INT AS ideal,
        (workingday = 1)::INT * (humidity >= 60)::INT AS sticky
    FROM (
        SELECT * REPLACE (
            {_WORKINGDAY_EXPR} AS workingday, {_HOLIDAY_EXPR} AS holiday,
            {_finite_or_null("temp")} AS temp, {_finite_or_null("atemp")} AS atemp, {_finite_or_null("windspeed")} AS windspeed
        ), {_CALENDAR_COLUMNS}
        FROM {table}
    )"""


CALENDAR_FEATURES_SQL = f"SELECT record_id, {_CALENDAR_COLUMNS}, dayname(datetime) AS weekday_name FROM rental_train"

DAY_FLAG_OVERRIDES_SQL = f"""
SELECT record_id, strftime(datetime, '%Y-%m-%d') AS date, {_WORKINGDAY_EXPR} AS workingday, {_HOLIDAY_EXPR} AS holiday
FROM rental_train
"""

OVERRIDE_DATE_AUDIT_SQL = f"""
SELECT strftime(datetime, '%Y-%m-%d') AS date, workingday AS workingday_before, holiday AS holiday_before,
    {_WORKINGDAY_EXPR} AS workingday_after, {_HOLIDAY_EXPR} AS holiday_after, count(*) AS row_count
FROM rental_train
WHERE datetime::DATE IN ('2011-04-15', '2012-04-16', '2011-11-25', '2012-11-23')
GROUP BY 1, 2, 3, 4, 5
"""

_REPORTS_WITH_RULES_SQL = """
WITH city_days AS (SELECT DISTINCT city_id, datetime::DATE AS day FROM rental_train),
winners AS (
    SELECT d.city_id, d.day,
        min(r.rule_id) FILTER (r.workingday IS NOT NULL) AS workingday_rule,
        min(r.rule_id) FILTER (r.holiday IS NOT NULL) AS holiday_rule
    FROM city_days d
    JOIN calendar_rules r ON r.rule_month = month(d.day) AND r.rule_day = day(d.day)
    WHERE coalesce(r.rule_year = year(d.day), true) AND coalesce(r.city_id = d.city_id, true)
    GROUP BY ALL
)
SELECT t.record_id, t.city_id,
    coalesce(w.workingday, t.workingday) AS workingday, coalesce(h.holiday, t.holiday) AS holiday,
    w.rule_id AS workingday_rule_id, h.rule_id AS holiday_rule_id,
    t.workingday AS given_workingday, t.holiday AS given_holiday
FROM rental_train t
LEFT JOIN winners ON winners.city_id = t.city_id AND winners.day = t.datetime::DATE
LEFT JOIN calendar_rules w ON w.rule_id = CASE WHEN t.workingday IS NOT NULL THEN workingday_rule END
LEFT JOIN calendar_rules h ON h.rule_id = CASE WHEN t.holiday IS NOT NULL THEN holiday_rule END
"""

CITY_CALENDAR_OVERRIDES_SQL = f"SELECT * EXCLUDE (given_workingday, given_holiday) FROM ({_REPORTS_WITH_RULES_SQL})"

CALENDAR_RULE_USAGE_SQL = " UNION ALL ".join(f"""
    SELECT rule_id, '{flag}' AS flag, count(record_id) AS decided_reports,
        count(*) FILTER (given_{flag} <> r.{flag}) AS changed_reports
    FROM calendar_rules r LEFT JOIN ({_REPORTS_WITH_RULES_SQL}) ON {flag}_rule_id = rule_id
    WHERE r.{flag} IS NOT NULL
    GROUP BY rule_id""" for flag in ("workingday", "holiday"))

DROPPED_REQUEST_AUDIT_SQL = """
SELECT request_id, feature, 'missing' AS reason
FROM rental_score
UNPIVOT INCLUDE NULLS (value FOR feature IN (season, holiday, workingday, weather, temp, atemp, humidity, windspeed))
WHERE isfinite(value) IS NOT TRUE
UNION ALL
SELECT request_id, 'season', 'unseen'
FROM rental_score ANTI JOIN (FROM rental_train WHERE "count" IS NOT NULL) USING (season)
WHERE season IS NOT NULL
"""

DEMAND_TRAIN_FEATURES_SQL = f"""
SELECT record_id, {_SHARED_COLUMNS},
    {_log("casual")} AS casual_log, {_log("registered")} AS registered_log, {_log("count")} AS count_log,
    count_season, peak, ideal, sticky
FROM ({_hour_features_sql("rental_train")}) JOIN ({SEASON_TOTALS_SQL}) USING (season)
"""

DEMAND_SCORE_FEATURES_SQL = f"""
SELECT request_id, {_SHARED_COLUMNS}, count_season, peak, ideal, sticky
FROM ({_hour_features_sql("rental_score")}) JOIN ({SEASON_TOTALS_SQL}) USING (season)
"""

_TRAIN_SCORE_UNION_SQL = f"""
SELECT 'train' AS side, record_id AS row_id, * FROM ({DEMAND_TRAIN_FEATURES_SQL})
UNION ALL BY NAME
SELECT 'score' AS side, request_id AS row_id, * FROM ({DEMAND_SCORE_FEATURES_SQL})
"""

DEMAND_FEATURE_VECTORS_SQL = f"""
SELECT * FROM (
    SELECT side, row_id,
        [weather, temp, atemp, windspeed, workingday, season, holiday, sticky, hour, dow, woy, peak]::DOUBLE[]
            AS forest_features,
        [weather, temp, atemp, humidity, windspeed, holiday, workingday, season, hour, dow, year, ideal,
            count_season]::DOUBLE[] AS boosted_features
    FROM ({_TRAIN_SCORE_UNION_SQL})
)
WHERE list_count(forest_features) = 12 AND list_count(boosted_features) = 13
"""

DEMAND_FEATURE_PREVIEW_SQL = f"""
SELECT side, (row_number() OVER (PARTITION BY side ORDER BY datetime, row_id))::INT AS position,
    row_id, datetime, hour, dow, workingday, holiday, count_season, peak, ideal, sticky
FROM ({_TRAIN_SCORE_UNION_SQL})
QUALIFY position <= 10
"""

FEATURE_TARGET_CORRELATIONS_SQL = f"""
SELECT feature, target, count(x + y) AS pairs,
    CASE WHEN count(DISTINCT x) FILTER (y IS NOT NULL) > 1 AND count(DISTINCT y) FILTER (x IS NOT NULL) > 1
         THEN corr(x, y) END AS correlation
FROM (
    SELECT COLUMNS(* EXCLUDE (datetime, date))::DOUBLE FROM ({DEMAND_TRAIN_FEATURES_SQL})
    UNION ALL BY NAME
    SELECT NULL AS record_id  -- so that an empty table still reports every pair
)
UNPIVOT INCLUDE NULLS (x FOR feature IN (
    weather, temp, atemp, humidity, windspeed, holiday, workingday, season,
    hour, dow, woy, year, peak, ideal, sticky, count_season
))
UNPIVOT INCLUDE NULLS (y FOR target IN (casual_log, registered_log))
GROUP BY feature, target
"""

DEMAND_TARGET_ENCODING_SQL = """
WITH records AS (
    SELECT DISTINCT 'train' AS side, record_id AS row_id, city_id, station_id, hour(datetime) AS hour,
        CASE WHEN "count" >= 0 THEN "count" END AS rides
    FROM rental_train
    UNION ALL
    SELECT 'score', request_id, city_id, station_id, hour(datetime), NULL FROM rental_score
)
SELECT side, row_id,
    count(rides) OVER city AS city_records, avg(rides) OVER city AS city_mean,
    count(rides) OVER station_hour AS station_hour_records, avg(rides) OVER station_hour AS station_hour_mean
FROM records
WINDOW city AS (PARTITION BY city_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW),
    station_hour AS (
        PARTITION BY station_id, hour ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    )
"""

WEATHER_MEAN_FILL_SQL = f"""
SELECT record_id,
    coalesce(t, avg(t) OVER city_day, avg(t) OVER ()) AS temp,
    coalesce(a, avg(a) OVER city_day, avg(a) OVER ()) AS atemp,
    coalesce(h, avg(h) OVER city_day, avg(h) OVER ()) AS humidity,
    coalesce(w, avg(w) OVER city_day, avg(w) OVER ()) AS windspeed,
    (4 - list_count([t, a, h, w]))::INT AS missing_values
FROM (
    SELECT DISTINCT record_id, city_id, datetime::DATE AS day,
        {_finite_or_null("temp")} AS t, {_finite_or_null("atemp")} AS a, humidity::DOUBLE AS h, {_finite_or_null("windspeed")} AS w
    FROM rental_train
)
WINDOW city_day AS (PARTITION BY city_id, day)
"""

BASELINE_DEMAND_FORECAST_SQL = f"""
WITH evidence AS (
    SELECT DISTINCT record_id, city_id, hour(datetime) AS hour, workingday, {_log("count")} AS rides
    FROM rental_train WHERE "count" >= 0
),
by_city AS (SELECT city_id, hour, workingday, count(*) AS n, avg(rides) AS mean FROM evidence GROUP BY ALL),
by_hour AS (SELECT hour, count(*) AS n, avg(rides) AS mean FROM evidence GROUP BY ALL)
SELECT request_id,
    CASE WHEN c.n > 0 THEN 'city' WHEN h.n > 0 THEN 'hour' ELSE 'all' END AS basis,
    coalesce(c.n, h.n, (SELECT count(*) FROM evidence)) AS records,
    exp(coalesce(c.mean, h.mean, (SELECT avg(rides) FROM evidence))) - 1 AS forecast
FROM rental_score s
LEFT JOIN by_city c ON c.city_id = s.city_id AND c.hour = hour(s.datetime) AND c.workingday = s.workingday
LEFT JOIN by_hour h ON h.hour = hour(s.datetime)
"""

RENTAL_VALIDATION_SQL = """
SELECT * FROM (
    SELECT record_id,
        unnest([
            CASE WHEN list_count([season, holiday, workingday, weather, humidity]) < 5
                   OR (isfinite(temp) AND isfinite(atemp) AND isfinite(windspeed)) IS NOT TRUE
                 THEN 'missing_condition' END,
            CASE WHEN season NOT IN (1, 2, 3, 4) OR weather NOT IN (1, 2, 3, 4)
                   OR holiday NOT IN (0, 1) OR workingday NOT IN (0, 1) THEN 'bad_code' END,
            CASE WHEN humidity < 0 OR humidity > 100 OR (isfinite(windspeed) AND windspeed < 0) THEN 'bad_reading' END,
            CASE WHEN (casual >= 0 AND registered >= 0 AND "count" >= 0) IS NOT TRUE THEN 'bad_count' END,
            CASE WHEN "count" <> casual::BIGINT + registered THEN 'sum_mismatch' END,
            CASE WHEN datetime <> date_trunc('hour', datetime) THEN 'off_hour' END,
            CASE WHEN city_id NOT IN (SELECT city_id FROM cities) THEN 'unknown_city' END
        ]) AS failed_check,
        city_id, station_id
    FROM (SELECT DISTINCT * FROM rental_train)
)
WHERE failed_check IS NOT NULL
"""

LATEST_STATION_HOURS_SQL = f"""
SELECT station_id, datetime, record_id, city_id, casual, registered, "count", received_at, versions, deliveries
FROM ({CURRENT_REPORTS_SQL})
JOIN (
    SELECT station_id, datetime, count(DISTINCT record_id) AS versions, count(*) AS deliveries
    FROM rental_train GROUP BY ALL
) USING (station_id, datetime)
"""

FEATURE_TABLE_REFRESH_SQL = f"""
SELECT station_id, datetime, record_id, season, workingday, holiday, peak, ideal, sticky,
    {_log("casual")} AS casual_log, {_log("registered")} AS registered_log,
    CASE WHEN season IS NOT NULL THEN sum("count") OVER (PARTITION BY season) END::BIGINT AS count_season
FROM ({_hour_features_sql(f"({CURRENT_REPORTS_SQL})")})
"""

CALENDAR_OVERRIDE_DISCOVERY_SQL = f"""
WITH kept AS (
    SELECT record_id, datetime::DATE AS day, date_trunc('month', datetime) AS month, hour(datetime) AS hour,
        workingday, {_log("count")} AS rides
    FROM ({CURRENT_REPORTS_SQL}) WHERE "count" >= 0 AND workingday IN (0, 1)
),
residuals AS (
    SELECT own.record_id, own.day,
        any_value(own.rides) - avg(peer.rides) FILTER (peer.workingday = own.workingday) AS given,
        any_value(own.rides) - avg(peer.rides) FILTER (peer.workingday <> own.workingday) AS flipped
    FROM kept own JOIN kept peer ON peer.month = own.month AND peer.hour = own.hour AND peer.day <> own.day
    GROUP BY own.record_id, own.day
),
days AS (
    SELECT strftime(day, '%Y-%m-%d') AS date, count(*) AS hours, avg(given) AS level,
        stddev_pop(given) AS given_spread, stddev_pop(flipped) AS flipped_spread
    FROM residuals WHERE given IS NOT NULL AND flipped IS NOT NULL GROUP BY day
)
SELECT *, given_spread - flipped_spread > 0.000001 AS flag_suspect,
    (row_number() OVER (ORDER BY round(level, 6), date))::INT AS quiet_rank
FROM days
"""

DEMAND_HISTORY_FEATURES_SQL = """
WITH records AS (SELECT DISTINCT record_id, city_id, station_id, datetime, "count", received_at FROM rental_train),
asked AS (
    SELECT 'train' AS side, record_id AS row_id, city_id, station_id, datetime, datetime - INTERVAL 24 HOURS AS cutoff
    FROM records
    UNION ALL
    SELECT 'score', request_id, city_id, station_id, datetime, least(datetime - INTERVAL 24 HOURS, received_at)
    FROM rental_score
),
counted AS (
    SELECT *, lead(received_at) OVER (PARTITION BY station_id, datetime ORDER BY received_at, record_id) AS replaced_at
    FROM records QUALIFY "count" >= 0
),
by_station AS (
    SELECT side, row_id, max(past.datetime) AS last_datetime, arg_max(past."count", past.datetime) AS last_count
    FROM asked JOIN counted past ON past.station_id = asked.station_id AND hour(past.datetime) = hour(asked.datetime)
    WHERE past.datetime < cutoff AND received_at < cutoff AND coalesce(replaced_at, cutoff) >= cutoff
    GROUP BY side, row_id
),
by_city AS (
    SELECT side, row_id, count(*) AS city_hours, avg(past."count") AS city_mean
    FROM asked JOIN counted past ON past.city_id = asked.city_id AND past.datetime >= cutoff - INTERVAL 28 DAYS
    WHERE past.datetime < cutoff AND received_at < cutoff AND coalesce(replaced_at, cutoff) >= cutoff
    GROUP BY side, row_id
)
SELECT side, row_id, cutoff, last_datetime, last_count, coalesce(city_hours, 0) AS city_hours, city_mean
FROM asked LEFT JOIN by_station USING (side, row_id) LEFT JOIN by_city USING (side, row_id)
"""
