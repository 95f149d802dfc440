"""Reference DuckDB SQL for the exact monitoring queries. Tests compare the Spark results against these."""

from tabwright.plans.demand.sql import CURRENT_REPORTS_SQL

LATEST_FORECAST_ENTRIES_SQL = """
SELECT * FROM forecast_log
WHERE log_prediction BETWEEN -20 AND 20
QUALIFY row_number() OVER (PARTITION BY station_id, datetime, family, component ORDER BY entry_id DESC) = 1
"""

FORECAST_COMPONENT_SUM_SQL = f"""
WITH rides AS (SELECT *, exp(log_prediction) - 1 AS rides FROM ({LATEST_FORECAST_ENTRIES_SQL}))
SELECT station_id, datetime, family, c.rides AS casual, r.rides AS registered,
    (trunc(c.rides) + trunc(r.rides))::INT AS "count"
FROM rides c JOIN rides r USING (station_id, datetime, family)
WHERE c.component = 'casual' AND r.component = 'registered'
"""

FORECAST_BLEND_SQL = f"""
WITH families AS ({FORECAST_COMPONENT_SUM_SQL})
SELECT station_id, datetime, f."count" AS forest_count, b."count" AS boosted_count,
    round(0.2 * f."count" + 0.8 * b."count")::INT AS "count"
FROM families f JOIN families b USING (station_id, datetime)
WHERE f.family = 'forest' AND b.family = 'boosted'
"""

FORECAST_RMSE_SQL = f"""
WITH pairs AS (
    SELECT family, component, log_prediction,
        CASE component WHEN 'casual' THEN casual WHEN 'registered' THEN registered END::DOUBLE AS actual
    FROM ({LATEST_FORECAST_ENTRIES_SQL}) JOIN ({CURRENT_REPORTS_SQL}) USING (station_id, datetime)
)
SELECT family, component, count(*) AS hours,
    sqrt(avg((log_prediction - ln(1 + actual)) ** 2)) AS rmse, avg(abs(log_prediction - ln(1 + actual))) AS mae
FROM pairs WHERE actual >= 0 GROUP BY family, component
"""

FORECASTS_WITH_ACTUALS_SQL = f"""
SELECT station_id, datetime, city_id, forest_count, boosted_count,
    f."count"::BIGINT AS forecast, r."count"::BIGINT AS actual
FROM ({FORECAST_BLEND_SQL}) f JOIN ({CURRENT_REPORTS_SQL}) r USING (station_id, datetime)
WHERE r."count" >= 0
"""

ERROR_AGGREGATES_SQL = """
    count(*) AS hours, sum(forecast)::BIGINT AS forecast_rides, sum(actual)::BIGINT AS actual_rides,
    sqrt(avg((ln(1 + forecast) - ln(1 + actual)) ** 2)) AS rmsle"""

BLEND_WEIGHT_SEARCH_SQL = f"""
SELECT *, row_number() OVER (ORDER BY round(rmsle, 9), forest_tenths) = 1 AS best
FROM (
    SELECT k::INT AS forest_tenths, count(*) AS hours,
        sqrt(avg((ln(1 + (k * forest_count + (10 - k) * boosted_count + 5) // 10) - ln(1 + actual)) ** 2)) AS rmsle
    FROM (SELECT *, unnest(range(11)) AS k FROM ({FORECASTS_WITH_ACTUALS_SQL}))
    GROUP BY k
)
"""

WORST_FORECAST_STATIONS_SQL = f"""
SELECT city_id, (row_number() OVER (PARTITION BY city_id ORDER BY round(rmsle, 6) DESC, station_id))::INT AS position,
    city_name, station_id, hours, forecast_rides, actual_rides, rmsle
FROM (SELECT city_id, station_id, {ERROR_AGGREGATES_SQL} FROM ({FORECASTS_WITH_ACTUALS_SQL}) GROUP BY city_id, station_id)
LEFT JOIN cities USING (city_id)
QUALIFY position <= 5
"""

FORECAST_BIAS_BY_HOUR_SQL = f"""
SELECT dayofweek(datetime)::INT AS dow, hour(datetime)::INT AS hour, {ERROR_AGGREGATES_SQL},
    avg(ln(1 + forecast) - ln(1 + actual)) AS log_bias
FROM ({FORECASTS_WITH_ACTUALS_SQL}) GROUP BY 1, 2
"""

LABELLED_ENTRIES_SQL = """
SELECT * FROM classifier_log
QUALIFY row_number() OVER (PARTITION BY model_name, passenger_id ORDER BY entry_id DESC) = 1 AND survived IN (0, 1)
"""

_CONFUSION_COUNTS = "tp AS true_positives, fp AS false_positives, fn AS false_negatives, tn AS true_negatives"
_WEIGHTED_F1 = """
    ((tp + fn) * 2 * tp / greatest(2 * tp + fp + fn, 1) + (tn + fp) * 2 * tn / greatest(2 * tn + fp + fn, 1))
        / (tp + fp + fn + tn)"""

CLASSIFIER_WEIGHTED_F1_SQL = f"""
SELECT model_name, {_CONFUSION_COUNTS}, (tp + tn) / n AS accuracy, {_WEIGHTED_F1} AS weighted_f1
FROM (
    SELECT model_name, count(*) AS n,
        count(*) FILTER (prediction = 1 AND survived = 1) AS tp,
        count(*) FILTER (prediction = 1 AND survived = 0) AS fp,
        count(*) FILTER (prediction = 0 AND survived = 1) AS fn,
        count(*) FILTER (prediction = 0 AND survived = 0) AS tn
    FROM ({LABELLED_ENTRIES_SQL}) WHERE prediction IN (0, 1) GROUP BY model_name
)
"""

CLASSIFIER_ROC_AUC_SQL = f"""
WITH ranked AS (
    SELECT model_name, survived,
        rank() OVER (PARTITION BY model_name ORDER BY score)
            + (count(*) OVER (PARTITION BY model_name, score) - 1) / 2 AS midrank
    FROM ({LABELLED_ENTRIES_SQL}) WHERE isfinite(score)
)
SELECT model_name, count(*) FILTER (survived = 1) AS positives, count(*) FILTER (survived = 0) AS negatives,
    (sum(midrank * survived) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc
FROM ranked GROUP BY model_name
"""

CLASSIFIER_ROC_CURVE_SQL = f"""
WITH counted AS (
    SELECT DISTINCT model_name, dense_rank() OVER from_top AS position, score AS threshold,
        (sum(survived) OVER from_top)::BIGINT AS tp, (sum(1 - survived) OVER from_top)::BIGINT AS fp,
        sum(survived) OVER model AS positives, sum(1 - survived) OVER model AS negatives
    FROM ({LABELLED_ENTRIES_SQL}) WHERE isfinite(score)
    WINDOW model AS (PARTITION BY model_name), from_top AS (PARTITION BY model_name ORDER BY score DESC)
)
SELECT model_name, position, threshold, tp AS true_positives, fp AS false_positives,
    tp / nullif(positives, 0) AS true_positive_rate, fp / nullif(negatives, 0) AS false_positive_rate,
    tp / (tp + fp) AS "precision"
FROM counted
"""

CLASSIFIER_BEST_THRESHOLD_SQL = f"""
SELECT model_name, threshold, {_CONFUSION_COUNTS}, {_WEIGHTED_F1} AS weighted_f1
FROM (
    SELECT model_name, threshold, true_positives AS tp, false_positives AS fp,
        max(true_positives) OVER model - true_positives AS fn, max(false_positives) OVER model - false_positives AS tn
    FROM ({CLASSIFIER_ROC_CURVE_SQL})
    WINDOW model AS (PARTITION BY model_name)
)
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY round(weighted_f1, 9) DESC, threshold DESC) = 1
"""

_CONDITION_COLUMNS = "season holiday workingday weather temp atemp humidity windspeed"
_PASSENGER_COLUMNS = "pclass name sex age sibsp parch ticket fare cabin embarked"
_STRING_COLUMNS = ("name", "sex", "ticket", "cabin", "embarked")
_BINNED_COLUMNS = ("temp", "atemp", "humidity", "windspeed", "age", "fare")


def _column_summary_sql(table: str, column: str) -> str:
    numeric_expr = (
        "NULL"
        if column in _STRING_COLUMNS
        else f'CASE WHEN isfinite("{column}"::DOUBLE) THEN "{column}" END'
    )
    string_expr = column if column in _STRING_COLUMNS else "NULL"
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name,
        count(x) + count(t) AS filled, count(*) - count(x) - count(t) AS missing,
        avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min_value, max(x) AS max_value,
        min(t) AS min_text, max(t) AS max_text
    FROM (SELECT {numeric_expr}::DOUBLE AS x, {string_expr}::VARCHAR AS t FROM {table})"""


INPUT_COLUMN_SUMMARY_SQL = " UNION ALL ".join(
    _column_summary_sql(table, column)
    for table, columns in {
        "rental_train": f"{_CONDITION_COLUMNS} casual registered count",
        "rental_score": _CONDITION_COLUMNS,
        "passenger_train": f"survived {_PASSENGER_COLUMNS}",
        "passenger_score": _PASSENGER_COLUMNS,
    }.items()
    for column in columns.split()
)


def _feature_drift_sql(domain: str, feature: str) -> str:
    bin_expr = (
        f"CASE WHEN isfinite({feature}::DOUBLE) THEN floor({feature} / 5) END"
        if feature in _BINNED_COLUMNS
        else feature
    )
    return f"""
    SELECT '{feature}' AS feature, count(*) AS bins, count(*) FILTER (in_train = 0) AS unseen_bins,
        sum(abs(in_train / nullif((SELECT count(*) FROM {domain}_train), 0)
            - in_score / nullif((SELECT count(*) FROM {domain}_score), 0))) / 2 AS distance
    FROM (
        SELECT sum(is_train) AS in_train, sum(1 - is_train) AS in_score
        FROM (SELECT {bin_expr} AS bin, 1 AS is_train FROM {domain}_train UNION ALL SELECT {bin_expr}, 0 FROM {domain}_score)
        GROUP BY bin
    )"""


TRAIN_SCORE_DRIFT_SQL = " UNION ALL ".join(
    _feature_drift_sql(domain, feature)
    for domain, features in {
        "rental": _CONDITION_COLUMNS,
        "passenger": "pclass sex sibsp parch age fare",
    }.items()
    for feature in features.split()
)
