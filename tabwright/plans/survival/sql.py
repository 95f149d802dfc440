"""Reference DuckDB SQL for the exact passenger queries. Tests compare the Spark results against these."""

ALL_PASSENGERS_SQL = """
SELECT 'train' AS side, * FROM passenger_train
UNION ALL BY NAME
SELECT 'score' AS side, * FROM passenger_score
"""

_PASSENGERS_WITH_TITLES_SQL = rf"""
SELECT *,
    CASE WHEN raw_title IN ('Mrs', 'Lady', 'Mme') THEN 'Mrs'
         WHEN raw_title IN ('Miss', 'Mlle') THEN 'Miss'
         WHEN raw_title IN ('Col', 'Capt', 'Major') THEN 'Col'
         WHEN raw_title IN ('Ms', 'Master', 'Rev', 'Sir', 'Dr') THEN raw_title
         WHEN raw_title = 'Don' OR sex = 'male' THEN 'Mr'
         ELSE 'Mrs' END AS title
FROM (
    SELECT *, regexp_replace(regexp_extract(line, '.*,(.*?)\.', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS raw_title
    FROM (
        SELECT *, list_filter(
            regexp_split_to_array(name, '[\n\r\x{{85}}\x{{2028}}\x{{2029}}]'), lambda text: text LIKE '%,%.%'
        )[1] AS line
        FROM ({ALL_PASSENGERS_SQL})
    )
)
"""

PASSENGER_TITLES_SQL = (
    f"SELECT side, passenger_id, raw_title, title FROM ({_PASSENGERS_WITH_TITLES_SQL})"
)

PASSENGER_FEATURES_SQL = f"""
SELECT side, passenger_id, pclass, sex, age, sibsp, parch,
    coalesce(fare, avg(fare) OVER (PARTITION BY side)) AS fare,
    CASE WHEN cabin IS NULL THEN 'NO' ELSE 'YES' END AS cabin,
    coalesce(embarked, 'S') AS embarked,
    title,
    CASE WHEN age < 13 THEN 'child' WHEN age < 31 THEN 'adult' WHEN age < 61 THEN 'senior'
         WHEN age >= 61 THEN 'aged' END AS age_band,
    sibsp::BIGINT + parch AS family_size,
    pclass::VARCHAR || sex AS pclass_sex
FROM (
    SELECT * REPLACE (CASE WHEN isfinite(age) THEN age END AS age, CASE WHEN isfinite(fare) THEN fare END AS fare)
    FROM ({_PASSENGERS_WITH_TITLES_SQL})
)
"""


def _category_values_sql(columns: str) -> str:
    return f"""
    SELECT * FROM (SELECT side, passenger_id, COLUMNS({columns.split(", ")})::VARCHAR FROM ({PASSENGER_FEATURES_SQL}))
    UNPIVOT INCLUDE NULLS (value FOR feature IN ({columns}))"""


_CATEGORICAL_COLUMNS = "pclass, sex, cabin, title, pclass_sex, age_band"

CATEGORY_VOCABULARIES_SQL = f"""
SELECT feature, value, count(*) AS frequency,
    (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, value) - 1)::INT AS category_index
FROM ({_category_values_sql(_CATEGORICAL_COLUMNS)})
WHERE side = 'train' AND value IS NOT NULL
GROUP BY feature, value
"""

SURVIVAL_FEATURE_VECTORS_SQL = f"""
WITH vocabulary AS (
    SELECT *, count(*) OVER (PARTITION BY feature) AS size, list_position({_CATEGORICAL_COLUMNS.split(", ")}, feature) AS place
    FROM ({CATEGORY_VOCABULARIES_SQL})
),
encoded AS (
    SELECT side, passenger_id, list(category_index ORDER BY place) AS category_indexes,
        flatten(list(list_transform(range(size - 1), lambda i: (i = category_index)::DOUBLE) ORDER BY place)) AS blocks
    FROM ({_category_values_sql(_CATEGORICAL_COLUMNS)}) JOIN vocabulary USING (feature, value)
    GROUP BY side, passenger_id
    HAVING count(*) = 6
)
SELECT side, passenger_id, category_indexes, blocks || [age, sibsp, parch, fare, family_size]::DOUBLE[] AS features
FROM encoded JOIN ({PASSENGER_FEATURES_SQL}) USING (side, passenger_id)
WHERE list_count([age, sibsp, parch, fare, family_size]) = 5
"""

VECTOR_SLOT_INDEXING_SQL = f"""
WITH cells AS (
    SELECT side, passenger_id, generate_subscripts(features, 1) AS slot, unnest(features) AS value
    FROM ({SURVIVAL_FEATURE_VECTORS_SQL})
),
categorical AS (SELECT slot FROM cells GROUP BY slot HAVING count(DISTINCT value) FILTER (side = 'train') <= 10),
numbering AS (
    SELECT slot, value, row_number() OVER (PARTITION BY slot ORDER BY value <> 0, value) - 1 AS number
    FROM (SELECT DISTINCT slot, value FROM cells JOIN categorical USING (slot) WHERE side = 'train')
),
recoded AS (
    SELECT side, passenger_id, slot, CASE WHEN slot IN (FROM categorical) THEN number ELSE value END AS value
    FROM cells LEFT JOIN numbering USING (slot, value)
)
SELECT side, passenger_id, list(value ORDER BY slot) AS indexed_features,
    (SELECT count(*) FROM categorical)::INT AS categorical_slots
FROM recoded
GROUP BY side, passenger_id
HAVING count(value) = count(*)
"""

DROPPED_PASSENGER_AUDIT_SQL = f"""
SELECT passenger_id, feature, 'missing' AS reason, value
FROM ({_category_values_sql("pclass, sex, sibsp, parch")})
WHERE side = 'score' AND value IS NULL
UNION ALL
SELECT passenger_id, feature, 'unseen', value
FROM ({_category_values_sql(_CATEGORICAL_COLUMNS)}) ANTI JOIN ({CATEGORY_VOCABULARIES_SQL}) USING (feature, value)
WHERE side = 'score' AND value IS NOT NULL
"""

SURVIVAL_RATES_BY_CATEGORY_SQL = f"""
SELECT feature, value, count(*) AS passengers, sum(survived)::BIGINT AS survivors, avg(survived) AS survival_rate
FROM ({_category_values_sql(f"{_CATEGORICAL_COLUMNS}, embarked, family_size")}) JOIN passenger_train USING (passenger_id)
WHERE side = 'train' AND survived IN (0, 1)
GROUP BY feature, value
"""
