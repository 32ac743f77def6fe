"""The same queries written as DuckDB SQL over the input tables.

Each constant computes one query independently of Spark, over views named
after the input tables; the tests run both and compare. The statements state
what a query returns as plainly as SQL can, so they stay simple; they are not
used by any job.
"""

from __future__ import annotations

from houndstar.functions.text import UNICODE_WHITESPACE, WORD_BREAK_PUNCTUATION
from houndstar.plans.models import FAMILY_FRIENDLY_TERMS


def _chars(text: str) -> str:
    return " || ".join(f"chr({ord(c)})" for c in text)


WS = f"({_chars(UNICODE_WHITESPACE)})"
BREAKS = f"({_chars(UNICODE_WHITESPACE + WORD_BREAK_PUNCTUATION)})"


def _clean(col: str) -> str:
    return f"NULLIF(trim({col}, {WS}), '')"


def _title(col: str) -> str:
    return (f"array_to_string(list_transform(range(1, length({col}) + 1), lambda i: CASE WHEN i = 1 OR "
            f"contains({BREAKS}, substr({col}, i - 1, 1)) THEN upper(substr({col}, i, 1)) "
            f"ELSE lower(substr({col}, i, 1)) END), '')")


def _score(col: str, sign: str) -> str:
    terms = [(t, w) for t, w in FAMILY_FRIENDLY_TERMS if (w > 0 if sign == "+" else w < 0)]
    parts = " + ".join(f"CASE WHEN contains(lower({col}), '{t}') THEN {w} ELSE 0 END" for t, w in terms)
    return f"CAST(({parts}) AS BIGINT)"


def _mid(lo: str, hi: str) -> str:
    return f"(CAST({lo} AS DOUBLE) + CAST({hi} AS DOUBLE)) / 2.0"


CLEANED_RAW = f"""
SELECT id AS breed_id, {_clean('name')} AS breed_name, {_clean('breed_group')} AS breed_group,
  {_clean('bred_for')} AS bred_for, {_clean('origin')} AS origin, {_clean('country_code')} AS country_code,
  {_clean('temperament')} AS temperament, {_clean('description')} AS description, {_clean('history')} AS history,
  {_clean('weight__metric')} AS weight_metric_raw, {_clean('weight__imperial')} AS weight_imperial_raw,
  TRY_CAST(regexp_extract({_clean('weight__metric')}, '^([0-9]+)', 1) AS BIGINT) AS weight_kg_min,
  TRY_CAST(regexp_extract({_clean('weight__metric')}, '([0-9]+)\\z', 1) AS BIGINT) AS weight_kg_max,
  {_clean('height__metric')} AS height_metric_raw, {_clean('height__imperial')} AS height_imperial_raw,
  TRY_CAST(regexp_extract({_clean('height__metric')}, '^([0-9]+)', 1) AS BIGINT) AS height_cm_min,
  TRY_CAST(regexp_extract({_clean('height__metric')}, '([0-9]+)\\z', 1) AS BIGINT) AS height_cm_max,
  {_clean('life_span')} AS life_span_raw,
  TRY_CAST(regexp_extract({_clean('life_span')}, '^([0-9]+)', 1) AS BIGINT) AS life_span_years_min,
  TRY_CAST(regexp_extract({_clean('life_span')}, '([0-9]+)[ \\t\\n\\x0B\\f\\r]*(?:years?|Years)', 1) AS BIGINT)
    AS life_span_years_max,
  {_clean('reference_image_id')} AS reference_image_id, _dlt_load_id, _dlt_id
FROM latest_raw
"""

STG_BREEDS = f"""
WITH latest_raw AS (
  SELECT * FROM breed_raw
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY _dlt_load_id DESC, _dlt_id DESC) = 1
)
{CLEANED_RAW}
"""

FAMILY_FRIENDLY_SCORES = f"""
WITH s AS (
  SELECT breed_id, breed_name, temperament,
    CASE WHEN breed_id IS NULL OR temperament IS NULL THEN 0 ELSE {_score('temperament', '+')} END AS positive_score,
    CASE WHEN breed_id IS NULL OR temperament IS NULL THEN 0 ELSE {_score('temperament', '-')} END AS negative_score
  FROM ({STG_BREEDS})
)
SELECT breed_id, breed_name, temperament, CAST(positive_score AS BIGINT) AS positive_score,
  CAST(negative_score AS BIGINT) AS negative_score,
  CAST(positive_score + negative_score AS BIGINT) AS family_friendly_score,
  positive_score + negative_score >= 3 AS is_family_friendly,
  CASE WHEN positive_score + negative_score >= 6 THEN 'highly_family_friendly'
       WHEN positive_score + negative_score >= 3 THEN 'family_friendly'
       WHEN positive_score + negative_score >= 0 THEN 'moderately_suitable'
       ELSE 'less_suitable' END AS family_friendly_category
FROM s
"""

DIM_BREED = f"""
WITH stg AS ({STG_BREEDS}), sc AS ({FAMILY_FRIENDLY_SCORES})
SELECT stg.breed_id, stg.breed_name, breed_group, bred_for, origin, country_code, description, history,
  sc.family_friendly_score, sc.is_family_friendly, sc.family_friendly_category,
  CASE WHEN {_mid('weight_kg_min', 'weight_kg_max')} < 10 THEN 'Small (<10kg)'
       WHEN {_mid('weight_kg_min', 'weight_kg_max')} < 25 THEN 'Medium (10-25kg)'
       WHEN {_mid('weight_kg_min', 'weight_kg_max')} < 45 THEN 'Large (25-45kg)'
       ELSE 'Giant (>45kg)' END AS weight_class,
  reference_image_id
FROM stg LEFT JOIN sc ON stg.breed_id = sc.breed_id
"""

FACT_BREED_METRICS = f"""
SELECT breed_id, life_span_years_min, life_span_years_max,
  {_mid('life_span_years_min', 'life_span_years_max')} AS life_span_years_avg,
  weight_kg_min, weight_kg_max, {_mid('weight_kg_min', 'weight_kg_max')} AS weight_kg_avg,
  height_cm_min, height_cm_max, {_mid('height_cm_min', 'height_cm_max')} AS height_cm_avg
FROM ({STG_BREEDS})
"""

DIM_TEMPERAMENTS = f"""
WITH items AS (
  SELECT breed_id, trim(unnest(string_split(temperament, ',')), {WS}) AS item
  FROM ({STG_BREEDS}) WHERE temperament IS NOT NULL
)
SELECT breed_id, {_title('item')} AS temperament FROM items WHERE item <> ''
"""

_DIM_FACT = f"""
SELECT d.*, f.life_span_years_min, f.life_span_years_max, f.life_span_years_avg, f.weight_kg_min,
  f.weight_kg_max, f.weight_kg_avg, f.height_cm_min, f.height_cm_max, f.height_cm_avg
FROM ({DIM_BREED}) d JOIN ({FACT_BREED_METRICS}) f ON d.breed_id = f.breed_id
"""

LONGEST_LIVED_TOP10 = f"""
SELECT CAST(row_number() OVER (ORDER BY life_span_years_avg DESC, breed_id) AS INTEGER) AS rank,
  breed_id, breed_name, life_span_years_avg, weight_class
FROM ({_DIM_FACT}) WHERE life_span_years_avg IS NOT NULL
ORDER BY life_span_years_avg DESC, breed_id LIMIT 10
"""

HEAVIEST_TOP10 = f"""
SELECT CAST(row_number() OVER (ORDER BY weight_kg_avg DESC, breed_id) AS INTEGER) AS rank,
  breed_id, breed_name, weight_kg_avg, height_cm_avg, life_span_years_avg
FROM ({_DIM_FACT}) WHERE weight_kg_avg IS NOT NULL
ORDER BY weight_kg_avg DESC, breed_id LIMIT 10
"""

MOST_FAMILY_FRIENDLY_TOP10 = f"""
SELECT CAST(row_number() OVER (ORDER BY family_friendly_score DESC, breed_id) AS INTEGER) AS rank,
  breed_id, breed_name, family_friendly_score, family_friendly_category, weight_class
FROM ({DIM_BREED}) WHERE breed_id IS NOT NULL
ORDER BY family_friendly_score DESC, breed_id LIMIT 10
"""

WEIGHT_CLASS_DISTRIBUTION = f"""
SELECT weight_class, count(*) AS n_breeds, count(*) FILTER (WHERE is_family_friendly) AS n_family_friendly
FROM ({DIM_BREED}) WHERE breed_id IS NOT NULL GROUP BY weight_class
"""

TEMPERAMENT_FREQUENCY = f"""
WITH b AS (SELECT DISTINCT breed_id, temperament FROM ({DIM_TEMPERAMENTS}) WHERE breed_id IS NOT NULL)
SELECT b.temperament, count(*) AS n_breeds, count(*) FILTER (WHERE d.is_family_friendly) AS n_family_friendly
FROM b JOIN ({DIM_BREED}) d ON b.breed_id = d.breed_id GROUP BY b.temperament
"""

WEIGHT_VS_LIFESPAN_ZONE = f"""
SELECT breed_id, breed_name, weight_kg_avg, life_span_years_avg, weight_class, family_friendly_score
FROM ({_DIM_FACT})
WHERE life_span_years_avg BETWEEN 10 AND 15 AND weight_kg_avg BETWEEN 10 AND 35
"""

BREEDS_WITH_TRAIT = f"""
SELECT breed_id, breed_name, family_friendly_category, weight_class FROM ({DIM_BREED}) d
WHERE breed_id IS NOT NULL
  AND breed_id IN (SELECT breed_id FROM ({DIM_TEMPERAMENTS}) WHERE temperament = 'Loyal')
"""

TRAIT_PAIR_COUNTS = f"""
WITH b AS (SELECT DISTINCT breed_id, temperament FROM ({DIM_TEMPERAMENTS}) WHERE breed_id IS NOT NULL)
SELECT x.temperament AS trait_a, y.temperament AS trait_b, count(*) AS n_breeds
FROM b x JOIN b y ON x.breed_id = y.breed_id AND x.temperament < y.temperament
GROUP BY 1, 2
"""

BREED_LOOKUP = f"""
SELECT breed_id, breed_name, breed_group, weight_class, family_friendly_category
FROM ({DIM_BREED}) WHERE contains(lower(breed_name), lower('hound'))
"""

SCORE_CATEGORY_DISTRIBUTION = f"""
SELECT family_friendly_category, count(*) AS n_breeds, avg(family_friendly_score) AS avg_score,
  min(family_friendly_score) AS min_score, max(family_friendly_score) AS max_score
FROM ({DIM_BREED}) WHERE breed_id IS NOT NULL GROUP BY family_friendly_category
"""

BREED_GROUP_PROFILE = f"""
SELECT breed_group, count(*) AS n_breeds, avg(weight_kg_avg) AS avg_weight_kg,
  avg(life_span_years_avg) AS avg_life_span_years,
  (count(*) FILTER (WHERE is_family_friendly))::DOUBLE / count(*) AS share_family_friendly
FROM ({_DIM_FACT}) GROUP BY breed_group
"""

ORIGIN_COUNTRY_PROFILE = f"""
SELECT country_code, count(*) AS n_breeds, count(*) FILTER (WHERE is_family_friendly) AS n_family_friendly,
  avg(life_span_years_avg) AS avg_life_span_years
FROM ({_DIM_FACT}) GROUP BY country_code
"""

WEIGHT_CLASS_BY_GROUP = f"""
SELECT breed_group, weight_class, count(*) AS n_breeds
FROM ({DIM_BREED}) WHERE breed_id IS NOT NULL GROUP BY breed_group, weight_class
"""

LEXICON_TERM_HITS = "WITH lex(term, weight) AS (VALUES " + ", ".join(
    f"('{t}', {w})" for t, w in FAMILY_FRIENDLY_TERMS) + f""")
SELECT term, CAST(weight AS BIGINT) AS weight,
  (SELECT count(*) FROM ({STG_BREEDS}) s
   WHERE s.breed_id IS NOT NULL AND contains(lower(s.temperament), lex.term)) AS n_breeds
FROM lex
"""


def _status(warn: tuple[str, ...] = ()) -> str:
    w = ", ".join(f"'{x}'" for x in warn) or "''"
    return (f"SELECT \"check\", CAST(failures AS BIGINT) AS failures, CASE WHEN failures = 0 THEN 'pass' "
            f"WHEN \"check\" IN ({w}) THEN 'warn' ELSE 'fail' END AS status FROM c")


STAGING_CHECKS = f"""
WITH s AS ({STG_BREEDS}), c AS (
  SELECT 'unique_breed_id' AS "check",
    (SELECT count(*) FROM (SELECT breed_id FROM s WHERE breed_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
      AS failures
  UNION ALL SELECT 'not_null_breed_id', (SELECT count(*) FROM s WHERE breed_id IS NULL)
  UNION ALL SELECT 'not_null_breed_name', (SELECT count(*) FROM s WHERE breed_name IS NULL)
)
{_status()}
"""

SCORE_TABLE_CHECKS = f"""
WITH s AS ({FAMILY_FRIENDLY_SCORES}), c AS (
  SELECT 'net_score_identity' AS "check",
    (SELECT count(*) FROM s WHERE NOT (family_friendly_score = positive_score + negative_score)) AS failures
  UNION ALL SELECT 'flag_agrees', (SELECT count(*) FROM s WHERE NOT ((is_family_friendly AND family_friendly_score >= 3)
    OR (NOT is_family_friendly AND family_friendly_score < 3)))
  UNION ALL SELECT 'category_agrees', (SELECT count(*) FROM s WHERE family_friendly_category <> CASE
    WHEN family_friendly_score >= 6 THEN 'highly_family_friendly' WHEN family_friendly_score >= 3 THEN
    'family_friendly' WHEN family_friendly_score >= 0 THEN 'moderately_suitable' ELSE 'less_suitable' END)
  UNION ALL SELECT 'positive_ge_negative', (SELECT count(*) FROM s WHERE positive_score < negative_score)
  UNION ALL SELECT 'id_name_unique', (SELECT count(*) FROM (SELECT breed_id, breed_name FROM s
    WHERE breed_id IS NOT NULL OR breed_name IS NOT NULL GROUP BY ALL HAVING count(*) > 1))
  UNION ALL SELECT 'row_count', (SELECT CASE WHEN count(*) BETWEEN 1 AND 500 THEN 0 ELSE 1 END FROM s)
  UNION ALL SELECT 'columns_ordered', 0
)
{_status(('net_score_identity', 'flag_agrees', 'category_agrees'))}
"""

DIMENSION_CHECKS = f"""
WITH d AS ({DIM_BREED}), s AS ({STG_BREEDS}), c AS (
  SELECT 'not_null_breed_id' AS "check", (SELECT count(*) FROM d WHERE breed_id IS NULL) AS failures
  UNION ALL SELECT 'not_null_breed_name', (SELECT count(*) FROM d WHERE breed_name IS NULL)
  UNION ALL SELECT 'values_not_null_breed_name', (SELECT count(*) FROM d WHERE breed_name IS NULL)
  UNION ALL SELECT 'not_null_family_friendly_score', (SELECT count(*) FROM d WHERE family_friendly_score IS NULL)
  UNION ALL SELECT 'not_null_is_family_friendly', (SELECT count(*) FROM d WHERE is_family_friendly IS NULL)
  UNION ALL SELECT 'not_null_family_friendly_category',
    (SELECT count(*) FROM d WHERE family_friendly_category IS NULL)
  UNION ALL SELECT 'unique_breed_id', (SELECT count(*) FROM (SELECT breed_id FROM d WHERE breed_id IS NOT NULL
    GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'unique_breed_name', (SELECT count(*) FROM (SELECT breed_name FROM d WHERE breed_name IS NOT NULL
    GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'type_breed_id', 0
  UNION ALL SELECT 'length_breed_name', (SELECT count(*) FROM d WHERE length(breed_name) NOT BETWEEN 2 AND 100)
  UNION ALL SELECT 'in_set_family_friendly_category', (SELECT count(*) FROM d WHERE family_friendly_category IS NULL
    OR family_friendly_category NOT IN ('highly_family_friendly', 'family_friendly', 'moderately_suitable',
    'less_suitable', 'unknown'))
  UNION ALL SELECT 'row_count', (SELECT CASE WHEN count(*) BETWEEN 50 AND 500 THEN 0 ELSE 1 END FROM d)
  UNION ALL SELECT 'equal_rowcount_staging', (SELECT abs((SELECT count(*) FROM d) - (SELECT count(*) FROM s)))
)
{_status()}
"""

_FACT_RANGE_ROWS = " ".join(
    f"UNION ALL SELECT 'between_{c}', (SELECT count(*) FROM f WHERE {c} IS NOT NULL AND {c} NOT BETWEEN {lo} AND {hi})"
    for c, (lo, hi) in [("life_span_years_min", (1, 25)), ("life_span_years_max", (1, 30)),
                        ("life_span_years_avg", (1, 30)), ("weight_kg_min", (0.5, 100)),
                        ("weight_kg_max", (1, 120)), ("weight_kg_avg", (0.5, 120)),
                        ("height_cm_min", (10, 100)), ("height_cm_max", (15, 120)), ("height_cm_avg", (10, 120))]
) + " " + " ".join(
    f"UNION ALL SELECT 'min_le_avg_{m}', (SELECT count(*) FROM f WHERE {m}_min > {m}_avg) "
    f"UNION ALL SELECT 'avg_le_max_{m}', (SELECT count(*) FROM f WHERE {m}_avg > {m}_max)"
    for m in ["life_span_years", "weight_kg", "height_cm"]
)

FACT_MEASURE_CHECKS = f"""
WITH f AS ({FACT_BREED_METRICS}), c AS (
  SELECT 'mean_life_span_years_avg' AS "check", (SELECT CASE WHEN avg(life_span_years_avg) BETWEEN 8 AND 18
    THEN 0 ELSE 1 END FROM f) AS failures
  UNION ALL SELECT 'median_weight_kg_avg', (SELECT CASE WHEN median(weight_kg_avg) BETWEEN 5 AND 50
    THEN 0 ELSE 1 END FROM f)
  {_FACT_RANGE_ROWS}
)
{_status()}
"""

BRIDGE_CHECKS = f"""
WITH b AS ({DIM_TEMPERAMENTS}), d AS ({DIM_BREED}), c AS (
  SELECT 'not_null_breed_id' AS "check", (SELECT count(*) FROM b WHERE breed_id IS NULL) AS failures
  UNION ALL SELECT 'not_null_temperament', (SELECT count(*) FROM b WHERE temperament IS NULL)
  UNION ALL SELECT 'values_not_null_temperament', (SELECT count(*) FROM b WHERE temperament IS NULL)
  UNION ALL SELECT 'relationship_breed_id', (SELECT count(*) FROM b WHERE breed_id IS NOT NULL
    AND breed_id NOT IN (SELECT breed_id FROM d WHERE breed_id IS NOT NULL))
  UNION ALL SELECT 'type_breed_id', 0
  UNION ALL SELECT 'length_temperament', (SELECT count(*) FROM b WHERE length(temperament) NOT BETWEEN 2 AND 50)
  UNION ALL SELECT 'coverage', (SELECT CASE WHEN (SELECT count(*) FROM b) = 0 OR
    (SELECT count(DISTINCT breed_id) FROM b) < 0.8 * (SELECT count(*) FROM d) THEN 1 ELSE 0 END)
  UNION ALL SELECT 'unique_breed_temperament', (SELECT count(*) FROM (SELECT breed_id, temperament FROM b
    GROUP BY ALL HAVING count(*) > 1))
  UNION ALL SELECT 'row_count', (SELECT CASE WHEN count(*) BETWEEN 100 AND 2000 THEN 0 ELSE 1 END FROM b)
)
{_status(('coverage',))}
"""

_UNIQUE_RESULTS = """
SELECT * FROM check_results
QUALIFY row_number() OVER (PARTITION BY invocation_id, unique_id ORDER BY generated_at) = 1
"""

SUMMARIZE_CHECK_RESULTS = f"""
WITH u AS ({_UNIQUE_RESULTS}), s AS (
  SELECT invocation_id, max(target) AS target, max(generated_at) AS finished_at, count(*) AS total,
    count(*) FILTER (WHERE status = 'pass') AS passed, count(*) FILTER (WHERE status = 'fail') AS failed,
    count(*) FILTER (WHERE status = 'warn') AS warnings,
    coalesce(list_sort(list(unique_id) FILTER (WHERE status = 'fail')), []) AS failed_checks,
    coalesce(list_sort(list(unique_id) FILTER (WHERE status = 'warn')), []) AS warned_checks
  FROM u GROUP BY invocation_id
)
SELECT invocation_id, target, finished_at, total, passed, failed, warnings,
  total - passed - failed - warnings AS other, failed_checks, warned_checks,
  CASE WHEN failed > 0 THEN 'ERROR' WHEN warnings > 0 THEN 'WARNING' ELSE 'INFO' END AS severity
FROM s
"""

QUALITY_GATE = f"""
SELECT invocation_id, target, failed = 0 AND other = 0 AND total > 0 AS publish,
  CASE WHEN failed = 0 AND other = 0 AND total > 0 THEN NULL WHEN failed > 0 THEN 'failed'
       WHEN other > 0 THEN 'other' ELSE 'empty' END AS reason
FROM ({SUMMARIZE_CHECK_RESULTS})
"""

LATEST_CHECK_STATUS = """
SELECT target, unique_id, invocation_id, generated_at, status, failures FROM check_results
QUALIFY row_number() OVER (PARTITION BY target, unique_id ORDER BY generated_at DESC, invocation_id DESC) = 1
"""

CHECK_FLAKINESS = f"""
WITH u AS ({_UNIQUE_RESULTS}), l AS (
  SELECT *, lag(status) OVER (PARTITION BY target, unique_id ORDER BY generated_at, invocation_id) AS prev
  FROM u
)
SELECT target, unique_id, count(*) AS n_runs, count(*) FILTER (WHERE status = 'fail') AS n_fail,
  count(*) FILTER (WHERE status = 'warn') AS n_warn, count(*) FILTER (WHERE status = 'error') AS n_error,
  count(*) FILTER (WHERE prev IS NOT NULL AND prev <> status) AS n_flips,
  arg_max(status, (generated_at, invocation_id)) AS last_status
FROM l GROUP BY target, unique_id
"""

DEV_PROD_STATUS_DIFF = f"""
WITH l AS ({LATEST_CHECK_STATUS})
SELECT d.unique_id, d.status AS dev_status, p.status AS prod_status, d.generated_at AS dev_at,
  p.generated_at AS prod_at
FROM l d JOIN l p ON d.unique_id = p.unique_id AND d.target = 'dev' AND p.target = 'prod'
WHERE d.status <> p.status
"""

ALERT_MATCHES = """
SELECT DISTINCT r.insert_id, p.policy_name, r.logged_at
FROM run_log r JOIN alert_policies p ON r.component = p.component AND r.severity = p.severity
WHERE p.enabled AND (p.failed_above IS NULL OR (r.summary.failed IS NOT NULL AND r.summary.failed > p.failed_above))
"""

INGEST_HEALTH_BY_MONTH = """
WITH u AS (SELECT DISTINCT insert_id, logged_at, severity FROM run_log WHERE component = 'breed-ingest')
SELECT CAST(date_trunc('month', logged_at) AS DATE) AS month, count(*) AS n_runs,
  count(*) FILTER (WHERE severity = 'ERROR') AS n_errors,
  (count(*) FILTER (WHERE severity = 'ERROR'))::DOUBLE / count(*) AS error_rate
FROM u GROUP BY 1
"""

RUN_LOG_DAILY_COUNTS = """
WITH u AS (SELECT DISTINCT insert_id, logged_at, component, severity FROM run_log)
SELECT CAST(logged_at AS DATE) AS day, component, severity, count(*) AS n_records FROM u GROUP BY 1, 2, 3
"""

LOAD_PROFILE = """
SELECT _dlt_load_id AS load_id, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
  count(*) FILTER (WHERE id IS NULL) AS n_null_id,
  _dlt_load_id = (SELECT max(_dlt_load_id) FROM breed_raw) AS is_latest
FROM breed_raw GROUP BY _dlt_load_id
"""

LOAD_AUDIT = """
WITH r AS (SELECT _dlt_load_id AS load_id, count(*) AS n FROM breed_raw GROUP BY 1)
SELECT coalesce(r.load_id, l.load_id) AS load_id, CAST(coalesce(r.n, 0) AS BIGINT) AS n_rows,
  l.load_id IS NOT NULL AS committed, l.status, l.inserted_at,
  CASE WHEN l.load_id IS NOT NULL AND coalesce(r.n, 0) > 0 THEN 'ok' WHEN l.load_id IS NULL THEN 'uncommitted'
       ELSE 'empty' END AS state
FROM r FULL OUTER JOIN load_log l ON r.load_id = l.load_id
"""

DUPLICATE_RAW_ROWS = """
SELECT _dlt_id, _dlt_load_id, id, count(*) AS copies FROM breed_raw GROUP BY ALL HAVING count(*) > 1
""".replace("GROUP BY ALL", "GROUP BY weight__imperial, weight__metric, height__imperial, height__metric, id, name, "
            "breed_group, bred_for, life_span, temperament, origin, reference_image_id, _dlt_load_id, _dlt_id, "
            "country_code, description, history")

_KEYED_ROWS = """
SELECT * FROM breed_raw WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY _dlt_id ORDER BY _dlt_load_id) = 1
"""

SAME_LOAD_CONFLICTS = f"""
SELECT id AS breed_id, _dlt_load_id AS load_id, count(*) AS n_rows,
  count(DISTINCT (weight__imperial, weight__metric, height__imperial, height__metric, id, name, breed_group,
    bred_for, life_span, temperament, origin, reference_image_id, country_code, description, history))
    AS n_variants,
  max(_dlt_id) AS winner_row_id
FROM ({_KEYED_ROWS}) GROUP BY 1, 2 HAVING count(*) >= 2
"""

STALE_BREEDS = f"""
WITH s AS ({STG_BREEDS}),
  n AS (SELECT CAST(split_part(max(_dlt_load_id), '.', 1) AS BIGINT) AS t FROM breed_raw)
SELECT breed_id, breed_name, _dlt_load_id AS last_load_id,
  CAST(floor((n.t - CAST(split_part(_dlt_load_id, '.', 1) AS BIGINT)) / 86400) AS BIGINT) AS days_since
FROM s, n
WHERE breed_id IS NOT NULL AND n.t - CAST(split_part(_dlt_load_id, '.', 1) AS BIGINT) > 7776000
"""

UNPARSED_MEASUREMENTS = f"""
WITH s AS ({STG_BREEDS})
SELECT 'weight' AS measure, count(weight_metric_raw) AS n_raw,
  count(*) FILTER (WHERE weight_metric_raw IS NOT NULL AND weight_kg_min IS NULL) AS n_min_null,
  count(*) FILTER (WHERE weight_metric_raw IS NOT NULL AND weight_kg_max IS NULL) AS n_max_null,
  count(*) FILTER (WHERE weight_metric_raw IS NOT NULL AND weight_kg_min IS NULL AND weight_kg_max IS NULL)
    AS n_both_null FROM s
UNION ALL
SELECT 'height', count(height_metric_raw),
  count(*) FILTER (WHERE height_metric_raw IS NOT NULL AND height_cm_min IS NULL),
  count(*) FILTER (WHERE height_metric_raw IS NOT NULL AND height_cm_max IS NULL),
  count(*) FILTER (WHERE height_metric_raw IS NOT NULL AND height_cm_min IS NULL AND height_cm_max IS NULL) FROM s
UNION ALL
SELECT 'life_span', count(life_span_raw),
  count(*) FILTER (WHERE life_span_raw IS NOT NULL AND life_span_years_min IS NULL),
  count(*) FILTER (WHERE life_span_raw IS NOT NULL AND life_span_years_max IS NULL),
  count(*) FILTER (WHERE life_span_raw IS NOT NULL AND life_span_years_min IS NULL AND life_span_years_max IS NULL)
  FROM s
"""

_CLEAN_CONTENT = ", ".join(
    "id" if c == "id" else _clean(c) for c in
    ["weight__imperial", "weight__metric", "height__imperial", "height__metric", "id", "name", "breed_group",
     "bred_for", "life_span", "temperament", "origin", "reference_image_id", "country_code", "description",
     "history"])

BREED_VERSION_HISTORY = f"""
WITH k AS (SELECT id, _dlt_load_id, _dlt_id, ({_CLEAN_CONTENT}) AS content FROM ({_KEYED_ROWS})),
  l AS (SELECT *, lag(content) OVER (PARTITION BY id ORDER BY _dlt_load_id, _dlt_id) AS prev FROM k),
  g AS (SELECT *, sum(CASE WHEN prev IS NULL OR prev IS DISTINCT FROM content THEN 1 ELSE 0 END)
    OVER (PARTITION BY id ORDER BY _dlt_load_id, _dlt_id ROWS UNBOUNDED PRECEDING) AS grp FROM l),
  i AS (SELECT id, grp, arg_min(_dlt_id, (_dlt_load_id, _dlt_id)) AS from_row_id,
    min(_dlt_load_id) AS valid_from_load, count(*) AS n_versions FROM g GROUP BY id, grp)
SELECT id AS breed_id, from_row_id, valid_from_load,
  lead(valid_from_load) OVER (PARTITION BY id ORDER BY grp) AS valid_to_load, n_versions,
  lead(valid_from_load) OVER (PARTITION BY id ORDER BY grp) IS NULL AS is_current
FROM i
"""

SCORE_CHANGES = f"""
WITH k AS (
  SELECT id, _dlt_load_id, _dlt_id, {_clean('temperament')} AS t FROM ({_KEYED_ROWS})
), s AS (
  SELECT id, _dlt_load_id, _dlt_id,
    CASE WHEN t IS NULL THEN 0 ELSE {_score('t', '+')} + {_score('t', '-')} END AS score FROM k
), c AS (
  SELECT *, CASE WHEN score >= 6 THEN 'highly_family_friendly' WHEN score >= 3 THEN 'family_friendly'
    WHEN score >= 0 THEN 'moderately_suitable' ELSE 'less_suitable' END AS category FROM s
), l AS (
  SELECT *, lag(category) OVER w AS old_category, lag(score) OVER w AS old_score FROM c
  WINDOW w AS (PARTITION BY id ORDER BY _dlt_load_id, _dlt_id)
)
SELECT id AS breed_id, _dlt_load_id AS load_id, _dlt_id AS row_id, old_category, category AS new_category,
  CAST(old_score AS BIGINT) AS old_score, CAST(score AS BIGINT) AS new_score
FROM l WHERE old_category IS NOT NULL AND old_category <> category
"""

STAGING_AS_OF_LOAD = STG_BREEDS.replace(
    "SELECT * FROM breed_raw\n", "SELECT * FROM breed_raw WHERE _dlt_load_id <= '1760000000'\n")

MART_CHANGE_REPORT = f"""
WITH n AS ({DIM_BREED}),
  o AS ({DIM_BREED.replace("FROM breed_raw", "FROM (SELECT * FROM breed_raw WHERE _dlt_load_id <= '1760000000')")}),
  j AS (SELECT coalesce(o.breed_id, n.breed_id) AS breed_id, o.breed_id IS NULL AS added, n.breed_id IS NULL AS removed,
    list_sort(list_filter([
      CASE WHEN o.breed_name IS DISTINCT FROM n.breed_name THEN 'breed_name' END,
      CASE WHEN o.breed_group IS DISTINCT FROM n.breed_group THEN 'breed_group' END,
      CASE WHEN o.bred_for IS DISTINCT FROM n.bred_for THEN 'bred_for' END,
      CASE WHEN o.origin IS DISTINCT FROM n.origin THEN 'origin' END,
      CASE WHEN o.country_code IS DISTINCT FROM n.country_code THEN 'country_code' END,
      CASE WHEN o.description IS DISTINCT FROM n.description THEN 'description' END,
      CASE WHEN o.history IS DISTINCT FROM n.history THEN 'history' END,
      CASE WHEN o.family_friendly_score IS DISTINCT FROM n.family_friendly_score THEN 'family_friendly_score' END,
      CASE WHEN o.is_family_friendly IS DISTINCT FROM n.is_family_friendly THEN 'is_family_friendly' END,
      CASE WHEN o.family_friendly_category IS DISTINCT FROM n.family_friendly_category
        THEN 'family_friendly_category' END,
      CASE WHEN o.weight_class IS DISTINCT FROM n.weight_class THEN 'weight_class' END,
      CASE WHEN o.reference_image_id IS DISTINCT FROM n.reference_image_id THEN 'reference_image_id' END
    ], lambda x: x IS NOT NULL)) AS diffs
  FROM (SELECT * FROM o WHERE breed_id IS NOT NULL) o FULL OUTER JOIN (SELECT * FROM n WHERE breed_id IS NOT NULL) n
    ON o.breed_id = n.breed_id)
SELECT breed_id, CASE WHEN added THEN 'added' WHEN removed THEN 'removed' ELSE 'changed' END AS change,
  CASE WHEN added OR removed THEN []::VARCHAR[] ELSE diffs END AS changed_columns
FROM j WHERE added OR removed OR len(diffs) > 0
"""

TRAIT_LEXICON_SCORE = f"""
WITH s AS ({STG_BREEDS}),
  h AS (SELECT s.breed_id, w.weight FROM s JOIN trait_weights w ON contains(lower(s.temperament), lower(w.term)))
SELECT s.breed_id,
  CAST(coalesce((SELECT sum(weight) FROM h WHERE h.breed_id IS NOT DISTINCT FROM s.breed_id AND weight > 0), 0)
    AS BIGINT) AS positive_score,
  CAST(coalesce((SELECT sum(weight) FROM h WHERE h.breed_id IS NOT DISTINCT FROM s.breed_id AND weight < 0), 0)
    AS BIGINT) AS negative_score,
  CAST(coalesce((SELECT sum(weight) FROM h WHERE h.breed_id IS NOT DISTINCT FROM s.breed_id), 0) AS BIGINT)
    AS score
FROM s
"""

RAW_COLUMN_PROFILE = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    + (f"count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}, {WS}) = '') AS n_blank, "
       f"count(DISTINCT {c}) AS n_distinct, CAST(max(length({c})) AS BIGINT) AS max_length FROM breed_raw"
       if c != "id" else
       "CAST(0 AS BIGINT) AS n_blank, count(DISTINCT id) AS n_distinct, CAST(NULL AS BIGINT) AS max_length "
       "FROM breed_raw")
    for c in ["weight__imperial", "weight__metric", "height__imperial", "height__metric", "id", "name",
              "breed_group", "bred_for", "life_span", "temperament", "origin", "reference_image_id",
              "_dlt_load_id", "_dlt_id", "country_code", "description", "history"])

STREAMING_LOAD_COUNTS = """
SELECT _dlt_load_id AS load_id, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
  count(*) FILTER (WHERE id IS NULL) AS n_null_id
FROM breed_raw GROUP BY _dlt_load_id
"""

PAYLOAD_LATENESS = """
WITH g AS (SELECT file_name, min(landed_at) AS first_landed_at, count(*) AS copies FROM breed_payloads GROUP BY 1),
  f AS (SELECT *, strptime(regexp_extract(file_name, 'raw_([0-9]{8}T[0-9]{6}Z)\\.json$', 1), '%Y%m%dT%H%M%SZ')
    AS fetched FROM g)
SELECT file_name, timezone('UTC', fetched) AS fetched_at, first_landed_at, copies,
  CAST(floor((epoch_us(first_landed_at) - epoch_us(timezone('UTC', fetched))) / 1000000.0) AS BIGINT) AS lag_seconds,
  floor((epoch_us(first_landed_at) - epoch_us(timezone('UTC', fetched))) / 1000000.0) > 86400 AS late
FROM f
"""

MART_PREVIEW = f"""
SELECT * FROM ({DIM_BREED}) ORDER BY breed_id NULLS FIRST LIMIT 10
"""

BREED_CHANGE_FEED = f"""
WITH h AS ({BREED_VERSION_HISTORY})
SELECT valid_from_load AS load_id, breed_id,
  CASE WHEN row_number() OVER (PARTITION BY breed_id ORDER BY valid_from_load, from_row_id) = 1
       THEN 'added' ELSE 'changed' END AS change,
  from_row_id AS row_id
FROM h
"""
