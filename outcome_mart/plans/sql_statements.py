"""The queries' results stated as plain SQL, for DuckDB over the input tables.

Each constant is one statement over the raw tables registered as views
under their own names (``outcome_export``, ``feed_records``, ``feed_pages``,
``staged_history``, ``outcome_codes``).  They build the stars the direct,
row-by-row way - including the multiplied facts of the staged star - so
they check the Spark plans, which take shorter routes to the same answer.
Reporting date 2024-07-01 and run date 2024-07-02 match the packaged jobs'
defaults.
"""

from __future__ import annotations

from outcome_mart.functions.text import NULL_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def _cell(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}"


_EXPORT_COLS = [
    "animal_id",
    "name",
    "datetime",
    "monthyear",
    "date_of_birth",
    "outcome_type",
    "outcome_subtype",
    "animal_type",
    "sex_upon_outcome",
    "age_upon_outcome",
    "breed",
    "color",
]

CELLS_CTE = "cells AS (SELECT src_line, " + ", ".join(_cell(c) for c in _EXPORT_COLS) + " FROM outcome_export)"

STAGED_CTE = (
    CELLS_CTE
    + """,
staged AS (
  SELECT row_number() OVER (ORDER BY src_line) AS temp_key,
         animal_id, animal_type,
         coalesce(name, 'Name_less') AS animal_name,
         CAST(strptime(date_of_birth, '%m/%d/%Y') AS DATE) AS dob,
         breed, color,
         string_split(sex_upon_outcome, ' ')[1] AS reprod,
         string_split(sex_upon_outcome, ' ')[2] AS gender,
         strptime(datetime, '%m/%d/%Y %I:%M:%S %p') AS timestmp,
         string_split(monthyear, ' ')[1] AS monthh,
         CAST(string_split(monthyear, ' ')[2] AS INTEGER) AS yearr,
         outcome_type,
         coalesce(outcome_subtype, 'Not_Available') AS outcome_subtype,
         src_line
  FROM cells
)"""
)

_STAR_TAIL = """
dim_time AS (
  SELECT row_number() OVER (ORDER BY first_key) AS time_dim_key, monthh, yearr
  FROM (SELECT monthh, yearr, min(temp_key) AS first_key FROM staged GROUP BY ALL)
),
dim_outcome AS (
  SELECT row_number() OVER (ORDER BY first_key) AS outcome_dim_key, outcome_type, outcome_subtype
  FROM (SELECT outcome_type, outcome_subtype, min(temp_key) AS first_key FROM staged GROUP BY ALL)
),
fact AS (
  SELECT s.temp_key, a.temp_key AS animal_dim_key, o.outcome_dim_key, t.time_dim_key
  FROM staged s
  JOIN staged a ON s.animal_id = a.animal_id AND s.animal_type = a.animal_type AND s.timestmp = a.timestmp
  JOIN dim_outcome o ON s.outcome_type = o.outcome_type AND s.outcome_subtype = o.outcome_subtype
  JOIN dim_time t ON s.monthh = t.monthh AND s.yearr = t.yearr
),
star AS (
  SELECT f.*, a.animal_id, a.animal_type, a.dob, a.timestmp, o.outcome_type, t.monthh
  FROM fact f
  JOIN staged a ON f.animal_dim_key = a.temp_key
  JOIN dim_outcome o ON f.outcome_dim_key = o.outcome_dim_key
  JOIN dim_time t ON f.time_dim_key = t.time_dim_key
)"""

STAGED_STAR_CTE = STAGED_CTE + ",\n" + _STAR_TAIL

# The staged star over the accumulated staging table of earlier loads.
HISTORY_STAR_CTE = "staged AS (SELECT * FROM staged_history),\n" + _STAR_TAIL


def _band(dob: str, as_of: str = "DATE '2024-07-01'") -> str:
    age = (
        f"(360 * (year({as_of}) - year({dob})) + 30 * (month({as_of}) - month({dob})) "
        f"+ (day({as_of}) - day({dob})) "
        f"+ CASE WHEN day({as_of}) < day({dob}) THEN day(last_day({dob})) - 30 ELSE 0 END)"
    )
    return (
        f"CASE WHEN {dob} IS NULL THEN 'Unknown' WHEN {age} < 360 THEN 'Kittens' "
        f"WHEN {age} <= 3600 THEN 'Adults' ELSE 'Seniors' END"
    )


EXPORT_NULL_TOKENS_SQL = f"WITH {CELLS_CTE} SELECT * FROM cells"

STRICT_CLEAN_SQL = f"""WITH {CELLS_CTE}
SELECT src_line, animal_id, name,
       strptime(datetime, '%m/%d/%Y %I:%M:%S %p') AS datetime,
       date_of_birth, outcome_type, outcome_subtype, animal_type, age_upon_outcome, breed, color,
       string_split(monthyear, ' ')[1] AS month,
       string_split(monthyear, ' ')[2] AS year,
       CASE WHEN sex_upon_outcome IN ('Unknown', 'Unkown') THEN NULL ELSE sex_upon_outcome END AS sex
FROM cells
WHERE {' AND '.join(c + ' IS NOT NULL' for c in _EXPORT_COLS)}"""

STAGED_CLEAN_SQL = f"""WITH {STAGED_CTE}
SELECT temp_key, animal_id, animal_type, animal_name, dob, breed, color, reprod, gender,
       timestmp, monthh, yearr, outcome_type, outcome_subtype
FROM staged"""

STAGED_DIM_ANIMAL_SQL = f"""WITH {STAGED_CTE}
SELECT temp_key AS animal_dim_key, animal_id, animal_type, animal_name, dob, breed, color,
       reprod, gender, timestmp
FROM staged"""

STAGED_DIM_TIME_SQL = f"WITH {STAGED_STAR_CTE} SELECT * FROM dim_time"

STAGED_DIM_OUTCOME_SQL = f"WITH {STAGED_STAR_CTE} SELECT * FROM dim_outcome"

STAR_ANIMALS_BY_TYPE_SQL = f"""WITH {STAGED_STAR_CTE}
SELECT animal_type, count(DISTINCT animal_id) AS count
FROM star WHERE outcome_type IS NOT NULL GROUP BY animal_type"""

STAR_REPEAT_ANIMALS_SQL = f"""WITH {STAGED_STAR_CTE}
SELECT count(*) AS animals_with_morethan_one_count FROM (
  SELECT animal_id FROM star WHERE outcome_type IS NOT NULL GROUP BY animal_id HAVING count(*) > 1)"""

STAR_TOP_MONTHS_SQL = f"""WITH {STAGED_STAR_CTE}
SELECT monthh, count(*) AS counter
FROM star WHERE outcome_type IS NOT NULL AND monthh IS NOT NULL
GROUP BY monthh ORDER BY counter DESC, monthh LIMIT 5"""

STAR_ADOPTED_CATS_BY_AGE_SQL = f"""WITH {STAGED_STAR_CTE}
SELECT {_band('dob')} AS cat_age_grp, count(*) AS toalcount
FROM star WHERE animal_type = 'Cat' AND outcome_type = 'Adoption'
GROUP BY 1"""

STAR_ADOPTED_CATS_TOTAL_SQL = f"""WITH {STAGED_STAR_CTE}
SELECT CAST(sum(toalcount) AS BIGINT) AS totaladoptedcats FROM (
  SELECT {_band('dob')} AS cat_age_grp, count(*) AS toalcount
  FROM star WHERE animal_type = 'Cat' AND outcome_type = 'Adoption' GROUP BY 1)"""

STAR_CUMULATIVE_OUTCOMES_SQL = f"""WITH {STAGED_STAR_CTE}
SELECT date_only, outcomes,
       CAST(sum(outcomes) OVER (ORDER BY date_only) AS BIGINT) AS cumulative_total
FROM (SELECT CAST(timestmp AS DATE) AS date_only, count(*) AS outcomes
      FROM star WHERE outcome_type IS NOT NULL GROUP BY 1)
ORDER BY date_only"""

ADOPTION_AGE_BANDS_ALL_SQL = f"""WITH {STAGED_STAR_CTE}
SELECT animal_type, band, n_adoptions,
       n_adoptions / sum(n_adoptions) OVER (PARTITION BY animal_type) AS share
FROM (SELECT animal_type, {_band('dob')} AS band, count(*) AS n_adoptions
      FROM star WHERE outcome_type = 'Adoption' GROUP BY 1, 2)"""

STAGED_STAR_LOAD_SQL = f"""WITH {STAGED_STAR_CTE}
SELECT row_number() OVER (ORDER BY temp_key, animal_dim_key) AS outcomesfact_key,
       outcome_dim_key, animal_dim_key, time_dim_key
FROM fact"""

CLEAN_EXPORT_SQL = f"""WITH {CELLS_CTE}
SELECT row_number() OVER (ORDER BY src_line) - 1 AS row_number,
       animal_id, coalesce(name, 'Name_less') AS name, datetime, date_of_birth, outcome_type,
       coalesce(outcome_subtype, 'Not_Available') AS outcome_subtype, animal_type,
       sex_upon_outcome, age_upon_outcome, breed, color,
       string_split(monthyear, ' ')[1] AS month,
       string_split(monthyear, ' ')[2] AS year
FROM cells"""

ROW_LINES_CTE = (
    CELLS_CTE
    + f""",
lines AS (
  SELECT src_line, animal_id, name,
         strptime(datetime, '%m/%d/%Y %I:%M:%S %p') AS datetime,
         date_of_birth, outcome_type, outcome_subtype, animal_type, age_upon_outcome, breed, color,
         string_split(monthyear, ' ')[1] AS month,
         string_split(monthyear, ' ')[2] AS year
  FROM cells
  WHERE {' AND '.join(c + ' IS NOT NULL' for c in _EXPORT_COLS)}
),
dim_animal AS (
  SELECT animal_id, r.name AS name, CAST(strptime(r.date_of_birth, '%m/%d/%Y') AS DATE) AS date_of_birth,
         r.animal_type AS animal_type, r.breed AS breed, r.color AS color
  FROM (SELECT animal_id, arg_min({{'name': name, 'date_of_birth': date_of_birth, 'animal_type': animal_type,
                                     'breed': breed, 'color': color}}, src_line) AS r
        FROM lines GROUP BY animal_id)
),
fact AS (
  SELECT src_line + 1 AS breed_id, animal_id, src_line + 1 AS date_id, src_line + 1 AS outcome_id,
         month, CAST(year AS INTEGER) AS year, outcome_type
  FROM lines
),
dim_time AS (SELECT src_line + 1 AS date_id, datetime, month, CAST(year AS INTEGER) AS year FROM lines)"""
)

ROW_DIM_ANIMAL_SQL = f"WITH {ROW_LINES_CTE} SELECT * FROM dim_animal"

ROW_DIM_TIME_SQL = f"WITH {ROW_LINES_CTE} SELECT * FROM dim_time"

ROW_DIM_OUTCOME_SQL = f"WITH {ROW_LINES_CTE} SELECT src_line + 1 AS outcome_id, outcome_type, outcome_subtype FROM lines"

ROW_STAR_LOAD_SQL = f"WITH {ROW_LINES_CTE} SELECT * FROM fact"

FLAT_ANIMALS_BY_TYPE_SQL = f"""WITH {ROW_LINES_CTE}
SELECT animal_type, count(DISTINCT animal_id) AS total_animals FROM dim_animal GROUP BY animal_type"""

FLAT_MULTI_OUTCOME_ANIMALS_SQL = f"""WITH {ROW_LINES_CTE}
SELECT count(*) AS animals_with_multiple_outcomes FROM (
  SELECT animal_id FROM fact GROUP BY animal_id HAVING count(DISTINCT outcome_type) > 1)"""

FLAT_TOP_MONTHS_SQL = f"""WITH {ROW_LINES_CTE}
SELECT month, count(*) AS total_outcomes FROM fact GROUP BY month
ORDER BY total_outcomes DESC, month LIMIT 5"""

FLAT_OUTCOMES_BY_TIME_SQL = f"""WITH {ROW_LINES_CTE}
SELECT t.datetime AS ts, count(*) AS cumulative_total
FROM fact f JOIN dim_time t ON f.date_id = t.date_id GROUP BY t.datetime ORDER BY ts"""


def _flat_share(extra: str) -> str:
    return f"""WITH {ROW_LINES_CTE}
SELECT age, total, 100.0 * total / sum(total) OVER () AS percentage FROM (
  SELECT {_band('a.date_of_birth')} AS age, count(*) AS total
  FROM fact f JOIN dim_animal a ON f.animal_id = a.animal_id
  WHERE f.outcome_type = 'Adoption' {extra}
  GROUP BY 1)"""


FLAT_ADOPTION_SHARE_SQL = _flat_share("")

FLAT_CAT_ADOPTION_SHARE_SQL = _flat_share("AND a.animal_type = 'Cat'")

# --- feed and daily star (run date: the latest run in the page log) ----------

_FEED_FIELDS = [
    "animal_id",
    "name",
    "datetime",
    "monthyear",
    "date_of_birth",
    "outcome_type",
    "animal_type",
    "sex_upon_outcome",
    "age_upon_outcome",
    "breed",
    "color",
]
_JSON_FIELDS = ", ".join(f"json_extract_string(body, '$.{f}') AS {f}" for f in _FEED_FIELDS)

FEED_RECORD_PROJECTION_SQL = f"SELECT run_date, page_offset, page_pos, {_JSON_FIELDS} FROM feed_records"

FEED_SNAPSHOT_CTE = f"""snap AS (
  SELECT run_date, row_number() OVER (ORDER BY page_offset, page_pos) - 1 AS feed_ord, {_JSON_FIELDS}
  FROM feed_records WHERE run_date = (SELECT max(run_date) FROM feed_pages)
)"""

FEED_CLEAN_CTE = (
    FEED_SNAPSHOT_CTE
    + ",\ntok AS (SELECT run_date, feed_ord, "
    + ", ".join(_cell(c) for c in _FEED_FIELDS)
    + """ FROM snap),
clean AS (
  SELECT run_date, feed_ord, animal_id, coalesce(name, 'Name_less') AS name,
         CAST(datetime AS TIMESTAMP) AS datetime,
         CAST(CAST(date_of_birth AS TIMESTAMP) AS DATE) AS dob,
         outcome_type, animal_type, breed, color,
         CAST(month(CAST(monthyear AS TIMESTAMP)) AS SMALLINT) AS month_recorded,
         CAST(year(CAST(monthyear AS TIMESTAMP)) AS SMALLINT) AS year_recorded,
         string_split(sex_upon_outcome, ' ')[1] AS reprod,
         string_split(sex_upon_outcome, ' ')[2] AS gender
  FROM tok
),
dim_animal AS (
  SELECT row_number() OVER (ORDER BY first_ord) AS animal_key,
         animal_id, name, dob, reprod, gender, animal_type, breed, color, datetime
  FROM (SELECT animal_id, name, dob, reprod, animal_type, breed, color, gender, datetime, min(feed_ord) AS first_ord
        FROM clean GROUP BY ALL)
),
dim_date AS (
  SELECT row_number() OVER (ORDER BY first_ord) AS date_key, year_recorded, month_recorded
  FROM (SELECT month_recorded, year_recorded, min(feed_ord) AS first_ord FROM clean GROUP BY ALL)
),
dim_outcome AS (
  SELECT row_number() OVER (ORDER BY first_ord) AS outcome_type_key, outcome_type
  FROM (SELECT outcome_type, min(feed_ord) AS first_ord FROM clean GROUP BY ALL)
),
fact AS (
  SELECT row_number() OVER (ORDER BY r.feed_ord, a.animal_key) AS outcome_id,
         a.animal_key, d.date_key, o.outcome_type_key
  FROM clean r
  JOIN dim_animal a ON r.animal_id IS NOT DISTINCT FROM a.animal_id
       AND r.animal_type IS NOT DISTINCT FROM a.animal_type AND r.datetime IS NOT DISTINCT FROM a.datetime
  JOIN dim_date d ON r.month_recorded IS NOT DISTINCT FROM d.month_recorded
       AND r.year_recorded IS NOT DISTINCT FROM d.year_recorded
  JOIN dim_outcome o ON r.outcome_type IS NOT DISTINCT FROM o.outcome_type
)"""
)

FEED_EXTRACT_SNAPSHOT_SQL = f"WITH {FEED_SNAPSHOT_CTE} SELECT * FROM snap"

SNAPSHOT_READ_SQL = (
    f"WITH {FEED_SNAPSHOT_CTE}, tok AS (SELECT run_date, feed_ord, "
    + ", ".join(_cell(c) for c in _FEED_FIELDS)
    + " FROM snap) SELECT * FROM tok"
)

FEED_CLEAN_SQL = f"WITH {FEED_CLEAN_CTE} SELECT * FROM clean"

DAILY_DIM_ANIMAL_SQL = f"WITH {FEED_CLEAN_CTE} SELECT * FROM dim_animal"

DAILY_DIM_DATE_SQL = f"WITH {FEED_CLEAN_CTE} SELECT * FROM dim_date"

DAILY_DIM_OUTCOME_SQL = f"WITH {FEED_CLEAN_CTE} SELECT * FROM dim_outcome"

DAILY_FACT_SQL = f"WITH {FEED_CLEAN_CTE} SELECT * FROM fact"

DAILY_STAR_TRANSFORM_SQL = DAILY_FACT_SQL

DAILY_STAR_REFRESH_SQL = DAILY_FACT_SQL

DAILY_STAR_TABLE_LOAD_SQL = f"""WITH {FEED_CLEAN_CTE}
SELECT 'animaldimension' AS table_name, count(*) AS rows_loaded FROM dim_animal
UNION ALL SELECT 'datedimension', count(*) FROM dim_date
UNION ALL SELECT 'outcomedimension', count(*) FROM dim_outcome
UNION ALL SELECT 'outcomesfact', count(*) FROM fact"""


def _not_null(table: str, col: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, 'not_null' AS check_name, '{col}' AS column_name, "
        f"CAST(NULL AS VARCHAR) AS bad_value, count(*) AS n_rows FROM {{src}} WHERE {col} IS NULL HAVING count(*) > 0"
    )


def _unique(table: str, key: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, 'unique' AS check_name, '{key}' AS column_name, "
        f"CAST({key} AS VARCHAR) AS bad_value, count(*) AS n_rows FROM {{src}} "
        f"GROUP BY {key} HAVING count(*) > 1"
    )


def _orphans(fk: str, dim: str) -> str:
    return (
        f"SELECT 'outcomesfact', 'foreign_key', '{fk}', CAST({fk} AS VARCHAR), count(*) FROM fact "
        f"WHERE {fk} IS NOT NULL AND {fk} NOT IN (SELECT {fk} FROM {dim}) GROUP BY {fk}"
    )


_INTEGRITY_PARTS = [
    _unique("animaldimension", "animal_key").format(src="dim_animal"),
    _not_null("animaldimension", "animal_key").format(src="dim_animal"),
    _not_null("animaldimension", "animal_type").format(src="dim_animal"),
    _unique("datedimension", "date_key").format(src="dim_date"),
    _not_null("datedimension", "date_key").format(src="dim_date"),
    _not_null("datedimension", "year_recorded").format(src="dim_date"),
    _not_null("datedimension", "month_recorded").format(src="dim_date"),
    _unique("outcomedimension", "outcome_type_key").format(src="dim_outcome"),
    _not_null("outcomedimension", "outcome_type_key").format(src="dim_outcome"),
    _not_null("outcomedimension", "outcome_type").format(src="dim_outcome"),
    _unique("outcomesfact", "outcome_id").format(src="fact"),
    _not_null("outcomesfact", "outcome_id").format(src="fact"),
    _orphans("animal_key", "dim_animal"),
    _orphans("date_key", "dim_date"),
    _orphans("outcome_type_key", "dim_outcome"),
]

STAR_INTEGRITY_CHECK_SQL = f"WITH {FEED_CLEAN_CTE} " + "\nUNION ALL ".join(_INTEGRITY_PARTS)

FEED_PAGE_AUDIT_SQL = """
WITH p AS (
  SELECT run_date, page_offset, count(*) AS requests, count(*) FILTER (WHERE http_status <> 200) AS failed,
         bool_or(http_status = 200) AS any_ok,
         arg_max(record_count, fetch_id) FILTER (WHERE http_status = 200) AS expected,
         min(requested_at) AS first_request, max(requested_at) AS last_request
  FROM feed_pages GROUP BY ALL
), r AS (SELECT run_date, page_offset, count(*) AS records FROM feed_records GROUP BY ALL)
SELECT p.run_date, p.page_offset, p.requests, p.failed, coalesce(r.records, 0) AS records,
       coalesce(p.any_ok AND coalesce(r.records, 0) = p.expected, false) AS delivered,
       p.first_request, p.last_request
FROM p LEFT JOIN r USING (run_date, page_offset)"""

RUN_DATE_CHECK_SQL = """
SELECT run_date, first_request, local_date, local_date = run_date AS matches FROM (
  SELECT run_date, min(requested_at) AS first_request,
         CAST(timezone('US/Mountain', min(requested_at)) AS DATE) AS local_date
  FROM feed_pages GROUP BY run_date)"""

# --- profiles ------------------------------------------------------------------

MONTHLY_OUTCOME_MIX_SQL = f"""WITH {STAGED_CTE}
SELECT year, month, outcome_type, n_outcomes,
       n_outcomes / sum(n_outcomes) OVER (PARTITION BY year, month) AS share
FROM (SELECT CAST(year(timestmp) AS INTEGER) AS year, CAST(month(timestmp) AS INTEGER) AS month,
             outcome_type, count(*) AS n_outcomes FROM staged GROUP BY ALL)"""

OUTCOME_MIX_BY_TYPE_SQL = f"""WITH {STAGED_CTE}
SELECT animal_type, outcome_type, n_outcomes,
       n_outcomes / sum(n_outcomes) OVER (PARTITION BY animal_type) AS share
FROM (SELECT animal_type, outcome_type, count(*) AS n_outcomes FROM staged GROUP BY ALL)"""

ANIMAL_OUTCOME_HISTORY_SQL = f"""WITH {STAGED_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY animal_id ORDER BY timestmp DESC, temp_key DESC) AS rn
  FROM staged WHERE animal_id IS NOT NULL
)
SELECT animal_id, count(*) AS n_outcomes, count(DISTINCT outcome_type) AS n_types,
       min(timestmp) AS first_outcome_at, max(timestmp) AS last_outcome_at,
       max(CASE WHEN rn = 1 THEN outcome_type END) AS last_outcome_type
FROM ranked GROUP BY animal_id"""

OUTCOME_TRANSITIONS_SQL = f"""WITH {STAGED_CTE},
seq AS (
  SELECT outcome_type AS to_type,
         lag(outcome_type) OVER (PARTITION BY animal_id ORDER BY timestmp, temp_key) AS from_type,
         row_number() OVER (PARTITION BY animal_id ORDER BY timestmp, temp_key) AS rn
  FROM staged WHERE animal_id IS NOT NULL
)
SELECT from_type, to_type, count(*) AS n_transitions FROM seq WHERE rn > 1 GROUP BY ALL"""

DAILY_OUTCOMES_BY_TYPE_RUNNING_SQL = f"""WITH {STAGED_CTE}
SELECT outcome_type, event_date, outcomes,
       CAST(sum(outcomes) OVER (PARTITION BY outcome_type ORDER BY event_date) AS BIGINT) AS running_total
FROM (SELECT outcome_type, CAST(timestmp AS DATE) AS event_date, count(*) AS outcomes
      FROM staged WHERE outcome_type IS NOT NULL GROUP BY ALL)"""

# Exact counts the approximate profiles are measured against (in tests).
EXACT_ANIMALS_BY_TYPE_SQL = f"""WITH {CELLS_CTE}
SELECT animal_type, count(DISTINCT animal_id) AS approx_animals FROM cells GROUP BY animal_type"""

EXACT_MONTHLY_DISTINCT_ANIMALS_SQL = f"""WITH {STAGED_CTE}
SELECT CAST(year(timestmp) AS INTEGER) AS year, CAST(month(timestmp) AS INTEGER) AS month,
       count(DISTINCT animal_id) AS approx_animals
FROM staged GROUP BY ALL"""

AGE_DAYS_SQL = f"""WITH {STAGED_CTE}
SELECT animal_type, CAST(CAST(timestmp AS DATE) - dob AS INTEGER) AS age_days
FROM staged WHERE dob IS NOT NULL AND timestmp IS NOT NULL"""

EXPORT_LATENESS_PROFILE_SQL = f"""WITH {CELLS_CTE},
t AS (SELECT src_line, strptime(datetime, '%m/%d/%Y %I:%M:%S %p') AS ts FROM cells),
p AS (SELECT ts, max(ts) OVER (ORDER BY src_line ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM t)
SELECT CAST(CASE WHEN prev > ts THEN floor((epoch(prev) - epoch(ts)) / 86400) ELSE 0 END AS BIGINT) AS lateness_days,
       count(*) AS n_lines
FROM p GROUP BY 1"""

DUPLICATE_EVENT_REPORT_SQL = f"""WITH {CELLS_CTE}
SELECT min(src_line) AS first_src_line, max(src_line) AS last_src_line, animal_id, datetime, count(*) AS n_lines
FROM cells GROUP BY {', '.join(_EXPORT_COLS)} HAVING count(*) > 1"""

FIRST_SEEN_KEYS_SQL = f"""WITH {CELLS_CTE}
SELECT row_number() OVER (ORDER BY first_line) AS breed_key, animal_type, breed
FROM (SELECT animal_type, breed, min(src_line) AS first_line FROM cells GROUP BY ALL)"""

OUTCOME_CODE_MAP_SQL = f"""WITH {CELLS_CTE}
SELECT c.src_line, c.outcome_type, CAST(m.code AS INTEGER) AS outcome_code
FROM cells c LEFT JOIN (SELECT label, min(code) AS code FROM outcome_codes GROUP BY label) m
  ON c.outcome_type = m.label"""

# --- comparisons -----------------------------------------------------------------

_KEY3 = ["animal_id", "animal_type", "datetime"]
_SAME_KEY = " AND ".join(f"k.{c} IS NOT DISTINCT FROM d.{c}" for c in _KEY3)

SNAPSHOT_DIFF_SQL = f"""WITH
runs AS (SELECT max(run_date) AS r2, (SELECT max(run_date) FROM feed_records
         WHERE run_date < (SELECT max(run_date) FROM feed_records)) AS r1 FROM feed_records),
p AS (SELECT run_date, {_JSON_FIELDS} FROM feed_records),
a AS (SELECT DISTINCT {', '.join(_FEED_FIELDS)} FROM p WHERE run_date = (SELECT r1 FROM runs)),
b AS (SELECT DISTINCT {', '.join(_FEED_FIELDS)} FROM p WHERE run_date = (SELECT r2 FROM runs)),
d AS (SELECT DISTINCT {', '.join(_KEY3)} FROM ((SELECT * FROM a EXCEPT SELECT * FROM b)
                                  UNION ALL (SELECT * FROM b EXCEPT SELECT * FROM a))),
k AS (SELECT {', '.join(_KEY3)},
             count(*) FILTER (WHERE run_date = (SELECT r1 FROM runs)) AS n_first,
             count(*) FILTER (WHERE run_date = (SELECT r2 FROM runs)) AS n_second
      FROM p WHERE run_date IN (SELECT r1 FROM runs UNION ALL SELECT r2 FROM runs) GROUP BY ALL)
SELECT {', '.join('k.' + c for c in _KEY3)}, n_first, n_second,
       CASE WHEN n_first = 0 THEN 'added' WHEN n_second = 0 THEN 'removed' ELSE 'changed' END AS status
FROM k
WHERE n_first = 0 OR n_second = 0 OR EXISTS (SELECT 1 FROM d WHERE {_SAME_KEY})"""

FEED_EXPORT_RECONCILE_SQL = f"""WITH {FEED_CLEAN_CTE}, {STAGED_CTE},
f AS (SELECT animal_id, animal_type, datetime AS event_time, count(*) AS n_feed FROM clean
      WHERE animal_id IS NOT NULL AND animal_type IS NOT NULL AND datetime IS NOT NULL GROUP BY ALL),
e AS (SELECT animal_id, animal_type, timestmp AS event_time, count(*) AS n_export FROM staged
      WHERE animal_id IS NOT NULL AND animal_type IS NOT NULL AND timestmp IS NOT NULL GROUP BY ALL)
SELECT f.animal_id, f.animal_type, f.event_time, f.n_feed, coalesce(e.n_export, 0) AS n_export
FROM f LEFT JOIN e ON f.animal_id = e.animal_id AND f.animal_type = e.animal_type AND f.event_time = e.event_time"""

# --- the accumulated staging table ---------------------------------------------------

_STAGING_VALUES = [
    "animal_id",
    "animal_type",
    "animal_name",
    "dob",
    "breed",
    "color",
    "reprod",
    "gender",
    "timestmp",
    "monthh",
    "yearr",
    "outcome_type",
    "outcome_subtype",
]

STAGED_APPEND_LOAD_SQL = f"""WITH {STAGED_CTE}
SELECT * FROM staged_history
UNION ALL
SELECT temp_key + (SELECT coalesce(max(temp_key), 0) FROM staged_history), {', '.join(_STAGING_VALUES)},
       TIMESTAMP '2024-07-01 00:00:00'
FROM staged"""

_HIT = "l.temp_key IS NOT NULL"
_EVENT_EQ = "h.animal_id = l.animal_id AND h.animal_type = l.animal_type AND h.timestmp = l.timestmp"

STAGED_UPSERT_SQL = f"""WITH {STAGED_CTE},
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY animal_id, animal_type, timestmp ORDER BY temp_key DESC) AS rn
    FROM staged WHERE animal_id IS NOT NULL AND animal_type IS NOT NULL AND timestmp IS NOT NULL)
  WHERE rn = 1
)
SELECT h.temp_key, {', '.join(f'CASE WHEN {_HIT} THEN l.{c} ELSE h.{c} END AS {c}' for c in _STAGING_VALUES)},
       CASE WHEN {_HIT} THEN TIMESTAMP '2024-07-01 00:00:00' ELSE h.loaded_at END AS loaded_at
FROM staged_history h LEFT JOIN latest l ON {_EVENT_EQ}
UNION ALL
SELECT (SELECT coalesce(max(temp_key), 0) FROM staged_history) + row_number() OVER (ORDER BY l.temp_key),
       {', '.join('l.' + c for c in _STAGING_VALUES)}, TIMESTAMP '2024-07-01 00:00:00'
FROM latest l WHERE NOT EXISTS (SELECT 1 FROM staged_history h WHERE {_EVENT_EQ})"""

HISTORY_STAR_BUILD_SQL = f"""WITH {HISTORY_STAR_CTE}
SELECT row_number() OVER (ORDER BY temp_key, animal_dim_key) AS outcomesfact_key,
       outcome_dim_key, animal_dim_key, time_dim_key
FROM fact"""

# --- streams ---------------------------------------------------------------------

EXPORT_STREAM_STAGING_SQL = STAGED_CLEAN_SQL

STREAM_DAILY_OUTCOME_COUNTS_SQL = f"""WITH {CELLS_CTE}
SELECT event_date, outcomes, CAST(sum(outcomes) OVER (ORDER BY event_date) AS BIGINT) AS cumulative_total
FROM (SELECT CAST(strptime(datetime, '%m/%d/%Y %I:%M:%S %p') AS DATE) AS event_date, count(outcome_type) AS outcomes
      FROM cells GROUP BY 1 HAVING count(outcome_type) > 0)"""

FEED_STREAM_INGEST_SQL = f"""
SELECT animal_id, animal_type, datetime, name, monthyear, date_of_birth, outcome_type, sex_upon_outcome,
       age_upon_outcome, breed, color, run_date, page_offset, page_pos
FROM (SELECT *, row_number() OVER (PARTITION BY animal_id, animal_type, datetime
                                   ORDER BY run_date DESC, page_offset DESC, page_pos DESC) AS rn
      FROM (SELECT run_date, page_offset, page_pos, {_JSON_FIELDS} FROM feed_records)
      WHERE animal_id IS NOT NULL AND datetime IS NOT NULL)
WHERE rn = 1"""

# --- further profiles --------------------------------------------------------------

OUTCOME_INTERVALS_SQL = f"""WITH {STAGED_CTE},
seq AS (
  SELECT outcome_type AS to_type, timestmp AS to_time,
         lag(outcome_type) OVER (PARTITION BY animal_id ORDER BY timestmp, temp_key) AS from_type,
         lag(timestmp) OVER (PARTITION BY animal_id ORDER BY timestmp, temp_key) AS from_time,
         row_number() OVER (PARTITION BY animal_id ORDER BY timestmp, temp_key) AS rn
  FROM (SELECT animal_id, timestmp, outcome_type, animal_type, dob, min(temp_key) AS temp_key
        FROM staged WHERE animal_id <> 'A00000000' GROUP BY ALL)
)
SELECT from_type, to_type, count(*) AS n_pairs,
       avg((epoch(to_time) - epoch(from_time)) / 86400.0) AS avg_gap_days,
       max((epoch(to_time) - epoch(from_time)) / 86400.0) AS max_gap_days
FROM seq WHERE rn > 1 GROUP BY ALL"""

BREED_ADOPTION_RATES_SQL = f"""WITH {STAGED_CTE},
c AS (
  SELECT animal_type, string_split(breed, '/')[1] AS main_breed, count(*) AS n_lines,
         count(*) FILTER (WHERE outcome_type = 'Adoption') AS n_adoptions
  FROM staged WHERE outcome_type IS NOT NULL GROUP BY ALL
)
SELECT animal_type, main_breed, n_lines, n_adoptions, n_adoptions / n_lines AS adoption_rate,
       row_number() OVER (PARTITION BY animal_type ORDER BY (n_adoptions + 1) / (n_lines + 2) DESC, n_lines DESC, main_breed) AS rank_in_type
FROM c"""

ADOPTION_RETURNS_SQL = f"""WITH {STAGED_CTE},
seq AS (
  SELECT outcome_type, animal_type, timestmp,
         lead(timestmp) OVER (PARTITION BY animal_id ORDER BY timestmp, temp_key) AS next_time,
         row_number() OVER (PARTITION BY animal_id ORDER BY timestmp DESC, temp_key DESC) AS from_end
  FROM (SELECT animal_id, timestmp, outcome_type, animal_type, dob, min(temp_key) AS temp_key
        FROM staged WHERE animal_id <> 'A00000000' GROUP BY ALL)
)
SELECT animal_type, count(*) AS n_adoptions,
       count(*) FILTER (WHERE from_end > 1 AND epoch(next_time) - epoch(timestmp) BETWEEN 1 AND 30 * 86400) AS n_returned,
       count(*) FILTER (WHERE from_end > 1 AND epoch(next_time) - epoch(timestmp) BETWEEN 1 AND 30 * 86400) / count(*) AS return_rate
FROM seq WHERE outcome_type = 'Adoption' GROUP BY animal_type"""

ADOPTION_RETURNS_BY_BAND_SQL = f"""WITH {STAGED_CTE},
seq AS (
  SELECT outcome_type, animal_type, timestmp, {_band('dob', 'CAST(timestmp AS DATE)')} AS band,
         lead(timestmp) OVER (PARTITION BY animal_id ORDER BY timestmp, temp_key) AS next_time,
         row_number() OVER (PARTITION BY animal_id ORDER BY timestmp DESC, temp_key DESC) AS from_end
  FROM (SELECT animal_id, timestmp, outcome_type, animal_type, dob, min(temp_key) AS temp_key
        FROM staged WHERE animal_id <> 'A00000000' GROUP BY ALL)
)
SELECT animal_type, band, count(*) AS n_adoptions,
       count(*) FILTER (WHERE from_end > 1 AND epoch(next_time) - epoch(timestmp) BETWEEN 1 AND 30 * 86400) AS n_returned,
       count(*) FILTER (WHERE from_end > 1 AND epoch(next_time) - epoch(timestmp) BETWEEN 1 AND 30 * 86400) / count(*) AS return_rate
FROM seq WHERE outcome_type = 'Adoption' GROUP BY animal_type, band"""

STAYS_CTE = f"""{STAGED_CTE},
intakes AS (
  SELECT max(intake_id) AS intake_id, id, event_at, arg_max(struct_pack(t := animal_type, i := intake_type), intake_id) AS info
  FROM (
    SELECT intake_id, trim(animal_id, ' ') AS id, {_cell("animal_type")}, {_cell("intake_type")},
           CASE WHEN contains(intake_time, '/') THEN strptime(intake_time, '%m/%d/%Y %I:%M:%S %p')
                ELSE CAST(intake_time AS TIMESTAMP) END AS event_at
    FROM (SELECT * REPLACE (CASE WHEN animal_id IN ({_TOKENS}) THEN NULL ELSE animal_id END AS animal_id) FROM intake_events)
  )
  WHERE id <> 'A00000000' GROUP BY id, event_at
),
outcomes AS (
  SELECT trim(animal_id, ' ') AS id, timestmp AS event_at, arg_max(struct_pack(o := outcome_type), temp_key).o AS outcome_type
  FROM staged WHERE trim(animal_id, ' ') <> 'A00000000' GROUP BY ALL
),
stays AS (
  SELECT i.*, info.t AS animal_type, info.i AS intake_type,
         (SELECT min(j.event_at) FROM intakes j WHERE j.id = i.id AND j.event_at > i.event_at) AS next_intake,
         (SELECT min(o.event_at) FROM outcomes o WHERE o.id = i.id AND o.event_at >= i.event_at) AS next_outcome
  FROM intakes i
),
shelter_stays AS (
  SELECT intake_id, s.id AS animal_id, animal_type, intake_type, s.event_at AS intake_at,
         CASE WHEN o.id IS NOT NULL THEN 'closed' WHEN next_intake IS NOT NULL THEN 'unrecorded' ELSE 'open' END AS status,
         o.event_at AS outcome_at, o.outcome_type, CAST(date_diff('day', s.event_at, o.event_at) AS INTEGER) AS stay_days
  FROM stays s LEFT JOIN outcomes o ON o.id = s.id AND o.event_at = next_outcome AND (next_intake IS NULL OR next_outcome < next_intake)
)"""

SHELTER_STAYS_SQL = f"WITH {STAYS_CTE} SELECT * FROM shelter_stays"

INTAKE_TO_OUTCOME_DAYS_SQL = f"""WITH {STAYS_CTE}
SELECT animal_type, outcome_type, count(*) AS n_stays, avg(stay_days) AS mean_days,
       list_sort(list(stay_days))[CAST(ceil(count(*) / 2) AS INTEGER)] AS median_days, max(stay_days) AS max_days
FROM shelter_stays WHERE status = 'closed' GROUP BY ALL"""

DAILY_SHELTER_CENSUS_SQL = f"""WITH {STAYS_CTE},
kept AS (SELECT animal_type, CAST(intake_at AS DATE) AS came, CAST(outcome_at AS DATE) AS went FROM shelter_stays WHERE status <> 'unrecorded'),
days AS (SELECT CAST(unnest(generate_series(min(came), greatest(max(came), max(went)), INTERVAL 1 DAY)) AS DATE) AS census_date FROM kept)
SELECT census_date, t.animal_type,
       count(*) FILTER (came = census_date) AS arrivals,
       count(*) FILTER (went = census_date) AS departures,
       count(*) FILTER (came <= census_date AND (went IS NULL OR went > census_date)) AS in_care
FROM days CROSS JOIN (SELECT DISTINCT animal_type FROM kept) t JOIN kept k ON k.animal_type IS NOT DISTINCT FROM t.animal_type
GROUP BY ALL"""

EXPORT_QUALITY_REPORT_SQL = f"""WITH {CELLS_CTE},
parsed AS (
  SELECT *, try_strptime(datetime, '%m/%d/%Y %I:%M:%S %p') AS event_at, CAST(try_strptime(date_of_birth, '%m/%d/%Y') AS DATE) AS born,
         string_split(monthyear, ' ') AS month
  FROM cells
)
SELECT src_line, 'datetime' AS column_name, 'unreadable' AS problem, datetime AS cell FROM parsed WHERE datetime IS NOT NULL AND event_at IS NULL
UNION ALL SELECT src_line, 'date_of_birth', 'unreadable', date_of_birth FROM parsed WHERE date_of_birth IS NOT NULL AND born IS NULL
UNION ALL SELECT src_line, 'monthyear', 'unreadable', monthyear FROM parsed
  WHERE len(month) > 2 OR (month[2] IS NOT NULL AND TRY_CAST(month[2] AS INTEGER) IS NULL)
UNION ALL SELECT src_line, 'sex_upon_outcome', 'unreadable', sex_upon_outcome FROM parsed WHERE len(string_split(sex_upon_outcome, ' ')) > 2
UNION ALL SELECT src_line, 'date_of_birth', 'birth_after_outcome', date_of_birth FROM parsed WHERE born > CAST(event_at AS DATE)
UNION ALL SELECT src_line, 'monthyear', 'other_month', monthyear FROM parsed WHERE monthyear <> strftime(event_at, '%b %Y')
UNION ALL SELECT src_line, 'outcome_type', 'unknown_label', outcome_type FROM parsed
  WHERE outcome_type IS NOT NULL AND outcome_type NOT IN (SELECT label FROM outcome_codes)
""" + "".join(
    f"UNION ALL SELECT src_line, '{c}', 'padded', {c} FROM parsed WHERE {c} LIKE ' %' OR {c} LIKE '% '\n" for c in _EXPORT_COLS
)

CSV_STAR_LOAD_SQL = f"""WITH {STAGED_STAR_CTE}
SELECT row_number() OVER (ORDER BY f.temp_key, f.animal_dim_key) AS outcomesfact_key, a.animal_id, a.animal_type, a.animal_name, a.dob, a.breed,
       a.color, a.reprod, a.gender, a.timestmp, t.monthh, t.yearr, o.outcome_type, o.outcome_subtype
FROM fact f JOIN staged a ON f.animal_dim_key = a.temp_key JOIN dim_time t USING (time_dim_key) JOIN dim_outcome o USING (outcome_dim_key)"""

ANIMALS_IN_CARE_SQL = f"""WITH {STAYS_CTE}
SELECT animal_id, animal_type, intake_type, intake_id, intake_at FROM shelter_stays WHERE status = 'open'"""

_MASTER_VALUES = ["animal_type", "animal_name", "dob", "breed", "color", "reprod", "gender", "outcome_type", "outcome_subtype"]

OUTCOME_EVENT_MASTER_SQL = f"""WITH {FEED_CLEAN_CTE}, {STAGED_CTE},
rows_of_all AS (
  SELECT 1 AS source, feed_ord AS place, animal_id, datetime AS event_time, animal_type, name AS animal_name, dob, breed, color, reprod, gender,
         outcome_type, NULL AS outcome_subtype FROM clean
  UNION ALL SELECT 2, temp_key, animal_id, timestmp, {", ".join(_MASTER_VALUES)} FROM staged
  UNION ALL SELECT 3, temp_key, animal_id, timestmp, {", ".join(_MASTER_VALUES)} FROM staged_history
),
last_rows AS (
  SELECT * REPLACE (trim(animal_id, ' ') AS animal_id, nullif(animal_name, 'Name_less') AS animal_name, nullif(outcome_subtype, 'Not_Available') AS outcome_subtype)
  FROM rows_of_all WHERE animal_id IS NOT NULL AND event_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source, trim(animal_id, ' '), event_time ORDER BY place DESC) = 1
)
SELECT e.animal_id, e.event_time,
       {", ".join(f"coalesce(f.{c}, s.{c}, h.{c}" + {"animal_name": ", 'Name_less'", "outcome_subtype": ", 'Not_Available'"}.get(c, "") + f") AS {c}" for c in _MASTER_VALUES)},
       CAST((f.source IS NOT NULL)::INT + (s.source IS NOT NULL)::INT + (h.source IS NOT NULL)::INT AS INTEGER) AS n_sources
FROM (SELECT DISTINCT animal_id, event_time FROM last_rows) e
LEFT JOIN last_rows f ON f.source = 1 AND f.animal_id = e.animal_id AND f.event_time = e.event_time
LEFT JOIN last_rows s ON s.source = 2 AND s.animal_id = e.animal_id AND s.event_time = e.event_time
LEFT JOIN last_rows h ON h.source = 3 AND h.animal_id = e.animal_id AND h.event_time = e.event_time"""

OUTCOME_CHANCE_BY_DAY_SQL = f"""WITH {STAYS_CTE},
known AS (SELECT *, CAST(intake_at AS DATE) AS came, CAST(outcome_at AS DATE) AS went FROM shelter_stays WHERE status IN ('closed', 'open')),
lasting AS (SELECT animal_type, outcome_type, status, coalesce(stay_days, (SELECT max(greatest(came, went)) FROM known) - came) AS days FROM known),
days AS (SELECT animal_type, unnest(range(max(days) + 1)) AS day FROM lasting WHERE status = 'closed' GROUP BY animal_type),
risk AS (
  SELECT d.animal_type, d.day, count(*) AS at_risk, count(*) FILTER (l.status = 'closed' AND l.days = d.day) AS gone
  FROM days d JOIN lasting l ON l.animal_type IS NOT DISTINCT FROM d.animal_type AND l.days >= d.day GROUP BY ALL
),
staying AS (
  SELECT *, coalesce(product(1 - gone / at_risk) OVER (PARTITION BY animal_type ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS before
  FROM risk
),
left_by AS (SELECT animal_type, outcome_type, days, count(*) AS n FROM lasting WHERE status = 'closed' GROUP BY ALL),
kinds AS (SELECT DISTINCT animal_type, outcome_type FROM left_by)
SELECT s.animal_type, k.outcome_type, CAST(s.day AS INT) AS day, s.at_risk,
  sum(s.before * coalesce(l.n, 0) / s.at_risk) OVER (PARTITION BY s.animal_type, k.outcome_type ORDER BY s.day) AS chance
FROM staying s JOIN kinds k ON k.animal_type IS NOT DISTINCT FROM s.animal_type
LEFT JOIN left_by l ON l.animal_type IS NOT DISTINCT FROM s.animal_type AND l.outcome_type IS NOT DISTINCT FROM k.outcome_type AND l.days = s.day"""
