"""DuckDB statements stating what the jobs return, written independently of the Spark code.

Tests run them over the same Parquet tables (registered as views under their table names) and
compare results with the jobs. Shared steps are spelled once as SQL fragments below.
"""

from __future__ import annotations


def _nt(c: str) -> str:
    """Missing-value tokens to NULL."""
    return f"CASE WHEN {c} IN ('NA', 'N/A', 'null', '') THEN NULL ELSE {c} END"


def _date(c: str) -> str:
    """First accepted date layout that matches the whole text."""
    return (f"coalesce(try_strptime({c}, '%Y-%m-%d')::DATE, try_strptime({c}, '%Y-%m-%d %H:%M:%S')::DATE, "
            f"try_strptime({c}, '%m/%d/%Y')::DATE)")


def _whole(c: str) -> str:
    return f"round(try_cast(trim({c}, ' ') AS DECIMAL(38,12)), 0)::BIGINT"


def _money(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+(\\.[0-9]+)?') "
            f"THEN try_cast(round(try_cast({c} AS DECIMAL(38,12)), 2) AS DECIMAL(18,2)) END")


def _gender(c: str) -> str:
    return f"CASE WHEN upper(trim({c}, ' ')) IN ('M', 'F') THEN upper(trim({c}, ' ')) ELSE 'U' END"


def _avg2(total: str, n: str) -> str:
    """total / n rounded half away from zero to two decimals, in exact integer arithmetic."""
    return _cents(f"({total}) * 100", n)


def _cents(cents: str, n: str) -> str:
    """cents / n rounded half away from zero to a whole cent, as DECIMAL(18,2)."""
    c = f"({cents})::HUGEINT"
    return (f"CASE WHEN {n} = 0 THEN 0::DECIMAL(18,2) ELSE ((sign({c}) * ((abs({c}) * 2 + {n}) // (2 * {n})))"
            f"::DECIMAL(18,0) * 0.01)::DECIMAL(18,2) END")


SOURCE = ["patient_id", "patient_name", "age", "gender", "hospital", "disease",
          "admission_date", "discharge_date", "treatment_cost"]

_has = {c: f"(names IS NULL OR list_contains(names, '{c}'))" for c in SOURCE}

FEED_CTE = f"""
files AS (SELECT source_file, string_split(header, ',') AS names FROM feed_files),
flagged AS (
  SELECT e.*, f.names,
         {_has['admission_date']} AND {_has['discharge_date']} AS loadable
  FROM encounter_feed e LEFT JOIN files f USING (source_file)
),
extracted AS (
  SELECT source_seq, source_file, batch_date, received_at,
         {', '.join(f"{_nt(f'CASE WHEN {_has[c]} THEN {c} END')} AS {c}" for c in SOURCE[:6])},
         {_date(_nt(f"CASE WHEN {_has['admission_date']} THEN admission_date END"))} AS admission_date,
         {_date(_nt(f"CASE WHEN {_has['discharge_date']} THEN discharge_date END"))} AS discharge_date,
         {_nt(f"CASE WHEN {_has['treatment_cost']} THEN treatment_cost END")} AS treatment_cost
  FROM flagged WHERE loadable
),
hashed AS (
  SELECT *, sha256(concat_ws('|', {', '.join(f"coalesce({c}, '')" for c in SOURCE[:6])},
         coalesce(strftime(admission_date, '%Y-%m-%d'), ''), coalesce(strftime(discharge_date, '%Y-%m-%d'), ''),
         coalesce(treatment_cost, ''), strftime(batch_date, '%Y-%m-%d'))) AS record_hash
  FROM extracted
),
typed AS (
  SELECT source_seq, source_file, batch_date, received_at, record_hash,
         {_whole('patient_id')} AS patient_id, trim(patient_name, ' ') AS patient_name, {_whole('age')} AS age,
         {_gender('gender')} AS gender, trim(hospital, ' ') AS hospital, trim(disease, ' ') AS disease,
         admission_date, discharge_date, {_money('treatment_cost')} AS treatment_cost
  FROM hashed
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY patient_id, batch_date
                               ORDER BY received_at DESC, source_seq DESC) AS rn
  FROM typed
),
clean AS (
  SELECT patient_id, patient_name, age, gender, hospital, disease, admission_date, discharge_date,
         date_diff('day', admission_date, discharge_date)::BIGINT AS stay_days, treatment_cost, batch_date, record_hash
  FROM ranked
  WHERE rn = 1 AND patient_id IS NOT NULL AND admission_date IS NOT NULL AND discharge_date IS NOT NULL
),
opened AS (
  SELECT *, (lag(batch_date) OVER w IS NULL
             OR coalesce(patient_name, '') <> coalesce(lag(patient_name) OVER w, '')
             OR coalesce(age, -1) <> coalesce(lag(age) OVER w, -1)
             OR coalesce(gender, '') <> coalesce(lag(gender) OVER w, '')) AS opens
  FROM clean WINDOW w AS (PARTITION BY patient_id ORDER BY batch_date)
),
versioned AS (
  SELECT *, max(CASE WHEN opens THEN batch_date END)
              OVER (PARTITION BY patient_id ORDER BY batch_date ROWS UNBOUNDED PRECEDING) AS version_from
  FROM opened
),
facts AS (
  SELECT patient_id, version_from, hospital AS hospital_name, disease AS disease_name, admission_date,
         discharge_date, treatment_cost, stay_days, batch_date
  FROM versioned WHERE hospital IS NOT NULL AND disease IS NOT NULL
),
versions AS (
  SELECT patient_id, patient_name, age, gender, batch_date AS valid_from,
         coalesce(lead(batch_date) OVER (PARTITION BY patient_id ORDER BY batch_date), DATE '9999-12-31') AS valid_to
  FROM opened WHERE opens
),
newest AS (SELECT max(batch_date) AS d FROM encounter_feed),
summary AS (
  SELECT b.batch_date AS report_date, coalesce(n, 0)::BIGINT AS total_rows_processed,
         coalesce(cost, 0)::DECIMAL(18,2) AS total_treatment_cost,
         {_avg2('coalesce(stay, 0)', 'coalesce(n, 0)')} AS avg_stay_days,
         coalesce(patients, 0)::BIGINT AS unique_patients
  FROM (SELECT DISTINCT batch_date FROM encounter_feed) b
  LEFT JOIN (SELECT batch_date, count(*) AS n, sum(treatment_cost) AS cost, sum(stay_days) AS stay,
                    count(DISTINCT patient_id) AS patients FROM facts GROUP BY batch_date) f USING (batch_date)
)"""


def with_feed(select: str) -> str:
    """The shared steps followed by ``select``, which may open with its own WITH list."""
    body = select.strip()
    if body.upper().startswith("WITH "):
        return f"WITH {FEED_CTE},\n{body[5:]}"
    return f"WITH {FEED_CTE}\n{body}"


EXTRACT_BATCH_SQL = with_feed(
    "SELECT source_seq, source_file, batch_date, received_at, " + ", ".join(SOURCE)
    + " FROM extracted WHERE batch_date = (SELECT d FROM newest)")

SILVER_CLEAN_SQL = with_feed("SELECT * FROM clean WHERE batch_date = (SELECT d FROM newest)")

RECORD_HASH_SQL = f"""
SELECT source_seq, batch_date, sha256(concat_ws('|', {', '.join(f"coalesce({_nt(c)}, '')" for c in SOURCE[:6])},
       coalesce(strftime({_date(_nt('admission_date'))}, '%Y-%m-%d'), ''),
       coalesce(strftime({_date(_nt('discharge_date'))}, '%Y-%m-%d'), ''),
       coalesce({_nt('treatment_cost')}, ''), strftime(batch_date, '%Y-%m-%d'))) AS record_hash
FROM encounter_feed"""

COERCE_DATES_SQL = f"""
SELECT source_seq, admission_date AS admission_raw, discharge_date AS discharge_raw,
       {_date(_nt('admission_date'))} AS admission_date, {_date(_nt('discharge_date'))} AS discharge_date
FROM encounter_feed"""

TRIM_TEXT_SQL = """
SELECT source_seq, trim(patient_name, ' ') AS patient_name, trim(hospital, ' ') AS hospital,
       trim(disease, ' ') AS disease FROM encounter_feed"""

SAFE_CAST_SQL = f"""
SELECT source_seq, {_whole(_nt('patient_id'))} AS patient_id, {_whole(_nt('age'))} AS age,
       {_money(_nt('treatment_cost'))} AS treatment_cost FROM encounter_feed"""

NORMALIZE_GENDER_SQL = f"SELECT source_seq, gender AS gender_raw, {_gender('gender')} AS gender FROM encounter_feed"

STAY_DAYS_SQL = f"""
SELECT source_seq, a AS admission_date, d AS discharge_date, date_diff('day', a, d)::BIGINT AS stay_days
FROM (SELECT source_seq, {_date(_nt('admission_date'))} AS a, {_date(_nt('discharge_date'))} AS d FROM encounter_feed)
WHERE a IS NOT NULL AND d IS NOT NULL"""

REQUIRE_NOT_NULL_SQL = f"""
SELECT * FROM (SELECT source_seq, {_whole(_nt('patient_id'))} AS patient_id,
                      {_date(_nt('admission_date'))} AS admission_date, {_date(_nt('discharge_date'))} AS discharge_date
               FROM encounter_feed)
WHERE patient_id IS NOT NULL AND admission_date IS NOT NULL AND discharge_date IS NOT NULL"""

DEDUP_LATEST_SQL = f"""
SELECT patient_id, batch_date, source_seq, received_at FROM (
  SELECT {_whole(_nt('patient_id'))} AS patient_id, batch_date, source_seq, received_at,
         row_number() OVER (PARTITION BY {_whole(_nt('patient_id'))}, batch_date
                            ORDER BY received_at DESC, source_seq DESC) AS rn
  FROM encounter_feed) WHERE rn = 1"""

NULL_TOKENS_SQL = ("SELECT source_seq, " + ", ".join(f"{_nt(c)} AS {c}" for c in SOURCE) + ", ("
                   + " + ".join(f"(CASE WHEN {c} IN ('NA', 'N/A', 'null', '') THEN 1 ELSE 0 END)" for c in SOURCE)
                   + ")::BIGINT AS nulled FROM encounter_feed")

EVOLVE_SCHEMA_SQL = ("WITH files AS (SELECT source_file, string_split(header, ',') AS names FROM feed_files) "
                     "SELECT source_seq, source_file, "
                     + ", ".join(f"CASE WHEN {_has[c]} THEN {c} END AS {c}" for c in SOURCE)
                     + " FROM encounter_feed LEFT JOIN files USING (source_file)")

HEADER_CHECK_SQL = """
WITH h AS (SELECT source_file, batch_date, string_split(header, ',') AS names,
                  ['patient_id', 'patient_name', 'age', 'gender', 'hospital', 'disease', 'admission_date',
                   'discharge_date', 'treatment_cost'] AS expected FROM feed_files)
SELECT source_file, batch_date,
       list_sort(list_filter(expected, lambda x: NOT list_contains(names, x))) AS missing,
       list_sort(list_filter(names, lambda x: NOT list_contains(expected, x))) AS extra,
       list_filter(names, lambda x: list_contains(expected, x)) <> list_filter(expected, lambda x: list_contains(names, x))
         AS reordered,
       list_contains(names, 'admission_date') AND list_contains(names, 'discharge_date') AS loadable
FROM h"""

MANIFEST_RECONCILE_SQL = """
WITH landed AS (SELECT source_file, count(*) AS landed_rows, min(batch_date) AS day FROM encounter_feed GROUP BY 1)
SELECT source_file, coalesce(f.batch_date, l.day) AS batch_date, f.declared_rows,
       coalesce(l.landed_rows, 0)::BIGINT AS landed_rows, coalesce(l.landed_rows, 0) - f.declared_rows AS difference,
       CASE WHEN f.declared_rows IS NULL THEN 'undeclared'
            WHEN f.declared_rows = coalesce(l.landed_rows, 0) THEN 'ok' ELSE 'mismatch' END AS status
FROM feed_files f FULL JOIN landed l USING (source_file)"""

EXACT_REPEATS_SQL = """
SELECT source_seq, source_file, batch_date, copies FROM (
  SELECT source_seq, source_file, batch_date, received_at, patient_id, patient_name, age, gender, hospital, disease,
         admission_date, discharge_date, treatment_cost, count(*)::BIGINT AS copies
  FROM encounter_feed GROUP BY ALL) WHERE copies >= 2"""

LATE_FILES_SQL = """
WITH c AS (SELECT source_file, count(*) AS lines FROM encounter_feed GROUP BY 1)
SELECT f.source_file, f.batch_date, f.received_at,
       floor((epoch(f.received_at) - epoch(f.batch_date::TIMESTAMP) - 30 * 3600) / 3600)::BIGINT AS hours_late,
       coalesce(c.lines, 0)::BIGINT AS lines, f.source_file LIKE '%\\_correction.csv' ESCAPE '\\' AS is_correction
FROM feed_files f LEFT JOIN c USING (source_file)
WHERE epoch(f.received_at) - epoch(f.batch_date::TIMESTAMP) > 30 * 3600"""

QUARANTINE_REJECTS_SQL = with_feed("""
SELECT source_seq, source_file, batch_date, 'bad_header' AS reason FROM flagged WHERE NOT loadable
UNION ALL
SELECT source_seq, source_file, batch_date,
       CASE WHEN rn > 1 THEN 'superseded' WHEN patient_id IS NULL THEN 'no_patient_id'
            WHEN admission_date IS NULL THEN 'no_admission_date' ELSE 'no_discharge_date' END AS reason
FROM ranked WHERE rn > 1 OR patient_id IS NULL OR admission_date IS NULL OR discharge_date IS NULL""")

DAILY_SUMMARY_SQL = with_feed("SELECT * FROM summary")

SUMMARY_ALERT_SQL = with_feed("""
SELECT report_date, 'Rows: ' || total_rows_processed || ', Total Cost: ' || total_treatment_cost::VARCHAR
       || ', Avg Stay: ' || avg_stay_days::VARCHAR AS message
FROM summary WHERE report_date = (SELECT d FROM newest)""")

KPI_COST_BY_DISEASE_SQL = with_feed("""
SELECT disease_name, coalesce(sum(treatment_cost), 0)::DECIMAL(18,2) AS total_cost, count(*)::BIGINT AS facts
FROM facts GROUP BY 1""")

KPI_AVG_STAY_BY_HOSPITAL_SQL = with_feed(f"""
SELECT hospital_name, {_avg2('sum(stay_days)', 'count(*)')} AS avg_stay_days, count(*)::BIGINT AS facts
FROM facts GROUP BY 1""")

KPI_DAILY_FLOW_SQL = with_feed("""
SELECT flow_date, sum(a)::BIGINT AS admissions, sum(b)::BIGINT AS discharges FROM (
  SELECT admission_date AS flow_date, 1 AS a, 0 AS b FROM facts
  UNION ALL SELECT discharge_date, 0, 1 FROM facts) GROUP BY 1""")

KPI_TOP_HOSPITALS_SQL = with_feed("""
SELECT row_number() OVER (ORDER BY patients DESC, hospital_name)::BIGINT AS rank, hospital_name, patients
FROM (SELECT hospital_name, count(DISTINCT patient_id)::BIGINT AS patients FROM facts GROUP BY 1)
ORDER BY rank LIMIT 10""")

UNION_DATES_SQL = with_feed("""
SELECT date_value, bool_or(a) AS as_admission, bool_or(b) AS as_discharge FROM (
  SELECT admission_date AS date_value, true AS a, false AS b FROM clean
  UNION ALL SELECT discharge_date, false, true FROM clean) GROUP BY 1""")

DIM_DATE_MERGE_SQL = with_feed("""
SELECT row_number() OVER (ORDER BY date_value)::BIGINT AS date_sk, date_value,
       isodow(date_value)::BIGINT AS day_of_week, month(date_value)::BIGINT AS month_num,
       quarter(date_value)::BIGINT AS quarter_num, year(date_value)::BIGINT AS year_num
FROM (SELECT admission_date AS date_value FROM clean UNION SELECT discharge_date FROM clean)""")

DISTINCT_MEMBERS_SQL = with_feed("""
SELECT patient_id, patient_name, age, gender, min(batch_date) AS first_batch, max(batch_date) AS last_batch,
       count(DISTINCT batch_date)::BIGINT AS batches FROM clean GROUP BY ALL""")

LATE_ENCOUNTERS_SQL = with_feed("""
SELECT batch_date, count(*)::BIGINT AS encounters,
       count(*) FILTER (WHERE date_diff('day', admission_date, batch_date) > 30)::BIGINT AS late,
       max(date_diff('day', admission_date, batch_date))::BIGINT AS max_lag
FROM clean GROUP BY 1""")

STAY_DISTRIBUTION_SQL = with_feed("""
SELECT disease_name, bucket, facts, (facts / sum(facts) OVER (PARTITION BY disease_name))::DOUBLE AS share FROM (
  SELECT disease_name, CASE WHEN stay_days < 0 THEN 'negative' WHEN stay_days = 0 THEN '0' WHEN stay_days = 1 THEN '1'
         WHEN stay_days <= 3 THEN '2-3' WHEN stay_days <= 7 THEN '4-7' WHEN stay_days <= 14 THEN '8-14'
         WHEN stay_days <= 30 THEN '15-30' ELSE '31+' END AS bucket, count(*)::BIGINT AS facts
  FROM facts GROUP BY 1, 2)""")

COST_BY_HOSPITAL_MONTH_SQL = with_feed(f"""
SELECT hospital_name, month, facts, coalesce(cost, 0)::DECIMAL(18,2) AS total_cost,
       CASE WHEN priced > 0 THEN {_cents('cost * 100', 'priced')} END AS avg_cost
FROM (SELECT hospital_name, date_trunc('month', admission_date)::DATE AS month, count(*)::BIGINT AS facts,
             sum(treatment_cost) AS cost, count(treatment_cost) AS priced FROM facts GROUP BY 1, 2)""")

MONTHLY_DISEASE_TREND_SQL = with_feed("""
WITH m AS (SELECT disease_name, date_trunc('month', batch_date)::DATE AS month, count(*)::BIGINT AS facts
           FROM facts GROUP BY 1, 2)
SELECT a.disease_name, a.month, a.facts, coalesce(b.facts, 0)::BIGINT AS prev_facts,
       (a.facts - coalesce(b.facts, 0))::BIGINT AS change
FROM m a LEFT JOIN m b ON a.disease_name = b.disease_name AND b.month = (a.month - INTERVAL 1 MONTH)::DATE""")

READMISSIONS_30D_SQL = with_feed("""
SELECT patient_id, batch_date, previous_batch, gap_days FROM (
  SELECT patient_id, batch_date, lag(batch_date) OVER w AS previous_batch,
         date_diff('day', lag(discharge_date) OVER w, admission_date)::BIGINT AS gap_days
  FROM clean WHERE patient_id <> 999999 WINDOW w AS (PARTITION BY patient_id ORDER BY admission_date, batch_date))
WHERE previous_batch IS NOT NULL AND gap_days BETWEEN 0 AND 30""")

CARE_EPISODES_SQL = with_feed("""
SELECT patient_id, episode_no::BIGINT AS episode_no, min(admission_date) AS start_date, max(discharge_date) AS end_date,
       count(*)::BIGINT AS encounters FROM (
  SELECT *, sum(s) OVER (PARTITION BY patient_id ORDER BY admission_date, batch_date ROWS UNBOUNDED PRECEDING)
         AS episode_no FROM (
    SELECT *, CASE WHEN prev_end IS NULL OR date_diff('day', prev_end, admission_date) > 30 THEN 1 ELSE 0 END AS s
    FROM (SELECT *, max(discharge_date) OVER (PARTITION BY patient_id ORDER BY admission_date, batch_date
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
          FROM clean WHERE patient_id <> 999999)))
GROUP BY 1, 2""")

COST_OUTLIERS_SQL = with_feed("""
WITH p AS (SELECT *, row_number() OVER (PARTITION BY disease_name ORDER BY treatment_cost) AS pos,
                  count(*) OVER (PARTITION BY disease_name) AS n FROM facts WHERE treatment_cost IS NOT NULL),
t AS (SELECT disease_name, treatment_cost AS threshold FROM p WHERE pos = ceil(0.99 * n))
SELECT p.patient_id, p.batch_date, p.disease_name, p.treatment_cost, t.threshold
FROM p JOIN t USING (disease_name) WHERE p.treatment_cost > t.threshold""")

DAILY_CENSUS_SQL = with_feed("""
SELECT hospital_name, census_date, count(*)::BIGINT AS census FROM (
  SELECT hospital_name, unnest(generate_series(admission_date, discharge_date - 1, INTERVAL 1 DAY))::DATE AS census_date
  FROM facts WHERE admission_date < discharge_date) GROUP BY 1, 2""")

VERSION_CHURN_SQL = with_feed("""
SELECT versions, count(*)::BIGINT AS patients FROM (SELECT patient_id, count(*)::BIGINT AS versions FROM versions GROUP BY 1)
GROUP BY 1""")

PATIENT_AS_OF_SQL = with_feed("""
SELECT patient_id, patient_name, age, gender, valid_from FROM versions
WHERE valid_from <= (SELECT d FROM newest) AND (SELECT d FROM newest) < valid_to""")

FEED_QUALITY_REPORT_SQL = f"""
WITH t AS (SELECT batch_date, source_seq, {', '.join(f"{_nt(c)} AS {c}" for c in SOURCE)} FROM encounter_feed)
SELECT batch_date, count(*)::BIGINT AS lines,
  count(*) FILTER (WHERE patient_id IS NULL)::BIGINT AS no_patient_id,
  count(*) FILTER (WHERE patient_id IS NOT NULL AND {_whole('patient_id')} IS NULL)::BIGINT AS bad_patient_id,
  count(*) FILTER (WHERE admission_date IS NOT NULL AND {_date('admission_date')} IS NULL)::BIGINT AS bad_admission,
  count(*) FILTER (WHERE discharge_date IS NOT NULL AND {_date('discharge_date')} IS NULL)::BIGINT AS bad_discharge,
  count(*) FILTER (WHERE discharge_date IS NULL)::BIGINT AS no_discharge,
  count(*) FILTER (WHERE age IS NOT NULL AND {_whole('age')} IS NULL)::BIGINT AS bad_age,
  count(*) FILTER (WHERE treatment_cost IS NOT NULL AND ({_money('treatment_cost')}) IS NULL)::BIGINT AS bad_cost,
  count(*) FILTER (WHERE {_gender('gender')} = 'U')::BIGINT AS unknown_gender,
  count(*) FILTER (WHERE {_date('discharge_date')} < {_date('admission_date')})::BIGINT AS negative_stay,
  (count(*) - count(DISTINCT source_seq))::BIGINT AS repeats
FROM t GROUP BY 1"""

PLACEHOLDER_SHARE_SQL = f"""
SELECT hospital, month, lines, placeholder, (placeholder / lines)::DOUBLE AS share FROM (
  SELECT trim(hospital, ' ') AS hospital, date_trunc('month', batch_date)::DATE AS month, count(*)::BIGINT AS lines,
         count(*) FILTER (WHERE {_whole(_nt('patient_id'))} = 999999)::BIGINT AS placeholder
  FROM encounter_feed GROUP BY 1, 2)"""

TASK_RUN_STATS_SQL = """
SELECT task, count(started_at)::BIGINT AS tries, count(*) FILTER (WHERE try_number > 1)::BIGINT AS retries,
       count(*) FILTER (WHERE state = 'failed')::BIGINT AS failed, count(DISTINCT run_date)::BIGINT AS run_dates,
       median(epoch(ended_at) - epoch(started_at))::DOUBLE AS median_seconds
FROM task_runs GROUP BY 1"""

MAX_KEY_SQL = """
SELECT 'patient_history' AS table_name, coalesce(max(patient_sk), 0)::BIGINT AS max_key FROM patient_history
UNION ALL SELECT 'legacy_hospitals', coalesce(max(hospital_sk), 0)::BIGINT FROM legacy_hospitals
UNION ALL SELECT 'legacy_diseases', coalesce(max(disease_sk), 0)::BIGINT FROM legacy_diseases"""

RESUME_RUNS_SQL = """
WITH latest AS (
  SELECT run_date, task, state FROM (
    SELECT *, row_number() OVER (PARTITION BY run_date, task ORDER BY started_at DESC NULLS LAST, try_number DESC) AS r
    FROM task_runs) WHERE r = 1),
tasks AS (SELECT * FROM (VALUES (0, 'extract_data'), (1, 'load_bronze'), (2, 'transform_silver'), (3, 'build_gold'))
          t(pos, task)),
days AS (SELECT unnest(generate_series((SELECT min(run_date) FROM task_runs), DATE '2024-12-31', INTERVAL 1 DAY))::DATE
         AS run_date),
grid AS (SELECT d.run_date, t.pos, t.task, l.state FROM days d, tasks t
         LEFT JOIN latest l ON l.run_date = d.run_date AND l.task = t.task)
SELECT run_date, arg_min(task, pos) AS restart_task, arg_min(state, pos) AS last_state
FROM grid WHERE state IS NULL OR state <> 'success' GROUP BY 1"""

VOLUME_ANOMALIES_SQL = """
WITH per AS (SELECT batch_date, count(*) AS lines FROM encounter_feed GROUP BY 1),
cal AS (SELECT unnest(generate_series((SELECT min(batch_date) FROM per), (SELECT max(batch_date) FROM per),
                                      INTERVAL 1 DAY))::DATE AS batch_date),
daily AS (SELECT batch_date, coalesce(lines, 0) AS lines FROM cal LEFT JOIN per USING (batch_date)),
s AS (SELECT batch_date, lines::BIGINT AS lines, count(*) OVER w AS n, avg(lines) OVER w AS mean,
             stddev_pop(lines) OVER w AS sd
      FROM daily WINDOW w AS (ORDER BY batch_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT batch_date, lines, mean::DOUBLE AS mean, sd::DOUBLE AS sd,
       CASE WHEN sd <> 0 THEN (lines - mean) / sd END::DOUBLE AS z,
       coalesce(abs(CASE WHEN sd <> 0 THEN (lines - mean) / sd END) > 3, false) AS anomaly
FROM s WHERE n = 28"""

HISTORY_INTEGRITY_SQL = """
WITH r AS (SELECT *, valid_from < valid_to AS nonempty,
                  max(CASE WHEN valid_from < valid_to THEN valid_to END) OVER (
                    PARTITION BY patient_id ORDER BY valid_from, valid_to
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_end FROM patient_history),
p AS (SELECT patient_id, count(*)::BIGINT AS versions,
             list_sort(list_filter([
               CASE WHEN count(*) FILTER (WHERE is_current AND valid_to <> DATE '9999-12-31') > 0
                    THEN 'current_not_open' END,
               CASE WHEN count(*) FILTER (WHERE valid_to < valid_from) > 0 THEN 'inverted' END,
               CASE WHEN count(*) FILTER (WHERE is_current) > 1 THEN 'many_current' END,
               CASE WHEN count(*) FILTER (WHERE is_current) = 0 THEN 'no_current' END,
               CASE WHEN count(*) FILTER (WHERE patient_sk IS NULL) > 0 THEN 'null_key' END,
               CASE WHEN count(*) FILTER (WHERE nonempty AND valid_from < prior_end) > 0 THEN 'overlap' END],
               lambda x: x IS NOT NULL)) AS problems
      FROM r GROUP BY 1)
SELECT * FROM p WHERE len(problems) > 0"""

SUMMARY_DIFF_SQL = with_feed("""
SELECT s.report_date,
       CASE WHEN c.report_date IS NULL THEN 'not_in_feed' ELSE 'differs' END AS status,
       s.total_rows_processed AS stored_rows, c.total_rows_processed AS computed_rows,
       s.total_treatment_cost AS stored_cost, c.total_treatment_cost AS computed_cost
FROM summary_history s LEFT JOIN summary c USING (report_date)
WHERE (c.report_date IS NULL AND s.report_date >= DATE '2024-01-01')
   OR (c.report_date IS NOT NULL AND (s.total_rows_processed IS DISTINCT FROM c.total_rows_processed
       OR s.total_treatment_cost IS DISTINCT FROM c.total_treatment_cost
       OR s.avg_stay_days IS DISTINCT FROM c.avg_stay_days OR s.unique_patients IS DISTINCT FROM c.unique_patients))""")

RESTATED_LINES_SQL = f"""
WITH b AS (SELECT source_seq, source_file, batch_date, received_at, patient_id AS pid,
                  admission_date AS adm, discharge_date, treatment_cost FROM encounter_feed)
SELECT DISTINCT c.source_seq AS correction_seq, e.source_seq AS earlier_seq, c.batch_date, c.pid AS patient_id,
       c.treatment_cost IS DISTINCT FROM e.treatment_cost AS cost_changed,
       c.discharge_date IS DISTINCT FROM e.discharge_date AS discharge_changed
FROM b c JOIN b e ON c.batch_date = e.batch_date AND c.pid = e.pid AND c.adm = e.adm AND e.received_at < c.received_at
WHERE c.source_file LIKE '%\\_correction.csv' ESCAPE '\\'"""

DIMENSION_KEY_CHECK_SQL = """
SELECT 'legacy_hospitals' AS table_name, 'null_key' AS problem, NULL::VARCHAR AS value, count(*)::BIGINT AS row_count
FROM legacy_hospitals WHERE hospital_sk IS NULL HAVING count(*) > 0
UNION ALL SELECT 'legacy_hospitals', 'repeated_key', hospital_sk::VARCHAR, count(*) FROM legacy_hospitals
  WHERE hospital_sk IS NOT NULL GROUP BY hospital_sk HAVING count(*) > 1
UNION ALL SELECT 'legacy_hospitals', 'repeated_name', hospital_name, count(*) FROM legacy_hospitals
  WHERE hospital_name IS NOT NULL GROUP BY hospital_name HAVING count(*) > 1
UNION ALL SELECT 'legacy_hospitals', 'null_name', NULL, count(*) FROM legacy_hospitals
  WHERE hospital_name IS NULL HAVING count(*) > 0
UNION ALL SELECT 'legacy_diseases', 'null_key', NULL, count(*) FROM legacy_diseases WHERE disease_sk IS NULL
  HAVING count(*) > 0
UNION ALL SELECT 'legacy_diseases', 'repeated_key', disease_sk::VARCHAR, count(*) FROM legacy_diseases
  WHERE disease_sk IS NOT NULL GROUP BY disease_sk HAVING count(*) > 1
UNION ALL SELECT 'legacy_diseases', 'repeated_name', disease_name, count(*) FROM legacy_diseases
  WHERE disease_name IS NOT NULL GROUP BY disease_name HAVING count(*) > 1
UNION ALL SELECT 'legacy_diseases', 'null_name', NULL, count(*) FROM legacy_diseases
  WHERE disease_name IS NULL HAVING count(*) > 0
UNION ALL SELECT 'patient_history', 'null_key', NULL, count(*) FROM patient_history WHERE patient_sk IS NULL
  HAVING count(*) > 0
UNION ALL SELECT 'patient_history', 'repeated_key', patient_sk::VARCHAR, count(*) FROM patient_history
  WHERE patient_sk IS NOT NULL GROUP BY patient_sk HAVING count(*) > 1"""

FACT_ASOF_JOIN_SQL = with_feed("""
SELECT c.patient_id, c.batch_date, c.admission_date, v.patient_sk, v.valid_from AS version_from,
       v.patient_name AS version_name, v.age AS version_age
FROM clean c LEFT JOIN (
  SELECT c2.patient_id, c2.batch_date, h.patient_sk, h.valid_from, h.patient_name, h.age,
         row_number() OVER (PARTITION BY c2.patient_id, c2.batch_date
                            ORDER BY h.valid_from DESC, h.patient_sk DESC NULLS LAST) AS r
  FROM clean c2 JOIN patient_history h ON h.patient_id = c2.patient_id
   AND h.valid_from <= c2.admission_date AND c2.admission_date < h.valid_to) v
  ON v.patient_id = c.patient_id AND v.batch_date = c.batch_date AND v.r = 1""")

DETECT_CHANGES_SQL = with_feed("""
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY valid_from DESC,
                                                          patient_sk DESC NULLS LAST) AS r
                            FROM patient_history WHERE is_current) WHERE r = 1),
d AS (SELECT c.patient_id, h.patient_id IS NULL AS is_new,
             h.patient_id IS NOT NULL AND coalesce(c.patient_name, '') <> coalesce(h.patient_name, '') AS name_changed,
             h.patient_id IS NOT NULL AND coalesce(c.age, -1) <> coalesce(h.age, -1) AS age_changed,
             h.patient_id IS NOT NULL AND coalesce(c.gender, '') <> coalesce(h.gender, '') AS gender_changed
      FROM clean c LEFT JOIN cur h USING (patient_id) WHERE c.batch_date = (SELECT d FROM newest))
SELECT *, name_changed OR age_changed OR gender_changed AS changed FROM d""")

ASSIGN_KEYS_SQL = with_feed("""
SELECT row_number() OVER (ORDER BY batch_date, patient_id)::BIGINT AS treatment_fact_id, patient_id, batch_date
FROM facts""")

HOSPITAL_NAME_VARIANTS_SQL = """
WITH h AS (SELECT hospital, lower(trim(hospital, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)))
                  AS canonical FROM encounter_feed WHERE hospital IS NOT NULL)
SELECT canonical, list_sort(list(DISTINCT hospital)) AS variants, count(*)::BIGINT AS lines
FROM h GROUP BY 1 HAVING count(DISTINCT hospital) > 1"""

def _member_keys(table: str, key: str, name: str) -> str:
    """Legacy members with missing keys filled after the highest key, by name (NULL last)."""
    return f"""
SELECT {key}, {name} FROM {table} WHERE {key} IS NOT NULL
UNION ALL
SELECT (SELECT coalesce(max({key}), 0) FROM {table}) + row_number() OVER (ORDER BY {name} NULLS LAST), {name}
FROM {table} WHERE {key} IS NULL"""


BACKFILL_KEYS_SQL = f"""
SELECT 'hospital' AS kind, hospital_sk AS member_sk, hospital_name AS member_name
FROM ({_member_keys('legacy_hospitals', 'hospital_sk', 'hospital_name')})
UNION ALL
SELECT 'disease', disease_sk, disease_name FROM ({_member_keys('legacy_diseases', 'disease_sk', 'disease_name')})"""


def _merge_sql(table: str, key: str, name: str, column: str) -> str:
    return with_feed(f"""
WITH keyed AS ({_member_keys(table, key, name)}),
new AS (SELECT DISTINCT {column} AS {name} FROM clean WHERE {column} IS NOT NULL
        AND {column} NOT IN (SELECT {name} FROM keyed WHERE {name} IS NOT NULL))
SELECT {key}, {name} FROM keyed
UNION ALL
SELECT (SELECT coalesce(max({key}), 0) FROM keyed) + row_number() OVER (ORDER BY {name}), {name} FROM new""")


DIM_HOSPITAL_MERGE_SQL = _merge_sql("legacy_hospitals", "hospital_sk", "hospital_name", "hospital")
DIM_DISEASE_MERGE_SQL = _merge_sql("legacy_diseases", "disease_sk", "disease_name", "disease")

_PATIENT_KEYS = """
SELECT patient_sk, patient_id, patient_name, age, gender, valid_from, valid_to, is_current
FROM patient_history WHERE patient_sk IS NOT NULL
UNION ALL
SELECT (SELECT coalesce(max(patient_sk), 0) FROM patient_history)
       + row_number() OVER (ORDER BY coalesce(patient_id, 0), coalesce(valid_from, DATE '1900-01-01'), valid_to,
                            patient_name NULLS FIRST, age NULLS FIRST, gender NULLS FIRST, is_current),
       patient_id, patient_name, age, gender, valid_from, valid_to, is_current
FROM patient_history WHERE patient_sk IS NULL"""

BACKFILL_PATIENT_KEYS_SQL = _PATIENT_KEYS

_SCD2_CTES = f"""
dim AS ({_PATIENT_KEYS}),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY valid_from DESC,
                                                     patient_sk DESC NULLS LAST) AS r
                       FROM dim WHERE is_current) WHERE r = 1),
day AS (SELECT * FROM clean WHERE batch_date = (SELECT d FROM newest)),
chg AS (SELECT c.patient_id, c.patient_name, c.age, c.gender, h.patient_id IS NULL AS is_new,
               h.patient_id IS NOT NULL AND (coalesce(c.patient_name, '') <> coalesce(h.patient_name, '')
               OR coalesce(c.age, -1) <> coalesce(h.age, -1) OR coalesce(c.gender, '') <> coalesce(h.gender, ''))
               AS changed
        FROM day c LEFT JOIN cur h USING (patient_id))"""

_SCD2_SELECT = """
SELECT patient_sk, patient_id, patient_name, age, gender, valid_from,
       CASE WHEN is_current AND patient_id IN (SELECT patient_id FROM chg WHERE changed)
            THEN (SELECT d FROM newest) ELSE valid_to END AS valid_to,
       is_current AND patient_id NOT IN (SELECT patient_id FROM chg WHERE changed) AS is_current
FROM dim
UNION ALL
SELECT (SELECT coalesce(max(patient_sk), 0) FROM dim) + row_number() OVER (ORDER BY patient_id, patient_name NULLS FIRST),
       patient_id, patient_name, age, gender, (SELECT d FROM newest), DATE '9999-12-31', true
FROM chg WHERE is_new OR changed"""

SCD2_APPLY_SQL = with_feed(f"WITH {_SCD2_CTES}\n{_SCD2_SELECT}")


def _members_cte(alias: str, table: str, key: str, name: str, column: str) -> str:
    return f"""
{alias}_keyed AS ({_member_keys(table, key, name)}),
{alias} AS (
  SELECT {key}, {name} FROM {alias}_keyed
  UNION ALL
  SELECT (SELECT coalesce(max({key}), 0) FROM {alias}_keyed) + row_number() OVER (ORDER BY {column}), {column}
  FROM (SELECT DISTINCT {column} FROM clean WHERE {column} IS NOT NULL
        AND {column} NOT IN (SELECT {name} FROM {alias}_keyed WHERE {name} IS NOT NULL)))"""


FACT_STAR_JOIN_SQL = with_feed(f"""
WITH {_SCD2_CTES},
dim2 AS ({_SCD2_SELECT}),
cur2 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY valid_from DESC,
                                                      patient_sk DESC NULLS LAST) AS r
                        FROM dim2 WHERE is_current) WHERE r = 1),
{_members_cte('hosp', 'legacy_hospitals', 'hospital_sk', 'hospital_name', 'hospital')},
{_members_cte('dis', 'legacy_diseases', 'disease_sk', 'disease_name', 'disease')},
hk AS (SELECT hospital_name, min(hospital_sk) AS hospital_sk FROM hosp WHERE hospital_name IS NOT NULL GROUP BY 1),
dk AS (SELECT disease_name, min(disease_sk) AS disease_sk FROM dis WHERE disease_name IS NOT NULL GROUP BY 1),
cal AS (SELECT row_number() OVER (ORDER BY date_value)::BIGINT AS date_sk, date_value
        FROM (SELECT admission_date AS date_value FROM clean UNION SELECT discharge_date FROM clean))
SELECT p.patient_sk, hk.hospital_sk, dk.disease_sk, a.date_sk AS admission_date_sk, b.date_sk AS discharge_date_sk,
       c.patient_id, c.treatment_cost, c.stay_days, c.batch_date
FROM day c
JOIN cur2 p ON p.patient_id = c.patient_id
JOIN hk ON hk.hospital_name = c.hospital
JOIN dk ON dk.disease_name = c.disease
JOIN cal a ON a.date_value = c.admission_date
JOIN cal b ON b.date_value = c.discharge_date""")

# Queries with a stated answer, by name.
SUMMARY_REVISIONS_SQL = with_feed(f"""
WITH arrivals AS (SELECT DISTINCT batch_date, received_at AS upto FROM typed),
seen AS (SELECT a.upto, t.*, row_number() OVER (PARTITION BY a.batch_date, a.upto, t.patient_id ORDER BY t.received_at DESC, t.source_seq DESC) AS rn
         FROM arrivals a JOIN typed t ON t.batch_date = a.batch_date AND t.received_at <= a.upto),
kept AS (SELECT *, date_diff('day', admission_date, discharge_date) AS stay FROM seen
         WHERE rn = 1 AND patient_id IS NOT NULL AND admission_date IS NOT NULL AND discharge_date IS NOT NULL AND hospital IS NOT NULL AND disease IS NOT NULL),
totals AS (SELECT a.batch_date, a.upto, count(k.patient_id) AS n, coalesce(sum(k.treatment_cost), 0)::DECIMAL(18,2) AS cost, coalesce(sum(k.stay), 0) AS stay
           FROM arrivals a LEFT JOIN kept k ON k.batch_date = a.batch_date AND k.upto = a.upto GROUP BY 1, 2)
SELECT batch_date AS report_date, row_number() OVER w AS revision, upto AS received_at, n::BIGINT AS total_rows_processed, cost AS total_treatment_cost,
       {_avg2('stay', 'n')} AS avg_stay_days, n::BIGINT AS unique_patients, (cost - lag(cost) OVER w)::DECIMAL(18,2) AS cost_change
FROM totals WINDOW w AS (PARTITION BY batch_date ORDER BY upto)""")

_AGE_BAND = "CASE WHEN c.age >= 0 THEN least(c.age - c.age % 10, 90) END"

HOSPITAL_CASE_MIX_SQL = with_feed(f"""
WITH f AS (SELECT f.*, {_AGE_BAND} AS band FROM facts f JOIN clean c USING (patient_id, batch_date)
           WHERE f.treatment_cost IS NOT NULL AND f.stay_days >= 0),
e AS (SELECT *, avg(stay_days::DOUBLE) OVER w AS stay, avg(treatment_cost::DOUBLE) OVER w AS cost FROM f WINDOW w AS (PARTITION BY disease_name, band))
SELECT hospital_name, count(*)::BIGINT AS encounters, sum(stay_days)::DOUBLE / nullif(sum(stay), 0) AS stay_ratio,
       sum(treatment_cost)::DOUBLE / nullif(sum(cost), 0) AS cost_ratio FROM e GROUP BY 1""")

OVERLAPPING_STAYS_SQL = with_feed("""
WITH nights AS (SELECT patient_id, batch_date, lower(regexp_replace(hospital_name, '^[\\s\u00a0]+|[\\s\u00a0]+$', '', 'g')) AS hospital,
                       unnest(generate_series(admission_date, discharge_date - 1, INTERVAL 1 DAY)) AS night
                FROM facts WHERE patient_id <> 999999 AND admission_date < discharge_date)
SELECT a.patient_id, a.batch_date AS first_batch, b.batch_date AS second_batch, count(*)::BIGINT AS nights, any_value(a.hospital = b.hospital) AS same_hospital
FROM nights a JOIN nights b ON a.patient_id = b.patient_id AND a.night = b.night AND a.batch_date < b.batch_date GROUP BY 1, 2, 3""")

MERGE_HOSPITAL_MEMBERS_SQL = with_feed("""
WITH members AS (SELECT hospital AS name, lower(regexp_replace(hospital, '^[\\s\u00a0]+|[\\s\u00a0]+$', '', 'g')) AS canonical,
                        count(disease)::BIGINT AS n
                 FROM clean WHERE hospital IS NOT NULL GROUP BY ALL),
placed AS (SELECT *, first_value(name) OVER (PARTITION BY canonical ORDER BY n DESC, name) AS kept_name FROM members)
SELECT name AS hospital_name, kept_name, n AS facts_moved FROM placed WHERE name <> kept_name""")

PATIENT_RECORD_EXPORT_SQL = with_feed("""
WITH histories AS (
  SELECT patient_id, list(row(valid_from, valid_to, patient_name, age, gender, valid_to = DATE '9999-12-31') ORDER BY valid_from) AS versions
  FROM versions WHERE patient_id <> 999999 GROUP BY patient_id),
stays AS (
  SELECT patient_id, list(row(batch_date, admission_date, discharge_date, hospital_name, disease_name, stay_days, treatment_cost)
                          ORDER BY admission_date, batch_date) AS encounters
  FROM facts GROUP BY patient_id)
SELECT patient_id, versions, coalesce(encounters, []) AS encounters FROM histories LEFT JOIN stays USING (patient_id)""")

ORACLES = {
    "merge_hospital_members": MERGE_HOSPITAL_MEMBERS_SQL,
    "patient_record_export": PATIENT_RECORD_EXPORT_SQL,
    "summary_revisions": SUMMARY_REVISIONS_SQL,
    "hospital_case_mix": HOSPITAL_CASE_MIX_SQL,
    "overlapping_stays": OVERLAPPING_STAYS_SQL,
    "extract_batch": EXTRACT_BATCH_SQL,
    "silver_clean": SILVER_CLEAN_SQL,
    "record_hash": RECORD_HASH_SQL,
    "coerce_dates": COERCE_DATES_SQL,
    "trim_text": TRIM_TEXT_SQL,
    "safe_cast": SAFE_CAST_SQL,
    "normalize_gender": NORMALIZE_GENDER_SQL,
    "stay_days": STAY_DAYS_SQL,
    "require_not_null": REQUIRE_NOT_NULL_SQL,
    "dedup_latest": DEDUP_LATEST_SQL,
    "null_tokens": NULL_TOKENS_SQL,
    "evolve_schema": EVOLVE_SCHEMA_SQL,
    "header_check": HEADER_CHECK_SQL,
    "manifest_reconcile": MANIFEST_RECONCILE_SQL,
    "exact_repeats": EXACT_REPEATS_SQL,
    "late_files": LATE_FILES_SQL,
    "quarantine_rejects": QUARANTINE_REJECTS_SQL,
    "daily_summary": DAILY_SUMMARY_SQL,
    "summary_alert": SUMMARY_ALERT_SQL,
    "kpi_cost_by_disease": KPI_COST_BY_DISEASE_SQL,
    "kpi_avg_stay_by_hospital": KPI_AVG_STAY_BY_HOSPITAL_SQL,
    "kpi_daily_flow": KPI_DAILY_FLOW_SQL,
    "kpi_top_hospitals": KPI_TOP_HOSPITALS_SQL,
    "union_dates": UNION_DATES_SQL,
    "dim_date_merge": DIM_DATE_MERGE_SQL,
    "distinct_members": DISTINCT_MEMBERS_SQL,
    "late_encounters": LATE_ENCOUNTERS_SQL,
    "stay_distribution": STAY_DISTRIBUTION_SQL,
    "cost_by_hospital_month": COST_BY_HOSPITAL_MONTH_SQL,
    "monthly_disease_trend": MONTHLY_DISEASE_TREND_SQL,
    "readmissions_30d": READMISSIONS_30D_SQL,
    "care_episodes": CARE_EPISODES_SQL,
    "cost_outliers": COST_OUTLIERS_SQL,
    "daily_census": DAILY_CENSUS_SQL,
    "version_churn": VERSION_CHURN_SQL,
    "patient_as_of": PATIENT_AS_OF_SQL,
    "feed_quality_report": FEED_QUALITY_REPORT_SQL,
    "placeholder_share": PLACEHOLDER_SHARE_SQL,
    "task_run_stats": TASK_RUN_STATS_SQL,
    "max_key": MAX_KEY_SQL,
    "resume_runs": RESUME_RUNS_SQL,
    "volume_anomalies": VOLUME_ANOMALIES_SQL,
    "history_integrity": HISTORY_INTEGRITY_SQL,
    "summary_diff": SUMMARY_DIFF_SQL,
    "restated_lines": RESTATED_LINES_SQL,
    "dimension_key_check": DIMENSION_KEY_CHECK_SQL,
    "fact_asof_join": FACT_ASOF_JOIN_SQL,
    "detect_changes": DETECT_CHANGES_SQL,
    "assign_keys": ASSIGN_KEYS_SQL,
    "hospital_name_variants": HOSPITAL_NAME_VARIANTS_SQL,
    "backfill_keys": BACKFILL_KEYS_SQL,
    "backfill_patient_keys": BACKFILL_PATIENT_KEYS_SQL,
    "dim_hospital_merge": DIM_HOSPITAL_MERGE_SQL,
    "dim_disease_merge": DIM_DISEASE_MERGE_SQL,
    "scd2_apply": SCD2_APPLY_SQL,
    "fact_star_join": FACT_STAR_JOIN_SQL,
}
