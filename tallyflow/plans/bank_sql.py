"""Plain SQL statements of what the bank jobs return, where SQL can state it.

Each constant computes, over the stored tables registered as views under their
own names, what the job of the same name returns. Tests run them on DuckDB and
compare with the Spark jobs. Jobs whose semantics SQL cannot state the same way
(JSON decoding, CSV parsing, approximate sketches, streams) have none.
"""

_YES = "CASE WHEN deposit = 'yes' THEN 1 ELSE 0 END"

DEPOSIT_BY_JOB_SQL = """
SELECT job, CAST(count(*) AS BIGINT) AS nb_depots
FROM bank_records WHERE deposit = 'yes' GROUP BY job
"""

DEPOSIT_BY_MARITAL_SQL = """
SELECT marital, CAST(count(*) AS BIGINT) AS nb_depots
FROM bank_records WHERE deposit = 'yes' GROUP BY marital
"""

DEPOSIT_BY_EDUCATION_SQL = """
SELECT education, CAST(count(*) AS BIGINT) AS nb_depots
FROM bank_records WHERE deposit = 'yes' GROUP BY education
"""

YES_RATE_BY_CONTACT_SQL = f"""
SELECT contact, CAST(count(*) AS BIGINT) AS total, CAST(sum({_YES}) AS BIGINT) AS yes_count,
       CAST(sum({_YES}) AS DOUBLE) / count(*) AS yes_rate
FROM bank_records GROUP BY contact
"""

YES_RATE_BY_MONTH_SQL = f"""
SELECT month, CAST(count(*) AS BIGINT) AS total, CAST(sum({_YES}) AS BIGINT) AS yes_count,
       CAST(sum({_YES}) AS DOUBLE) / count(*) AS yes_rate
FROM bank_records GROUP BY month
"""

DEPOSIT_BY_HOUSING_SQL = """
SELECT housing, deposit, CAST(count(*) AS BIGINT) AS nb FROM bank_records GROUP BY housing, deposit
"""

CROSS_COUNT_LOAN_DEPOSIT_SQL = """
SELECT loan, deposit, CAST(count(*) AS BIGINT) AS nb FROM bank_records GROUP BY loan, deposit
"""

FILTER_OUTCOME_SQL = "SELECT * FROM bank_records WHERE deposit = 'yes'"

ROW_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS n FROM bank_records"

RAW_ROW_TOTAL_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_rows, format('{:,}', count(*)) AS n_rows_text FROM bank_records
"""

_NUMBERED = """
SELECT CAST(row_number() OVER (ORDER BY source_file, line_no) - 1 AS BIGINT) AS row_id, *
FROM bank_records
"""

DENSE_ROW_ID_SQL = f"SELECT row_id, source_file, line_no FROM ({_NUMBERED}) t"

CHUNK_PLAN_SQL = f"""
SELECT CAST(row_id // 1000 AS BIGINT) AS chunk_id, CAST(count(*) AS BIGINT) AS n_rows,
       min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM ({_NUMBERED}) t GROUP BY row_id // 1000
"""

LAST_CHUNK_SLICE_SQL = f"""
SELECT * EXCLUDE (row_id) FROM ({_NUMBERED}) t
WHERE row_id >= (SELECT ((count(*) - 1) // 1000) * 1000 FROM bank_records)
"""

TEXT_FIELD_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS field, \"{f}\" AS value, CAST(count(*) AS BIGINT) AS n FROM bank_records GROUP BY \"{f}\""
    for f in ["job", "marital", "education", "default", "housing", "loan", "contact", "month",
              "poutcome", "deposit"])

REPEATED_MESSAGE_REPORT_SQL = """
SELECT decode(value) AS value_text, CAST(count(*) AS BIGINT) AS n_copies,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM topic_messages WHERE value IS NOT NULL AND octet_length(value) > 0
GROUP BY value HAVING count(*) > 1
"""

HOUSING_TOTALS_SQL = """
SELECT housing, deposit, CAST(sum(nb) AS BIGINT) AS nb FROM deposit_by_housing
WHERE housing IS NOT NULL AND deposit IS NOT NULL GROUP BY housing, deposit
"""

HOUSING_PIVOT_SQL = f"""
SELECT housing, CAST(sum(CASE WHEN deposit = 'no' THEN nb ELSE 0 END) AS BIGINT) AS "no",
       CAST(sum(CASE WHEN deposit = 'yes' THEN nb ELSE 0 END) AS BIGINT) AS "yes"
FROM ({HOUSING_TOTALS_SQL}) t GROUP BY housing
"""

MARITAL_SHARE_SQL = """
SELECT marital, CAST(sum(nb_depots) AS BIGINT) AS nb_depots,
       CAST(sum(nb_depots) AS DOUBLE) / (SELECT sum(nb_depots) FROM deposit_by_marital) AS share
FROM deposit_by_marital GROUP BY marital
"""

EDUCATION_SHARE_SQL = """
SELECT education, CAST(sum(nb_depots) AS BIGINT) AS nb_depots,
       CAST(sum(nb_depots) AS DOUBLE) / (SELECT sum(nb_depots) FROM deposit_by_education) AS share
FROM deposit_by_education GROUP BY education
"""

JOB_TOTALS_SQL = "SELECT job, CAST(sum(nb_depots) AS BIGINT) AS nb_depots FROM deposit_by_job GROUP BY job"

JOB_RANKING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY nb_depots DESC, job ASC NULLS LAST) AS INTEGER) AS position,
       job, nb_depots
FROM ({JOB_TOTALS_SQL}) t
"""

CONTACT_RATE_SQL = """
SELECT contact, CAST(sum(total) AS BIGINT) AS total, CAST(sum(yes_count) AS BIGINT) AS yes_count,
       CAST(sum(yes_count) AS DOUBLE) / sum(total) AS yes_rate
FROM yes_rate_by_contact GROUP BY contact
"""

RATE_AGGREGATION_AUDIT_SQL = """
SELECT contact, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(sum(yes_count) AS DOUBLE) / sum(total) AS pooled_rate,
       sum(yes_rate) AS sum_of_rates, sum(yes_rate) / count(*) AS mean_of_rates
FROM yes_rate_by_contact GROUP BY contact
"""

PARTIAL_LOGS_CONSISTENCY_SQL = """
WITH long AS (
  SELECT batch_id, total AS contact_total, 0 AS housing_total, yes_count AS contact_yes, 0 AS housing_yes,
         0 AS job_yes, 0 AS marital_yes, 0 AS education_yes FROM yes_rate_by_contact
  UNION ALL
  SELECT batch_id, 0, nb, 0, CASE WHEN deposit = 'yes' THEN nb ELSE 0 END, 0, 0, 0 FROM deposit_by_housing
  UNION ALL SELECT batch_id, 0, 0, 0, 0, nb_depots, 0, 0 FROM deposit_by_job
  UNION ALL SELECT batch_id, 0, 0, 0, 0, 0, nb_depots, 0 FROM deposit_by_marital
  UNION ALL SELECT batch_id, 0, 0, 0, 0, 0, 0, nb_depots FROM deposit_by_education
), sums AS (
  SELECT batch_id,
         CAST(sum(contact_total) AS BIGINT) AS contact_total, CAST(sum(housing_total) AS BIGINT) AS housing_total,
         CAST(sum(contact_yes) AS BIGINT) AS contact_yes, CAST(sum(housing_yes) AS BIGINT) AS housing_yes,
         CAST(sum(job_yes) AS BIGINT) AS job_yes, CAST(sum(marital_yes) AS BIGINT) AS marital_yes,
         CAST(sum(education_yes) AS BIGINT) AS education_yes
  FROM long WHERE batch_id IS NOT NULL GROUP BY batch_id
)
SELECT *, contact_total = housing_total AND contact_yes = housing_yes AND contact_yes = job_yes
          AND contact_yes = marital_yes AND contact_yes = education_yes AS consistent
FROM sums
"""

RETRIED_BATCH_REPORT_SQL = """
SELECT batch_id, CAST(max(c) AS BIGINT) AS copies, CAST(sum(c) AS BIGINT) AS n_rows
FROM (SELECT batch_id, contact, count(*) AS c FROM yes_rate_by_contact
      WHERE batch_id IS NOT NULL GROUP BY batch_id, contact) t
GROUP BY batch_id HAVING max(c) > 1
"""

EVENTS_ROUNDTRIP_SQL = "SELECT * FROM events"

MESSAGE_TEXT_SQL = 'SELECT "partition", "offset", decode(value) AS value_text FROM topic_messages'

BACKLOG_REPLAY_SQL = """
SELECT "partition", CAST(count(*) AS BIGINT) AS n_messages, min("offset") AS first_offset,
       max("offset") AS last_offset, min("timestamp") AS first_time, max("timestamp") AS last_time
FROM topic_messages GROUP BY "partition"
"""

MESSAGE_SINK_ROUNDTRIP_SQL = "SELECT key, value FROM topic_messages"

RAW_TABLE_SINK_SQL = """
SELECT age, job, marital, education, "default", balance, housing, loan, contact, day, month, duration,
       campaign, pdays, previous, poutcome, deposit FROM bank_records
"""

COMPACT_OLD_BATCHES_SQL = """
WITH lines AS (
  SELECT 'deposit_by_job' AS log, batch_id, job AS label, NULL AS series, nb_depots AS amount, NULL AS yes_count
  FROM deposit_by_job
  UNION ALL SELECT 'deposit_by_marital', batch_id, marital, NULL, nb_depots, NULL FROM deposit_by_marital
  UNION ALL SELECT 'deposit_by_education', batch_id, education, NULL, nb_depots, NULL FROM deposit_by_education
  UNION ALL SELECT 'yes_rate_by_contact', batch_id, contact, NULL, total, yes_count FROM yes_rate_by_contact
  UNION ALL SELECT 'deposit_by_housing', batch_id, housing, deposit, nb, NULL FROM deposit_by_housing
), newest AS (SELECT max(batch_id) AS id FROM lines)
SELECT log, batch_id, label, series, amount, yes_count FROM lines, newest WHERE batch_id = id
UNION ALL
SELECT log, NULL, label, series, CAST(sum(amount) AS BIGINT), CAST(sum(yes_count) AS BIGINT)
FROM lines, newest WHERE batch_id IS DISTINCT FROM id GROUP BY log, label, series
UNION ALL
SELECT 'bank_records', NULL, NULL, NULL, count(*), NULL FROM bank_records
"""
