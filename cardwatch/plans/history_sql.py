"""DuckDB SQL stating what the stored-table jobs return, used to test them."""

AUDIT_THROUGHPUT_SQL = """
SELECT count(*) AS total_transactions, timezone('UTC', min(processed_timestamp)) AS stream_start,
       timezone('UTC', max(processed_timestamp)) AS stream_end
FROM txn_history"""

AUDIT_FEATURES_SQL = """
SELECT transaction_id, card_id, timezone('UTC', "timestamp") AS "timestamp", amount,
       tx_count_10m, tx_sum_10m, impossible_travel
FROM txn_history
ORDER BY card_id ASC, "timestamp" DESC, transaction_id ASC
LIMIT 100"""

AUDIT_FRAUD_SQL = """
SELECT transaction_id, card_id, amount, tx_count_10m, tx_sum_10m, impossible_travel,
       fraud_probability, is_fraud, model_version
FROM txn_history WHERE is_fraud
ORDER BY fraud_probability DESC, transaction_id ASC"""

RECONCILE_ALERTS_SQL = """
WITH h AS (
  SELECT transaction_id, count(*) AS history_rows, count(*) FILTER (WHERE is_fraud) AS flagged_rows
  FROM txn_history GROUP BY transaction_id
),
a AS (SELECT transaction_id, count(*) AS alert_rows FROM alert_history GROUP BY transaction_id),
c AS (
  SELECT coalesce(h.transaction_id, a.transaction_id) AS transaction_id,
         coalesce(history_rows, 0) AS history_rows, coalesce(flagged_rows, 0) AS flagged_rows,
         coalesce(alert_rows, 0) AS alert_rows
  FROM h FULL OUTER JOIN a ON h.transaction_id = a.transaction_id
)
SELECT transaction_id,
       CASE WHEN alert_rows > 0 AND history_rows = 0 THEN 'orphan_alert'
            WHEN flagged_rows > 0 AND alert_rows = 0 THEN 'missing_alert'
            WHEN alert_rows > 0 AND flagged_rows = 0 THEN 'unflagged_alert'
            WHEN alert_rows > 1 THEN 'duplicate_alert' END AS status,
       history_rows::BIGINT AS history_rows, flagged_rows::BIGINT AS flagged_rows,
       alert_rows::BIGINT AS alert_rows
FROM c
WHERE (alert_rows > 0 AND history_rows = 0) OR (flagged_rows > 0 AND alert_rows = 0)
   OR (alert_rows > 0 AND flagged_rows = 0) OR alert_rows > 1"""

DAILY_FRAUD_SUMMARY_SQL = """
SELECT CAST(make_timestamp(epoch_us("timestamp")) AS DATE) AS event_date, model_version,
       count(*) AS transactions, count(*) FILTER (WHERE is_fraud) AS flagged,
       coalesce(CAST(round(sum(CAST(amount AS DECIMAL(28,6))) FILTER (WHERE is_fraud), 2) AS DOUBLE), 0.0)
         AS flagged_amount,
       count(*) FILTER (WHERE is_fraud) / count(*) AS flag_rate
FROM txn_history GROUP BY 1, 2"""

RULE_MODEL_AGREEMENT_SQL = """
WITH r AS (
  SELECT model_version, is_fraud,
         greatest(0.01,
           CASE WHEN amount > 1000 THEN 0.85 ELSE 0.01 END,
           CASE WHEN impossible_travel = 1 THEN 0.95 ELSE 0.01 END,
           CASE WHEN tx_count_10m >= 6 AND tx_sum_10m > 500 THEN 0.92 ELSE 0.01 END,
           CASE WHEN tx_count_10m >= 3 AND amount > 300 THEN 0.82 ELSE 0.01 END) >= 0.80 AS rules
  FROM txn_history
  WHERE is_fraud IS NOT NULL AND tx_count_10m IS NOT NULL AND tx_sum_10m IS NOT NULL
    AND impossible_travel IS NOT NULL
)
SELECT model_version, count(*) AS rows,
       count(*) FILTER (WHERE is_fraud AND rules) AS both,
       count(*) FILTER (WHERE is_fraud AND NOT rules) AS stored_only,
       count(*) FILTER (WHERE NOT is_fraud AND rules) AS rules_only,
       count(*) FILTER (WHERE NOT is_fraud AND NOT rules) AS neither
FROM r GROUP BY model_version"""

FRAUD_VOLUME_ALERT_SQL = """
SELECT make_timestamp(b * 60000000) AS window_start, make_timestamp((b + 1) * 60000000) AS window_end,
       count(*) AS alerts
FROM (SELECT epoch_us(processed_timestamp) // 60000000 AS b FROM alert_history)
GROUP BY b HAVING count(*) > 20"""

# Event-to-alert delay per UTC event day (the percentiles are approximate, so only counts).
NOTIFY_LATENCY_COUNTS_SQL = """
SELECT CAST(make_timestamp(epoch_us("timestamp")) AS DATE) AS event_date, count(*) AS alerts,
       count(*) FILTER (WHERE (epoch_us(processed_timestamp) - epoch_us("timestamp")) / 1e6 <= 120)
         AS within_target
FROM alert_history GROUP BY 1"""

SCORER_SHARE_BY_DAY_SQL = """
WITH per AS (
  SELECT CAST(make_timestamp(epoch_us("timestamp")) AS DATE) AS event_date, model_version,
         count(*) AS rows, count(*) FILTER (WHERE is_fraud) AS flagged
  FROM txn_history GROUP BY 1, 2
)
SELECT event_date, model_version, rows, rows / sum(rows) OVER (PARTITION BY event_date) AS share_of_day,
       flagged / rows AS flag_rate
FROM per"""

ALERT_INCIDENTS_SQL = """
WITH a AS (
  SELECT *, CASE WHEN "timestamp" - lag("timestamp") OVER w <= INTERVAL 600 SECOND THEN 0 ELSE 1 END AS begins
  FROM alert_history WINDOW w AS (PARTITION BY card_id ORDER BY "timestamp")
),
i AS (
  SELECT *, sum(begins) OVER (PARTITION BY card_id ORDER BY "timestamp" RANGE UNBOUNDED PRECEDING) AS incident FROM a
)
SELECT card_id, timezone('UTC', min("timestamp")) AS incident_start, timezone('UTC', max("timestamp")) AS incident_end,
       count(DISTINCT transaction_id) AS transactions, timezone('UTC', min(processed_timestamp)) AS first_written
FROM i GROUP BY card_id, incident"""

# Compares both distributions at every value that occurs in either.
FEATURE_DRIFT_SQL = """
WITH t AS (
  SELECT unnest([{'f': 'amount', 'v': amount}, {'f': 'tx_count_10m', 'v': tx_count_10m},
                 {'f': 'tx_sum_10m', 'v': tx_sum_10m}, {'f': 'impossible_travel', 'v': impossible_travel}]) AS x
  FROM training_rows
),
s AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS event_date,
         unnest([{'f': 'amount', 'v': amount}, {'f': 'tx_count_10m', 'v': tx_count_10m},
                 {'f': 'tx_sum_10m', 'v': tx_sum_10m}, {'f': 'impossible_travel', 'v': impossible_travel}]) AS x
  FROM txn_history
),
days AS (SELECT DISTINCT event_date, x.f AS f FROM s WHERE x.v IS NOT NULL AND NOT isnan(x.v)),
points AS (
  SELECT event_date, x.f AS f, x.v AS v, 1 AS served, 0 AS trained FROM s WHERE x.v IS NOT NULL AND NOT isnan(x.v)
  UNION ALL
  SELECT event_date, f, x.v, 0, 1 FROM t JOIN days ON days.f = t.x.f WHERE x.v IS NOT NULL AND NOT isnan(x.v)
),
shares AS (
  SELECT event_date, f, sum(served) OVER a AS served_rows,
         sum(served) OVER u / sum(served) OVER a AS served_share, sum(trained) OVER u / sum(trained) OVER a AS trained_share
  FROM points
  WINDOW u AS (PARTITION BY event_date, f ORDER BY v RANGE UNBOUNDED PRECEDING), a AS (PARTITION BY event_date, f)
)
SELECT event_date, f AS feature, max(served_rows)::BIGINT AS served_rows, max(abs(served_share - trained_share)) AS drift
FROM shares GROUP BY event_date, f"""
