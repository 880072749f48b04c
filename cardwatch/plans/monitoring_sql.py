"""DuckDB SQL stating what the monitoring jobs return, used to test them."""

BACKLOG_PER_MINUTE_SQL = """
SELECT job_name, series, make_timestamp(b * 60000000) AS window_start,
       make_timestamp((b + 1) * 60000000) AS window_end, avg(value) AS mean_backlog, count(*) AS samples
FROM (SELECT *, epoch_us(ts) // 60000000 AS b FROM metric_samples
      WHERE metric = 'backlog_messages' AND value IS NOT NULL)
GROUP BY job_name, series, b"""

LAG_PER_MINUTE_SQL = """
SELECT job_name, series, make_timestamp(b * 60000000) AS window_start,
       make_timestamp((b + 1) * 60000000) AS window_end, max(value) AS max_lag
FROM (SELECT *, epoch_us(ts) // 60000000 AS b FROM metric_samples
      WHERE metric = 'lag_seconds' AND value IS NOT NULL)
GROUP BY job_name, series, b"""

LAG_ALERT_SQL = """
SELECT job_name, make_timestamp(b * 60000000) AS window_start,
       make_timestamp((b + 1) * 60000000) AS window_end, max(value) AS job_lag
FROM (SELECT *, epoch_us(ts) // 60000000 AS b FROM metric_samples
      WHERE metric = 'lag_seconds' AND value IS NOT NULL)
GROUP BY job_name, b HAVING max(value) > 60"""

BACKLOG_ALERT_SQL = """
WITH per_series AS (
  SELECT job_name, series, epoch_us(ts) // 60000000 AS b, avg(value) AS mean_backlog
  FROM metric_samples WHERE metric = 'backlog_messages' AND value IS NOT NULL
  GROUP BY job_name, series, b
),
totals AS (SELECT job_name, b, sum(mean_backlog) AS total FROM per_series GROUP BY job_name, b)
SELECT t1.job_name, make_timestamp(t1.b * 60000000) AS window_start,
       make_timestamp((t1.b + 2) * 60000000) AS window_end, least(t1.total, t2.total) AS min_total
FROM totals t1 JOIN totals t2 ON t1.job_name = t2.job_name AND t2.b = t1.b + 1
WHERE t1.total > 10000 AND t2.total > 10000"""

INGEST_RATE_SQL = """
SELECT make_timestamp(b * 60000000) AS window_start, make_timestamp((b + 1) * 60000000) AS window_end,
       count(*) AS messages, count(*) / 60.0 AS per_second
FROM (SELECT epoch_us(ingest_ts) // 60000000 AS b FROM tx_payloads) GROUP BY b"""

TRAINING_CLASS_BALANCE_SQL = """
WITH c AS (SELECT is_fraud, count(*) AS n, CAST(round(0.2 * count(*)) AS BIGINT) AS t
           FROM training_rows GROUP BY is_fraud),
s AS (
  SELECT 'test' AS split, sum(t) AS rows, sum(t) FILTER (WHERE is_fraud = 1) AS positives FROM c
  UNION ALL
  SELECT 'train', sum(n - t), sum(n - t) FILTER (WHERE is_fraud = 1) FROM c
)
SELECT split, rows::BIGINT AS rows, coalesce(positives, 0)::BIGINT AS positives,
       coalesce(positives, 0) / rows AS positive_share
FROM s"""
