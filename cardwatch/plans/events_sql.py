"""DuckDB SQL stating what the card_events jobs return, used to test them.

Tables are views named after the tables.  Times are returned as naive UTC.
"""

# Rows of the typed feed that satisfy the event contract.
VALID_EVENTS_CTE = """
valid AS (
  SELECT * FROM card_events
  WHERE transaction_id IS NOT NULL AND "timestamp" IS NOT NULL AND card_id IS NOT NULL
    AND amount IS NOT NULL AND merchant_id IS NOT NULL AND merchant_category IS NOT NULL
    AND location IS NOT NULL AND location.latitude IS NOT NULL AND location.longitude IS NOT NULL
    AND regexp_full_match(card_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
    AND NOT isnan(amount) AND amount >= 0.01 AND amount < 1e12
    AND merchant_category IN ('retail', 'grocery', 'entertainment', 'travel', 'dining',
                              'gas_station', 'online_shopping', 'other')
    AND NOT isnan(location.latitude) AND location.latitude BETWEEN -90 AND 90
    AND NOT isnan(location.longitude) AND location.longitude BETWEEN -180 AND 180
)"""

# Event-time features: a per-card self-join over the trailing 600 s, and lag for the hop.
FEATURES_CTE = VALID_EVENTS_CTE + """,
k AS (
  SELECT arrival_seq, transaction_id, card_id, "timestamp", amount, fraud_type,
         epoch_us("timestamp") AS ts_us, location.latitude AS lat, location.longitude AS lon,
         CAST(amount AS DECIMAL(28,6)) AS amt
  FROM valid
),
roll AS (
  SELECT a.arrival_seq, count(*) AS tx_count_10m, CAST(round(sum(b.amt), 2) AS DOUBLE) AS tx_sum_10m
  FROM k a JOIN k b
    ON a.card_id = b.card_id
   AND (b.ts_us < a.ts_us OR (b.ts_us = a.ts_us AND b.arrival_seq <= a.arrival_seq))
   AND a.ts_us - b.ts_us <= 600000000
  GROUP BY a.arrival_seq
),
prev AS (
  SELECT *,
         lag(lat) OVER w AS prev_latitude, lag(lon) OVER w AS prev_longitude, lag(ts_us) OVER w AS prev_ts
  FROM k WINDOW w AS (PARTITION BY card_id ORDER BY ts_us, arrival_seq)
),
hop AS (
  SELECT *, abs(ts_us - prev_ts) / 1e6 AS gap_seconds,
         2 * 6371.0 * atan2(sqrt(h), sqrt(1 - h)) AS distance_km
  FROM (
    SELECT *, least(greatest(
             pow(sin((radians(lat) - radians(prev_latitude)) / 2), 2)
             + cos(radians(prev_latitude)) * cos(radians(lat))
               * pow(sin((radians(lon) - radians(prev_longitude)) / 2), 2), 0.0), 1.0) AS h
    FROM prev
  )
),
feat AS (
  SELECT hop.*, roll.tx_count_10m, roll.tx_sum_10m,
         CASE WHEN prev_ts IS NULL THEN 0
              WHEN gap_seconds < 1 THEN CASE WHEN distance_km > 0.5 THEN 1 ELSE 0 END
              WHEN distance_km / gap_seconds * 3600 > 800 THEN 1 ELSE 0 END::BIGINT AS impossible_travel
  FROM hop JOIN roll USING (arrival_seq)
),
scored AS (
  SELECT *, greatest(0.01,
           CASE WHEN amount > 1000 THEN 0.85 ELSE 0.01 END,
           CASE WHEN impossible_travel = 1 THEN 0.95 ELSE 0.01 END,
           CASE WHEN tx_count_10m >= 6 AND tx_sum_10m > 500 THEN 0.92 ELSE 0.01 END,
           CASE WHEN tx_count_10m >= 3 AND amount > 300 THEN 0.82 ELSE 0.01 END) AS fraud_probability
  FROM feat
)"""

CARD_FEATURES_SQL = "WITH " + FEATURES_CTE + """
SELECT arrival_seq, transaction_id, card_id, timezone('UTC', "timestamp") AS "timestamp", amount,
       tx_count_10m, tx_sum_10m, impossible_travel
FROM feat"""

ROLLING_COUNT_SQL = "WITH " + FEATURES_CTE + "\nSELECT arrival_seq, card_id, tx_count_10m FROM feat"

ROLLING_SUM_SQL = "WITH " + FEATURES_CTE + "\nSELECT arrival_seq, card_id, tx_sum_10m FROM feat"

PREVIOUS_POSITION_SQL = "WITH " + FEATURES_CTE + """
SELECT arrival_seq, prev_latitude, prev_longitude, make_timestamp(prev_ts) AS prev_timestamp, gap_seconds
FROM feat"""

TRAVEL_DISTANCE_SQL = "WITH " + FEATURES_CTE + "\nSELECT arrival_seq, distance_km FROM feat"

IMPOSSIBLE_TRAVEL_SQL = "WITH " + FEATURES_CTE + "\nSELECT arrival_seq, impossible_travel FROM feat"

FEATURE_VECTOR_SQL = "WITH " + FEATURES_CTE + """
SELECT arrival_seq,
       [amount, CAST(tx_count_10m AS DOUBLE), tx_sum_10m, CAST(impossible_travel AS DOUBLE)] AS features
FROM feat"""

SCORE_RULES_SQL = "WITH " + FEATURES_CTE + """
SELECT arrival_seq, fraud_probability, 'local-heuristic-fallback' AS model_version FROM scored"""

FLAG_FRAUD_SQL = "WITH " + FEATURES_CTE + """
SELECT arrival_seq, fraud_probability, fraud_probability >= 0.80 AS is_fraud FROM scored"""

SUSPICIOUS_TRANSACTIONS_SQL = "WITH " + FEATURES_CTE + """
SELECT arrival_seq, transaction_id, card_id, timezone('UTC', "timestamp") AS "timestamp", amount,
       tx_count_10m, tx_sum_10m, impossible_travel, fraud_probability,
       list_sort(list_filter([
         CASE WHEN tx_count_10m >= 6 AND tx_sum_10m > 500 THEN 'burst' END,
         CASE WHEN amount > 1000 THEN 'high_amount' END,
         CASE WHEN impossible_travel = 1 THEN 'impossible_travel' END,
         CASE WHEN tx_count_10m >= 3 AND amount > 300 THEN 'medium_spend' END], lambda x: x IS NOT NULL)) AS reasons
FROM scored
WHERE fraud_probability >= 0.80
ORDER BY fraud_probability DESC, arrival_seq"""

LABEL_RECALL_SQL = "WITH " + FEATURES_CTE + """
SELECT fraud_type, count(*) AS rows, count(*) FILTER (WHERE fraud_probability >= 0.80) AS flagged,
       count(*) FILTER (WHERE fraud_probability >= 0.80) / count(*) AS flag_rate
FROM scored GROUP BY fraud_type"""

TRAINING_TABLE_SQL = "WITH " + FEATURES_CTE + """
SELECT arrival_seq, CAST(round(CAST(amount AS DECIMAL(28,6)), 2) AS DOUBLE) AS amount, tx_count_10m,
       CAST(round(CAST(tx_sum_10m AS DECIMAL(28,6)), 2) AS DOUBLE) AS tx_sum_10m, impossible_travel,
       CASE WHEN fraud_type = 'none' THEN 0 ELSE 1 END::BIGINT AS is_fraud
FROM feat WHERE fraud_type IS NOT NULL"""

CONFUSION_MATRIX_SQL = "WITH " + FEATURES_CTE + """,
labelled AS (
  SELECT CASE WHEN fraud_type = 'none' THEN 0 ELSE 1 END::BIGINT AS label,
         CASE WHEN fraud_probability >= 0.80 THEN 1 ELSE 0 END::BIGINT AS prediction
  FROM scored WHERE fraud_type IS NOT NULL
),
cells AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS c(label, prediction))
SELECT c.label::BIGINT AS label, c.prediction::BIGINT AS prediction, count(l.label) AS count
FROM cells c LEFT JOIN labelled l ON c.label = l.label AND c.prediction = l.prediction
GROUP BY c.label, c.prediction"""

ROC_AUC_SQL = "WITH " + FEATURES_CTE + """,
labelled AS (
  SELECT CASE WHEN fraud_type = 'none' THEN 0 ELSE 1 END AS label, fraud_probability AS score
  FROM scored WHERE fraud_type IS NOT NULL
),
pos AS (SELECT score FROM labelled WHERE label = 1),
neg AS (SELECT score FROM labelled WHERE label = 0),
per_score AS (
  SELECT score, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n
  FROM labelled GROUP BY score
),
cum AS (
  SELECT p, n, coalesce(sum(n) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM per_score
)
SELECT CASE WHEN sum(p) > 0 AND sum(n) > 0 THEN sum(p * (below + 0.5 * n)) / (sum(p) * sum(n)) END AS auc,
       CAST(coalesce(sum(p), 0) AS BIGINT) AS positives, CAST(coalesce(sum(n), 0) AS BIGINT) AS negatives
FROM cum"""

VALIDATE_EVENTS_TABLE_SQL = """
WITH codes AS (
  SELECT arrival_seq, list_sort(list_filter([
    CASE WHEN transaction_id IS NULL THEN 'required:transaction_id' END,
    CASE WHEN "timestamp" IS NULL THEN 'required:timestamp' END,
    CASE WHEN card_id IS NULL THEN 'required:card_id' END,
    CASE WHEN amount IS NULL THEN 'required:amount' END,
    CASE WHEN merchant_id IS NULL THEN 'required:merchant_id' END,
    CASE WHEN merchant_category IS NULL THEN 'required:merchant_category' END,
    CASE WHEN location IS NULL THEN 'required:location' END,
    CASE WHEN location IS NOT NULL AND location.latitude IS NULL THEN 'required:location.latitude' END,
    CASE WHEN location IS NOT NULL AND location.longitude IS NULL THEN 'required:location.longitude' END,
    CASE WHEN NOT regexp_full_match(card_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
         THEN 'pattern:card_id' END,
    CASE WHEN isnan(amount) OR amount < 0.01 THEN 'minimum:amount' END,
    CASE WHEN NOT isnan(amount) AND amount >= 1e12 THEN 'maximum:amount' END,
    CASE WHEN merchant_category NOT IN ('retail', 'grocery', 'entertainment', 'travel', 'dining',
                                        'gas_station', 'online_shopping', 'other') THEN 'enum:merchant_category' END,
    CASE WHEN isnan(location.latitude) OR location.latitude < -90 OR location.latitude > 90
         THEN 'range:location.latitude' END,
    CASE WHEN isnan(location.longitude) OR location.longitude < -180 OR location.longitude > 180
         THEN 'range:location.longitude' END
  ], lambda x: x IS NOT NULL)) AS errors
  FROM card_events
)
SELECT arrival_seq, errors FROM codes WHERE len(errors) > 0"""

# Arrival order: entry j is evicted at the first later arrival more than 600 s newer
# than it; it counts at every arrival from its own up to (not including) that one.
FEATURES_ARRIVAL_ORDER_SQL = "WITH " + VALID_EVENTS_CTE + """,
k AS (
  SELECT arrival_seq, transaction_id, card_id, "timestamp", amount, epoch_us("timestamp") AS ts_us,
         location.latitude AS lat, location.longitude AS lon, CAST(amount AS DECIMAL(28,6)) AS amt,
         row_number() OVER (PARTITION BY card_id ORDER BY arrival_seq) AS pos
  FROM valid
),
evicted AS (
  SELECT b.arrival_seq, b.card_id, b.pos, b.amt, min(c.pos) AS gone_at
  FROM k b LEFT JOIN k c
    ON c.card_id = b.card_id AND c.pos > b.pos AND c.ts_us - b.ts_us > 600000000
  GROUP BY b.arrival_seq, b.card_id, b.pos, b.amt
),
roll AS (
  SELECT a.arrival_seq, count(*) AS tx_count_10m, CAST(round(sum(e.amt), 2) AS DOUBLE) AS tx_sum_10m
  FROM k a JOIN evicted e
    ON e.card_id = a.card_id AND e.pos <= a.pos AND (e.gone_at IS NULL OR e.gone_at > a.pos)
  GROUP BY a.arrival_seq
),
prev AS (
  SELECT *, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon, lag(ts_us) OVER w AS pts
  FROM k WINDOW w AS (PARTITION BY card_id ORDER BY arrival_seq)
),
hop AS (
  SELECT *, abs(ts_us - pts) / 1e6 AS gap,
         2 * 6371.0 * atan2(sqrt(h), sqrt(1 - h)) AS dist
  FROM (
    SELECT *, least(greatest(
             pow(sin((radians(lat) - radians(plat)) / 2), 2)
             + cos(radians(plat)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(plon)) / 2), 2),
             0.0), 1.0) AS h
    FROM prev
  )
)
SELECT arrival_seq, transaction_id, card_id, timezone('UTC', "timestamp") AS "timestamp", amount,
       tx_count_10m, tx_sum_10m,
       CASE WHEN pts IS NULL THEN 0
            WHEN gap < 1 THEN CASE WHEN dist > 0.5 THEN 1 ELSE 0 END
            WHEN dist / gap * 3600 > 800 THEN 1 ELSE 0 END::BIGINT AS impossible_travel
FROM hop JOIN roll USING (arrival_seq)"""

HOT_CARD_ARRIVAL_REPLAY_SQL = FEATURES_ARRIVAL_ORDER_SQL.replace("FROM card_events", "FROM shared_card_events")

DEDUPE_REDELIVERIES_SQL = """
SELECT arrival_seq, timezone('UTC', ingest_ts) AS ingest_ts, transaction_id,
       timezone('UTC', "timestamp") AS "timestamp", card_id, amount, merchant_id, merchant_category,
       location, device_id, fraud_type
FROM card_events
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY arrival_seq) = 1"""

INGEST_LATENCY_SQL = """
WITH d AS (
  SELECT epoch_us(ingest_ts) AS ing, (epoch_us(ingest_ts) - epoch_us("timestamp")) / 1e6 AS delay
  FROM card_events WHERE "timestamp" IS NOT NULL
)
SELECT make_timestamp((ing // 3600000000) * 3600000000) AS hour_start, count(*) AS events,
       count(*) FILTER (WHERE delay >= 0 AND delay < 1) AS under_1s,
       count(*) FILTER (WHERE delay > 60) AS late_over_60s,
       count(*) FILTER (WHERE delay < 0) AS future,
       max(delay) AS max_delay_seconds
FROM d GROUP BY ing // 3600000000"""
