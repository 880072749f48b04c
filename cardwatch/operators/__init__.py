"""DataFrame operators of the scoring job: validation, features, scoring, outputs,
audits, monitoring, anomaly injection, training and evaluation."""
