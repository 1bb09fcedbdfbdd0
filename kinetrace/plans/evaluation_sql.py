"""DuckDB reference queries for the evaluation jobs that can be expressed in SQL."""

from kinetrace.plans.classifiers_sql import GAUSSIAN_BAYES_SQL

CLASSIFICATION_METRICS_SQL = f"""
WITH counted AS (
    SELECT split, count(*) AS row_count, count(*) FILTER (prediction = label) AS hits,
        count(*) FILTER (prediction <> label) AS misses, avg(-ln(p_label)) AS log_loss
    FROM ({GAUSSIAN_BAYES_SQL}) GROUP BY split
)
SELECT split, row_count, hits AS correct, hits / row_count AS accuracy,
    hits / (hits + misses) AS micro_precision, hits / (hits + misses) AS micro_recall,
    2 * hits / (2 * hits + 2 * misses) AS micro_f1, log_loss
FROM counted
"""
