"""DuckDB reference queries for the classifiers that can be expressed in SQL."""

from kinetrace.plans.training_sets_sql import TRAFFIC_VECTORS_SQL, VECTOR_CELLS

_MOVEMENT_CELLS = (
    f"FROM ({VECTOR_CELLS}) WHERE modality = 'movement' AND split <> 'unused'"
)


def _outcomes_sql(tolerance: float) -> str:
    """Build SQL for the prediction columns from ``scores``, which has a log score per row and candidate label."""
    return f"""
    weights AS (SELECT *, exp(score - max(score) OVER (PARTITION BY row_id)) AS weight FROM scores)
    SELECT row_id, split, label, min(candidate) FILTER (weight >= 1 - {tolerance}) AS prediction,
        1 / sum(weight) AS p_prediction,
        greatest(sum(weight) FILTER (candidate = label) / sum(weight), 1e-15) AS p_label
    FROM weights GROUP BY row_id, split, label"""


GAUSSIAN_BAYES_SQL = f"""
WITH cells AS ({_MOVEMENT_CELLS}), train AS (FROM cells WHERE split = 'train'), fitted AS (
    SELECT label AS candidate, feature, count(*) AS n, avg(value) AS mean,
        var_pop(value) + 1e-9 * (SELECT max(v) FROM (SELECT var_pop(value) AS v FROM train GROUP BY feature))
            AS variance
    FROM train GROUP BY label, feature
), scores AS (
    SELECT row_id, split, label, candidate,
        ln(max(n)) - sum(ln(variance) + (value - mean) ** 2 / variance) / 2 AS score
    FROM cells JOIN fitted USING (feature) GROUP BY ALL
), {_outcomes_sql(0)}
"""

BERNOULLI_BAYES_SQL = f"""
WITH cells AS ({_MOVEMENT_CELLS}), fitted AS (
    SELECT label AS candidate, feature, count(*) AS n, (count(*) FILTER (value > 0) + 1) / (count(*) + 2) AS p_on
    FROM cells WHERE split = 'train' GROUP BY ALL
), scores AS (
    SELECT row_id, split, label, candidate, ln(max(n)) + sum(ln(if(value > 0, p_on, 1 - p_on))) AS score
    FROM cells JOIN fitted USING (feature) GROUP BY ALL
), {_outcomes_sql(1e-9)}
"""

NEAREST_NEIGHBOURS_SQL = f"""
WITH vectors AS (FROM ({TRAFFIC_VECTORS_SQL}) WHERE split <> 'unused'), nearest AS (
    SELECT own.row_id, own.split, own.label,
        unnest(arg_min(other.label, (list_distance(own.features, other.features), other.row_id), 5)) AS candidate
    FROM vectors own JOIN vectors other ON other.split = 'train' GROUP BY own.row_id, own.split, own.label
), scores AS (SELECT *, ln(count(*)) AS score FROM nearest GROUP BY ALL
), {_outcomes_sql(0)}
"""
