"""Independent DuckDB reference query for the score monitor's final table.

The other streams produce the same results as batch jobs, and their reference queries are defined
alongside those jobs.
"""

from arrears.plans.scores.sql import METRICS, USABLE_SCORES

DAILY_MODEL_QUALITY_SQL = f"""
SELECT * EXCLUDE (precision, recall, accuracy) FROM (
    SELECT model_name, scored_at::DATE AS score_date, count(*) AS n_cases,
        avg(score) AS mean_score, {METRICS}
    FROM (SELECT DISTINCT *, 0.5 AS threshold FROM {USABLE_SCORES})
    GROUP BY model_name, score_date
)"""
