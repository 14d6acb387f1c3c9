"""DuckDB reference queries for `evaluation`."""

from clickyield.plans.common_sql import LABELLED_CTE

# Compute AUC from the Mann-Whitney U statistic, assigning tied scores their mean rank.
ROC_AUC = f"WITH {LABELLED_CTE}" + " UNION ALL ".join(f"""
SELECT '{score_col}' AS score_name,
    count(*) FILTER (converted) AS positives,
    count(*) FILTER (NOT converted) AS negatives,
    (sum(mean_rank) FILTER (converted) - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS auc
FROM (
    SELECT converted,
        rank() OVER (ORDER BY {score_col}) + (count(*) OVER (PARTITION BY {score_col}) - 1) / 2 AS mean_rank
    FROM labelled
    WHERE {score_col} IS NOT NULL
)
""" for score_col in ("visit_number", "total_events", "last_hit_time"))

THRESHOLD_SWEEP = f"""
WITH {LABELLED_CTE},
points AS (
    SELECT DISTINCT
        last_hit_time AS threshold,
        count(*) FILTER (converted) OVER () AS positives,
        count(*) FILTER (NOT converted) OVER () AS negatives,
        positives - count(*) FILTER (converted) OVER up_to AS true_positives,
        negatives - count(*) FILTER (NOT converted) OVER up_to AS false_positives
    FROM labelled
    WHERE last_hit_time IS NOT NULL
    WINDOW up_to AS (ORDER BY last_hit_time)
)
SELECT threshold, true_positives, false_positives,
    true_positives / greatest(true_positives + false_positives, 1) AS precision_rate,
    true_positives / greatest(positives, 1) AS recall_rate,
    false_positives / greatest(negatives, 1) AS false_positive_rate
FROM points
"""

CLASSIFICATION_REPORT = f"""
WITH {LABELLED_CTE},
forecasts AS (
    SELECT converted, total_events > 10 AS predicted, unnest([false, true]) AS class FROM labelled
),
classes AS (
    SELECT class::INT::VARCHAR AS row_name,
        count(*) FILTER (converted = class AND predicted = class) AS correct,
        count(*) FILTER (converted = class) AS support,
        correct / greatest(count(*) FILTER (predicted = class), 1) AS p,
        correct / greatest(support, 1) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM forecasts
    GROUP BY class
),
report(row_name, precision_rate, recall_rate, f1, support) AS (
    SELECT row_name, p, r, f, support FROM classes
    UNION ALL
    SELECT 'macro_avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes
    UNION ALL
    SELECT 'weighted_avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
        sum(f * support) / sum(support), sum(support)::BIGINT
    FROM classes
    UNION ALL
    SELECT 'accuracy', sum(correct) / sum(support) AS share, share, share, sum(support)::BIGINT
    FROM classes
)
SELECT * FROM report WHERE support IS NOT NULL
"""
