"""Binary classification metrics for conversion scores.

`scored` has a numeric `score` and a boolean `converted`. Rows with a null score are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickyield.functions.numbers import to_decimal, ratio_or_zero
from clickyield.operators.frames import explode_rows
from clickyield.operators.ranking import with_running_totals

DECISION_THRESHOLD = 0.5


def predicts_conversion(
    probability: Column, threshold: float = DECISION_THRESHOLD
) -> Column:
    """Return true where the probability is strictly above the threshold."""
    return probability > threshold


def count_classes_by_score(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count `positives` and `negatives` per distinct score, so tied scores share a rank."""
    return (
        scored.filter("score IS NOT NULL")
        .groupBy(*by, "score")
        .agg(
            F.count_if("converted").alias("positives"),
            F.count_if(~F.col("converted")).alias("negatives"),
        )
    )


def compute_auc_from_ranks(ranked: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ROC AUC from `count_classes_by_score` rows with a `negatives_before` running total."""
    twice_u_statistic = to_decimal(F.col("positives")) * to_decimal(
        F.expr("2 * negatives_before + negatives")
    )
    num_pairs = to_decimal(F.sum("positives")) * to_decimal(F.sum("negatives"))
    return ranked.groupBy(*by).agg(
        F.coalesce(F.sum("positives"), F.lit(0)).alias("positives"),
        F.coalesce(F.sum("negatives"), F.lit(0)).alias("negatives"),
        F.try_divide(
            F.sum(twice_u_statistic).cast("double"), 2 * num_pairs.cast("double")
        ).alias("auc"),
    )


def compute_roc_auc(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact `auc` per group: the probability that a positive outscores a negative.

    Ties count as half. The result is null unless both classes are present.
    """
    ranked = with_running_totals(
        count_classes_by_score(scored, by), ["score"], ["negatives"], by
    )
    return compute_auc_from_ranks(ranked, by)


def compute_roc_auc_per_column(
    labelled: DataFrame, score_cols: Sequence[str]
) -> DataFrame:
    """Compute ROC AUC for each score column in a single pass. All-null columns still get a row."""
    dtypes = dict(labelled.dtypes)

    def build_sort_key(name: str) -> Column:
        # Doubles lose precision on large integers, so keep bigint values in a separate field.
        bigint_value = (
            F.col(name) if dtypes[name] == "bigint" else F.lit(0).cast("bigint")
        )
        sort_key = F.struct(
            F.col(name).cast("double").alias("real"), bigint_value.alias("whole")
        )
        return F.when(F.col(name).isNotNull(), sort_key)

    scored = labelled.select(
        "converted",
        explode_rows(
            {"score_name": F.lit(name), "score": build_sort_key(name)}
            for name in score_cols
        ),
    )
    score_names = labelled.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(score_cols))).alias("score_name")
    )
    aucs = score_names.join(
        compute_roc_auc(scored, ["score_name"]), "score_name", "left"
    )
    return aucs.fillna(0, ["positives", "negatives"])


def compute_threshold_curve(scored: DataFrame) -> DataFrame:
    """Compute ROC and precision-recall points with each distinct score as an exclusive threshold."""
    cumulative = with_running_totals(
        count_classes_by_score(scored), [F.desc("score")], ["positives", "negatives"]
    )
    tp = F.col("positives_before")
    fp = F.col("negatives_before")
    return cumulative.select(
        F.col("score").alias("threshold"),
        tp.alias("true_positives"),
        fp.alias("false_positives"),
        ratio_or_zero(tp, tp + fp).alias("precision_rate"),
        ratio_or_zero(tp, F.col("positives_total")).alias("recall_rate"),
        ratio_or_zero(fp, F.col("negatives_total")).alias("false_positive_rate"),
    )


def build_classification_report(
    scored: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Report per-class precision, recall, F1 and support, macro/weighted averages and accuracy."""
    actual = F.col("converted")
    predicted = predicts_conversion(F.col("score"), threshold)

    def compute_class_metrics(y_true: Column, y_pred: Column) -> Column:
        tp = F.count_if(y_true & y_pred)
        support = F.count_if(y_true)
        num_predicted = F.count_if(y_pred)
        return F.struct(
            ratio_or_zero(tp, num_predicted).alias("precision_rate"),
            ratio_or_zero(tp, support).alias("recall_rate"),
            ratio_or_zero(2 * tp, support + num_predicted).alias("f1"),
            support.alias("support"),
        )

    totals = scored.filter("score IS NOT NULL").agg(
        compute_class_metrics(~actual, ~predicted).alias("no"),
        compute_class_metrics(actual, predicted).alias("yes"),
        F.count_if(actual == predicted).alias("correct"),
        F.count("*").alias("visits"),
    )
    negative = F.col("no")
    positive = F.col("yes")
    visits = F.col("visits")

    def build_row(name: str, metric_fn, support: Column) -> dict[str, Column]:
        metrics = {
            metric: metric_fn(metric)
            for metric in ("precision_rate", "recall_rate", "f1")
        }
        return {"row_name": F.lit(name), **metrics, "support": support}

    def weighted_average(metric: str) -> Column:
        return (
            negative[metric] * negative["support"]
            + positive[metric] * positive["support"]
        ) / visits

    return totals.filter(visits > 0).select(
        explode_rows(
            [
                build_row("0", negative.getField, negative["support"]),
                build_row("1", positive.getField, positive["support"]),
                build_row("accuracy", lambda _: F.col("correct") / visits, visits),
                build_row(
                    "macro_avg",
                    lambda metric: (negative[metric] + positive[metric]) / 2,
                    visits,
                ),
                build_row("weighted_avg", weighted_average, visits),
            ]
        )
    )
