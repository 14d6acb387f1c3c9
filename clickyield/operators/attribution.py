"""Multi-touch conversion attribution: first touch, last touch, assists and linear credit.

A journey is a converting visit plus all of the client's consecutive non-converting visits
immediately before it. To handle skew, each client's history is indexed in chunks and summed with
partial aggregation, so even a bot with a third of all visits is never processed by a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickyield.operators.joins import lookup_join
from clickyield.operators.ranking import with_running_totals
from clickyield.scratch import materialize

UNKNOWN_CHANNEL = "unknown"
MEASURES = ("visits", "first_touch", "last_touch", "assists", "linear_credit")


def attribute_conversions(
    labelled: DataFrame, dimension: str, tiebreak_cols: Sequence[str]
) -> DataFrame:
    """Compute the `MEASURES` for each value of a string `dimension`, treating null as `unknown`.

    `first_touch` and `last_touch` count the journeys that start and end with the value, and
    `assists` counts those that have it on any visit before the last. `linear_credit` splits each
    conversion equally among the journey's visits.

    Each client's visits are ordered by date, visit number (nulls last), then `tiebreak_cols`. A
    visit with a null client or date has no history and forms a single-visit journey if it converts.
    """
    visits = materialize(
        labelled.select(
            F.coalesce(dimension, F.lit(UNKNOWN_CHANNEL)).alias("channel"),
            F.when(F.col("visit_date").isNotNull(), F.col("client_id")).alias("client"),
            F.col("converted").cast("int").alias("conversions"),
            "visit_date",
            "visit_number",
            F.struct(*tiebreak_cols, "session_id").alias("row_place"),
        )
    )
    standalone_conversions = F.count_if(
        F.col("client").isNull() & (F.col("conversions") == 1)
    )
    base_metrics = visits.groupBy("channel").agg(
        F.count("*").alias("visits"),
        F.sum("conversions").alias("last_touch"),
        standalone_conversions.alias("first_touch"),
        standalone_conversions.cast("double").alias("linear_credit"),
    )
    journey_credits = _compute_channel_credits(
        _aggregate_touchpoints(visits.filter("client IS NOT NULL"))
    )
    return (
        base_metrics.unionByName(journey_credits, allowMissingColumns=True)
        .groupBy(F.col("channel").alias(dimension))
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in MEASURES))
    )


def _aggregate_touchpoints(visits: DataFrame) -> DataFrame:
    """Aggregate visits by `journey` and `channel` into `steps`, `first_step` and `assisted`."""
    # Most clients never convert, so filter out their visits before sorting.
    converting_clients = visits.filter("conversions = 1").select("client").distinct()
    histories = lookup_join(visits, converting_clients, "client", "left_semi")
    order = ["visit_date", F.asc_nulls_last("visit_number"), "row_place"]
    running_totals = with_running_totals(
        histories.withColumn("steps", F.lit(1)),
        order,
        ["conversions", "steps"],
        by=["client"],
    )
    journey_id = F.concat_ws("/", "conversions_before", "client").alias("journey")
    return materialize(
        running_totals.filter("conversions_before < conversions_total")
        .groupBy(journey_id, "channel")
        .agg(
            F.count("*").alias("steps"),
            F.min("steps_before").alias("first_step"),
            F.bool_or(F.col("conversions") == 0).alias("assisted"),
        )
    )


def _compute_channel_credits(touchpoints: DataFrame) -> DataFrame:
    journeys = touchpoints.groupBy("journey").agg(
        F.sum("steps").alias("length"), F.min("first_step").alias("start")
    )
    return (
        lookup_join(touchpoints, journeys, "journey")
        .groupBy("channel")
        .agg(
            F.count_if(F.col("first_step") == F.col("start")).alias("first_touch"),
            F.count_if("assisted").alias("assists"),
            F.sum(F.col("steps") / F.col("length")).alias("linear_credit"),
        )
    )
