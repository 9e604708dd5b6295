"""Estimate the lean table's parameters from data: the EWMA alpha and the factors implied by current polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, expr, lag

from pollweave.functions.names import is_national
from pollweave.operators.campaign import Campaign
from pollweave.operators.ordering import flag_best
from pollweave.operators.timeseries import ewma_bank


def fit_lean_alpha(history: DataFrame) -> DataFrame:
    """Return the one-step-ahead RMSE of the EWMA lean for each alpha from 1% to 100%, flagging the best."""
    alphas = [percent / 100 for percent in range(1, 101)]
    window = Window.partitionBy("geography").orderBy("election_year")
    scores = (
        ewma_bank(
            history.withColumn("smoothed", col("lean")),
            ["geography"],
            {"smoothed": alphas},
            "election_year",
        )
        .select("lean", lag("smoothed").over(window).alias("predictions"))
        .selectExpr("lean", "posexplode(predictions) AS (index, prediction)")
        .groupBy(expr("index + 1 AS alpha_pct"))
        .agg(
            count("*").alias("predictions"),
            expr("sqrt(avg(pow(prediction - lean, 2))) AS rmse"),
        )
    )
    return flag_best(scores, "rmse", ["alpha_pct"])


def poll_implied_factors(campaign: Campaign, leans: DataFrame) -> DataFrame:
    """Fit least-squares factors that scale the national trend to each state's daily poll averages.

    ``drift`` is the lean implied by those factors minus the historical ``ewma_lean``.
    """
    national = campaign.national_trend().selectExpr(
        "day", "a AS national_a", "b AS national_b"
    )
    factor_exprs = [
        f"try_divide(sum({side} * national_{side}), sum(IF({side} IS NULL, NULL, pow(national_{side}, 2)))) AS {name}"
        for side, name in (("a", "dem_factor"), ("b", "gop_factor"))
    ]
    implied = (
        campaign.join_by_day(
            campaign.daily.filter(~is_national()),
            national,
            numbers_per_day=2,
            how="left",
        )
        .groupBy("geography")
        .agg(expr("count(a * national_a) AS days"), *map(expr, factor_exprs))
        .selectExpr("*", "50 * (dem_factor - gop_factor) AS implied_lean")
    )
    joined = implied.join(leans.select("geography", "ewma_lean"), "geography", "left")
    return joined.selectExpr(*implied.columns, "implied_lean - ewma_lean AS drift")
