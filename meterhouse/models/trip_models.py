"""MLlib pipelines that predict trip fare, duration and tip probability.

Trips with similar features are pre-aggregated into weighted rows, so the regression input does not
grow with the trip count. Areas, hours and payment types use feature hashing, so unseen values need
no special handling. Company cardinality is too high for hashing, so companies use a lookup table.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from meterhouse.functions.arithmetic import safe_divide
from meterhouse.models.training import Fitted, TripModel
from meterhouse.operators.fact import IS_PLAUSIBLE_TRIP
from meterhouse.operators.quantiles import (
    MEDIAN,
    group_quantile,
    quantile,
    rank_values,
    value_counts,
)
from meterhouse.scratch import materialize, materialized

# Log values are quantized to this resolution so that exact quantiles are cheap to compute.
_STEPS_PER_UNIT = 256
# With at least this many trips, a single outlier fare cannot be the median.
_MIN_COMPANY_TRIPS = 3


def _fit_fare(training: DataFrame) -> Fitted:
    """Fit a citywide tariff (base fare, per-mile and per-minute rates) with company multipliers.

    Both are robust to outliers. The tariff is fitted on fares capped at the upper fence of all
    fare rates. A company's multiplier is its median markup, shrunk toward 1 for small samples.
    """
    features_df = training.selectExpr(
        "*",
        "double(trip_miles) AS miles",
        "trip_seconds / 60 AS minutes",
        "1 + miles + minutes / 4 AS size",
    )
    max_rate = _upper_fence(features_df, "fare / size")
    features_df = features_df.selectExpr(
        "*", f"least(double(fare), {max_rate}D * size) AS label"
    )
    assembler = VectorAssembler(inputCols=["miles", "minutes"], outputCol="features")
    bucket_exprs = ["floor(4 * log2(1 + miles))", "floor(4 * log2(1 + minutes))"]
    _, regression = _fit_ridge_regression(
        features_df, bucket_exprs, ["miles", "minutes"], assembler
    )
    per_mile, per_minute = regression.coefficients.toArray().tolist()
    tariff_expr = f"{regression.intercept}D + {per_mile}D * trip_miles + {per_minute}D * trip_seconds / 60"

    tariff_stage = _build_column_transformer(f"greatest({tariff_expr}, 0.01) AS tariff")
    markups = tariff_stage.transform(training).selectExpr(
        "company", _quantize_log("fare / tariff")
    )
    medians = group_quantile(markups, ["company"], "steps", MEDIAN, "steps")
    company_factors = medians.filter(
        f"observations >= {_MIN_COMPANY_TRIPS}"
    ).selectExpr(
        "company",
        f"exp(steps / {_STEPS_PER_UNIT} * observations / (observations + 1)) AS factor",
    )
    output_stage = _build_column_transformer(
        "tariff * coalesce(factor, 1) AS predicted_fare"
    )
    return Fitted(
        PipelineModel([tariff_stage, output_stage]), materialize(company_factors)
    )


def _upper_fence(df: DataFrame, expr: str) -> float:
    """Return the upper Tukey fence (Q3 + 3 * IQR in log space) of a positive expression."""
    counts = value_counts(df.selectExpr(_quantize_log(expr)), [], "steps")
    quartiles = (quantile("steps", Fraction(n, 4)) for n in (1, 3))
    q1, q3 = rank_values(counts, [], "steps").agg(*quartiles).first()
    return math.exp((q3 + 3 * (q3 - q1) + 1) / _STEPS_PER_UNIT)


def _quantize_log(expr: str) -> str:
    return f"int(rint(ln(double({expr})) * {_STEPS_PER_UNIT})) AS steps"


def _fit_duration(training: DataFrame) -> Fitted:
    """Regress log duration on log distance, hour, day type, and pickup and dropoff areas."""
    categorical_cols = ["time_slot", "origin", "destination"]
    numeric_cols = ["log_miles", "log_long_miles"]
    feature_stage = _build_column_transformer(
        "ln(trip_miles) AS log_miles",
        "log1p(trip_miles) AS log_long_miles",
        "concat(if(weekday(trip_date) < 5, 'workday ', 'weekend '), trip_hour) AS time_slot",
        "string(pickup_community_area) AS origin",
        "string(dropoff_community_area) AS destination",
    )
    features_df = feature_stage.transform(training).selectExpr(
        "*", "ln(trip_seconds) AS label"
    )
    group_exprs = [*categorical_cols, "floor(log_miles)"]
    regression_stages = _fit_ridge_regression(
        features_df,
        group_exprs,
        numeric_cols,
        _build_feature_hasher([*numeric_cols, *categorical_cols], 1024),
    )
    output_stage = _build_column_transformer(
        "exp(least(greatest(prediction, 0), 12)) AS predicted_seconds"
    )
    return Fitted(PipelineModel([feature_stage, *regression_stages, output_stage]))


def _fit_tip(training: DataFrame) -> Fitted:
    """Fit a linear model of tip probability on payment type, fare band and time of day.

    Company is deliberately excluded so that predictions serve as a company-independent benchmark.
    """
    categorical_cols = ["payment", "fare_band", "time_slot"]
    feature_stage = _build_column_transformer(
        "concat_ws(' ', lower(replace(payment_type, ' ')), string(fare > 0)) AS payment",
        "string(floor(log2(fare))) AS fare_band",
        "string(trip_hour DIV 4) AS time_slot",
    )
    features_df = feature_stage.transform(training).selectExpr(
        "*", "double(tips > 0) AS label"
    )
    regression_stages = _fit_ridge_regression(
        features_df, categorical_cols, [], _build_feature_hasher(categorical_cols, 512)
    )
    output_stage = _build_column_transformer(
        "least(greatest(prediction, 0), 1) AS tip_probability"
    )
    return Fitted(PipelineModel([feature_stage, *regression_stages, output_stage]))


def _fit_ridge_regression(
    df: DataFrame,
    group_exprs: Sequence[str],
    numeric_cols: Sequence[str],
    vectorizer: Transformer,
) -> list[Transformer]:
    """Return ``vectorizer`` and a ridge model of ``label`` fitted on count-weighted group means."""
    mean_exprs = (
        f"{_quantize(f'avg({_quantize(name)})')} AS {name}"
        for name in ("label", *numeric_cols)
    )
    group_means = df.groupBy(*map(F.expr, group_exprs)).agg(
        F.expr("count(*) AS trips"), *map(F.expr, mean_exprs)
    )
    ridge = GeneralizedLinearRegression(
        family="gaussian", weightCol="trips", regParam=1e-4
    )
    with materialized(group_means) as training:
        return Pipeline(stages=[vectorizer, ridge]).fit(training).stages


def _quantize(expr: str) -> str:
    """Return SQL that rounds ``expr`` to the nearest multiple of 1/4096.

    These binary fractions sum without rounding error, so a fit does not depend on the order in
    which partial sums are merged. Its last digits can vary only beyond a few million trips.
    """
    return f"rint({expr} * 4096) / 4096"


def _build_column_transformer(*columns: str) -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT *, {', '.join(columns)} FROM __THIS__")


def _build_feature_hasher(columns: list[str], num_features: int) -> FeatureHasher:
    return FeatureHasher(
        inputCols=columns, outputCol="features", numFeatures=num_features
    )


def _global_aggregate(training: DataFrame, agg_expr: str) -> Column:
    return training.selectExpr(agg_expr).scalar()


FARE_MODEL = TripModel(
    name="fare_model",
    usable=f"fare > 0 AND {IS_PLAUSIBLE_TRIP}",
    actual="fare",
    prediction="predicted_fare",
    metric="mean_absolute_error",
    fit=_fit_fare,
    baseline=lambda training: _global_aggregate(
        training, "approx_percentile(fare, 0.5)"
    ),
)

DURATION_MODEL = TripModel(
    name="duration_model",
    usable=IS_PLAUSIBLE_TRIP,
    actual="trip_seconds",
    prediction="predicted_seconds",
    metric="mean_absolute_error",
    fit=_fit_duration,
    baseline=lambda training: (
        col("trip_miles")
        * _global_aggregate(
            training, safe_divide("sum(trip_seconds)", "sum(trip_miles)")
        )
    ),
)

TIP_MODEL = TripModel(
    name="tip_model",
    usable="tips IS NOT NULL",
    actual="tips > 0",
    prediction="tip_probability",
    metric="mean_squared_error",
    fit=_fit_tip,
    baseline=lambda training: _global_aggregate(
        training, safe_divide("count_if(tips > 0)", "count(*)")
    ),
)

TRIP_MODELS = {model.name: model for model in (FARE_MODEL, DURATION_MODEL, TIP_MODEL)}


def compute_tipping_benchmark(scored: DataFrame) -> DataFrame:
    """Compare each company's tipped trip count with the number expected for its trip mix.

    ``z_score`` is the difference in standard errors. Magnitudes below about 2 may be due to chance.
    """
    company_stats = scored.groupBy("company").agg(
        F.expr("count(*) AS trips"),
        F.expr("count_if(tips > 0) AS tipped_trips"),
        F.expr("sum(tip_probability) AS expected_tipped_trips"),
        F.expr("sqrt(sum(tip_probability * (1 - tip_probability))) AS spread"),
    )
    z_score = (
        f"{safe_divide('tipped_trips - expected_tipped_trips', 'spread')} AS z_score"
    )
    return company_stats.selectExpr("* EXCEPT (spread)", z_score)
