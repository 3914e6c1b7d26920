"""Model training, evaluation and persistence with a date-based train/holdout split."""

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from meterhouse.files import Location
from meterhouse.scratch import broadcast_if_small
from meterhouse.session import run_concurrently
from meterhouse.sources.table import Table
from meterhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_ERROR_METRICS = {
    "mean_absolute_error": "avg(abs({}))",
    "mean_squared_error": "avg(pow({}, 2))",
}


@dataclass(frozen=True)
class Fitted:
    """A fitted pipeline with an optional materialized lookup table keyed by ``company``."""

    pipeline: PipelineModel
    companies: DataFrame | None = None

    def transform(self, trips: DataFrame) -> DataFrame:
        if self.companies is not None:
            company_lookup = broadcast_if_small(
                self.companies.withColumnRenamed("company", "known_company")
            )
            trips = trips.join(
                company_lookup, expr("company <=> known_company"), "left"
            )
        return self.pipeline.transform(trips)

    def save(self, model_dir: Location) -> None:
        self.pipeline.write().session(model_dir.spark).save(model_dir.path)
        if self.companies is not None:
            self.companies.write.parquet((model_dir / "companies").path)

    @classmethod
    def load(cls, model_dir: Location) -> "Fitted":
        companies_dir = model_dir / "companies"
        companies = (
            model_dir.spark.read.parquet(companies_dir.path)
            if companies_dir.exists()
            else None
        )
        return cls(PipelineModel.load(model_dir.path), companies)


@dataclass(frozen=True)
class TripModel:
    """Specification of a model that predicts one target value per trip.

    ``usable`` is the SQL filter that selects fact rows for training and evaluation, and ``actual``
    is the label expression. ``fit`` returns a model that adds the column named by ``prediction``,
    and ``baseline`` returns a naive prediction for comparison. Both receive only the training set.
    """

    name: str
    usable: str
    actual: str
    prediction: str
    metric: str
    fit: Callable[[DataFrame], Fitted]
    baseline: Callable[[DataFrame], Column]


def train(
    model: TripModel, trips: DataFrame, cutoff: date, warehouse: Warehouse
) -> DataFrame:
    """Train on trips before ``cutoff`` and return the holdout trips with predictions.

    Saves the pipeline, then publishes its path and the model and baseline holdout errors to
    ``<name>_report``. If the training set is empty, nothing is saved and the result is empty.
    """
    eligible_trips = trips.filter(model.usable)
    training = eligible_trips.filter(f"trip_date < DATE '{cutoff}'")
    holdout = eligible_trips.filter(f"trip_date >= DATE '{cutoff}'")
    if training.isEmpty():
        logger.warning("%s has no trips before %s to learn from", model.name, cutoff)
        return holdout.filter("false").withColumn(
            model.prediction, lit(None).cast("double")
        )

    fitted = model.fit(training)
    model_dir = f"models/{model.name}-{uuid.uuid4().hex[:12]}"
    scored = fitted.transform(holdout).select(*trips.columns, model.prediction)
    with_baseline = scored.withColumn("baseline", model.baseline(training))
    metrics = evaluate_holdout(
        with_baseline, model.actual, model.prediction, model.metric
    )
    metrics = metrics.selectExpr(
        "*", f"DATE '{cutoff}' AS cutoff", f"'{model_dir}' AS model_folder"
    )
    _, report = run_concurrently(
        warehouse.spark,
        [
            lambda: fitted.save(warehouse.root / model_dir),
            lambda: warehouse.draft(f"{model.name}_report", metrics),
        ],
    )
    publish_report(report)
    return scored


def score(model: TripModel, trips: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Score eligible trips with the most recently trained model."""
    model_dir = warehouse.read_named(f"{model.name}_report").first().model_folder
    fitted = Fitted.load(warehouse.root / model_dir)
    return fitted.transform(trips.filter(model.usable)).select(
        *trips.columns, model.prediction
    )


def evaluate_holdout(
    df: DataFrame, actual: str, prediction: str, metric: str
) -> DataFrame:
    """Return one row with the error metric for ``prediction`` and for the ``baseline`` column."""
    metric_template = _ERROR_METRICS[metric]
    label_expr = f"CAST({actual} AS DOUBLE)"
    return df.selectExpr(
        f"'{metric}' AS metric",
        "count(*) AS held_out_rows",
        f"{metric_template.format(f'{prediction} - {label_expr}')} AS model_error",
        f"{metric_template.format(f'baseline - {label_expr}')} AS baseline_error",
    )


def publish_report(report: Table) -> None:
    """Publish a draft table of :func:`evaluate_holdout` results and log its metrics."""
    published = report.publish()
    if logger.isEnabledFor(logging.INFO):
        logger.info("%s: %s", report.spec.name, published.read().first().asDict())
