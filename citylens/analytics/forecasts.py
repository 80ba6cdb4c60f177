"""Simple forecasting models, trained on days before a cut-off date and tested on days from that date onwards.

Each is a single linear model shared by all cities. City-specific behaviour is captured by features derived
from each city's own history, so cities unseen in training need no special handling.
"""

import datetime as dt
import logging
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citylens.functions.climate import PLAUSIBLE_TEMPERATURES, amplitude
from citylens.functions.dates import SECONDS_PER_DAY, utc_day
from citylens.model.daily import with_temperature, within_date_range
from citylens.operators.regression import fit_least_squares
from citylens.session import stage

log = logging.getLogger(__name__)

# Differences above this many degrees indicate faulty readings and are clipped to limit their effect on a fit.
MAX_TEMPERATURE_CHANGE = 15.0

# Fallback daily temperature range, in degrees, for cities without recent history.
DEFAULT_AMPLITUDE = 9.0


@dataclass(frozen=True)
class Backtest:
    """Test set predictions with the model and baseline errors (None if there are no days to evaluate)."""

    predictions: DataFrame
    measure: str
    model_error: float | None
    baseline_error: float | None

    def annotated(self) -> DataFrame:
        """Return the predictions with the metric name and both errors in the last column's metadata."""
        metadata = {
            "measure": self.measure,
            "model_error": self.model_error,
            "baseline_error": self.baseline_error,
        }
        return self.predictions.withMetadata(self.predictions.columns[-1], metadata)


def _evaluate_backtest(
    metric_name: str, predictions: DataFrame, model_loss: Column, baseline_loss: Column
) -> Backtest:
    predictions = stage(predictions)
    errors = predictions.agg(F.avg(model_loss), F.avg(baseline_loss)).first()
    worse_than_baseline = (
        errors[0] is not None and errors[1] is not None and errors[0] > errors[1]
    )
    log.log(
        logging.WARNING if worse_than_baseline else logging.INFO,
        "%s: model %s, baseline %s",
        metric_name,
        *errors,
    )
    return Backtest(predictions, metric_name, *errors)


def _train_test_split(
    examples: DataFrame, test_from: dt.date
) -> tuple[DataFrame, DataFrame]:
    """Split examples at ``test_from``, staging them first so features are computed once over the full history."""
    examples = stage(examples)
    return examples.filter(F.col("date") < test_from), examples.filter(
        F.col("date") >= test_from
    )


def _clip(
    value: Column,
    low: float = -MAX_TEMPERATURE_CHANGE,
    high: float = MAX_TEMPERATURE_CHANGE,
) -> Column:
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def _lag_by_city(name: str, offset: int = 1) -> Column:
    return F.lag(name, offset).over(Window.partitionBy("ville").orderBy("date"))


def _lagged_mean(name: str, window_size: int | None = None) -> Column:
    """Return the mean of a city's previous ``window_size`` rows (all if None), excluding the current row."""
    start = Window.unboundedPreceding if window_size is None else -window_size
    return F.avg(name).over(
        Window.partitionBy("ville").orderBy("date").rowsBetween(start, -1)
    )


def _has_previous_day() -> Column:
    return (F.datediff("date", _lag_by_city("date")) == 1).alias("follows")


def _build_temperature_examples(history: DataFrame) -> DataFrame:
    """Build a ``start`` value, mean-reversion features and the target ``move`` for days with previous-day data."""
    days = with_temperature(history).filter(F.isnotnull("temperature"))
    lagged = days.select(
        "ville",
        "date",
        F.col("temperature").alias("actual"),
        _lag_by_city("temperature").alias("previous"),
        F.array([_lag_by_city("temperature", offset) for offset in (1, 2, 3)]).alias(
            "last_three"
        ),
        _lagged_mean("temperature", 10).alias("short_mean"),
        _lagged_mean("temperature", 30).alias("long_mean"),
        _has_previous_day(),
    ).filter("follows")

    previous = F.col("previous")
    median = F.sort_array("last_three")[1]
    start = F.when(F.abs(previous - median) > MAX_TEMPERATURE_CHANGE, median).otherwise(
        previous
    )
    delta_sources = {
        "short_pull": "short_mean",
        "long_pull": "long_mean",
        "move": "actual",
    }
    deltas = [
        _clip(F.col(source) - F.col("start")).alias(name)
        for name, source in delta_sources.items()
    ]
    return lagged.withColumn("start", start).select(
        "ville", "date", "actual", "previous", "start", *deltas
    )


def forecast_next_day(history: DataFrame, test_from: dt.date) -> Backtest:
    """Forecast each day's temperature from earlier days. The baseline is the previous day's temperature.

    The forecast starts from the previous day's value, or the three-day median if that value was a spike,
    and adds a fitted reversion towards recent means. The metric is mean absolute error.
    """
    train, test = _train_test_split(_build_temperature_examples(history), test_from)
    model = fit_least_squares(train, ["short_pull", "long_pull"], "move")
    predicted = F.col("start") + model.predict()
    predictions = test.select(
        "ville", "date", "actual", "previous", predicted.alias("predicted")
    )
    losses = [
        F.abs(F.col(prediction_col) - F.col("actual"))
        for prediction_col in ("predicted", "previous")
    ]
    return _evaluate_backtest(
        "next-day temperature, mean absolute error", predictions, *losses
    )


def _build_rain_examples(history: DataFrame) -> DataFrame:
    """Build the ``wet`` label and lagged rain frequency features for days with previous-day data."""
    days = history.filter(F.isnotnull("precipitation")).withColumn(
        "wet", (F.col("precipitation") > 0).cast("double")
    )
    return days.select(
        "ville",
        "date",
        "wet",
        F.lit(1.0).alias("constant"),
        _lag_by_city("wet").alias("yesterday"),
        _lagged_mean("wet", 3).alias("last_three"),
        _lagged_mean("wet", 30).alias("last_month"),
        _lagged_mean("wet").alias("usually"),
        _has_previous_day(),
    ).filter("follows")


def predict_rain_tomorrow(history: DataFrame, test_from: dt.date) -> Backtest:
    """Predict each day's rain probability from earlier days. The baseline is the training set's rain frequency.

    Least squares on the 0/1 label minimises the Brier score, which is also the reported metric.
    """
    train, test = _train_test_split(_build_rain_examples(history), test_from)
    model = fit_least_squares(
        train, ["constant", "yesterday", "last_three", "last_month", "usually"], "wet"
    )
    probability = _clip(model.predict(), 0, 1)
    predictions = test.select(
        "ville",
        "date",
        (F.col("wet") > 0).alias("rainy"),
        probability.alias("probability"),
    )
    label = F.col("rainy").cast("double")
    losses = [
        (prediction - label) ** 2
        for prediction in (F.col("probability"), F.lit(model.target_mean))
    ]
    return _evaluate_backtest("next-day rain, Brier score", predictions, *losses)


def estimate_daily_mean(
    snapshots: DataFrame,
    history: DataFrame,
    test_from: dt.date,
    lookback: dt.timedelta = dt.timedelta(days=90),
) -> Backtest:
    """Estimate the mean temperature of a snapshot's local day. The baseline is the snapshot temperature.

    The model fits the diurnal cycle as harmonics of local time, scaled by the city's mean daily range
    over the ``lookback`` period before ``test_from``. The metric is mean absolute error.
    """
    local_time = F.try_add("timestamp_donnees", "timezone")
    actuals = with_temperature(
        history.filter(within_date_range(snapshots, utc_day(local_time)))
    ).selectExpr("ville", "date AS local_date", "temperature AS actual")
    in_lookback = (F.col("date") >= test_from - lookback) & (F.col("date") < test_from)
    mean_amplitudes = (
        history.filter(in_lookback & amplitude().between(0, 2 * MAX_TEMPERATURE_CHANGE))
        .groupBy("ville")
        .agg(F.avg(amplitude()).alias("usual_range"))
    )

    angle = 2 * math.pi * F.pmod(local_time, F.lit(SECONDS_PER_DAY)) / SECONDS_PER_DAY
    scale = F.coalesce("usual_range", F.lit(DEFAULT_AMPLITUDE))
    features = {"constant": F.lit(1.0)} | {
        f"{name}_{harmonic}": scale * trig_fn(harmonic * angle)
        for harmonic in (1, 2)
        for name, trig_fn in (("cos", F.cos), ("sin", F.sin))
    }
    examples = stage(
        snapshots.filter(
            local_time.isNotNull()
            & F.col("temperature").between(*PLAUSIBLE_TEMPERATURES)
        )
        .withColumn("local_date", utc_day(local_time))
        .join(actuals, ["ville", "local_date"], "left")
        .join(mean_amplitudes, "ville", "left")
        .withColumns(features | {"gap": _clip(F.col("actual") - F.col("temperature"))})
        .select(
            "ville",
            "date_donnees",
            "local_date",
            "temperature",
            "actual",
            "gap",
            *features,
        )
    )

    train = examples.filter((F.col("local_date") < test_from) & F.isnotnull("actual"))
    model = fit_least_squares(train, list(features), "gap")
    predictions = (
        examples.filter(F.col("local_date") >= test_from)
        .withColumn("predicted", F.col("temperature") + model.predict())
        .drop("gap", *features)
    )
    losses = [
        F.abs(F.col(prediction_col) - F.col("actual"))
        for prediction_col in ("predicted", "temperature")
    ]
    return _evaluate_backtest(
        "daily mean from a snapshot, mean absolute error", predictions, *losses
    )
