"""Validate and flatten JSON responses from the current-weather and archive APIs.

Both parsers return one row per response and add ``cause`` and ``detail``, which are null for an accepted
response. ``body`` is retained only for rejected responses.
"""

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylens import schemas
from citylens.functions.climate import UNKNOWN_COUNTRY
from citylens.functions.dates import parse_date_prefix
from citylens.functions.evaluation import evaluate_once
from citylens.functions.json_values import json_number, json_text, parse_json_object

FIRST_ERROR_STATUS = 400

# Leaf fields are variants: a missing key fails validation, while a null or mistyped value does not.
CURRENT_BODY = """struct<
    dt: variant,
    timezone: variant,
    sys: struct<country: variant>,
    main: struct<temp: variant, temp_min: variant, temp_max: variant, humidity: variant, pressure: variant>,
    wind: struct<speed: variant, deg: variant>,
    rain: struct<`1h`: variant>,
    clouds: struct<`all`: variant>,
    weather: array<struct<description: variant>>
>"""

# Keys that a current-weather response must contain to produce a snapshot.
REQUIRED_KEYS = (
    "dt",
    "main.temp",
    "main.temp_min",
    "main.temp_max",
    "main.humidity",
    "main.pressure",
    "wind.speed",
    "clouds.all",
    "weather[0].description",
)

# Maps the archive API's daily variables to history columns.
ARCHIVE_VARIABLES = {
    "temperature_2m_max": "temp_max",
    "temperature_2m_min": "temp_min",
    "precipitation_sum": "precipitation",
    "rain_sum": "pluie",
    "snowfall_sum": "neige",
}
ARCHIVE_ARRAYS = ("time", *ARCHIVE_VARIABLES)
ARCHIVE_BODY = f"struct<daily: struct<{', '.join(f'`{name}`: array<variant>' for name in ARCHIVE_ARRAYS)}>>"


def _error_struct(cause: str, detail: Column) -> Column:
    return F.struct(F.lit(cause).alias("cause"), detail.alias("detail"))


def _first_error(required_fields: dict[str, Column]) -> Column:
    """Build an extendable ``when`` chain of the validation checks common to both APIs, most basic first."""
    status = F.col("http_status")
    missing_fields = F.concat_ws(
        ", ", *[F.when(value.isNull(), name) for name, value in required_fields.items()]
    )
    return (
        F.when(
            status.isNull(), _error_struct("transport", F.lit("the request timed out"))
        )
        .when(
            status >= FIRST_ERROR_STATUS,
            _error_struct("transport", F.format_string("HTTP status %s", status)),
        )
        .when(
            F.isnull("payload"),
            _error_struct("syntax", F.lit("the body is not one JSON object")),
        )
        .when(
            missing_fields != "",
            _error_struct("field", F.concat(F.lit("the body lacks "), missing_fields)),
        )
    )


def _validation_columns() -> list[Column | str]:
    body = F.when(F.isnotnull("fault"), F.col("body")).alias("body")
    return [
        "response_id",
        "ville",
        "fetched_at",
        "http_status",
        body,
        "fault.cause",
        "fault.detail",
    ]


def parse_current(responses: DataFrame) -> DataFrame:
    """Validate each current-weather response and flatten it into the snapshot columns.

    The city name comes from the request, never from the response body. An optional field uses its default
    only when its key is missing.
    """

    def get_field(path: str) -> Column:
        return F.expr(f"payload.{path}")

    country = get_field("sys.country")
    rain = get_field("rain.`1h`")
    snapshot_columns = {
        "pays": F.when(country.isNull(), UNKNOWN_COUNTRY).otherwise(json_text(country)),
        "date_extraction": F.col("fetched_at"),
        "timestamp_donnees": json_number(get_field("dt"), "bigint"),
        "temperature": json_number(get_field("main.temp")),
        "temp_min": json_number(get_field("main.temp_min")),
        "temp_max": json_number(get_field("main.temp_max")),
        "humidite": json_number(get_field("main.humidity")),
        "pression": json_number(get_field("main.pressure")),
        "vent_vitesse": json_number(get_field("wind.speed")),
        "vent_direction": json_number(get_field("wind.deg")),
        "precipitation": F.when(rain.isNull(), 0.0).otherwise(json_number(rain)),
        "couverture_nuageuse": json_number(get_field("clouds.all")),
        "conditions": json_text(get_field("sky.description")),
        "timezone": json_number(get_field("timezone"), "int"),
        "date_donnees": F.col("fetched_at").cast("date"),
    }
    required_fields = {
        path: get_field(path.replace("weather[0]", "sky")) for path in REQUIRED_KEYS
    }
    return (
        responses.withColumn(
            "payload", evaluate_once(parse_json_object(F.col("body"), CURRENT_BODY))
        )
        .withColumn(
            "payload", F.col("payload").withField("sky", F.get("payload.weather", 0))
        )
        .withColumn("fault", _first_error(required_fields))
        .select(
            *_validation_columns(),
            *[value.alias(name) for name, value in snapshot_columns.items()],
        )
    )


def parse_archive(responses: DataFrame) -> DataFrame:
    """Validate each archive response and, if it is accepted, zip its parallel arrays into ``days``.

    Each element holds its position ``day_index``, its ``date`` and the five measures. An invalid date
    becomes null, with the raw value preserved in ``bad_date``.
    """
    arrays = {name: F.col(f"payload.daily.{name}") for name in ARCHIVE_ARRAYS}
    lengths = [F.size(array) for array in arrays.values()]
    lengths_differ = functools.reduce(
        operator.or_, [length != lengths[0] for length in lengths[1:]]
    )
    error = _first_error(
        {f"the array daily.{name}": array for name, array in arrays.items()}
    ).when(
        lengths_differ,
        _error_struct(
            "length",
            F.concat(F.lit("the arrays have lengths "), F.concat_ws(", ", *lengths)),
        ),
    )

    dates = F.transform(
        arrays["time"], lambda raw_date: parse_date_prefix(raw_date.try_cast("string"))
    )

    def build_day(raw_date: Column, index: Column) -> Column:
        date = F.col("dates")[index]
        return F.struct(
            index.alias("day_index"),
            date.alias("date"),
            *[
                json_number(arrays[name][index]).alias(column)
                for name, column in ARCHIVE_VARIABLES.items()
            ],
            F.when(date.isNull(), F.to_json(raw_date)).alias("bad_date"),
        )

    return (
        responses.withColumn(
            "payload", evaluate_once(parse_json_object(F.col("body"), ARCHIVE_BODY))
        )
        .withColumn("fault", error)
        .withColumn("dates", evaluate_once(dates))
        .select(
            *_validation_columns(),
            F.when(F.isnull("fault"), F.transform(arrays["time"], build_day)).alias(
                "days"
            ),
        )
    )


def filter_accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed responses that passed validation."""
    return parsed_df.filter(F.isnull("cause")).drop(
        "http_status", "body", "cause", "detail"
    )


def filter_rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the responses that failed validation, as originally logged, with the rejection reason."""
    return parsed_df.filter(F.isnotnull("cause")).select(
        *schemas.RESPONSES.names, "cause", "detail"
    )


def explode_archive_days(accepted_df: DataFrame) -> DataFrame:
    """Explode accepted archive responses into one row per day, dropping days with an invalid date."""
    # Use inline_outer: with inline, Spark builds the array twice, first to check that it is not empty.
    return (
        accepted_df.select("*", F.inline_outer("days"))
        .filter(F.isnotnull("date"))
        .drop("days", "bad_date")
    )
