"""Per-city time series analytics: rolling aggregates, gap filling, normals, spells and extremes.

``history`` has one row per city and date, so every window partition is bounded by the number of calendar days.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citylens.model.daily import with_temperature
from citylens.operators.reconcile import top_n_per_key
from citylens.operators.runs import find_consecutive_runs

# Normals index days against a leap year, so that 29 February has its own day of year.
_LEAP_YEAR = 2000
_DAYS_IN_LEAP_YEAR = 366

# Copies of each row held by an analysis's sorts and aggregations. ``get_latest_history`` uses this to size tasks.
ROLLING_COPIES = 6
SPELL_COPIES = 4


def _city_day_window() -> Window:
    return Window.partitionBy("ville").orderBy("day")


def trailing_window(days: int) -> Window:
    """Return a per-city range window over the last ``days`` days, ordered by the ``day`` column."""
    return _city_day_window().rangeBetween(-(days - 1), 0)


def _with_rolling_sum_and_count(
    daily_df: DataFrame, value_col: str, window_days: int
) -> DataFrame:
    """Add ``frame_sum`` and ``frame_count`` of ``value_col`` over ``trailing_window(window_days)``.

    Spark recomputes a sliding frame for every row. To take constant time per row, split the series into blocks
    of ``window_days`` days: each frame is then a prefix of its own block plus a suffix of the previous block.
    Both are running sums, and neither includes a value outside the frame.
    """
    is_carried = F.col("carried")
    duplicated = daily_df.withColumn(
        "carried", F.explode(F.lit([False, True]))
    ).withColumns(
        {
            "block": F.floor(F.col("day") / window_days) + is_carried.cast("int"),
            "place": F.pmod("day", F.lit(window_days)),
        }
    )
    block_window = Window.partitionBy("ville", "block")
    prefix = block_window.orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
    suffix = block_window.orderBy(F.desc("place")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    current_value = F.when(~is_carried, F.col(value_col))
    carried_value = F.when(is_carried, F.col(value_col))
    totals = {
        "frame_sum": F.zeroifnull(F.sum(current_value).over(prefix))
        + F.zeroifnull(F.sum(carried_value).over(suffix)),
        "frame_count": F.count(current_value).over(prefix)
        + F.count(carried_value).over(suffix),
    }
    return (
        duplicated.withColumns(totals)
        .filter(~is_carried)
        .select(*daily_df.columns, *totals)
    )


def rolling_weather(history: DataFrame) -> DataFrame:
    """Compute mean temperature over the last 7 and 365 calendar days, and total precipitation over the last 30."""
    daily_df = with_temperature(history).withColumn("day", F.unix_date("date"))
    short_window_metrics = {
        "temperature_7d": F.avg("temperature").over(trailing_window(7)),
        "precipitation_30d": F.zeroifnull(
            F.sum("precipitation").over(trailing_window(30))
        ),
    }
    return _with_rolling_sum_and_count(
        daily_df.withColumns(short_window_metrics), "temperature", 365
    ).select(
        "ville",
        "date",
        "temperature_7d",
        F.try_divide("frame_sum", "frame_count").alias("temperature_365d"),
        F.col("frame_count").alias("n_365d"),
        "precipitation_30d",
    )


def fill_short_gaps(history: DataFrame, max_gap_days: int = 3) -> DataFrame:
    """Build a continuous daily temperature series per city, linearly interpolating gaps up to ``max_gap_days``.

    Each observation is exploded into the dates up to the next one. ``origin`` is 'observed', 'interpolated'
    or 'missing'.
    """
    city_window = Window.partitionBy("ville").orderBy("date")
    observed = with_temperature(history).filter(F.isnotnull("temperature"))
    exploded = observed.select(
        "ville",
        "date",
        "temperature",
        F.coalesce(
            F.datediff(F.lead("date").over(city_window), "date"), F.lit(1)
        ).alias("span"),
        (F.lead("temperature").over(city_window) - F.col("temperature")).alias("rise"),
    ).withColumn("step", F.explode(F.sequence(F.lit(0), F.col("span") - 1)))

    is_observed = F.col("step") == 0
    is_short_gap = F.col("span") - 1 <= max_gap_days
    interpolated = F.col("temperature") + F.col("rise") * F.col("step") / F.col("span")
    return exploded.select(
        "ville",
        F.date_add("date", "step").alias("date"),
        F.when(is_observed, F.col("temperature"))
        .when(is_short_gap, interpolated)
        .alias("temperature"),
        F.when(is_observed, "observed")
        .when(is_short_gap, "interpolated")
        .otherwise("missing")
        .alias("origin"),
    )


def daily_normals(history: DataFrame, half_width: int = 7) -> DataFrame:
    """Compute normal temperature and rain probability per city and day of year.

    Each normal covers ``half_width`` days on either side, across all years. Rows are pre-aggregated by day
    of year, so only the partial aggregates are exploded across the window.
    """
    year_start = F.make_date(F.lit(_LEAP_YEAR), F.lit(1), F.lit(1))
    day_index = F.datediff(
        F.make_date(F.lit(_LEAP_YEAR), F.month("date"), F.dayofmonth("date")),
        year_start,
    )
    additive_aggs = {
        "n_days": F.count("temperature"),
        "total": F.sum("temperature"),
        "squares": F.sum(F.col("temperature") * F.col("temperature")),
        "n_measured": F.count("precipitation"),
        "n_wet": F.count_if(F.col("precipitation") > 0),
    }
    day_of_year_stats = (
        with_temperature(history)
        .groupBy("ville", day_index.alias("position"))
        .agg(
            *[expr.alias(name) for name, expr in additive_aggs.items()],
            F.min("temperature").alias("lowest"),
            F.max("temperature").alias("highest"),
        )
    )
    window_stats = (
        day_of_year_stats.withColumn(
            "shift", F.explode(F.lit(list(range(-half_width, half_width + 1))))
        )
        .groupBy(
            "ville",
            F.pmod(F.col("position") + F.col("shift"), F.lit(_DAYS_IN_LEAP_YEAR)).alias(
                "centre"
            ),
        )
        .agg(
            *[F.sum(name).alias(name) for name in additive_aggs],
            (F.max("highest") - F.min("lowest")).alias("span"),
        )
    )

    n_days = F.col("n_days")
    centre_date = F.date_add(year_start, "centre")
    # No deviation from the mean exceeds the range (``span``), which caps rounding error for nearly equal values.
    sum_squared_deviations = F.expr(
        "least(squares - total * total / n_days, n_days * span * span)"
    )
    return window_stats.filter(n_days > 0).select(
        "ville",
        F.month(centre_date).alias("mois"),
        F.dayofmonth(centre_date).alias("jour"),
        n_days,
        (F.col("total") / n_days).alias("temperature_normal"),
        F.sqrt(
            F.try_divide(F.greatest(sum_squared_deviations, F.lit(0.0)), n_days - 1)
        ).alias("temperature_std"),
        F.try_divide("n_wet", "n_measured").alias("rain_chance"),
    )


def heat_waves(
    history: DataFrame, percentile: float = 0.9, min_days: int = 3
) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive days with ``temp_max`` above the city's ``percentile``."""
    threshold = F.expr(
        f"percentile_disc({float(percentile)}) WITHIN GROUP (ORDER BY temp_max)"
    )
    hot_days = history.withColumn(
        "threshold", threshold.over(Window.partitionBy("ville"))
    ).filter(F.col("temp_max") > F.col("threshold"))
    runs = find_consecutive_runs(
        hot_days,
        ["ville"],
        F.max("threshold").alias("threshold"),
        F.max("temp_max").alias("peak"),
    )
    return runs.filter(F.col("n_days") >= min_days)


def wet_and_dry_spells(history: DataFrame) -> DataFrame:
    """Count spells and find the longest per city, year and kind ('wet' or 'dry'), breaking ties by earliest start."""
    group_keys = ["ville", "annee", "kind"]
    daily_df = history.filter(F.isnotnull("precipitation")).withColumns(
        {
            "annee": F.year("date"),
            "kind": F.when(F.col("precipitation") > 0, "wet").otherwise("dry"),
        }
    )
    longest_then_earliest = F.col("n_days") * (_DAYS_IN_LEAP_YEAR + 1) - F.dayofyear(
        "start_date"
    )
    return (
        find_consecutive_runs(daily_df, group_keys)
        .groupBy(group_keys)
        .agg(
            F.count("*").alias("n_spells"),
            F.max("n_days").alias("longest_days"),
            F.max_by("start_date", longest_then_earliest).alias("longest_start"),
        )
    )


def hottest_days(history: DataFrame, n: int = 3) -> DataFrame:
    """Return the ``n`` hottest days per city and year, with their excess over that year's mean ``temp_max``."""
    group_keys = ["ville", "annee"]
    daily_df = (
        history.filter(F.isnotnull("temp_max"))
        .withColumn("annee", F.year("date"))
        .withColumn(
            "excess",
            F.col("temp_max") - F.avg("temp_max").over(Window.partitionBy(group_keys)),
        )
    )
    hottest_days = top_n_per_key(daily_df, group_keys, [F.desc("temp_max"), "date"], n)
    return hottest_days.select(*group_keys, "rank", "date", "temp_max", "excess")
