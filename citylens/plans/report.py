"""Build the climate report's rankings and profiles from a published star schema."""

import functools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citylens.analytics import profiles, rankings
from citylens.model.daily import FROM_SNAPSHOT
from citylens.operators.numbering import RANK_DECIMALS
from citylens.operators.reconcile import top_n_per_key
from citylens.operators.skew import join_lookup
from citylens.schemas import DAILY_MEASURES
from citylens.session import run_concurrently, materialise
from citylens.sources.warehouse import Version
from citylens.tables import DIM_CITY, DIM_DATE, FACT

# Sort key multipliers that put the lowest or highest value first in an ascending sort.
_LOWEST, _HIGHEST = 1, -1


@dataclass(frozen=True)
class ClimateReport:
    """Climate report tables. Each has one row per city, except ``annual``, which has one per city and year."""

    stability: DataFrame
    annual: DataFrame
    heat: DataFrame
    trend: DataFrame
    profile: DataFrame

    def overview(self) -> DataFrame:
        """Return each city's stability, heat and trend metrics with their ranks, plus its z-scores."""
        return (
            self.stability.selectExpr(
                "ville", "temperature_std", "rank AS stability_rank"
            )
            .join(self.heat.selectExpr("ville", "heat", "rank AS heat_rank"), "ville")
            .join(
                self.trend.selectExpr("ville", "trend", "rank AS trend_rank"), "ville"
            )
            .join(self.profile.select("ville", *profiles.Z_SCORE_COLUMNS), "ville")
        )

    def conclusions(self, n_cities: int = 3) -> DataFrame:
        """Return the top ``n_cities`` per report question, with their rank (``place``) and metric ``value``."""
        annual_stats = rankings.summarise_annual_means(self.annual)
        ranking_specs = {
            "fastest warming": (self.trend, "trend", _HIGHEST),
            "steadiest years": (annual_stats, "annual_std", _LOWEST),
            "most stable": (self.stability, "temperature_std", _LOWEST),
            "warmest": (self.heat, "heat", _HIGHEST),
            "widest daily range": (self.stability, "amplitude_mean", _HIGHEST),
            "most distinctive": (
                profiles.compute_distinctiveness(self.profile),
                "distance",
                _HIGHEST,
            ),
        }
        candidate_dfs = [
            df.filter(F.isnotnull(metric)).select(
                F.lit(question).alias("question"),
                "ville",
                F.col(metric).alias("value"),
                (sort_sign * F.round(metric, RANK_DECIMALS)).alias("standing"),
            )
            for question, (df, metric, sort_sign) in ranking_specs.items()
        ]
        all_candidates = functools.reduce(DataFrame.union, candidate_dfs)
        top_cities = top_n_per_key(
            all_candidates, ["question"], ["standing", "ville"], n_cities, "place"
        )
        return top_cities.select("question", "place", "ville", "value")


def build_report_from_summaries(summaries: DataFrame) -> ClimateReport:
    """Build all report tables from the output of ``rankings.rollup_city_years``."""
    summaries = materialise(summaries)
    city_summary = summaries.filter(F.isnull("annee"))
    annual = summaries.filter(F.isnotnull("annee")).drop("trend")
    stability, heat, trend, profile = run_concurrently(
        summaries.sparkSession,
        lambda: rankings.rank_by_stability(city_summary),
        lambda: rankings.rank_by_temperature(annual),
        lambda: rankings.rank_by_warming_trend(city_summary),
        lambda: profiles.climate_profile(city_summary),
    )
    return ClimateReport(stability, annual, heat, trend, profile)


def _row_counts() -> dict[str, Column]:
    """Return count aggregates. ``n_rows`` counts each fact row once, even if its date dimension key is missing or duplicated."""
    is_first = F.isnull("copy") | (F.col("copy") == 1)
    return {
        "is_total": F.grouping("annee") == 1,
        "n_dated": F.count("date"),
        "n_rows": F.count_if(is_first),
        "n_snapshot_rows": F.count_if(
            is_first & (F.col("source_type") == FROM_SNAPSHOT)
        ),
    }


def summarise_fact(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Roll up the fact table by city key and year, with ``n_rows`` and ``n_snapshot_rows``.

    ``is_total`` flags each city's total row. Rows with no matching date are counted, but their measures are excluded.
    """
    row_number = F.row_number().over(Window.partitionBy("date_id").orderBy("date"))
    joined = join_lookup(
        fact,
        dim_date.select("date_id", "date").dropna().withColumn("copy", row_number),
        ["date_id"],
        "left",
    )
    masked_measures = {
        name: F.when(F.isnotnull("date"), F.col(name)) for name in DAILY_MEASURES
    }
    count_exprs = [expr.alias(name) for name, expr in _row_counts().items()]
    return rankings.rollup_city_years(
        joined.withColumns(masked_measures), "ville_id", count_exprs
    )


def build_star_report(
    fact: DataFrame,
    dim_city: DataFrame,
    dim_date: DataFrame,
    summaries: DataFrame | None = None,
) -> ClimateReport:
    """Build the report from a fact table and its dimensions, excluding rows with no matching city or date.

    City names are joined after aggregating by city key, so the fact table is scanned once and its raw rows
    are never shuffled. Pass the output of ``summarise_fact`` as ``summaries`` to skip that scan.
    """
    if summaries is None:
        summaries = summarise_fact(fact, dim_date)
    dated_summaries = summaries.filter("n_dated > 0").drop(*_row_counts())
    return build_report_from_summaries(
        dim_city.select("ville_id", "ville")
        .join(dated_summaries, "ville_id")
        .drop("ville_id")
    )


def climate_report(version: Version) -> ClimateReport:
    """Build the climate report from a published star schema."""
    return build_star_report(*map(version.read, (FACT, DIM_CITY, DIM_DATE)))
