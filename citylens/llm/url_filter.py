"""URL filtering by rules and, where none fits, by the ratio of two character language models.

Accepted and rejected URLs each train a variable-order Markov model with Witten-Bell smoothing:

    P(c | h) = (count(h c) + types(h) P(c | h')) / (count(h) + types(h))

where h' is h without its oldest character. So P(c | h) is P(c | h') times a factor of the context h and a
factor of the n-gram h c, and both are 1 if it was never seen. A URL's log-likelihood ratio is therefore a
sum of weights of its substrings: one join, whatever the order. Characters are UTF-8 bytes. Only built-in
functions are used.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citylens.llm.frames import temp_column_name, text_or_empty, with_struct_fields
from citylens.llm.spans import let
from citylens.operators.skew import join_lookup, join_materialised_lookup
from citylens.session import materialise

ALLOW, BLOCK = "allow", "block"

# Two bytes that UTF-8 never uses mark the ends of a URL.
START, END = b"\xfe", b"\xff"
ALPHABET_SIZE = 256

# One labelled URL in so many is kept out of the counts, to calibrate on.
CALIBRATION_FOLDS = 5

_VARIANCE_FLOOR = 1e-4


@dataclass(frozen=True)
class Rule:
    """Gives ``verdict`` to the URLs on ``host`` or a subdomain whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Substring ``weights``, a weight that every character adds, and the logistic curve from ratio to risk."""

    weights: DataFrame
    character_weight: float
    order: int
    slope: float = 1.0
    intercept: float = 0.0


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``host`` and ``path`` of ``url``, and ``rule`` and ``verdict`` of the longest rule that fits, or nulls.

    Of equally long rules the first wins. Host and path are empty for a null URL or one without ``://``.
    """
    host, path = (
        F.regexp_extract(text_or_empty("url"), r"://([^/?#]*+)([^?#]*+)", group)
        for group in (1, 2)
    )
    folded = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed = pages.withColumns({"host": folded, "path": path})

    def outcome(rule: Rule) -> Column:
        on_host = (F.col("host") == rule.host) | F.col("host").endswith(f".{rule.host}")
        named = F.struct(
            F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
        )
        return F.when(on_host & F.col("path").startswith(rule.path), named)

    longest_first = sorted(rules, key=lambda rule: -len(rule.name))
    no_rule = F.lit(None).cast("struct<rule: string, verdict: string>")
    return with_struct_fields(parsed, F.coalesce(*map(outcome, longest_first), no_rule))


def _explode_ngrams(order: int) -> Column:
    """One row for each substring of up to ``order + 1`` characters of the marked ``url``."""

    def all_of(marked: Column) -> Column:
        def ending_at(last: Column) -> Column:
            sizes = F.sequence(F.lit(1), F.least(last, F.lit(order + 1)))
            return F.transform(
                sizes, lambda size: F.substring(marked, last - size + 1, size)
            )

        return F.flatten(F.transform(F.sequence(F.lit(1), F.length(marked)), ending_at))

    return F.explode(
        let(F.concat(F.lit(START), F.col("url").cast("binary"), F.lit(END)), all_of)
    ).alias("gram")


def _smoothed_counts(examples: DataFrame, order: int) -> DataFrame:
    """Per class and n-gram, the two terms of P(c | h) = ``own`` + ``escape`` * P(c | h')."""
    grams = examples.select("rejected", _explode_ngrams(order)).filter(
        F.col("gram") != F.lit(START)
    )
    counts = grams.groupBy("rejected", "gram").count()
    # A context has at most one row per letter of the alphabet.
    followers = Window.partitionBy("rejected", "context")
    types = F.count("*").over(followers)
    mass = F.sum("count").over(followers) + types
    with_context = counts.withColumn(
        "context", F.substring("gram", 1, F.length("gram") - 1)
    )
    return with_context.withColumns(
        {"own": F.col("count") / mass, "escape": types / mass}
    )


def fit_likelihood_ratio(examples: DataFrame, order: int) -> UrlModel:
    """The uncalibrated model of rows with a non-null ``url`` and a boolean ``rejected``."""
    counts = materialise(_smoothed_counts(examples, order))
    size = F.length("gram")
    suffixes = F.transform(
        F.sequence(F.lit(1), size), lambda length: F.substring("gram", -length, length)
    )
    terms = counts.select(
        "rejected",
        F.col("gram").alias("suffix"),
        F.struct(size, "own", "escape").alias("term"),
    )
    links = counts.select("rejected", "gram", F.explode(suffixes).alias("suffix"))
    chains = (
        join_materialised_lookup(links, terms, ["rejected", "suffix"])
        .groupBy("rejected", "gram")
        .agg(F.sort_array(F.collect_list("term")).alias("chain"))
    )
    uniform = F.lit(1 / ALPHABET_SIZE)
    last = F.element_at("chain", -1)
    shorter = F.aggregate(
        F.slice("chain", 1, size - 1),
        uniform,
        lambda p, term: term["own"] + term["escape"] * p,
    )
    sign = F.when(F.col("rejected"), 1.0).otherwise(-1.0)
    as_gram = chains.select(
        "gram",
        (sign * F.log1p(last["own"] / (last["escape"] * shorter))).alias("weight"),
    )
    as_context = (
        counts.select("rejected", "context", "escape")
        .distinct()
        .select("context", sign * F.log("escape"))
    )
    weights = materialise(
        as_gram.union(as_context).groupBy("gram").agg(F.sum("weight").alias("weight"))
    )
    return UrlModel(
        weights, weights.filter(size == 0).agg(F.sum("weight")).first()[0] or 0.0, order
    )


def _url_key() -> Column:
    return F.unhex(F.md5(text_or_empty("url")))


def score_urls(pages: DataFrame, model: UrlModel) -> DataFrame:
    """Add ``ratio``, ln P(url | rejected) - ln P(url | accepted) per character and end, and its calibrated ``risk``.

    Each distinct URL is scored once; null counts as empty.
    """
    key = temp_column_name()
    found = temp_column_name()
    urls = pages.select(text_or_empty("url").alias("url")).distinct()
    keyed = urls.select(
        "url", _url_key().alias(key), (F.octet_length("url") + 1).alias("steps")
    )
    weighted = join_materialised_lookup(
        keyed.select(key, "steps", _explode_ngrams(model.order)),
        model.weights,
        ["gram"],
        "left",
    )
    # Rounding keeps the order of a sum from changing a verdict.
    ratio = F.round(
        F.coalesce(F.sum("weight"), F.lit(0.0)) / F.max("steps")
        + model.character_weight,
        9,
    )
    scored = join_lookup(
        pages.withColumn(key, _url_key()),
        weighted.groupBy(key).agg(ratio.alias(found)),
        [key],
    )
    risk = 1 / (1 + F.exp(-(model.slope * F.col(found) + model.intercept)))
    return scored.withColumns({"ratio": F.col(found), "risk": risk}).drop(key, found)


def train_url_model(labelled: DataFrame, order: int = 3) -> UrlModel:
    """Fit and calibrate on all distinct pairs of ``url`` and ``verdict``; rows without either are left out.

    Calibration fits one normal distribution per class, with a common variance, to the ratios of held-out
    URLs. The risk is the posterior of rejection. If a class has no held-out URL, or the ratios point the
    wrong way, the model has shown no skill, and the risk is 0.5 for every URL.
    """
    examples = (
        labelled.select("url", (F.col("verdict") == BLOCK).alias("rejected"))
        .dropna()
        .distinct()
    )
    examples = materialise(examples)
    held_out = F.pmod(F.xxhash64("url"), F.lit(CALIBRATION_FOLDS)) == 0
    model = fit_likelihood_ratio(examples.filter(~held_out), order)
    moments = [
        F.count("*").alias("n"),
        F.avg("ratio").alias("mean"),
        F.var_pop("ratio").alias("variance"),
    ]
    classes = sorted(
        score_urls(examples.filter(held_out), model)
        .groupBy("rejected")
        .agg(*moments)
        .collect()
    )
    if len(classes) < 2 or classes[1].mean <= classes[0].mean:
        return replace(model, slope=0.0)
    accepted, rejected = classes
    variance = (accepted.n * accepted.variance + rejected.n * rejected.variance) / (
        accepted.n + rejected.n
    )
    slope = (rejected.mean - accepted.mean) / max(variance, _VARIANCE_FLOOR)
    intercept = (
        math.log(rejected.n / accepted.n) - slope * (rejected.mean + accepted.mean) / 2
    )
    return replace(model, slope=slope, intercept=intercept)


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel | None = None,
    max_risk: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``ratio`` and ``risk`` for each ``url``.

    The verdict is that of the longest fitting rule; without one, a risk above ``max_risk`` blocks. Unless a
    ``model`` is given, it is learnt from the URLs that the rules decide. A null URL is judged as the empty
    one, and URLs of any length are read whole. The result depends on the URL alone, so repeated rows and
    rows without an id each get theirs, but a repeated URL teaches the model once. An empty table stays
    empty. Input columns with the names of the results are replaced.
    """
    ruled = apply_rules(pages, rules)
    scored = score_urls(ruled, model or train_url_model(ruled))
    return scored.withColumn(
        "verdict",
        F.coalesce("verdict", F.when(F.col("risk") > max_risk, BLOCK).otherwise(ALLOW)),
    )
