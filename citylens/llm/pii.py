"""PII detection: regexes find candidate spans, validators check them, and context keywords adjust their scores.

Detection is a single projection of built-in functions, with no shuffle. The patterns use possessive quantifiers
and lookbehinds, so that Java matches them in linear time and constant stack space on runs of any length.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylens.llm.spans import Slicer, find_matches, let, redact, with_slicer

CONTEXT_BEFORE = 48
CONTEXT_AFTER = 24
CONTEXT_WEIGHT = 0.3

_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"

# Country codes by IBAN length (ISO 13616).
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _iban_pattern() -> str:
    """Build the IBAN regex. Known countries match their exact length, which excludes a trailing word or amount."""
    country_patterns = (
        rf"(?<=(?:{'|'.join(countries.split())})..)(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_LENGTHS.items()
    )
    fallback_pattern = r"(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
    return rf"[A-Z](?<![A-Za-z0-9]{{2}})[A-Z][0-9]{{2}}(?:{'|'.join(country_patterns)}|{fallback_pattern})(?![A-Za-z0-9])"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Validate the Luhn checksum: with every second digit from the right doubled, the digit sum is 0 mod 10."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0


def passes_mod_97(code: Column) -> Column:
    """Validate the IBAN checksum (ISO 7064).

    With the first four characters moved to the end and A-Z mapped to 10-35, the remainder mod 97 must be 1.
    """

    def update_remainder(remainder: Column, character: Column) -> Column:
        code_point = F.ascii(character)
        with_letter = remainder * 100 + code_point - ord("A") + 10
        return (
            F.when(code_point >= ord("A"), with_letter).otherwise(
                remainder * 10 + code_point - ord("0")
            )
            % 97
        )

    return (
        F.aggregate(
            F.split(F.regexp_replace(code, "^(.{4})(.*)$", "$2$1"), ""),
            F.lit(0),
            update_remainder,
        )
        == 1
    )


def _is_card(value: Column) -> Column:
    return let(
        _extract_digits(value),
        lambda digits: F.when(F.length(digits).between(12, 19), passes_luhn(digits)),
    )


def _is_iban(value: Column) -> Column:
    return let(
        F.replace(value, F.lit(" ")),
        lambda code: F.length(code).between(15, 34) & passes_mod_97(code),
    )


def _is_ipv6(value: Column) -> Column:
    n_groups = F.regexp_count(value, F.lit("[0-9A-Fa-f]+"))
    n_double_colons = F.regexp_count(value, F.lit("(?=::)"))
    has_valid_groups = ((n_double_colons == 0) & (n_groups == 8)) | (
        (n_double_colons == 1) & n_groups.between(3, 7)
    )
    return has_valid_groups & ~value.rlike("^:[^:]|[^:]:$")


@dataclass(frozen=True)
class Recogniser:
    """A detection rule for one PII type.

    A match of ``pattern`` that passes the ``confirm`` validator gets the base ``score``. A nearby ``supporting``
    keyword adds ``CONTEXT_WEIGHT``, and an ``opposing`` keyword subtracts it. For ``hint``, see
    ``find_matches``.
    """

    kind: str
    pattern: str
    score: float
    confirm: Callable[[Column], Column] = F.isnotnull
    supporting: Sequence[str] = ()
    opposing: Sequence[str] = ()
    hint: str = ""


_PHONE_WORDS = (
    "phone",
    "telephone",
    "tel",
    "call",
    "mobile",
    "fax",
    "téléphone",
    "telefon",
    "teléfono",
)
_PRODUCT_WORDS = ("order", "invoice", "serial", "tracking", "isbn", "sku")

# PII types identifiable by format alone: context never lowers their score below the default threshold.
HIGH_CONFIDENCE_RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        supporting=("email", "mail", "contact", "courriel", "correo"),
        opposing=("git", "ssh"),
        hint="@",
    ),
    Recogniser(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        0.8,
        lambda value: value.rlike(rf"^(?:{_OCTET}\.){{3}}{_OCTET}$"),
        supporting=("ip", "address", "host", "client", "adresse"),
        opposing=("version", "release", "build", "section"),
    ),
    Recogniser(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.8,
        _is_card,
        supporting=(
            "card",
            "credit",
            "debit",
            "visa",
            "mastercard",
            "carte",
            "karte",
            "tarjeta",
        ),
        opposing=_PRODUCT_WORDS,
    ),
    Recogniser(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.8,
        lambda value: F.length(_extract_digits(value)).between(9, 15),
        supporting=_PHONE_WORDS,
    ),
)

# PII types that context keywords can confirm or rule out.
CONTEXTUAL_RECOGNISERS = (
    Recogniser(
        "iban",
        _iban_pattern(),
        0.7,
        _is_iban,
        supporting=("iban", "account", "bank", "compte", "konto", "cuenta"),
        opposing=("serial", "tracking", "sku"),
    ),
    Recogniser(
        "ipv6",
        r"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{0,4}+:){2,8}+[0-9A-Fa-f]{0,4}+(?![0-9A-Za-z:])",
        0.6,
        _is_ipv6,
        supporting=("ip", "ipv6", "address", "host", "client"),
        opposing=("fingerprint", "checksum"),
        hint=":",
    ),
    Recogniser(
        "ssn",
        r"[0-9](?<![0-9-]{2})[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        0.3,
        lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000$"),
        supporting=("ssn", "social security", "taxpayer"),
        opposing=_PRODUCT_WORDS,
    ),
    Recogniser(
        "local_phone",
        r"(?=[(0-9])(?<![0-9+.-]|[0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])",
        0.3,
        supporting=_PHONE_WORDS,
        opposing=_PRODUCT_WORDS,
        hint="[0-9]",
    ),
)

RECOGNISERS = HIGH_CONFIDENCE_RECOGNISERS + CONTEXTUAL_RECOGNISERS


def _with_context(
    text: Column, matches: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(match, context)`` to each match. The context is the surrounding text, including other matches.

    The context has one extra character at each end to distinguish whole words from truncated ones.
    """
    n_before = CONTEXT_BEFORE + 1
    n_after = CONTEXT_AFTER + 1

    def transform_matches(slice_text: Slicer) -> Column:
        def transform_match(match: Column) -> Column:
            start = match["start"] + n_before
            end = match["end"] + n_before
            surrounding_text = F.concat_ws(
                " ", slice_text(start - n_before, start), slice_text(end, end + n_after)
            )
            return let(surrounding_text, lambda context: func(match, context))

        return F.transform(matches, transform_match)

    padded = F.concat(F.lit(" " * n_before), text, F.lit(" "))
    return F.when(
        F.size(matches) > 0, with_slicer(padded, transform_matches)
    ).otherwise(F.array())


def _keyword_indicator(context: Column, keywords: Sequence[str]) -> Column:
    """Return 1 if the context contains any of ``keywords``, otherwise 0."""
    if not keywords:
        return F.lit(0)
    return context.rlike(rf"(?iu)\P{{L}}(?:{'|'.join(keywords)})\P{{L}}").cast("int")


def _scored_spans(text: Column, recogniser: Recogniser, precedence: int) -> Column:
    def score_match(match: Column, context: Column) -> Column:
        evidence = _keyword_indicator(
            context, recogniser.supporting
        ) - _keyword_indicator(context, recogniser.opposing)
        score = F.least(
            F.round(recogniser.score + CONTEXT_WEIGHT * evidence, 6), F.lit(1.0)
        )
        return F.struct(
            match["start"].alias("start"),
            F.lit(precedence).alias("precedence"),
            match["end"].alias("end"),
            F.lit(recogniser.kind).alias("kind"),
            score.alias("score"),
        )

    candidates = find_matches(text, recogniser.pattern, recogniser.hint)
    valid_matches = F.filter(
        candidates, lambda match: recogniser.confirm(match["value"])
    )
    return let(valid_matches, lambda matches: _with_context(text, matches, score_match))


def pii_spans(
    text: Column,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    threshold: float = 0.5,
) -> Column:
    """Return the spans scoring at least ``threshold``, sorted by start offset and then by ``recognisers`` order."""
    spans = F.concat(
        *(
            _scored_spans(text, recogniser, index)
            for index, recogniser in enumerate(recognisers)
        )
    )
    return F.sort_array(F.filter(spans, lambda span: span["score"] >= threshold))


def find_pii(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``spans`` (``start``, ``precedence``, ``end``, ``kind``, ``score``) for the PII detected in ``text``.

    Spans of different types may overlap. A match that fails validation is dropped, and its substrings are not
    retried. Null and empty texts have no spans, and text is never truncated. Rows are processed independently,
    so duplicate rows and rows with a null id each get a result, and empty input produces empty output.
    An existing ``spans`` column is replaced.
    """
    return docs.withColumn("spans", pii_spans(F.col("text"), recognisers, threshold))


def redact_pii(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    threshold: float = 0.5,
) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``[EMAIL]``. Null text stays null."""
    text = F.col("text")
    return docs.withColumn(
        "text",
        let(pii_spans(text, recognisers, threshold), lambda spans: redact(text, spans)),
    )
