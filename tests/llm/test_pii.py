"""All addresses and numbers in these tests are synthetic or published examples."""

import random
import re

from citylens.llm.pii import (
    HIGH_CONFIDENCE_RECOGNISERS,
    CONTEXT_AFTER,
    CONTEXT_BEFORE,
    find_pii,
    redact_pii,
)
from tests.llm.corpus import (
    make_documents_df,
    collect_sorted_rows,
    uses_python_udf,
    with_edge_case_rows,
)


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def passes_luhn_check(digits):
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 12 <= len(extract_digits(match)) <= 19
        and passes_luhn_check(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def plain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_spans_by_text(spark, texts, **options):
    rows = find_pii(
        make_documents_df(spark, list(enumerate(texts))), **options
    ).collect()
    return {
        row.text: [
            (span.kind, row.text[span.start : span.end], span.score)
            for span in row.spans
        ]
        for row in rows
    }


def test_high_confidence_recognisers_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [*"  ..--@+_()\né😀", "a", "b.c", "x@y.z", "1", "007", "255", "256"]
    fragments += ["1.2.3.4", "4111 1111 1111 1111", "+1 555"]
    rows = with_edge_case_rows(
        "".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(800)
    )
    result_df = find_pii(
        make_documents_df(spark, rows, "spans", "start", "x"),
        HIGH_CONFIDENCE_RECOGNISERS,
    )
    assert not uses_python_udf(result_df) and result_df.columns == [
        "doc_id",
        "text",
        "spans",
        "start",
        "x",
    ]
    actual = [
        (row.doc_id, [(span.kind, span.start, span.end) for span in row.spans])
        for row in result_df.collect()
    ]
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        (doc_id, plain_spans(text)) for doc_id, text in rows
    )
    assert {span[0] for _, spans in actual for span in spans} == set(REFERENCE_RULES)


def test_checksums_validate_matches_and_context_adjusts_scores(spark):
    expected = {
        "to GB82 WEST 1234 5698 7654 32.": [
            ("iban", "GB82 WEST 1234 5698 7654 32", 0.7)
        ],
        "IBAN: DE89370400440532013000": [("iban", "DE89370400440532013000", 1.0)],
        "IBAN: DE88370400440532013000": [],
        "serial DE89370400440532013000": [],
        "my SSN is 123-45-6789": [("ssn", "123-45-6789", 0.6)],
        "my SSN is 666-45-6789": [],
        "part 123-45-6789": [],
        "SSN" + " " * 60 + "123-45-6789": [],
        "(212) 555-0100 (mobile)": [("local_phone", "(212) 555-0100", 0.6)],
        "hotel 212-555-0100": [],
        "from 2001:db8::8a2e:370:7334 at 12:30:45": [
            ("ipv6", "2001:db8::8a2e:370:7334", 0.6)
        ],
        "version 1.2.3.4": [("ip", "1.2.3.4", 0.5)],
        "Visa 4111-1111-1111-1111": [("card", "4111-1111-1111-1111", 1.0)],
        "Visa 4111-1111-1111-1112": [],
    }
    assert detect_spans_by_text(spark, expected) == expected


def test_iban_span_ends_at_country_specific_length(spark):
    ibans = [
        "BE68 5390 0754 7034",
        "ES91 2100 0418 4502 0005 1332",
        "DE89370400440532013000",
        "NO93 8601 1117 947",
    ]
    ibans += [
        "AT611904300234573201",
        "SC18 SSCB 1101 0000 0000 0000 1497 USD",
        "FR14 2004 1010 0505 0001 3M02 606",
    ]
    expected = {
        f"{iban}{suffix}": [iban]
        for iban in ibans
        for suffix in ("", " BIC ABCDEFGH", " 2500 EUR")
    }
    expected[" ".join(ibans)] = ibans
    spans_by_text = detect_spans_by_text(spark, expected)
    assert {
        text: [value for kind, value, _ in spans if kind == "iban"]
        for text, spans in spans_by_text.items()
    } == expected


def test_context_window_extends_past_other_matches_and_requires_whole_words(spark):
    first = ("local_phone", "212-555-0100", 0.6)
    second = ("local_phone", "212-555-0101", 0.6)
    expected = {
        "😀 call 212-555-0100 or 212-555-0101": [first, second],
        "212-555-0100, 212-555-0101 (fax)": [first, second],
        "tel".ljust(CONTEXT_BEFORE) + "212-555-0100": [first],
        "tel".ljust(CONTEXT_BEFORE + 1) + "212-555-0100": [],
        "hotel".ljust(CONTEXT_BEFORE + 2) + "212-555-0100": [],
        "212-555-0100" + "tel".rjust(CONTEXT_AFTER): [first],
        "212-555-0100" + "tel".rjust(CONTEXT_AFTER + 1): [],
        "212-555-0100" + "telescope".rjust(CONTEXT_AFTER + 6): [],
    }
    assert detect_spans_by_text(spark, expected) == expected


def test_handles_long_texts_and_many_matches(spark):
    texts = [
        "a" * 300_000,
        "1" * 300_000,
        "1 " * 150_000,
        "a@b" + ".c" * 150_000,
        "😀 a@b.c " * 20_000,
    ]
    spans_by_text = detect_spans_by_text(spark, texts)
    assert [len(spans_by_text[text]) for text in texts] == [0, 0, 0, 1, 20_000]
    assert set(spans_by_text[texts[-1]]) == {("email", "a@b.c", 0.9)}


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    rows = [(0, "😀 a@b.c\ufeff, x1.2.3.4y@d.e é"), (1, None), (2, ""), (3, "1.2.3.4")]
    expected = [(0, "😀 [EMAIL]\ufeff, [EMAIL] é"), (1, None), (2, ""), (3, "[IP]")]
    assert (
        collect_sorted_rows(
            redact_pii(make_documents_df(spark, rows), HIGH_CONFIDENCE_RECOGNISERS)
        )
        == expected
    )


def test_empty_table(spark):
    assert (
        find_pii(make_documents_df(spark, []), HIGH_CONFIDENCE_RECOGNISERS).collect()
        == []
    )
