"""All credentials in these tests are fake."""

import random
import re

from citylens.llm.secret_scan import (
    CREDENTIAL_PATTERNS,
    SCOPE_DELIMITER_PATTERN,
    SECRET,
    WEAK_PATTERNS,
    find_secrets,
    redact_secrets,
)
from tests.llm.corpus import (
    make_documents_df,
    collect_sorted_rows,
    uses_python_udf,
    with_edge_case_rows,
)

FAKE_ACCESS_KEY_ID = "AKIA" + "EXAMPLE0" * 2
FAKE_OPAQUE_TOKEN = "Made0Up1" * 5

REFERENCE_STRONG_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def brute_force_spans(text, max_distance):
    strong_spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_STRONG_RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    weak_spans = [
        (rule.kind, *match.span())
        for rule in WEAK_PATTERNS
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if re.search(rule.accept, match[0])
    ]
    is_secret = {rule.kind: rule.role == SECRET for rule in CREDENTIAL_PATTERNS}
    scope_boundaries = [
        match.start() for match in re.finditer(SCOPE_DELIMITER_PATTERN, text)
    ]

    def are_linked(left, right):
        crosses_scope = any(
            min(left[1], right[1]) < position < max(left[1], right[1])
            for position in scope_boundaries
        )
        within_distance = (
            right[1] <= left[2] + max_distance and left[1] <= right[2] + max_distance
        )
        return (
            is_secret[left[0]] != is_secret[right[0]]
            and within_distance
            and not crosses_scope
        )

    reported_spans = strong_spans + [
        span
        for span in weak_spans
        if any(are_linked(span, other) for other in strong_spans + weak_spans)
    ]
    return sorted(reported_spans, key=lambda span: span[1])


def test_interval_join_matches_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        FAKE_ACCESS_KEY_ID,
        FAKE_OPAQUE_TOKEN,
        "user=ann",
        "pwd: abc",
        "Token = 'abcdef'",
        "api_key=",
        "secret=abc",
        "0a" * 7,
    ]
    fragments += [
        "host=db",
        "ftp://a:b@c.example",
        "\n",
        "\n\n",
        "\n[next]\n",
        "😀" * 15,
        "é" * 7,
        *[" "] * 12,
    ]
    rows = with_edge_case_rows(
        "".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(500)
    )
    rows += [
        (9_000, f"user=ann {FAKE_OPAQUE_TOKEN} " * 100),
        (9_001, "f" * 300_000),
        (9_002, "token='abcde'"),
    ]
    result_df = find_secrets(
        make_documents_df(spark, rows, "spans", "key", "scope", "span"), reach=20
    )
    assert not uses_python_udf(result_df) and result_df.columns == [
        "doc_id",
        "text",
        "spans",
        "key",
        "scope",
        "span",
    ]
    actual = [
        (row.doc_id, [(span.kind, span.start, span.end) for span in row.spans])
        for row in result_df.collect()
    ]
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        (doc_id, brute_force_spans(text or "", 20)) for doc_id, text in rows
    )
    assert {span[0] for _, spans in actual for span in spans} == {
        rule.kind for rule in CREDENTIAL_PATTERNS
    }


def test_weak_candidates_require_complementary_match_in_same_scope(spark):
    unchanged_texts = [
        None,
        FAKE_OPAQUE_TOKEN,
        "user=ann host=db.example",
        f"user=ann\n\n{FAKE_OPAQUE_TOKEN}",
        f"user=ann{' ' * 201}{FAKE_OPAQUE_TOKEN}",
    ]
    expected = {text: text for text in unchanged_texts} | {
        f"{FAKE_ACCESS_KEY_ID}\n{FAKE_OPAQUE_TOKEN}": "[ACCESS]\n[OPAQUE]",
        f"{FAKE_ACCESS_KEY_ID}\n[other]\n{FAKE_OPAQUE_TOKEN}": f"[ACCESS]\n[other]\n{FAKE_OPAQUE_TOKEN}",
        f"user=ann{' ' * 200}{FAKE_OPAQUE_TOKEN}": f"[ACCOUNT]{' ' * 200}[OPAQUE]",
        "é postgres://ann:pw@db.example:5432/shop": "é [ENDPOINT]/shop",
        "login: ann, password: a!b": "[ACCOUNT], [PASSWORD]",
        f'token = "{"0f" * 20}" 😀': '[ASSIGN]" 😀',
        "pin=123 uid=ann " * 5_000: "[PASSWORD] [ACCOUNT] " * 5_000,
    }
    redacted_df = redact_secrets(make_documents_df(spark, list(enumerate(expected))))
    assert dict(redacted_df.collect()) == dict(enumerate(expected.values()))


def test_empty_table(spark):
    assert find_secrets(make_documents_df(spark, [])).collect() == []
