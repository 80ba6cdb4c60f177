import collections
import math

import pytest

from citylens.llm.queries import URL_RULES
from citylens.llm.url_filter import (
    ALPHABET_SIZE,
    END,
    START,
    Rule,
    apply_rules,
    filter_urls,
    fit_likelihood_ratio,
    score_urls,
)
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    uses_python_udf,
    with_edge_case_rows,
)


def make_pages_df(spark, rows, *conflicting_columns):
    return make_documents_df(
        spark, rows, *conflicting_columns, names=("page_id", "url")
    )


def witten_bell_score(training_urls, url, order):
    def iter_byte_contexts(text):
        padded = START + text.encode() + END
        for position in range(1, len(padded)):
            yield padded[position], [
                padded[position - size : position]
                for size in range(min(position, order) + 1)
            ]

    counts_by_context = collections.defaultdict(collections.Counter)
    log_likelihood = 0
    for byte, contexts in (
        pair for text in training_urls for pair in iter_byte_contexts(text)
    ):
        for context in contexts:
            counts_by_context[context][byte] += 1
    for byte, contexts in iter_byte_contexts(url):
        probability = 1 / ALPHABET_SIZE
        for counts in filter(None, map(counts_by_context.get, contexts)):
            probability = (counts[byte] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        log_likelihood += math.log(probability)
    return log_likelihood / (len(url.encode()) + 1)


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "HTTP://WWW.Example.ORG/es/Ä?x=/y#z": (
            "www.example.org",
            "/es/Ä",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/19": (
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://É.org?next=http://a.com/de/": ("É.org", "", None, None),
        "x://com/de/\n": ("com", "/de/\n", "com/de/", "block"),
        "http://a.com:80/fr/": ("a.com:80", "/fr/", None, None),
        "example.org/es/": ("", "", None, None),
        None: ("", "", None, None),
    }
    result_df = apply_rules(make_pages_df(spark, list(enumerate(expected))), URL_RULES)
    assert {row.url: tuple(row[2:]) for row in result_df.collect()} == expected


def test_ngram_weights_sum_to_witten_bell_log_likelihood_ratio(spark):
    accepted = [f"http://{generate_text(seed, 2)}/news" for seed in range(20)]
    rejected = ["", *(f"win{n}.biz" for n in range(30))]
    labelled_urls = [(url, url in rejected) for url in accepted + rejected]
    training_df = spark.createDataFrame(labelled_urls, "url string, rejected boolean")
    rows = with_edge_case_rows(
        [*accepted[:3], *rejected[:3], "http://win.news/语", "ab" * 20_000]
    )
    scored_rows = score_urls(
        make_pages_df(spark, rows), fit_likelihood_ratio(training_df, 3)
    ).collect()
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        url = row.url or ""
        assert row.ratio == pytest.approx(
            witten_bell_score(rejected, url, 3) - witten_bell_score(accepted, url, 3),
            abs=1e-8,
        )


def test_model_generalises_rules_to_unmatched_hosts(spark):
    def make_urls(host, topic, seeds):
        return [
            f"https://{generate_text(seed, 1)}.{host}/{topic}/{seed}" for seed in seeds
        ]

    allowed_topic = "library/history-of-science"
    blocked_topic = "casino/free-spins-jackpot"
    training_urls = make_urls("a.test", allowed_topic, range(80)) + make_urls(
        "b.test", blocked_topic, range(80)
    )
    rows = with_edge_case_rows(
        training_urls
        + make_urls("c.test", allowed_topic, range(100, 120))
        + make_urls("c.test", blocked_topic, range(100, 120))
    )
    rules = Rule("allow", "a.test"), Rule("block", "b.test")
    result_df = filter_urls(
        make_pages_df(spark, rows, "host", "verdict", "gram"), rules
    )
    result_rows = result_df.collect()
    assert not uses_python_udf(result_df) and len(result_rows) == len(rows)
    assert all(
        row.verdict in ("allow", "block") and 0 <= row.risk <= 1 and row.gram == "extra"
        for row in result_rows
    )
    unmatched_rows = [row for row in result_rows if row.host.endswith("c.test")]
    assert len(unmatched_rows) == 40 and all(
        (row.verdict == "block") == (blocked_topic in row.url) for row in unmatched_rows
    )


@pytest.mark.parametrize("rows", [[], [(1, "http://a.com/de/"), (2, "http://a.net/")]])
def test_only_rules_block_when_training_data_is_insufficient(spark, rows):
    result_df = filter_urls(make_pages_df(spark, rows), URL_RULES).select(
        "page_id", "verdict", "risk"
    )
    assert (
        sorted(result_df.collect())
        == [(1, "block", 0.5), (2, "allow", 0.5)][: len(rows)]
    )
