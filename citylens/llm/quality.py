"""Document quality filtering: two heuristic rules, then gradient-boosted trees on whole-text statistics."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylens.llm.arrays import (
    to_list_array,
    run_start_mask,
    ranges_to_mask,
    mix64,
    lengths_to_offsets,
    sequence_indices,
    duplicate_indices,
    segmented_sum,
    window_hashes,
)
from citylens.llm.boosted_trees import BoostingConfig, TreeEnsemble, fit_boosted_trees
from citylens.llm.frames import limit_arrow_batch_size, with_struct_fields
from citylens.llm.words import (
    TokenizedTexts,
    bytes_isin,
    concat_bytes,
    split_words,
    iter_text_slices,
)
from citylens.session import materialise

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"

MAX_EXAMPLES = 50_000

# Each feature is (numerator, denominator, monotonic constraint). With -1, a higher ratio can only lower the score.
FEATURES = (
    ("n_symbols", "n_words", -1),
    ("n_punctuation", "word_chars", -1),
    ("n_digits", "word_chars", -1),
    ("n_upper_words", "n_words", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_echo_words", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_alphabetic_words", "n_words", 1),
    ("n_distinct_words", "n_words", 0),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
)

REPORTED_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def _count_distinct(
    text_indices: np.ndarray, ids: np.ndarray, n_texts: int
) -> np.ndarray:
    pairs = np.sort(text_indices << 32 | ids)
    return np.bincount(pairs[run_start_mask(pairs)] >> 32, minlength=n_texts)


def _in_repeated_windows(words: TokenizedTexts, text_indices: np.ndarray) -> np.ndarray:
    """Flag words in an n-gram that repeats within its text. Hash matches are verified against the word ids."""
    starts = words.window_starts(REPEAT_WINDOW)
    hashes = window_hashes(mix64(words.ids), REPEAT_WINDOW)[starts] + text_indices[
        starts
    ].view(np.uint64)
    starts = starts[duplicate_indices(hashes)]
    ngram_keys = np.column_stack(
        [text_indices[starts], *(words.ids[starts + i] for i in range(REPEAT_WINDOW))]
    ).astype(np.int32)
    starts = starts[
        duplicate_indices(ngram_keys.view(f"S{4 * (REPEAT_WINDOW + 1)}").ravel())
    ]
    return ranges_to_mask(starts, starts + REPEAT_WINDOW, len(text_indices))


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute counts for each non-null text. Words are split on ASCII whitespace, and blank lines are ignored."""
    data, byte_offsets = concat_bytes(texts)
    words = split_words(texts)
    lines = split_words(texts, b"\n")
    text_indices = sequence_indices(words.offsets)

    def sum_over_words(vocab_values: pa.Array) -> np.ndarray:
        return segmented_sum(
            vocab_values.to_numpy(zero_copy_only=False)[words.ids], words.offsets
        )

    is_non_blank = ~pc.ascii_is_space(lines.vocabulary).to_numpy(zero_copy_only=False)[
        lines.ids
    ]
    n_lines = segmented_sum(is_non_blank, lines.offsets)
    return {
        "n_words": words.counts,
        "word_chars": sum_over_words(pc.utf8_length(words.vocabulary)),
        "n_upper_words": sum_over_words(pc.utf8_is_upper(words.vocabulary)),
        "n_alphabetic_words": sum_over_words(pc.utf8_is_alpha(words.vocabulary)),
        "n_distinct_words": _count_distinct(text_indices, words.ids, len(texts)),
        "n_echo_words": segmented_sum(
            ~(run_start_mask(words.ids) | run_start_mask(text_indices)), words.offsets
        ),
        "n_repeat_words": segmented_sum(
            _in_repeated_windows(words, text_indices), words.offsets
        ),
        "n_symbols": segmented_sum(bytes_isin(data, SYMBOLS), byte_offsets),
        "n_punctuation": segmented_sum(
            bytes_isin(data, string.punctuation.encode()), byte_offsets
        ),
        "n_digits": segmented_sum(
            bytes_isin(data, string.digits.encode()), byte_offsets
        ),
        "n_lines": n_lines,
        "n_dup_lines": n_lines
        - _count_distinct(
            sequence_indices(lines.offsets)[is_non_blank],
            lines.ids[is_non_blank],
            len(texts),
        ),
    }


def _build_features(statistics: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [
            statistics[numerator] / np.maximum(statistics[denominator], 1)
            for numerator, denominator, _ in FEATURES
        ]
    )


def _fails_rules(statistics: dict[str, np.ndarray]) -> np.ndarray:
    n_words = statistics["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * statistics["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def _example_features(texts: pa.Array) -> pa.ListArray:
    """Return each text's feature vector, or an empty list if it fails the heuristic rules."""
    statistics = compute_text_statistics(texts)
    passes_rules = ~_fails_rules(statistics)
    return to_list_array(
        lengths_to_offsets(passes_rules * len(FEATURES)),
        _build_features(statistics)[passes_rules].ravel(),
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    config: BoostingConfig | None = None,
) -> TreeEnsemble:
    """Fit trees to ``quality`` (1 good, 0 bad) on at most ``max_examples`` labelled documents, sampled by hash.

    Features are collected to the driver, but texts are not. Texts that fail the heuristic rules are excluded, since
    they are rejected regardless of score. Label rows with a null or no matching document are dropped, and a document
    with several labels uses the lowest. With no training examples, the model scores every text 0.5.
    """

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_example_features(text_slice) for text_slice in iter_text_slices(texts)]
        )

    limit_arrow_batch_size(docs.sparkSession)
    doc_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg((F.min("quality") > 0).alias("good"))
    )
    matched_labels = doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
    hash_order = [F.xxhash64("doc_id"), "doc_id"]
    sampled_labels = F.broadcast(
        materialise(matched_labels.orderBy(*hash_order).limit(max_examples))
    )
    with_features = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .withColumn("features", extract_features("text"))
    )
    examples = (
        with_features.drop("text")
        .orderBy(*hash_order, "features")
        .limit(max_examples)
        .toArrow()
    )
    examples = examples.filter(
        pc.list_value_length(examples["features"]).to_numpy() > 0
    )
    feature_matrix = (
        pc.list_flatten(examples["features"]).to_numpy().reshape(-1, len(FEATURES))
    )
    monotonic_constraints = np.array([constraint for *_, constraint in FEATURES])
    return fit_boosted_trees(
        feature_matrix,
        examples["good"].to_numpy(),
        monotonic_constraints,
        config or BoostingConfig(),
    )


def _predict_quality(model: TreeEnsemble, min_score: float) -> Column:
    def predict_slice(texts: pa.Array) -> pa.Array:
        statistics = compute_text_statistics(texts)
        failed = _fails_rules(statistics)
        score = model.probability(_build_features(statistics))
        columns = [
            *(statistics[name] for name in REPORTED_STATISTICS),
            failed,
            ~failed & (score >= min_score),
            score,
        ]
        return pa.StructArray.from_arrays(
            columns, [*REPORTED_STATISTICS, "base_failed", "kept", "score"]
        )

    statistics_schema = ", ".join(f"{name} bigint" for name in REPORTED_STATISTICS)

    @F.arrow_udf(
        f"{statistics_schema}, base_failed boolean, kept boolean, score double"
    )
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [predict_slice(text_slice) for text_slice in iter_text_slices(texts)]
        )

    return predict("text")


def score_quality(
    docs: DataFrame, model: TreeEnsemble, min_score: float = 0.5
) -> DataFrame:
    """Add the ``REPORTED_STATISTICS`` of ``text``, ``base_failed``, ``kept`` and the model's ``score`` in one pass.

    A text fails the heuristic rules if it has fewer than ``MIN_WORDS`` words (including null and empty texts) or
    more than ``MAX_REPEAT_PERCENT`` percent of its words in repeated n-grams. Other texts are kept if
    ``score >= min_score``. Texts are never truncated. Rows are scored independently, including duplicates and rows
    with a null id. Empty input gives empty output. Input columns with the same name as an output are overwritten.
    """
    limit_arrow_batch_size(docs.sparkSession)
    return with_struct_fields(docs, _predict_quality(model, min_score))


def filter_by_quality(
    docs: DataFrame, model: TreeEnsemble, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``kept``, with their columns unchanged."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.filter(_predict_quality(model, min_score)["kept"])
