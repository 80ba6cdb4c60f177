"""Document-level scoring with a recurrent language model trained on the cluster.

Text is tokenized on ASCII whitespace, with A-Z lowercased and one EOS token per document. Every training token is
counted and trained on. Training is data-parallel and runs in a few stages: each task starts from the same
parameters and trains on its own partition, and the resulting parameters are averaged.

The network's vocabulary is the most frequent words plus an UNK token, whose probability is distributed over the
remaining words by their add-one smoothed counts. It therefore has the same event space as the unigram baseline:
every training word, EOS, and one unseen word. Only a bounded lookup list of frequent words is sent to the tasks;
counts for the other words come from a join.
"""

import hashlib
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylens.llm.arrays import to_list_array, lengths_to_offsets, segmented_sum
from citylens.llm.frames import limit_arrow_batch_size
from citylens.llm.gru import EOS_TOKEN, Gru, Trainer
from citylens.llm.words import TokenizedTexts, split_words, iter_text_slices
from citylens.operators.skew import salted_join
from citylens.session import stage

# Token ids are EOS_TOKEN, UNK_TOKEN and then the vocabulary words in descending order of frequency.
UNK_TOKEN = 1
_FIRST_WORD_ID = 2

# Longer words are replaced by their digest, so that bounding the number of words also bounds their memory use.
MAX_WORD_BYTES = 64

_SLICE_BYTES = 4 * 2**20
_COUNT_BUFFER_SIZE = 2**20
_SCORING_BATCH_WORDS = 5_000_000
_SCORING_BATCH_DOCUMENTS = 20_000
_PARAMETERS_PER_ROW = 1_024
_PARTIAL_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, n_rare bigint, log_counts double, rare_log_counts double, "
    "unlisted array<string>, network_score double"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Network size and training schedule.

    The network models up to ``vocabulary`` words that occur at least ``min_count`` times, and backpropagates through
    ``window`` tokens. Each of the ``stages`` trains on as many new documents as all previous stages combined, at a
    lower learning rate. Counts for the top ``listed_words`` words are sent to the tasks, which reduces shuffling
    without affecting scores.
    """

    hidden: int = 16
    vocabulary: int = 2_048
    n_classes: int = 32
    min_count: int = 4
    window: int = 16
    stages: int = 3
    learning_rate: float = 0.03
    listed_words: int = 2**18


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its word counts: a DataFrame for all words, plus arrays for the most frequent."""

    network: Gru
    counts: DataFrame
    listed: pa.StringArray
    listed_counts: np.ndarray
    n_tokens: int
    n_distinct: int
    n_ends: int
    rare_mass: int


def _words(texts: pa.Array) -> TokenizedTexts:
    words = split_words(texts, lower=True)
    is_long = pc.greater(pc.binary_length(words.vocabulary), MAX_WORD_BYTES)
    # The leading space prevents collisions with real words, which never contain one.
    digests = [
        f" {hashlib.sha224(word.encode()).hexdigest()}"
        for word in words.vocabulary.filter(is_long).to_pylist()
    ]
    if not digests:
        return words
    return replace(
        words,
        vocabulary=pc.replace_with_mask(words.vocabulary, is_long, pa.array(digests)),
    )


def _to_token_ids(
    word_indices: np.ndarray, offsets: np.ndarray, network: Gru
) -> np.ndarray:
    """Convert lookup list indices to network token ids, appending EOS to each document."""
    in_vocab = (word_indices >= 0) & (
        word_indices < network.class_offsets[-1] - _FIRST_WORD_ID
    )
    return np.insert(
        np.where(in_vocab, word_indices + _FIRST_WORD_ID, UNK_TOKEN),
        offsets[1:],
        EOS_TOKEN,
    )


def _count_tokens(arriving: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts, pre-aggregated per task as memory allows. The empty string represents EOS."""

    def merge_counts(partial_counts: list[pa.RecordBatch]) -> pa.RecordBatch:
        combined = pa.concat_batches(partial_counts)
        encoded = combined["word"].dictionary_encode()
        totals = np.bincount(
            encoded.indices.to_numpy(), combined["count"].to_numpy()
        ).astype(np.int64)
        return pa.record_batch({"word": encoded.dictionary, "count": totals})

    buffer = []
    for batch in arriving:
        buffer.append(pa.record_batch({"word": [""], "count": [len(batch)]}))
        for words in map(_words, iter_text_slices(batch["text"], _SLICE_BYTES)):
            buffer.append(
                pa.record_batch(
                    {"word": words.vocabulary, "count": np.bincount(words.ids)}
                )
            )
            if sum(map(len, buffer)) > _COUNT_BUFFER_SIZE:
                yield merge_counts(buffer)
                buffer = []
    if buffer:
        yield merge_counts(buffer)


def _average_replicas(arriving: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the weighted mean of each parameter chunk, keeping one running sum per chunk."""
    totals, weights = {}, {}
    for batch in arriving:
        rows = batch["values"].to_numpy(zero_copy_only=False)
        for part, weight, values in zip(
            batch["part"].to_pylist(), batch["weight"].to_pylist(), rows, strict=True
        ):
            totals[part] = totals.get(part, 0) + weight * values.astype(np.float64)
            weights[part] = weights.get(part, 0) + weight
    if totals:
        means = [
            (total / weights[part]).astype(np.float32) for part, total in totals.items()
        ]
        yield pa.record_batch({"part": list(totals), "values": means})


def _train_stage(
    docs: DataFrame,
    network: Gru,
    vocabulary: pa.Array,
    learning_rate: float,
    window: int,
) -> Gru:
    def train_replica(arriving: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(network, learning_rate, window)
        n_tokens = 0
        for batch in arriving:
            slices = map(_words, iter_text_slices(batch["text"]))
            token_ids = np.concatenate(
                [
                    _to_token_ids(words.places_in(vocabulary), words.offsets, network)
                    for words in slices
                ]
            )
            trainer.learn(token_ids)
            n_tokens += len(token_ids)
        if n_tokens:
            parameters = trainer.model.parameters
            chunks = np.split(
                parameters,
                range(_PARAMETERS_PER_ROW, len(parameters), _PARAMETERS_PER_ROW),
            )
            yield pa.record_batch(
                {
                    "part": range(len(chunks)),
                    "weight": [n_tokens] * len(chunks),
                    "values": chunks,
                }
            )

    replicas = docs.select("text").mapInArrow(
        train_replica, "part bigint, weight bigint, values array<float>"
    )
    means = (
        replicas.repartition("part")
        .mapInArrow(_average_replicas, "part bigint, values array<float>")
        .toArrow()
    )
    if len(means) == 0:
        return network
    return replace(
        network, parameters=pc.list_flatten(means.sort_by("part")["values"]).to_numpy()
    )


def train_language_model(
    docs: DataFrame, config: TrainingConfig | None = None
) -> LanguageModel:
    """Count and train on every token in ``text``, including duplicate rows. Null text is treated as empty.

    The counts are exact. As with any data-parallel training, the network depends slightly on how the rows are
    partitioned. Empty input produces a model with an empty vocabulary.
    """
    limit_arrow_batch_size(docs.sparkSession)
    config = config or TrainingConfig()
    partial_counts = docs.select("text").mapInArrow(
        _count_tokens, "word string, count bigint"
    )
    # Counts are already pre-aggregated per task, so repartition first to skip Spark's map-side aggregation.
    counts = stage(
        partial_counts.repartition("word")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    is_eos = F.col("word") == ""
    # N tokens have at most sqrt(2 N) distinct counts. Their histogram gives a cutoff to filter on before sorting.
    histogram = sorted(
        counts.groupBy("count", is_eos).agg(F.count("*")).collect(), reverse=True
    )
    n_tokens = sum(count * n for count, _, n in histogram)
    n_distinct = sum(n for *_, n in histogram)
    n_eos = sum(count for count, eos_flag, _ in histogram if eos_flag)
    top_k = max(config.listed_words, config.vocabulary)
    cumulative_words = itertools.accumulate(n for *_, n in histogram)
    cutoff = next(
        (
            count
            for (count, *_), n_words in zip(histogram, cumulative_words)
            if n_words > top_k
        ),
        0,
    )
    top = (
        counts.filter(~is_eos & (F.col("count") >= cutoff))
        .orderBy(F.desc("count"), "word")
        .limit(top_k)
        .toArrow()
    )
    top_words = top["word"].combine_chunks().cast(pa.string())
    top_counts = top["count"].to_numpy()

    vocab_counts = top_counts[top_counts >= config.min_count][: config.vocabulary]
    n_rare = n_tokens - n_eos - int(vocab_counts.sum())
    n_rare_distinct = n_distinct - bool(n_eos) - len(vocab_counts)
    network = Gru.from_counts(
        np.append([n_eos, n_rare], vocab_counts), config.hidden, config.n_classes
    )
    vocabulary = top_words.take(np.arange(len(vocab_counts)))
    bucket = F.pmod(
        F.xxhash64("doc_id", F.octet_length("text")), F.lit(2 ** (config.stages - 1))
    )
    bounds = itertools.pairwise([0, *(2**power for power in range(config.stages))])
    for stage_number, (low, high) in enumerate(bounds, 1):
        stage_docs = docs.filter((bucket >= low) & (bucket < high))
        network = _train_stage(
            stage_docs,
            network,
            vocabulary,
            config.learning_rate / stage_number,
            config.window,
        )
    rare_mass = n_rare + n_rare_distinct + 1
    return LanguageModel(
        network, counts, top_words, top_counts, n_tokens, n_distinct, n_eos, rare_mass
    )


def _iter_scoring_batches(
    arriving: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, list[TokenizedTexts]]]:
    """Yield ids and tokenized texts in batches large enough that the longest document does not dominate runtime."""
    doc_ids, slices = [], []
    for batch in arriving:
        doc_ids += batch["doc_id"].to_pylist()
        slices += map(_words, iter_text_slices(batch["text"], _SLICE_BYTES))
        if (
            len(doc_ids) >= _SCORING_BATCH_DOCUMENTS
            or sum(len(words.ids) for words in slices) >= _SCORING_BATCH_WORDS
        ):
            yield pa.array(doc_ids, pa.int64()), slices
            doc_ids, slices = [], []
    if doc_ids:
        yield pa.array(doc_ids, pa.int64()), slices


def _compute_partial_scores(
    doc_ids: pa.Array,
    slices: list[TokenizedTexts],
    network: Gru,
    top_words: pa.Array,
    top_counts: np.ndarray,
) -> pa.RecordBatch:
    """Return each document's partial scores and its words outside ``top_words``, whose counts are joined later."""
    log_counts = np.append(np.log10(top_counts + 1), 0)
    batches, token_streams = [], []
    # Look up all slices in one call, because each call hashes the entire lookup list.
    vocab_indices = pc.index_in(
        pa.chunked_array([words.vocabulary for words in slices]), value_set=top_words
    )
    vocab_indices = vocab_indices.fill_null(-1).to_numpy()
    starts = lengths_to_offsets([len(words.vocabulary) for words in slices])
    for words, start in zip(slices, starts):
        word_indices = vocab_indices[start:][words.ids]
        is_rare = (word_indices < 0) | (
            word_indices >= network.class_offsets[-1] - _FIRST_WORD_ID
        )
        n_unlisted = segmented_sum(word_indices < 0, words.offsets)
        word_log_counts = log_counts[word_indices]
        columns = {
            "n_tokens": words.counts + 1,
            "n_known": words.counts - n_unlisted,
            "n_rare": segmented_sum(is_rare, words.offsets),
            "log_counts": segmented_sum(word_log_counts, words.offsets),
            "rare_log_counts": segmented_sum(word_log_counts * is_rare, words.offsets),
            "unlisted": to_list_array(
                lengths_to_offsets(n_unlisted),
                words.vocabulary.take(words.ids[word_indices < 0]),
            ),
        }
        batches.append(pa.record_batch(columns))
        token_streams.append(_to_token_ids(word_indices, words.offsets, network))
    doc_stats = pa.concat_batches(batches)
    scores = network.log_likelihoods(
        np.concatenate(token_streams),
        lengths_to_offsets(doc_stats["n_tokens"].to_numpy()),
    ) / math.log(10)
    return doc_stats.add_column(0, "doc_id", doc_ids).append_column(
        "network_score", pa.array(scores)
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (seen in training) and two log10 probabilities per input row.

    ``score`` comes from the network, with its hidden state carried across the full text regardless of length.
    ``base_score`` comes from an add-one smoothed unigram model. Null or empty text is scored as a single EOS token.
    Duplicate rows and rows with a null id are each scored, and empty input produces empty output. Other input
    columns are ignored.
    """
    limit_arrow_batch_size(docs.sparkSession)
    network = model.network
    top_words = model.listed
    top_counts = model.listed_counts

    def score_partition(arriving: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _compute_partial_scores(*batch, network, top_words, top_counts)
            for batch in _iter_scoring_batches(arriving)
        )

    partial_scores = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), "text"
    ).mapInArrow(score_partition, _PARTIAL_SCORE_SCHEMA)
    partial_scores = stage(
        partial_scores.withColumn("row", F.monotonically_increasing_id())
    )
    occurrences = salted_join(
        partial_scores.select("row", F.explode("unlisted").alias("word")),
        model.counts,
        ["word"],
    )
    unlisted_stats = occurrences.groupBy("row").agg(
        F.count("*").alias("n"), F.sum(F.log10(F.col("count") + 1)).alias("logs")
    )

    unlisted_log_counts = F.coalesce("logs", F.lit(0.0))
    base_log_norm = F.col("n_tokens") * math.log10(
        model.n_tokens + model.n_distinct + 1
    )
    rare_log_norm = F.col("n_rare") * math.log10(model.rare_mass)
    return partial_scores.join(unlisted_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("n", F.lit(0)) + int(model.n_ends > 0)).alias(
            "n_known"
        ),
        (
            F.col("log_counts")
            + unlisted_log_counts
            + math.log10(model.n_ends + 1)
            - base_log_norm
        ).alias("base_score"),
        (
            F.col("network_score")
            + F.col("rare_log_counts")
            + unlisted_log_counts
            - rare_log_norm
        ).alias("score"),
    )
