"""Toxicity scoring with a factorization machine over hashed terms.

A text's terms are its case-folded words and their stems, used as binary features regardless of text
length. A recurring term adds a second feature, which distinguishes sustained abuse from an isolated
word in a long text. The model learns a weight per term and an interaction per pair of terms, so an
insult combined with the name of a group can score higher than the two do separately.

The model is trained on a bounded sample of the labelled texts and then broadcast. Scoring reads
whole texts and needs no shuffle.
"""

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    log,
    when,
)

from orderlake.functions.draws import random_bits, random_fraction
from orderlake.llm.arrays import sizes_to_offsets, hash_spans, offsets_to_row_ids
from orderlake.llm.blocks import map_texts
from orderlake.llm.factorization_machine import Machine, TrainingConfig
from orderlake.llm.tables import stage
from orderlake.llm.words import LETTERS_AND_NUMBERS, Folded, Words, to_strings
from orderlake.operators.joins import broadcast_if_small

THRESHOLD = 0.5

_STEM_BYTES = (4, 6, 8)
_SIEVE_SIZE = 1 << 20
_MIN_EVIDENCE = 1e-3

# A term is recurring if it appears at least twice in a text, and at least once per this many words.
_RECURRENCE_WORDS = 256


@dataclass(frozen=True)
class SamplingConfig:
    """Limits for the training sample and feature selection.

    About ``rows`` labelled documents are sampled by id hash, half from each class where possible,
    and then capped at ``term_total`` terms in total. The model keeps the ``model_terms`` most
    informative terms among those whose G statistic exceeds ``evidence``. It also keeps every term
    found in at least ``frequent_rows`` examples, since a term that is uninformative alone may
    still matter in an interaction.
    """

    rows: int = 20_000
    term_total: int = 8_000_000
    model_terms: int = 1 << 14
    evidence: float = 8.0
    frequent_rows: int = 20


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted hashes of the selected terms, and a factorization machine with a feature for each."""

    terms: np.ndarray
    machine: Machine

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic.

        A null or empty text gets the same score as any text with none of the model's terms.
        """
        model_bc = SparkSession.active().sparkContext.broadcast(
            (self.terms, *self.machine)
        )

        def predict_proba(texts: pa.Array) -> pa.Array:
            terms, *parameters = model_bc.value
            return pa.array(
                Machine(*parameters).probabilities(
                    *_get_feature_indices(*_hash_terms(texts), terms)
                )
            )

        return map_texts(text, predict_proba, "double")

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows whose text scores below the threshold."""
        return docs.filter(self.score("text") < threshold)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample: SamplingConfig = SamplingConfig(),
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model on the documents labelled in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Null ids and labels are ignored. A document with conflicting labels is treated as toxic.
    Duplicate texts count once. With no toxic examples, every text scores below 0.5.
    """
    examples, odds_factor = _sample_examples(docs, labels, sample, training.seed)
    terms, g_statistics = _select_terms(examples, sample)

    def encode_terms(term_lists: pa.Array) -> pa.Array:
        features, offsets = _get_feature_indices(*_to_ragged_array(term_lists), terms)
        return pa.ListArray.from_arrays(offsets, features.astype(np.int32))

    features = arrow_udf(encode_terms, "array<int>")("terms").alias("features")
    train_table = examples.select("order", "toxic", features).toArrow().sort_by("order")
    penalties = (sample.evidence / np.maximum(g_statistics, _MIN_EVIDENCE)) ** 2
    ragged = _to_ragged_array(train_table["features"].combine_chunks())
    scales = np.where(
        g_statistics > sample.evidence, 1, _compute_feature_scales(*ragged)
    )
    model = training.fit(*ragged, train_table["toxic"].to_numpy(), penalties, scales)
    return ToxicityModel(terms, model._replace(bias=model.bias - np.log(odds_factor)))


def _sample_examples(
    docs: DataFrame, labels: DataFrame, sample: SamplingConfig, seed: int
) -> tuple[DataFrame, float]:
    """Return a stratified sample and the factor by which sampling inflates the toxic odds.

    Each example has its ``terms``, its label and a deterministic sort key, ``order``.
    """
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    counts = dict(valid_labels.groupBy("toxic").count().collect())
    clean_rate, toxic_rate = (
        min(sample.rows / 2 / counts.get(label, 1), 1) for label in (False, True)
    )
    rate = when(col("toxic"), toxic_rate).otherwise(clean_rate)
    sampled = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled = stage(
        sampled.filter(random_fraction(seed, "example", "doc_id") < rate), "labels"
    )

    labelled = docs.select("doc_id", "text").join(broadcast_if_small(sampled), "doc_id")
    examples = labelled.select(
        random_bits(seed, "order", "text", "toxic").alias("order"),
        "toxic",
        map_texts("text", _build_term_lists, "array<int>").alias("terms"),
    )
    deduplicated = examples.dropDuplicates(["order"])
    examples = stage(deduplicated.withColumn("size", F.size("terms")), "examples")
    sizes = sorted(examples.select("order", "size").collect())
    totals = accumulate(size for _, size in sizes)
    over_budget = [
        order for (order, _), total in zip(sizes, totals) if total > sample.term_total
    ]
    within_budget = (
        examples.filter(col("order") < over_budget[0]) if over_budget else examples
    )
    return within_budget, toxic_rate / clean_rate


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return 32-bit hashes of each text's distinct terms, and the offsets that group them by text.

    The lowest bit is set on the extra term that marks a word or stem as recurring.
    """
    folded = Folded.of(to_strings(texts), LETTERS_AND_NUMBERS).strings()
    words = Words.of([text.encode() for text in folded])
    row_bits = offsets_to_row_ids(words.bounds).astype(np.uint64) << 32
    keys = [row_bits | words.hashes() >> 33 << 1]
    for size in _STEM_BYTES:
        long_words = np.flatnonzero(words.ends - words.starts > size)
        stems = hash_spans(
            words.data, words.starts[long_words], words.starts[long_words] + size
        )
        keys.append(row_bits[long_words] | stems >> 33 << 1)

    unique_keys, counts = np.unique_counts(np.concatenate(keys).view(np.int64))
    is_frequent = counts * _RECURRENCE_WORDS >= np.diff(words.bounds)[unique_keys >> 32]
    recurring = np.flatnonzero(is_frequent & (counts > 1))
    terms = np.insert(unique_keys, recurring, unique_keys[recurring] | 1)
    return terms.astype(np.int32), np.searchsorted(
        terms >> 32, np.arange(len(words.bounds))
    )


def _build_term_lists(texts: pa.Array) -> pa.Array:
    hashes, offsets = _hash_terms(texts)
    return pa.ListArray.from_arrays(offsets, hashes)


def _get_feature_indices(
    hashes: np.ndarray, offsets: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map each text's hashes to indices into ``terms``, dropping out-of-vocabulary hashes."""
    prefilter = np.zeros(_SIEVE_SIZE, bool)
    prefilter[terms & _SIEVE_SIZE - 1] = True
    candidates = np.flatnonzero(prefilter.take(hashes & _SIEVE_SIZE - 1))
    indices = np.searchsorted(terms, hashes[candidates])
    in_vocabulary = terms.take(indices, mode="clip") == hashes[candidates]
    return indices[in_vocabulary], np.searchsorted(candidates[in_vocabulary], offsets)


def _to_ragged_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return lists.flatten().to_numpy(), sizes_to_offsets(
        lists.value_lengths().to_numpy()
    )


def _compute_feature_scales(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return, per feature, the inverse square root of the mean size of the rows containing it.

    This keeps the many pairs of common words in a long text from dominating the informative pairs.
    """
    sizes = np.diff(offsets)
    return np.sqrt(
        np.bincount(features) / np.bincount(features, np.repeat(sizes, sizes))
    )


def _select_terms(
    examples: DataFrame, sample: SamplingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return terms that are frequent or most associated with the label, and their G statistics."""

    def log_likelihood(positives: Column, trials: Column) -> Column:
        n_log_n = [
            n * log(greatest(n, lit(1)))
            for n in (positives, trials - positives, trials)
        ]
        return n_log_n[0] + n_log_n[1] - n_log_n[2]

    positives = count_if("toxic")
    doc_freq = count("*")
    n_toxic, n_docs = map(lit, examples.agg(positives, doc_freq).first())
    split_loglik = log_likelihood(positives, doc_freq) + log_likelihood(
        n_toxic - positives, n_docs - doc_freq
    )
    g_statistic = when(
        doc_freq > 1, 2 * (split_loglik - log_likelihood(n_toxic, n_docs))
    )
    by_term = examples.select("toxic", explode("terms").alias("term")).groupBy("term")
    term_stats = by_term.agg(
        g_statistic.alias("statistic"), doc_freq.alias("having")
    ).dropna()
    is_significant = col("statistic") > sample.evidence
    is_frequent = col("having") >= sample.frequent_rows
    candidates = stage(term_stats.filter(is_significant | is_frequent), "terms")
    top_terms = (
        candidates.filter(is_significant)
        .orderBy(desc("statistic"), "term")
        .take(sample.model_terms)
    )
    selected = {*top_terms, *candidates.filter(is_frequent).collect()}
    terms, g_statistics, _ = np.array(sorted(selected)).reshape(-1, 3).T
    return terms.astype(np.int32), g_statistics
