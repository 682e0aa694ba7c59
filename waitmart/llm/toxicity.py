"""Toxicity scoring by comparing compressed sizes under a toxic and a non-toxic dictionary.

Windows of each text are compressed with both zstandard dictionaries. A text's ``gain`` is the most
bytes the toxic dictionary saves in any window, and is calibrated against labelled documents.

A single insult in a page saves only a few bytes, so noise is reduced in two ways. First, every word
and bigram is hashed to a fixed-width code, so only whole words and phrases match. Second, the
dictionaries are trained contrastively: they share the common words and differ only in the terms
that discriminate between the two classes.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    inline,
    least,
    lit,
    log,
    row_number,
    xxhash64,
)
from xxhash import xxh3_64_digest

from waitmart.llm.batches import map_texts
from waitmart.llm.documents import drop_rows_by_key, row_key
from waitmart.sources.scratch import checkpointed

# Maximum number of labelled ids sampled per class to train the dictionaries.
SAMPLE_PER_CLASS = 10_000
# Maximum number of class-specific words or bigrams per dictionary, and of words shared by both.
DICTIONARY_ENTRIES = 2048
NUM_COMMON_WORDS = 256
WINDOW_WORDS = 32
THRESHOLD = 0.3

# A discriminative word must reach this precision (the toxic fraction of documents containing it)
# and this log-likelihood ratio, and rank among the top few words of at least one toxic document.
_MIN_PRECISION = 0.7
_MIN_EVIDENCE = 8.0
_WORDS_PER_DOCUMENT = 4
_WORD_PATTERN = re.compile(r"\w+")
_BYTES_PER_WORD = 32
# Appended to every window, since zstandard stores a block raw unless it shrinks by several bytes.
_PADDING = bytes(32)


@dataclass(frozen=True)
class Dictionaries:
    """The contents of the two zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes

    def gain(self) -> Column:
        """Return the non-negative gain of the full ``text``; zero if it is null or has no words."""
        return map_texts(self._gains, "int")

    def _gains(self, texts: list[bytes]) -> pa.Array:
        compress_toxic = _make_compressor(self.toxic)
        compress_non_toxic = _make_compressor(self.ordinary)
        half_window = WINDOW_WORDS // 2 * _BYTES_PER_WORD

        def compute_gain(text: bytes) -> int:
            word_hashes = _hash_words(text)
            ngram_hashes = word_hashes.repeat(2)
            ngram_hashes[1:-1:2] = _hash_bigrams(word_hashes[:-1], word_hashes[1:])
            encoded = _hashes_to_bytes(ngram_hashes[:-1]).tobytes()

            def bytes_saved(start: int) -> int:
                window = encoded[max(start, 0) : start + 2 * half_window] + _PADDING
                return len(compress_non_toxic(window)) - len(compress_toxic(window))

            gain = 0
            for start in range(0, len(encoded), 2 * half_window):
                # A window may split a non-toxic phrase, so confirm with an overlapping window.
                if (window_gain := bytes_saved(start)) > gain:
                    gain = max(
                        gain,
                        min(
                            window_gain,
                            max(
                                bytes_saved(start - half_window),
                                bytes_saved(start + half_window),
                            ),
                        ),
                    )
            return gain

        return pa.array(map(compute_gain, texts), pa.int32())


@dataclass(frozen=True)
class ToxicityModel:
    """Trained dictionaries and calibrated (minimum gain, toxicity probability) thresholds."""

    dictionaries: Dictionaries
    thresholds: tuple[tuple[int, float], ...]

    def with_scores(self, documents: DataFrame) -> DataFrame:
        """Add or replace ``score``, which depends only on the ``text`` column."""
        return documents.withColumn("score", self.probability(self.dictionaries.gain()))

    def probability(self, gain: Column) -> Column:
        max_threshold = self.thresholds[-1][0]
        probability_by_gain = [
            max(p for min_gain, p in self.thresholds if min_gain <= value)
            for value in range(max_threshold + 1)
        ]
        return lit(probability_by_gain)[least(gain, lit(max_threshold))]


def fit_and_score(
    documents: DataFrame, labels: DataFrame, sample_per_class: int = SAMPLE_PER_CLASS
) -> tuple[ToxicityModel, DataFrame]:
    """Fit a model on ``labels`` (``doc_id``, ``toxic`` 0 or 1) and score all ``documents``.

    Dictionaries are trained on a bounded sample, and thresholds on all labelled documents. The
    scores have ``doc_id``, ``gain``, ``score`` and ``row_key``. Null and empty texts get the lowest
    score, texts are never truncated, duplicate rows are each scored, and other columns are ignored.
    Null labels are skipped, and an id with conflicting labels counts as toxic. If there are no
    toxic labels, all scores are zero. Only the sampled texts are shuffled.
    """
    valid_labels = checkpointed(
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
    )
    dictionaries = _train_dictionaries(documents, valid_labels, sample_per_class)
    gains = checkpointed(
        documents.select(
            "doc_id", row_key().alias("row_key"), dictionaries.gain().alias("gain")
        )
    )
    model = ToxicityModel(dictionaries, _calibrate(gains, valid_labels))
    score = model.probability(col("gain")).alias("score")
    return model, gains.select("doc_id", "gain", score, "row_key")


def drop_toxic(
    documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that ``fit_and_score`` scores below ``threshold``, with all their columns."""
    _, scores = fit_and_score(documents, labels)
    return drop_rows_by_key(documents, scores.filter(col("score") >= threshold))


def _train_dictionaries(
    documents: DataFrame, labels: DataFrame, sample_per_class: int
) -> Dictionaries:
    class_sizes = dict(labels.groupBy("toxic").count().collect())
    if len(class_sizes) < 2:
        return Dictionaries(b"", b"")
    toxic_ids, non_toxic_ids = (
        labels.filter(class_filter)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(sample_per_class)
        for class_filter in ("toxic", "NOT toxic")
    )
    sample = checkpointed(
        documents.select("doc_id", "text")
        .join(broadcast(toxic_ids.union(non_toxic_ids)), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .select(
            xxhash64("text").alias("text_hash"),
            "toxic",
            map_texts(_hash_words_batch, "array<long>").alias("words"),
        )
    )
    document_words = sample.select(
        "text_hash", "toxic", explode(array_distinct("words")).alias("word")
    )
    word_counts = checkpointed(
        _class_counts(document_words, "word").filter("n_toxic + n_ordinary > 1")
    )
    toxic_words = _select_discriminative_words(
        document_words, word_counts, class_sizes, sample_per_class
    )
    common_word_rows = _most_frequent(
        word_counts.filter(~col("word").isin(toxic_words)), NUM_COMMON_WORDS
    )
    common_words = [row.word for row in common_word_rows]
    # Put the common words last so that their match offsets are the same in both dictionaries.
    return Dictionaries(
        _build_dictionary_content(toxic_words + common_words),
        _build_dictionary_content(
            _select_non_toxic_bigrams(sample, toxic_words) + common_words
        ),
    )


def _select_discriminative_words(
    document_words: DataFrame,
    word_counts: DataFrame,
    class_sizes: dict[bool, int],
    sample_per_class: int,
) -> list[int]:
    """Select the word hashes for the toxic dictionary.

    Every rare word in a toxic text with many near-duplicates looks discriminative. To counter this,
    keep only each document's top words, and drop any always outranked by the same first-ranked word.
    """
    sample_sizes = {
        label: min(size, sample_per_class) for label, size in class_sizes.items()
    }
    n_toxic = col("n_toxic")
    n_non_toxic = col("n_ordinary")

    def log_likelihood_term(count: Column, label: bool) -> Column:
        expected = (
            (n_toxic + n_non_toxic) * sample_sizes[label] / sum(sample_sizes.values())
        )
        return coalesce(count * log(count / expected), lit(0.0))

    non_toxic_weight = (class_sizes[False] / sample_sizes[False]) / (
        class_sizes[True] / sample_sizes[True]
    )
    candidates = (
        word_counts.filter(
            n_toxic >= _MIN_PRECISION * (n_toxic + n_non_toxic * non_toxic_weight)
        )
        .select(
            "word",
            (
                log_likelihood_term(n_toxic, True)
                + log_likelihood_term(n_non_toxic, False)
            ).alias("evidence"),
        )
        .filter(col("evidence") >= _MIN_EVIDENCE)
    )
    sort_order = desc("evidence"), col("word")
    document_window = Window.partitionBy("text_hash").orderBy(*sort_order)
    selected_words = (
        document_words.filter("toxic")
        .join(candidates, "word")
        .withColumn("place", row_number().over(document_window))
        .filter(col("place") <= _WORDS_PER_DOCUMENT)
        .withColumn("leader", F.first("word").over(document_window))
        .groupBy("word", "evidence")
        .agg(
            ((F.min("place") == 1) | (F.min("leader") < F.max("leader"))).alias(
                "stands_alone"
            )
        )
        .filter("stands_alone")
    )
    return [
        row.word
        for row in selected_words.orderBy(*sort_order)
        .limit(DICTIONARY_ENTRIES)
        .collect()
    ]


def _select_non_toxic_bigrams(sample: DataFrame, toxic_words: list[int]) -> list[int]:
    """Select bigrams for the non-toxic dictionary: toxic words used in a non-toxic context."""
    next_words = F.slice("words", 2, F.size("words")).alias("second")
    bigrams = sample.select(
        "toxic", inline(arrays_zip(col("words").alias("first"), next_words))
    )
    candidates = bigrams.dropna().filter(
        col("first").isin(toxic_words) | col("second").isin(toxic_words)
    )
    non_toxic_bigrams = _class_counts(candidates, "first", "second").filter(
        "n_ordinary > n_toxic + 1"
    )
    top_bigrams = [
        row[:2] for row in _most_frequent(non_toxic_bigrams, DICTIONARY_ENTRIES)
    ]
    return _hash_bigrams(*np.array(top_bigrams, "<i8").reshape(-1, 2).T).tolist()


def _calibrate(gains: DataFrame, labels: DataFrame) -> tuple[tuple[int, float], ...]:
    """Fit an isotonic regression of toxicity rate on gain by pooling adjacent violators.

    Each threshold is the midpoint of the observed gains on either side of it.
    """
    labelled = gains.select("doc_id", "gain").distinct().join(labels, "doc_id")
    # Gain is bounded by the window size, so this collects at most about a thousand rows.
    histogram = _class_counts(labelled, "gain")
    pools, prev_gain = [], 0
    for gain, n_toxic, n_non_toxic in sorted(histogram.collect()):
        min_gain, total, prev_gain = (
            (prev_gain + gain + 1) // 2,
            n_toxic + n_non_toxic,
            gain,
        )
        while pools and pools[-1][1] * total >= n_toxic * pools[-1][2]:
            min_gain, prev_n_toxic, prev_total = pools.pop()
            n_toxic, total = n_toxic + prev_n_toxic, total + prev_total
        pools.append((min_gain, n_toxic, total))
    return (0, 0.0), *(
        (min_gain, n_toxic / total) for min_gain, n_toxic, total in pools
    )


def _class_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        count_if("toxic").alias("n_toxic"), count_if(~col("toxic")).alias("n_ordinary")
    )


def _most_frequent(counts: DataFrame, limit: int) -> list:
    return counts.orderBy(desc("n_ordinary"), *counts.columns).limit(limit).collect()


def _hash_words(text: bytes) -> np.ndarray:
    words = (
        " ".join(_WORD_PATTERN.findall(text.decode(errors="replace").casefold()))
        .encode()
        .split()
    )
    return np.frombuffer(b"".join(map(xxh3_64_digest, words)), "<i8")


def _hash_bigrams(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return first * 31 + second


def _hashes_to_bytes(hashes: np.ndarray) -> np.ndarray:
    """Expand each hash to 16 bytes so that the saving from a match far exceeds rounding noise."""
    return np.column_stack([hashes, ~hashes])


def _hash_words_batch(texts: list[bytes]) -> pa.Array:
    return pa.array([*map(_hash_words, texts)], pa.list_(pa.int64()))


def _build_dictionary_content(hashes: list[int]) -> bytes:
    """Serialize the hashes with separators so that no match spans adjacent entries."""
    return np.pad(
        _hashes_to_bytes(np.array(hashes, "<i8")), ((0, 0), (0, 1)), constant_values=-1
    ).tobytes()


def _make_compressor(content: bytes):
    """Return a dictionary compression function. It is greedy, as faster strategies miss matches."""
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=5,
        search_log=2,
        hash_log=17,
        chain_log=17,
        window_log=17,
    )
    # The hash table size depends on the dictionary size, so pad short dictionaries.
    padded = content.rjust(1 << 16, b"\xff")
    dictionary = zstandard.ZstdCompressionDict(padded, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    ).compress
