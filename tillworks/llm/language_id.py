"""Language identification with error-correcting output codes (ECOC).

Each language is assigned a codeword. Each bit defines a binary partition of the languages and is predicted by a
logistic classifier over hashed character n-grams. Codewords differ in many bits, so a few bit errors are tolerated.
Decoding is loss-weighted (Escalera, Pujol and Radeva, PAMI 2010): the distance to a codeword is the classifiers'
loss against its bits, with each bit weighted by its classifier's accuracy for that language.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    explode,
    get,
    lit,
    row_number,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tillworks.llm.corpus import deduplicate_by_id, limit_arrow_batch_size

PREDICTION_COLUMNS = ("lang_pred", "score", "ambiguous")
UNDETERMINED = "und"
MAX_LANGUAGES = 1000
MAX_NGRAM_SIZE = 4
FEATURE_BITS = 17
# The 32-bit golden ratio constant used in multiplicative hashing.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
IS_ASCII_NON_LETTER = np.array(
    [not chr(code_point).isalpha() for code_point in range(128)] + [False]
)

MAX_EXHAUSTIVE_LANGUAGES = 6
RANDOM_CODE_TRIALS = 200
TRAINING_TASKS = 6
TEXTS_PER_TASK = 250
EPOCHS = 3
LEARNING_RATE = 0.5
# Augment each training text with excerpts of these lengths so that the model also handles short texts.
EXCERPT_CHARS = (8, 16, 32, 128)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. With ``MAX_LANGUAGES`` languages it has 100-bit codewords and takes 53 MB.

    Attributes:
        codewords: -1 or 1 for each language and bit.
        weights: classifier weight for each n-gram hash and bit.
        reliability: decoding weight for each language and bit; each language's weights sum to 1.
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def margins(self, text: str) -> np.ndarray:
        """Return the log-odds of each bit, computed over the full text."""
        hashes, values = _features(text)
        return values @ self.weights.take(hashes, axis=0)

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert each row of ``margins`` to per-language scores that sum to 1; the nearest codeword scores highest."""
        distances = sum(
            np.logaddexp(0, -bit * margins)
            @ (self.reliability * (self.codewords == bit)).T
            for bit in (-1, 1)
        )
        # Two codewords differ in about half of their bits, so twice the difference in distance is a mean log-odds.
        unnormalized_scores = np.exp(
            2 * (distances.min(axis=1, keepdims=True) - distances)
        )
        return unnormalized_scores / unnormalized_scores.sum(axis=1, keepdims=True)


def fit_language_model(
    labelled_docs: DataFrame, *, sample_per_language: int = 1500, seed: int = 0
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` of at most ``sample_per_language`` documents per language.

    ``doc_id`` is used only to select the sample. Rows with a null ``lang`` or no letters are ignored. Each task
    trains on one partition of the sample, and the resulting weights are averaged.

    Raises:
        ValueError: if there are more than ``MAX_LANGUAGES`` languages.
    """
    valid_docs = deduplicate_by_id(
        labelled_docs.select("doc_id", "text", "lang")
    ).filter(col("lang").isNotNull() & _has_letter())
    language_counts = dict(
        valid_docs.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages.")
    languages = tuple(language_counts) or (UNDETERMINED,)
    codewords = make_codewords(len(languages), seed)
    weights = np.zeros((2**FEATURE_BITS, codewords.shape[1]), np.float32)
    if len(languages) == 1:
        return LanguageModel(languages, codewords, weights, np.ones(codewords.shape))

    def train_partition(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("place", "ascending"), ("language", "ascending")])
        fitted_arrays = _train(
            rows["text"].to_pylist(), rows["language"].to_pylist(), codewords, seed
        )
        return pa.table(
            [[array.tobytes()] for array in fitted_arrays], ["weights", "accuracy"]
        )

    num_tasks = min(
        TRAINING_TASKS,
        math.ceil(
            min(max(language_counts.values()), sample_per_language) / TEXTS_PER_TASK
        ),
    )
    partitions = _sample_training_texts(
        valid_docs, language_counts, num_tasks, sample_per_language // num_tasks, seed
    ).groupBy("part")
    accuracy = np.zeros(codewords.shape)
    for result in sorted(
        partitions.applyInArrow(
            train_partition, "weights binary, accuracy binary"
        ).collect()
    ):
        weights += (
            np.frombuffer(result.weights, np.float32).reshape(weights.shape) / num_tasks
        )
        accuracy += np.frombuffer(result.accuracy).reshape(accuracy.shape)
    return LanguageModel(
        languages, codewords, weights, accuracy / accuracy.sum(axis=1, keepdims=True)
    )


def predict_languages(
    documents: DataFrame, model: LanguageModel, *, min_score_gap: float = 0.5
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, and an ``ambiguous`` flag, based only on ``text``.

    A prediction is ambiguous if it beats the second-best score by less than ``min_score_gap``. Ties go to the
    first language in sorted order. A text that is null or has no letters is labelled ``und`` with score 0 and
    flagged as ambiguous, as is every text if the model had no training data.
    """
    limit_arrow_batch_size(documents)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(vars(model))

    @arrow_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: pa.Array) -> pa.Array:
        model = LanguageModel(**broadcast_model.value)
        is_scorable = texts.is_valid().to_numpy(zero_copy_only=False) & (
            model.languages != (UNDETERMINED,)
        )
        margins = np.zeros((len(texts), model.codewords.shape[1]))
        for row in np.flatnonzero(is_scorable):
            margins[row] = model.margins(texts[row].as_py())
        scores = model.decode(margins) * is_scorable[:, None]
        second_best, best = np.sort(np.pad(scores, ((0, 0), (0, 1))))[:, -2:].T
        labels = np.where(
            is_scorable,
            np.array(model.languages, object)[scores.argmax(axis=1)],
            UNDETERMINED,
        )
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), best, best - second_best < min_score_gap],
            PREDICTION_COLUMNS,
        )

    prediction = predict(when(_has_letter(), col("text")))
    return deduplicate_by_id(documents).withColumns(
        {name: prediction[name] for name in PREDICTION_COLUMNS}
    )


def make_codewords(num_languages: int, seed: int = 0) -> np.ndarray:
    """Build the code matrix: exhaustive for a few languages, otherwise the best separated of several random codes."""
    if num_languages <= MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, max(2, 2 ** (num_languages - 1)))
        return 2 * ((splits >> np.arange(num_languages)[:, None]) & 1) - 1

    def max_pairwise_similarity(code: np.ndarray) -> float:
        return (code @ code.T)[np.triu_indices(num_languages, 1)].max()

    balanced_code = np.repeat(
        np.resize([1.0, -1.0], (num_languages, 1)),
        math.ceil(10 * math.log2(num_languages)),
        axis=1,
    )
    rng = np.random.default_rng(seed)
    return min(
        (rng.permuted(balanced_code, axis=0) for _ in range(RANDOM_CODE_TRIALS)),
        key=max_pairwise_similarity,
    ).astype(int)


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _sample_training_texts(
    documents: DataFrame,
    language_counts: dict[str, int],
    num_partitions: int,
    sample_size: int,
    seed: int,
) -> DataFrame:
    """Sample up to ``sample_size`` texts per partition (``part``) and ``language`` index, with a random rank ``place``.

    Partitions are sampled independently, so even a language with a single text appears in all of them.
    """
    language_index = (array_position(lit(list(language_counts)), col("lang")) - 1).cast(
        "int"
    )
    uniform = shiftrightunsigned(xxhash64(lit(seed), "part", "doc_id"), 1) / float(
        2**63
    )
    replicated = documents.withColumn("language", language_index).withColumn(
        "part", explode(lit(list(range(num_partitions))))
    )
    # Downsample first so that the window ranks only slightly more rows than needed, however common the language is.
    fractions = lit(
        [
            (sample_size + 5 * math.sqrt(sample_size)) / count
            for count in language_counts.values()
        ]
    )
    downsampled = replicated.filter(uniform <= get(fractions, col("language")))
    rank = row_number().over(
        Window.partitionBy("part", "language").orderBy(uniform, "doc_id")
    )
    return downsampled.select("part", "text", "language", rank.alias("place")).filter(
        col("place") <= sample_size
    )


def _features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct character n-gram hashes of a text and the square roots of their relative frequencies."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    code_points = np.where(
        IS_ASCII_NON_LETTER.take(code_points, mode="clip"), ord(" "), code_points
    )
    ngram_hashes = [code_points * HASH_MULTIPLIER]
    for offset in range(1, MAX_NGRAM_SIZE):
        ngram_hashes.append(
            ((ngram_hashes[-1][:-1] >> 7) ^ code_points[offset:]) * HASH_MULTIPLIER
        )
    hashes, counts = np.unique(
        np.concatenate(ngram_hashes) >> (32 - FEATURE_BITS), return_counts=True
    )
    return hashes, np.sqrt(counts / counts.sum(), dtype=np.float32)


def _generate_examples(
    text: str, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    yield _features(text)
    for length in EXCERPT_CHARS:
        if length < len(text):
            start = rng.integers(len(text) - length)
            yield _features(text[start : start + length])


def _train(
    texts: list[str], labels: list[int], codewords: np.ndarray, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Train one classifier per bit with AdaGrad; return the weights and the smoothed accuracy per language and bit.

    Accuracy uses progressive validation to limit bias: each example is scored before its weight update, and
    excerpts are resampled every epoch.
    """
    rng = np.random.default_rng(seed)
    weights = np.zeros((2**FEATURE_BITS, codewords.shape[1]), np.float32)
    squared_grad_sums = np.full(2**FEATURE_BITS, 1e-3, np.float32)
    correct_counts = np.zeros(codewords.shape)
    example_counts = np.zeros(len(codewords))
    for _ in range(EPOCHS):
        for row in rng.permutation(len(texts)):
            target_bits = codewords[labels[row]].astype(np.float32)
            for hashes, values in _generate_examples(texts[row], rng):
                signed_margins = target_bits * (values @ weights.take(hashes, axis=0))
                correct_counts[labels[row]] += signed_margins > 0
                example_counts[labels[row]] += 1
                errors = target_bits * np.exp(-np.logaddexp(0, signed_margins))
                squared_grad_sums[hashes] += values**2 * np.mean(errors**2)
                weights[hashes] += np.outer(
                    LEARNING_RATE * values / np.sqrt(squared_grad_sums[hashes]), errors
                )
    return weights, (correct_counts + 1) / (example_counts[:, None] + 2)
