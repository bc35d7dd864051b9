"""Quality filters that flag documents that are too short, too repetitive, or mostly host-level boilerplate."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    col,
    collect_list,
    count,
    count_distinct,
    greatest,
    lit,
    lower,
    regexp_replace,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from tillworks.llm.corpus import (
    explode_lines,
    deduplicate_by_id,
    limit_arrow_batch_size,
    join_annotations,
    remove_lines,
    split_words,
)
from tillworks.llm.word_arrays import (
    WordArray,
    window_coverage_mask,
    combine_hashes,
    iter_slices_by_size,
    hash_windows,
)
from tillworks.operators.skew import skew_join
from tillworks.sources.tables import materialize

TEXT_STAT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW_WORDS = 3
MAX_CHUNK_BYTES = 2**20


@dataclass(frozen=True)
class BoilerplateThresholds:
    """Thresholds for detecting boilerplate lines and documents with too little text after their removal.

    Attributes:
        max_documents: a line that occurs in more than this many documents of a host is boilerplate for that host.
        max_host_share: a line that occurs in more than this fraction of a host's documents is also boilerplate.
            This covers small hosts.
        tolerated_documents: lines in at most this many documents are exempt from ``max_host_share``.
        min_words_left, min_share_left: minimum number and fraction of words that must remain. A document below
            either is flagged as ``depleted``.
    """

    max_documents: int = 100
    max_host_share: float = 0.02
    tolerated_documents: int = 3
    min_words_left: int = 25
    min_share_left: float = 0.5


def apply_quality_rules(
    documents: DataFrame,
    *,
    host: str = "source",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    limits: BoilerplateThresholds = BoilerplateThresholds(),
) -> DataFrame:
    """Evaluate each document against the length, repetition and per-host boilerplate rules.

    Returns the columns of ``with_text_statistics``, computed on the original text, and those of
    ``remove_frequent_lines``. ``base_failed`` flags texts that are too short (including null and empty ones) or too
    repetitive. ``kept`` is true if neither ``base_failed`` nor ``depleted`` is set.
    """
    with_stats = with_text_statistics(documents)
    failed = (col("n_words") < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    )
    cleaned = remove_frequent_lines(with_stats, host=host, limits=limits)
    return cleaned.withColumns(
        {"base_failed": failed, "kept": ~failed & ~col("depleted")}
    )


def remove_frequent_lines(
    documents: DataFrame,
    *,
    host: str = "source",
    limits: BoilerplateThresholds = BoilerplateThresholds(),
) -> DataFrame:
    """Remove from ``text`` the lines that occur in too many documents of the same ``host``.

    Lines are compared after normalizing case, whitespace and numbers, and are counted once per document. Documents
    with a null host are grouped as one host. Blank lines are preserved, and a null text stays null.

    Adds ``n_removed_lines``, ``n_removed_words`` and ``depleted``. A text without words is flagged as ``depleted``.
    """
    documents = deduplicate_by_id(documents)
    host_hash = xxhash64(col(host), col(host).isNull()).alias("host")
    normalized_words = split_words(regexp_replace(lower("line"), "[0-9]+", "0"))
    lines = materialize(
        explode_lines(documents, host_hash)
        .withColumn("words", normalized_words)
        .select(
            "doc_id",
            "host",
            "line_number",
            xxhash64("words").alias("line"),
            size("words").alias("words"),
        ),
        "lines",
    )

    host_sizes = documents.groupBy(host_hash).agg(count("*").alias("host_documents"))
    frequent_lines = materialize(
        _find_frequent_lines(lines, host_sizes, limits), "frequent-lines"
    )
    flagged_lines = skew_join(
        lines, frequent_lines, ["host", "line"], "left", spread_by="doc_id"
    )
    is_frequent = col("documents").isNotNull()
    removal_stats = flagged_lines.groupBy("doc_id").agg(
        collect_list(when(is_frequent, col("line_number"))).alias("removed"),
        F.sum(when(is_frequent, col("words"))).alias("removed_words"),
        F.sum(when(~is_frequent, col("words"))).alias("words_left"),
    )

    removed_words = zeroifnull("removed_words")
    remaining_words = zeroifnull("words_left")
    required_words = greatest(
        lit(limits.min_words_left),
        limits.min_share_left * (remaining_words + removed_words),
    )
    return join_annotations(
        documents,
        removal_stats,
        text=remove_lines(col("text"), when(removed_words > 0, col("removed"))),
        n_removed_lines=zeroifnull(array_size("removed")).cast("bigint"),
        n_removed_words=removed_words,
        depleted=remaining_words < required_words,
    )


def _find_frequent_lines(
    lines: DataFrame, host_sizes: DataFrame, limits: BoilerplateThresholds
) -> DataFrame:
    doc_count = col("documents")
    line_counts = lines.groupBy("host", "line").agg(
        count_distinct("doc_id").alias("documents")
    )
    candidates = line_counts.filter(
        doc_count > min(limits.tolerated_documents, limits.max_documents)
    )
    with_host_sizes = skew_join(
        candidates,
        materialize(host_sizes, "hosts"),
        ["host"],
        spread_by="line",
        like=lines,
    )
    is_frequent = (doc_count > limits.max_documents) | (
        doc_count > limits.max_host_share * col("host_documents")
    )
    return with_host_sizes.filter(is_frequent).select("host", "line", "documents")


def with_text_statistics(documents: DataFrame) -> DataFrame:
    """Add statistics computed over the full ``text``. All are 0 for a null text.

    - ``n_words`` and ``word_chars``: the number of words, and of code points in those words.
    - ``n_symbols``: characters typical of markup and spam.
    - ``n_dup_lines``: non-blank lines that exactly duplicate an earlier line.
    - ``n_repeat_words``: words covered by a three-word window that occurs more than once in the text.
    """
    limit_arrow_batch_size(documents)
    statistics_udf = arrow_udf(
        _compute_text_statistics,
        ", ".join(f"{name} bigint" for name in TEXT_STAT_COLUMNS),
    )
    statistics = statistics_udf("text")
    return documents.withColumns({name: statistics[name] for name in TEXT_STAT_COLUMNS})


def _compute_text_statistics(texts: pa.Array) -> pa.Array:
    counts = np.zeros((len(TEXT_STAT_COLUMNS), len(texts)), np.int64)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    for row_slice in iter_slices_by_size(texts, MAX_CHUNK_BYTES):
        words = WordArray(texts[row_slice])
        is_continuation_byte = (words.bytes & 0xC0) == 0x80
        counts[:, row_slice] = (
            words.counts,
            np.diff(words.text_bounds)
            - words.bytes_per_text(words.is_blank | is_continuation_byte),
            words.bytes_per_text(is_symbol[words.bytes]),
            _count_duplicate_lines(words),
            _count_repeated_words(words),
        )
    return pa.StructArray.from_arrays(list(counts), TEXT_STAT_COLUMNS)


def _count_duplicate_lines(words: WordArray) -> list[int]:
    texts = (
        words.content[start : end - 1]
        for start, end in zip(words.text_bounds, words.text_bounds[1:])
    )
    non_blank_lines = (
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    )
    return [len(lines) - len(set(lines)) for lines in non_blank_lines]


def _count_repeated_words(words: WordArray) -> np.ndarray:
    text_indices = np.repeat(
        np.arange(len(words.counts), dtype=np.uint64), words.counts
    )
    window_hashes = combine_hashes(
        hash_windows(words.hashes(), REPEAT_WINDOW_WORDS), text_indices
    )
    is_window_start = words.fits(REPEAT_WINDOW_WORDS)
    _, inverse, occurrences = np.unique(
        window_hashes[is_window_start], return_inverse=True, return_counts=True
    )
    is_repeated = np.zeros_like(is_window_start)
    is_repeated[is_window_start] = occurrences[inverse] > 1
    return words.per_text(window_coverage_mask(is_repeated, REPEAT_WINDOW_WORDS))
