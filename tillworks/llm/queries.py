"""Named queries that run the corpus operators with production settings on the tables in a data directory."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    crc32,
    floor,
    length,
    sha2,
    sort_array,
    transform,
    when,
    zeroifnull,
)

from tillworks.llm.corpus import read_corpus_table, split_words
from tillworks.llm.html_extraction import extract_main_text, fit_content_model
from tillworks.llm.jaccard_join import SimilarityConfig, cluster_similar_documents
from tillworks.llm.language_id import fit_language_model, predict_languages
from tillworks.llm.line_templates import TemplateRules, drop_template_lines
from tillworks.llm.mixing import MixSettings, cycled_weights, plan_mix
from tillworks.llm.packing import pack_documents
from tillworks.llm.quality_rules import TEXT_STAT_COLUMNS, apply_quality_rules
from tillworks.llm.substring_dedup import remove_repeated_passages
from tillworks.llm.vector_search import top_k_search

SOURCE_WEIGHTS = (1, 2, 3)
QUANTIZATION_STEPS = 256
MIN_VERBATIM_TEXTS = 3


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the length, repetition and boilerplate rules."""
    evaluated = apply_quality_rules(read_corpus_table(spark, data_dir, "documents"))
    return evaluated.select(
        "doc_id",
        *TEXT_STAT_COLUMNS,
        "base_failed",
        "kept",
        "depleted",
        "n_removed_lines",
        "n_removed_words"
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, min_words: int = 20
) -> DataFrame:
    """Count the words in each document that duplicate an earlier passage, and hash the remaining text."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), min_words=min_words
    )
    digest = sha2(array_join(split_words("text"), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on an 80% split of the documents, and predict the language of every document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    predictions = predict_languages(
        documents.select("doc_id", "text"),
        fit_language_model(documents.filter(~is_held_out)),
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def source_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Mix the sources with round-robin weights 1, 2, 3, and return each document's sampled word count and shards."""
    documents = read_corpus_table(spark, data_dir, "documents")
    plan = plan_mix(documents, cycled_weights(SOURCE_WEIGHTS), MixSettings(seed=seed))
    placements_by_doc = plan.placements.groupBy("doc_id").agg(
        F.sum("words").alias("taken"), sort_array(collect_list("shard")).alias("shards")
    )
    null_defaults = {
        "taken": zeroifnull("taken"),
        "shards": coalesce("shards", array()),
    }
    return plan.sizes.join(placements_by_doc, "doc_id", "left").withColumns(
        null_defaults
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Cluster near-duplicate documents by the Jaccard similarity of their word shingles."""
    return cluster_similar_documents(
        read_corpus_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words, threshold),
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top ``k`` neighbors by inner product for every ``query_every``-th quantized embedding."""
    quantized = transform(
        col("embedding").cast("array<double>"),
        lambda component: when(
            F.abs(component) < math.inf, floor(QUANTIZATION_STEPS * component)
        ),
    )
    vectors = read_corpus_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantized
    )
    return top_k_search(vectors.filter(col("vec_id") % query_every == 0), vectors, k)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a content model on the pages with article markup, and extract the main text of every page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_content_model(pages))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    capacity: int = 2048,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize the documents and pack their pieces into as few training sequences as possible."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return pack_documents(documents, tokenizer_file, capacity=capacity, keep_ids=False)


def texts_without_templates(
    spark: SparkSession,
    data_dir: str,
    min_documents: int = 10,
    min_verbatim_texts: int = MIN_VERBATIM_TEXTS,
) -> DataFrame:
    """Remove the lines whose template recurs across documents."""
    rules = TemplateRules(min_documents, min_verbatim_texts=min_verbatim_texts)
    cleaned = drop_template_lines(
        read_corpus_table(spark, data_dir, "documents"), rules
    )
    return cleaned.select("doc_id", "text", "n_removed_lines")
