"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last return
exactly the ``documents`` schema, with ``n_chars`` recomputed from the current text; other columns are dropped.
Rows with a null ``doc_id`` are dropped. Rows are deduplicated by ``doc_id``, except in packing, because source mixing
intentionally repeats documents. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tillworks.llm.corpus import DOCUMENT_COLUMNS, WORD_PATTERN, read_corpus_table
from tillworks.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from tillworks.llm.line_templates import TemplateRules, drop_template_lines
from tillworks.llm.mixing import MixSettings, cycled_weights, mix_documents
from tillworks.llm.packing import pack_documents
from tillworks.llm.quality_rules import apply_quality_rules
from tillworks.llm.queries import MIN_VERBATIM_TEXTS, SOURCE_WEIGHTS
from tillworks.sources.tables import materialize


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and drop documents that fail the quality rules."""
    return _to_document_schema(
        apply_quality_rules(docs.select(*DOCUMENT_COLUMNS)).filter("kept")
    )


def drop_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove recurring template lines from all but their first document, and drop documents this leaves empty."""
    rules = TemplateRules(min_verbatim_texts=MIN_VERBATIM_TEXTS)
    cleaned_df = drop_template_lines(
        docs.select(*DOCUMENT_COLUMNS), rules, keep_first=True
    )
    return _to_document_schema(
        cleaned_df.filter(
            (col("n_removed_lines") == 0) | col("text").rlike(WORD_PATTERN)
        )
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Texts with no words are never clustered."""
    config = SimilarityConfig(shingle_words=5, threshold=0.8)
    return _to_document_schema(
        drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS), config)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match the target source weights, and shuffle them into shards."""
    settings = MixSettings(whole_documents=True)
    return _to_document_schema(
        mix_documents(
            docs.select(*DOCUMENT_COLUMNS), cycled_weights(SOURCE_WEIGHTS), settings
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack its token ID chunks into sequences of at most 2,048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", keep_quality),
    ("line_dedup", drop_recurring_lines),
    ("near_duplicates", keep_one_per_group),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _to_document_schema(df: DataFrame) -> DataFrame:
    return df.withColumn("n_chars", length("text").cast("bigint")).select(
        *DOCUMENT_COLUMNS
    )
