"""Queries that apply each corpus operator to a full table in ``data_dir``, using the production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, size

from millrace.llm.jaccard import jaccard_components
from millrace.llm.language import fit_text_model, identify_languages
from millrace.llm.line_dedup import remove_aligned_blocks
from millrace.llm.mixing import Mix, assign_round_robin_weights, mix_sources
from millrace.llm.multi_index import MultiIndex
from millrace.llm.packing import pack_by_hilbert_order
from millrace.llm.pseudonyms import pseudonymize
from millrace.llm.quality import evaluate_quality_by_host
from millrace.llm.token_counts import count_paragraph_tokens
from millrace.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from millrace.operators.spread import spread

# Spark redacts the value of any config key containing "secret" from its logs.
SECRET_CONF_KEY = "spark.millrace.pseudonyms.secret"
DEMO_SECRET = "public, for trial runs only"

FOLDS = 5


def curve_packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk's position and token ID checksum."""
    chunks_df = pack_by_hilbert_order(
        read_documents(spark, data_dir), sequence_length=2048, end_id=1
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def documents_without_copied_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that also appear in an earlier document."""
    return remove_aligned_blocks(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking pairs with Jaccard similarity >= 0.85 on 4-word shingles."""
    return jaccard_components(read_documents(spark, data_dir), width=4, threshold=0.85)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 10 approximate nearest neighbours, excluding itself, for each vector whose ID is divisible by 100."""
    embeddings_df = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return MultiIndex(embeddings_df).search(
        embeddings_df.filter("vec_id % 100 = 0"), k=10
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document. Unless ``SECRET_CONF_KEY`` is set, anyone can reverse the pseudonyms."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    pseudonymized_df = pseudonymize(docs, spark.conf.get(SECRET_CONF_KEY, DEMO_SECRET))
    return pseudonymized_df.withColumn("n_pseudonyms", size("pseudonyms").cast("long"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each web page, using a text model trained on the labelled documents."""
    pages_df = spread(spark.read.parquet(f"{data_dir}/pages.parquet"), "page_id")
    return identify_languages(pages_df, fit_text_model(read_documents(spark, data_dir)))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    mix_df = training_mix(read_documents(spark, data_dir)).documents
    return mix_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def host_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the document- and source-level filters."""
    return evaluate_quality_by_host(read_documents(spark, data_dir), host="source")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels in the ``held_out`` fold (20%) are reserved for evaluation."""
    scored_df = score_toxicity(
        read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def paragraph_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's paragraphs and in the newlines between them."""
    return count_paragraph_tokens(read_documents(spark, data_dir))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id")


def training_mix(docs: DataFrame) -> Mix:
    """Mix sources with round-robin weights 3, 1, 2, a budget of 150% of all words and at most two epochs each."""
    return mix_sources(
        docs, assign_round_robin_weights(docs, [3, 1, 2]), budget=1.5, max_epochs=2
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    return fit_toxicity(
        read_documents(spark, data_dir), labels_df.filter(~_is_held_out())
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % FOLDS == 0
