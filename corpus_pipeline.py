"""Turn raw documents into packed training sequences: filter, deduplicate, mix and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the ``documents`` and ``labels`` tables. Every stage
except the last preserves its input columns. See the operators' docstrings for edge-case handling.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, struct, when

from millrace.llm import queries
from millrace.llm.jaccard import drop_near_duplicates
from millrace.llm.line_dedup import remove_aligned_blocks
from millrace.llm.mixing import mixed_documents
from millrace.llm.packing import pack_by_hilbert_order
from millrace.llm.text import WORD_PATTERN
from millrace.session import Scratch, truncate_lineage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a toxicity score below 0.5. All are kept if the training data has no toxic labels."""
    return docs.filter(queries.toxicity_model(spark, sf_dir).score(col("text")) < 0.5)


def cut_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line blocks that also appear in an earlier document. Drop modified documents that have no words left."""
    other_columns = struct("*").withField("text", lit("")).alias("row")
    deduplicated = remove_aligned_blocks(docs.select("doc_id", "text", other_columns))
    is_modified = col("lines_removed") > 0
    n_chars = when(is_modified, length("text")).otherwise(col("row.n_chars"))
    row = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    return (
        deduplicated.filter(~is_modified | col("text").rlike(WORD_PATTERN))
        .select(row.alias("row"))
        .select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster and drop duplicate rows. Documents without words are kept."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match each source's weight. Documents without words are dropped."""
    return mixed_documents(docs, queries.training_mix(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents, including upsampled copies, into 2048-token sequences and return the pieces with token IDs."""
    return pack_by_hilbert_order(docs, sequence_length=2048, end_id=1).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_copied_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("mixing", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each intermediate result in the shared directory."""
    *intermediate_stages, (_, final_stage) = STAGES
    docs = queries.read_documents(spark, sf_dir)
    with Scratch(spark) as scratch:
        for _, stage in intermediate_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return truncate_lineage(final_stage(spark, docs, sf_dir))
