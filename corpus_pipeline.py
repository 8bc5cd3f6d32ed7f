"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full
output of the previous stage. Every stage except the last preserves the document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtide.llm.inputs import read_table
from reviewtide.llm.jaccard import drop_near_duplicates
from reviewtide.llm.mixing import apply_mix, plan_mix, cyclic_weights
from reviewtide.llm.packing import pack_documents
from reviewtide.llm.queries import (
    MIN_QUALITY_SCORE,
    PACKING_TOKENIZER,
    SOURCE_WEIGHTS,
    fit_quality_classifier,
)
from reviewtide.llm.repeats import remove_repeats
from reviewtide.llm.runtime import unwrap_row_struct, row_struct, workspace
from reviewtide.llm.tokenizing import read_tokenizer


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality classifier score. All documents are kept if there are no labels."""
    scored_df = fit_quality_classifier(
        docs, read_table(spark, sf_dir, "labels")
    ).with_scores(docs.select(row_struct(), "text"))
    return unwrap_row_struct(scored_df.filter(F.col("score") >= MIN_QUALITY_SCORE))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of near-duplicates (80% Jaccard similarity on five-word shingles).

    Documents with no words are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 50-byte substring that also occurs in an earlier document, and drop documents left empty."""
    return remove_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights. Documents with no words are dropped."""
    return apply_mix(docs, plan_mix(docs, cyclic_weights(SOURCE_WEIGHTS)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return the segments of 1024-token sequences with their IDs."""
    return pack_documents(docs, read_tokenizer(PACKING_TOKENIZER))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each intermediate result as Parquet.

    The last stage persists the data its own output needs, so the intermediate tables are deleted on return.
    """
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, packing_stage) = STAGES
    with workspace(spark) as temp_workspace:
        for _, stage in cleaning_stages:
            docs = temp_workspace.save(stage(spark, docs, sf_dir))
        packed_df = packing_stage(spark, docs, sf_dir)
    # A DataFrame created outside the workspace retains its shuffle files across actions.
    return packed_df.select("*")
