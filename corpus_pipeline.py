"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes `(spark, docs_df, sf_dir)`, where `docs_df` is the previous stage's output and
`sf_dir` is the corpus directory containing the `documents`, `labels` and `benchmark` tables. All
stages except the last preserve their input columns, regardless of column names. Every stage accepts
empty input, null IDs and null texts.
"""

from pyspark.sql import DataFrame, SparkSession

from clickyield.llm.corpus import read_corpus_table, read_documents
from clickyield.llm.decontamination import drop_contaminated
from clickyield.llm.near_dedup import drop_near_duplicates
from clickyield.llm.pii import mask_personal_data
from clickyield.llm.queries import corpus_toxicity_model, packing_plan
from clickyield.llm.toxicity import drop_toxic
from clickyield.scratch import materialize


def remove_toxic(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic by a model trained on the corpus's labelled documents."""
    return drop_toxic(docs_df, corpus_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group. Also deduplicates identical rows and empty texts."""
    return drop_near_duplicates(docs_df, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain an exact or near match of an item in the corpus's benchmark."""
    return drop_contaminated(docs_df, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_pii(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute `n_chars`, keeping every row."""
    return mask_personal_data(docs_df)


def pack(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a 2048-token sequence."""
    return packing_plan(docs_df)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", mask_pii),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs_df = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs_df = materialize(stage(spark, docs_df, sf_dir))
    return docs_df
