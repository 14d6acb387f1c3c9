"""Named queries that run each operator on a corpus directory and summarize its output.

The directory contains the tables `documents`, `labels` (`doc_id`, `quality`, `toxic`), `benchmark`
and `pages`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyield.llm import packing, pii, toxicity
from clickyield.llm.compression_quality import train_quality_model
from clickyield.llm.corpus import read_corpus_table, read_documents
from clickyield.llm.decontamination import flag_contaminated
from clickyield.llm.examples import in_fold
from clickyield.llm.near_dedup import near_duplicate_groups
from clickyield.llm.pii_recognizers import BASE_RECOGNIZERS
from clickyield.llm.quality_rules import apply_quality_rules, learn_quality_rules
from clickyield.llm.substring_dedup import remove_repeated_passages
from clickyield.llm.token_files import read_token_files, write_token_files
from clickyield.llm.tokens import token_count, tokenize, tokenizer_path
from clickyield.scratch import new_scratch_path

QUALITY_THRESHOLD = 0.7

# (number of folds, index of the fold held out from training)
QUALITY_HOLDOUT = (4, 2)
TOXICITY_HOLDOUT = (5, 0)


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the fixed and learned rules."""
    documents = read_documents(spark, data_dir)
    labels = _read_training_labels(spark, data_dir, "quality", QUALITY_HOLDOUT)
    return apply_quality_rules(documents, learn_quality_rules(documents, labels))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back token files, returning each document's offset, length and checksum."""
    documents = read_documents(spark, data_dir)
    location = new_scratch_path(spark, "tokens")
    write_token_files(
        documents, tokenizer_path("byte_bpe_50k.json"), end_id=2, location=location
    )
    return read_token_files(spark, location).select(
        "doc_id",
        "start",
        token_count("ids").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return packing_plan(read_documents(spark, data_dir))


def packing_plan(documents: DataFrame) -> DataFrame:
    """Tokenize, split and pack `documents`, replacing each piece's token ids with a checksum."""
    tokenized = tokenize(documents, tokenizer_path("word_bpe_49k.json"), end_id=0)
    pieces = packing.split_into_pieces(tokenized)
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest for the base entity types."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]
    pii_spans = pii.find_pii_spans("text").alias("found")
    return (
        read_documents(spark, data_dir)
        .select("doc_id", pii_spans)
        .select(
            "doc_id",
            *(
                F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
                for kind in base_kinds
            ),
            F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
            format_spans("found").alias("spans"),
        )
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality.

    Rows marked `held_out` are excluded from training.
    """
    documents = read_documents(spark, data_dir)
    labels = _read_training_labels(spark, data_dir, "quality", QUALITY_HOLDOUT)
    score = train_quality_model(documents, labels).score("text")
    return _build_predictions(documents, score, QUALITY_THRESHOLD, QUALITY_HOLDOUT)


def contamination_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the closest match."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return flag_contaminated(read_documents(spark, data_dir), benchmark)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic.

    Rows marked `held_out` are excluded from training.
    """
    score = corpus_toxicity_model(spark, data_dir).score("text")
    documents = read_documents(spark, data_dir)
    return _build_predictions(
        documents, score, toxicity.TOXICITY_THRESHOLD, TOXICITY_HOLDOUT
    )


def corpus_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the corpus's labelled documents, excluding the held-out fold."""
    labels = _read_training_labels(spark, data_dir, "toxic", TOXICITY_HOLDOUT)
    return toxicity.train_toxicity_model(
        read_corpus_table(spark, data_dir, "documents"), labels
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that also occur in an earlier document and summarize the result.

    Returns each document's total and removed word counts and a digest of the remaining text.
    """
    deduplicated = remove_repeated_passages(read_documents(spark, data_dir))
    normalized = F.trim(
        F.regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(normalized, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, holdout: tuple[int, int]
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels").filter(~in_fold(*holdout))
    return labels.select("doc_id", F.col(label_col).alias("label"))


def _build_predictions(
    documents: DataFrame, score: Column, threshold: float, holdout: tuple[int, int]
) -> DataFrame:
    scored = documents.select(
        "doc_id", in_fold(*holdout).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
