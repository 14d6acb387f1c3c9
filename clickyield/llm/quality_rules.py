"""Quality filtering with two fixed rules and a decision list learned from labelled documents.

Learned rules are interpretable conjunctions of thresholds, such as `symbols_per_word > 0.3`. They
compile to one CASE expression over the text statistics, which needs a single scan and no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickyield.llm.decision_list import DecisionList, learn_decision_list
from clickyield.llm.examples import SampleSize, sample_examples
from clickyield.llm.text_statistics import sample_statistics, text_statistics
from clickyield.operators.frames import alias_columns

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def rule_features() -> dict[str, Column]:
    """Return the features available to rules, as expressions over `text_statistics` columns."""

    def safe_ratio(numerator: str, denominator: str) -> Column:
        return F.col(numerator) / F.greatest(denominator, F.lit(1))

    return {
        "symbols_per_word": safe_ratio("n_symbols", "n_words"),
        "capital_share": safe_ratio("n_capitals", "word_chars"),
        "word_variety": safe_ratio("n_fresh_words", "n_words"),
        "repeated_word_share": safe_ratio("n_repeat_words", "n_words"),
        "repeated_line_share": safe_ratio("n_dup_lines", "n_lines"),
        "digit_share": safe_ratio("n_digits", "word_chars"),
        "sentence_marks_per_word": safe_ratio("n_sentence_marks", "n_words"),
        "chars_per_word": safe_ratio("word_chars", "n_words"),
        "words_per_line": safe_ratio("n_words", "n_lines"),
        "words": F.col("n_words"),
    }


def learn_quality_rules(
    documents: DataFrame, labels: DataFrame, sample_size: SampleSize = SampleSize()
) -> DecisionList:
    """Learn rules that detect low-quality text.

    In `labels` (`doc_id`, `label`), 1 means high quality. Training data is capped at `sample_size`
    per class. No rules are learned unless both classes are present.
    """
    examples = sample_examples(documents, labels, sample_size)
    stats = documents.sparkSession.createDataFrame(sample_statistics(examples.texts))
    features = stats.select(*alias_columns(rule_features())).toArrow().to_pandas()
    return learn_decision_list(features, ~examples.labels)


def apply_quality_rules(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Return `doc_id`, the `REPORTED_COUNTS`, `base_failed`, `kept` and `rule` for each row.

    `base_failed` is true if the text has fewer than 20 words (including null or empty text) or more
    than 30% of its words are in repeated windows; exactly 20 words or 30% passes. `rule` is the
    first learned rule that rejects the text, if any. `kept` is true if neither applies. Duplicate
    rows and rows with a null id are evaluated normally. Other columns are ignored.
    """
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | too_repetitive
    matched_rule = rules.first_match(rule_features())
    stats = documents.select("doc_id", text_statistics("text").alias("counts"))
    return stats.select("doc_id", "counts.*").select(
        "doc_id",
        *REPORTED_COUNTS,
        base_failed.alias("base_failed"),
        (~base_failed & matched_rule.isNull()).alias("kept"),
        matched_rule.alias("rule"),
    )
