from pyspark.sql import functions as F

from clickyield.llm.examples import SampleSize, sample_examples
from tests.support import make_df


def test_invalid_utf8_is_replaced_in_training_as_in_scoring(spark):
    # The first text deliberately contains an invalid UTF-8 byte.
    raw_df = make_df(
        spark, "doc_id bigint, text binary", [(1, b"bad \xff byte"), (2, b"plain")]
    )
    docs_df = raw_df.withColumn("text", F.col("text").cast("string"))
    labels_df = make_df(spark, "doc_id bigint, label int", [(1, 1), (2, 0)])
    examples = sample_examples(docs_df, labels_df, SampleSize())
    assert sorted(examples.texts.to_pylist()) == [
        "bad \N{REPLACEMENT CHARACTER} byte",
        "plain",
    ]
