"""Tests for URL filter rules and the URL classifier. All sites are synthetic."""

import random
import re

import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from clickyield.llm.url_filter import (
    UrlModel,
    UrlRule,
    hash_ngrams,
    parse_host_and_path,
    classify_urls,
    train_url_model,
)
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import make_df, get_physical_plan, rows

BLOCK_ALL = UrlModel((0.0,), 5.0)


def make_pages_df(spark, urls):
    return make_df(spark, "page_id bigint, url string", list(enumerate(urls)))


def make_labelled_sites(seed: int, count: int) -> list[tuple[str, bool]]:
    rng, sites = random.Random(seed), []
    for n in range(count):
        name = "".join(generate_text(seed + n, 2).split())
        host, path = [
            (f"{name}casino", name),
            (name, "buy-pills"),
            (name, name),
            (name, ""),
        ][n % 4]
        sites.append((f"https://{host}.test/{path}/{rng.randrange(999)}", n % 4 < 2))
    return sites


def test_parses_host_and_path_of_edge_case_urls(spark):
    cases = {
        "HTTP://WWW.Éx.COM:80/A/b?x=/y#z": ("www.Éx.com:80", "/A/b"),
        "x://h?q=http://other/p": ("h", ""),
        "a#b://h#/p": ("h", ""),
        "://": ("", ""),
        "file:///etc\nx": ("", "/etc\nx"),
        "example.com/en/": ("", ""),
        "": ("", ""),
        None: ("", ""),
        "http://h/" + "p" * 200_000: ("h", "/" + "p" * 200_000),
    }
    classified_df = classify_urls(
        with_conflicting_columns(make_pages_df(spark, cases)), BLOCK_ALL
    )
    assert [row[1:5] for row in rows(classified_df)] == [
        (*parts, None, "block") for parts in cases.values()
    ]


def test_applies_longest_matching_rule_and_falls_back_to_model(spark):
    rules = [
        UrlRule("com", "/", allow=True),
        UrlRule("example.com", "/en/", allow=False),
        UrlRule("www.example.com", "/en/", allow=True),
        UrlRule("a.org", "/b", allow=True),
        UrlRule("org", "/b/c", allow=False),
    ]
    cases = {
        "http://example.com/en/1": ("example.com/en/", "block"),
        "http://m.WWW.example.com/en/": ("www.example.com/en/", "allow"),
        "http://awww.example.com/en/": ("example.com/en/", "block"),
        "http://notexample.com/en/": ("com/", "allow"),
        "http://example.com/EN/": ("com/", "allow"),
        "http://example.com": (None, "block"),
        "http://a.org/b/c": ("org/b/c", "block"),
    }
    classified_df = classify_urls(make_pages_df(spark, cases), BLOCK_ALL, rules)
    assert [row[3:5] for row in rows(classified_df)] == list(cases.values())


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    pages_df = make_df(spark, "page_id bigint, url string", [(None, "a://b/c")] * 2)
    assert (
        rows(classify_urls(pages_df, BLOCK_ALL), "page_id", "host") == [(None, "b")] * 2
    )
    assert rows(classify_urls(pages_df.limit(0), BLOCK_ALL)) == []


def test_model_classifies_unseen_sites_without_udfs_or_shuffles(spark, tmp_path):
    examples = make_labelled_sites(0, 400) + [(None, True), ("http://a.test/", None)]
    model = train_url_model(make_df(spark, "url string, blocked boolean", examples))
    urls, labels = zip(*make_labelled_sites(1_000, 200))
    make_pages_df(spark, urls).write.parquet(str(tmp_path / "pages"))
    classified_df = classify_urls(spark.read.parquet(str(tmp_path / "pages")), model)
    predictions = [
        verdict == "block" for _, verdict in rows(classified_df, "page_id", "verdict")
    ]
    assert (
        sum(prediction == label for prediction, label in zip(predictions, labels))
        >= 196
    )
    assert not re.search(
        "Python|Arrow|Pandas|UDF|Exchange", get_physical_plan(classified_df)
    )


def test_scoring_and_training_use_same_hash_buckets(spark):
    parsed_df = make_pages_df(spark, ["http://héllo.test/Wor\U0001f697ld"]).select(
        *parse_host_and_path("url")
    )
    host, path = F.col("host"), F.col("path")
    hashing_tf = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=512, binary=True
    )
    features = hashing_tf.transform(
        parsed_df.select(hash_ngrams(host, path).alias("grams"))
    ).first()[1]
    weights = tuple(n / 1_000 for n in range(512))
    model = UrlModel(weights, -float(features.dot(weights)))
    assert parsed_df.select(model.block_probability(host, path)).first()[
        0
    ] == pytest.approx(0.5)


@pytest.mark.parametrize(
    ("marks", "verdict"),
    [([], "allow"), ([False, None], "allow"), ([True, True], "block")],
)
def test_fewer_than_two_classes_yield_constant_model(spark, marks, verdict):
    examples = [("http://a.test/", label) for label in marks]
    model = train_url_model(make_df(spark, "url string, blocked boolean", examples))
    assert rows(
        classify_urls(make_pages_df(spark, ["http://b.test/"]), model), "verdict"
    ) == [(verdict,)]
