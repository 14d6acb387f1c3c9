"""Allow or block pages by URL using explicit rules, falling back to a trained model.

The model is a logistic regression on hashed character n-grams of the host and path. It is fitted
with MLlib and its fixed-size weight vector is embedded as an array literal, so inference is a
single projection of built-in functions that reads only the id and the URL.
"""

import json
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickyield.scratch import materialize, scratch_scope

NGRAM_LENGTHS = (3, 4, 5)
NUM_FEATURES = 2**16
MAX_EXAMPLES = 1_000_000
BLOCK_THRESHOLD = 0.5

_REGULARIZATION = 0.001


@dataclass(frozen=True)
class UrlRule:
    """A rule matching URLs on `host` or its subdomains whose path starts with `path`."""

    host: str
    path: str
    allow: bool

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return F.concat(F.lit("."), host).endswith(f".{self.host}") & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    weights: tuple[float, ...]
    intercept: float

    def block_probability(self, host: Column, path: Column) -> Column:
        # One JSON literal is parsed at planning time; a literal per weight would bloat the plan.
        weights = F.from_json(F.lit(json.dumps(self.weights)), "array<double>")
        num_features = F.lit(len(self.weights))
        # Reproduce the bucket that HashingTF assigns to a bigint term.
        buckets = F.transform(
            hash_ngrams(host, path), lambda ngram: F.pmod(F.hash(ngram), num_features)
        )
        logit = F.aggregate(
            F.array_distinct(buckets),
            F.lit(self.intercept),
            lambda acc, bucket: acc + weights[bucket],
        )
        return 1 / (1 + F.exp(-logit))


def parse_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased `host` and the `path` from a URL.

    Both are empty if the URL is null or has no `://`. The host runs from the first `://` to the
    next `/`, `?` or `#`, so it includes any port.
    """
    url_or_empty = F.coalesce(url, F.lit(""))
    host, path = (
        F.regexp_extract(url_or_empty, "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    lowercase_host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return lowercase_host.alias("host"), path.alias("path")


def hash_ngrams(host: Column, path: Column) -> Column:
    """Hash each character n-gram to a bigint, using separate namespaces for host and path."""

    def hash_part_ngrams(name: str, part: Column, length: int) -> Column:
        padded = F.concat(F.lit("."), part, F.lit("."))
        ngrams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{length}}}))."), 1)
        return F.transform(ngrams, lambda ngram: F.xxhash64(F.lit(name), ngram))

    parts = {"host": host, "path": F.lower(path)}
    return F.concat(
        *(
            hash_part_ngrams(*part, length)
            for part in parts.items()
            for length in NGRAM_LENGTHS
        )
    )


def train_url_model(
    labelled_urls: DataFrame,
    num_features: int = NUM_FEATURES,
    max_examples: int = MAX_EXAMPLES,
) -> UrlModel:
    """Train on `labelled_urls` (`url`, boolean `blocked`), hash-sampled to at most `max_examples`.

    Rows with a null in either column are dropped, and the rest are deduplicated. With only one
    class, the model always predicts that class; with no examples, it blocks nothing.
    """
    valid_rows = labelled_urls.select(
        "url", F.col("blocked").cast("double").alias("label")
    ).dropna()
    sample = (
        valid_rows.distinct().orderBy(F.xxhash64("url"), "label").limit(max_examples)
    )
    ngrams = hash_ngrams(*parse_host_and_path("url")).alias("grams")
    hashing_tf = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=num_features, binary=True
    )
    with scratch_scope():
        examples = materialize(sample.select(ngrams, "label"))
        blocked_fraction = examples.agg(F.avg("label")).first()[0]
        if blocked_fraction in (None, 0, 1):
            return UrlModel((0.0,), float("inf") if blocked_fraction else float("-inf"))
        estimator = LogisticRegression(
            regParam=_REGULARIZATION, standardization=False, maxIter=50
        )
        model = estimator.fit(hashing_tf.transform(examples))
    return UrlModel(
        tuple(model.coefficients.toArray().round(6).tolist()), model.intercept
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = BLOCK_THRESHOLD,
) -> DataFrame:
    """Classify each row of `pages` (`page_id`, `url`) as allowed or blocked.

    Returns `page_id`, `host`, `path`, `rule`, `verdict` and `score`.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, the
    verdict is `block` when the model's `score` is at least `threshold`, otherwise `allow`. A null or
    malformed URL is treated as an empty host and path. URLs are never truncated, duplicate rows and
    null ids are kept, and extra columns are ignored.
    """
    host, path = F.col("host"), F.col("path")
    matched_rule = F.when(F.lit(False), _rule_to_struct(UrlRule("", "", allow=True)))
    for rule in sorted(
        rules, key=lambda rule: (-len(str(rule)), rule.allow, str(rule))
    ):
        matched_rule = matched_rule.when(rule.fits(host, path), _rule_to_struct(rule))
    scored_pages = pages.select("page_id", *parse_host_and_path("url")).withColumns(
        {"decision": matched_rule, "score": model.block_probability(host, path)}
    )
    is_allowed = F.coalesce("decision.allow", F.col("score") < threshold)
    verdict = F.when(is_allowed, "allow").otherwise("block").alias("verdict")
    return scored_pages.select(
        "page_id", "host", "path", "decision.rule", verdict, "score"
    )


def _rule_to_struct(rule: UrlRule) -> Column:
    return F.struct(F.lit(str(rule)).alias("rule"), F.lit(rule.allow).alias("allow"))
