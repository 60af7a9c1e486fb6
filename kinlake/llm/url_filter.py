"""URL filtering with logistic regression on hashed character n-grams and allow/block override rules.

Parsing, feature extraction and scoring use built-in Spark functions, in one pass without a shuffle.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from math import log
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    concat,
    count_if,
    exp,
    from_json,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from kinlake.llm.documents import text_or_empty
from kinlake.runtime import materialize

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
NGRAM_SIZES = (3, 4, 5)
NUM_FEATURES = 1 << 15


class Rule(NamedTuple):
    """An allow/block rule for a lowercase host and its subdomains, matching paths with the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per n-gram hash bucket and an intercept."""

    weights: Sequence[float]
    intercept: float

    def block_probability(self, host: Column, path: Column) -> Column:
        """Return the probability that a URL with this host and path should be blocked."""
        # For longs, hash() matches the Murmur3 hash that HashingTF used to assign buckets in training.
        buckets = transform(
            _hash_ngrams(host, path),
            lambda ngram: pmod(F.hash(ngram), lit(len(self.weights))),
        )

        def compute_margin(weights: Column) -> Column:
            return aggregate(
                array_distinct(buckets),
                lit(self.intercept),
                lambda acc, bucket: acc + weights[bucket],
            )

        # Pass the weights as one literal, bound outside the sum in case Spark evaluates it before constant folding.
        weights_json = lit(json.dumps([[round(weight, 6) for weight in self.weights]]))
        return 1 / (
            1
            + exp(
                -transform(
                    from_json(weights_json, "array<array<double>>"), compute_margin
                )[0]
            )
        )


def extract_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host after the first ``://`` and the path; both are empty if there is no host."""
    host, path = (
        regexp_extract(text_or_empty(url), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return translate(host, ascii_uppercase, ascii_lowercase), path


def train_url_model(
    labelled_urls: DataFrame,
    num_features: int = NUM_FEATURES,
    regularization: float = 1e-3,
) -> UrlModel:
    """Train the model on the ``url`` and ``blocked`` columns, ignoring rows where either is null.

    If only one class is present, the model always predicts it. With no examples, it allows every URL.
    """
    valid_df = labelled_urls.select(
        "url", col("blocked").cast("double").alias("label")
    ).dropna()
    examples = materialize(
        valid_df.select(
            _hash_ngrams(*extract_host_and_path("url")).alias("grams"), "label"
        )
    )
    num_blocked, num_allowed = examples.agg(
        count_if(col("label") > 0), count_if(col("label") == 0)
    ).first()
    if not num_blocked or not num_allowed:
        return UrlModel([0.0], log((num_blocked + 0.5) / (num_allowed + 1)))
    train_df = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=num_features, binary=True
    ).transform(examples)
    model = LogisticRegression(
        regParam=regularization, standardization=False, maxIter=500, tol=1e-4
    ).fit(train_df)
    return UrlModel(model.coefficients.toArray().tolist(), model.intercept)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return each row's id, ``host``, ``path``, ``rule``, ``verdict`` and the model's ``block_probability``.

    The longest matching rule takes precedence, and ties resolve to block. If no rule matches, ``rule`` is null
    and the URL is blocked when its probability is at least ``threshold``. The rules are inlined in the query
    plan, so they should be a short hand-written list.

    A URL that is null or has no ``://`` is classified with an empty host and path. Returns one row per input row,
    including duplicates and rows with a null id; other columns are ignored.
    """
    parsed = pages.select(col(id_column), *extract_host_and_path(url_column)).toDF(
        "id", "host", "path"
    )
    host, path = col("host"), col("path")
    rules_by_precedence = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block")
    )
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in rules_by_precedence
    ]
    matched_rule = coalesce(
        *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
    )
    scored = parsed.withColumns(
        {"rule": matched_rule, "block_probability": model.block_probability(host, path)}
    )
    model_verdict = when(col("block_probability") >= threshold, "block").otherwise(
        "allow"
    )
    return scored.select(
        col("id").alias(id_column),
        "host",
        "path",
        col("rule.name").alias("rule"),
        coalesce("rule.verdict", model_verdict).alias("verdict"),
        "block_probability",
    )


def _hash_ngrams(host: Column, path: Column) -> Column:
    """Hash host and path character n-grams in separate namespaces, after lowercasing and normalizing digits to 0."""

    def hash_component(namespace: str, component: Column) -> Column:
        padded = concat(
            lit("."), regexp_replace(lower(component), "[0-9]", "0"), lit(".")
        )
        ngrams = [
            regexp_extract_all(padded, lit(f"(?s)(?=(.{{{size}}}))"), 1)
            for size in NGRAM_SIZES
        ]
        return transform(concat(*ngrams), lambda ngram: xxhash64(lit(namespace), ngram))

    return concat(hash_component("host", host), hash_component("path", path))
