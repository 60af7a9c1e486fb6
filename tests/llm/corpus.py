"""Small test corpora and naive reference implementations of the operators. All texts are synthetic."""

import re
from itertools import combinations
from random import Random
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
ASCII_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "id key row line lines pos col site hash size label score spans tokens n_tokens view host".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t\r\n",
    "x",
    "Two  Words ",
    "it's a <|endoftext|> and  <|startoftext|>.<|ENDOFTEXT|> <s> a</s>",
    "caf\u00e9 cafe\u0301 \u0301x I\u0307 \u0130stanbul \u039f\u0394\u039f\u03a3.",
    " \u00a0a\u00a0 b\u2003 \u2581 c\u3000\nd \x85 e",
    "\U0001f600\U0001f468\u200d\U0001f469 \u6f22\u5b57\u3002 \x00 nul\x1c sep",
    "wait... what?!'s 3.14, 1,000;a:b .x\n\n\n  indented\r\nend  ",
]


def generate_text(seed, num_words):
    """Generate a sequence of ``num_words`` random words that is unique to ``seed``."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(ascii_lowercase, k=rng.randint(5, 9)))
        for _ in range(num_words)
    )


def documents(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(spark, DOCUMENTS_SCHEMA, enumerate(texts))


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMN_NAMES if name not in df.columns}
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def shingle_set(text, shingle_size):
    words = re.findall(r"[^\x20\x09-\x0d]+", (text or "").translate(ASCII_LOWER))
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force_duplicate_groups(texts, shingle_size, threshold_percent):
    """Compute the expected ``find_near_duplicate_groups`` rows by all-pairs Jaccard similarity. IDs start at 0."""
    shingles, groups = [shingle_set(text, shingle_size) for text in texts], list(
        range(len(texts))
    )
    for i, j in combinations(range(len(texts)), 2):
        overlap = len(shingles[i] & shingles[j]) if groups[i] != groups[j] else 0
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingles[i]) + len(shingles[j]) - overlap
        ):
            min_group, max_group = sorted((groups[i], groups[j]))
            groups = [min_group if group == max_group else group for group in groups]
    return [
        (doc_id, len(shingles[doc_id]), group, doc_id == group)
        for doc_id, group in enumerate(groups)
    ]


def assert_gradients_match(loss_fn, params, gradients, rng):
    """Check each gradient against a central finite difference in a random direction."""
    for name, gradient in gradients.items():
        step = 1e-6 * rng.normal(size=params[name].shape)
        loss_delta = loss_fn(params | {name: params[name] + step}) - loss_fn(
            params | {name: params[name] - step}
        )
        assert (
            abs(loss_delta - 2 * (gradient * step).sum())
            <= 1e-4 * abs(loss_delta) + 1e-12
        ), name
