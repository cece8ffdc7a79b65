"""All keys and passwords in this module are synthetic test data."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit

from lendloom.llm import randomness, secret_scan, spans
from lendloom.llm.secret_scan import (
    P_VALUE_CUTOFFS,
    PLAIN_ENCODINGS,
    estimate_fdr_cutoffs,
    find_secrets,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text
from tests.tables import make_df, values

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def reference_spans(text: str | None) -> tuple:
    matched_spans = [
        (*match.span(), kind)
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return tuple(sorted(matched_spans, key=lambda span: span[0]))


def test_pattern_spans_match_reference_regexes(spark):
    rng = random.Random(3)
    fragments = [
        "token",
        "API_KEY",
        "PassWd",
        "ſecret",
        "=",
        " : ",
        '"',
        "AKIA",
        "AB12CD7",
        "09afbe17",
        "x.",
        *"😀 \n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "é token=0123456789abcdef " * 5000,
        "f" * 200_000,
        "token=x.token: abcdefghijkl",
    ]
    rows = [*enumerate(texts), (None, "secret=abcdefghijkl"), (0, texts[0])]
    result_df = find_secrets(documents(spark, rows)).select(
        "doc_id", spans.filter_spans_by_kind(col("spans"), list(REFERENCE_RULES))
    )
    expected = Counter((doc_id, reference_spans(text)) for doc_id, text in rows)
    assert {span[2] for _, doc_spans in expected for span in doc_spans} == set(
        REFERENCE_RULES
    )
    assert (
        Counter(
            (doc_id, tuple(map(tuple, doc_spans)))
            for doc_id, doc_spans in result_df.collect()
        )
        == expected
    )


def test_assignment_rule_requires_twelve_characters_and_handles_edge_cases(spark):
    separators = ["=", ":", "' :  '", '"="', "==", ":\n"]
    texts = [
        f"url: x Token{separator}{'v.' * 7:.{length}}"
        for separator in separators
        for length in (11, 12)
    ] + [None, "", ":"]
    rows = [*enumerate(texts), (None, texts[1]), (1, texts[1])]
    result_df = find_secrets(documents(spark, rows)).select(
        "doc_id", spans.filter_spans_by_kind(col("spans"), ["assign"])
    )
    expected = Counter((doc_id, reference_spans(text)) for doc_id, text in rows)
    assert (
        Counter(
            (doc_id, tuple(map(tuple, doc_spans)))
            for doc_id, doc_spans in result_df.collect()
        )
        == expected
    )


def test_tokens_below_min_bits_are_not_materialised(spark, monkeypatch):
    materialised_tokens = []

    def spy_materialise(df):
        materialised_tokens.extend(values(df, "token"))
        return df

    monkeypatch.setattr(secret_scan, "materialise", spy_materialise)
    long_enough = [
        "Wonderful",
        "comfortable",
        "COMFORTABLE",
        "wonderfu1",
        "remarkable2",
    ]
    too_short = ["Together", "wonderful", "remarkable", "REMARKABLE"]
    secret_scan.compute_token_p_values(
        documents(spark, [(1, " ".join(too_short + long_enough)), (2, None)]),
        min_bits=48,
    )
    assert sorted(materialised_tokens) == sorted(long_enough)


def test_flags_bare_random_keys_but_not_structured_text(spark):
    rng = random.Random(4)
    mixed_alphabets = [
        alphabet
        for name, alphabet in randomness.ENCODING_ALPHABETS.items()
        if name not in PLAIN_ENCODINGS
    ]
    keys = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in mixed_alphabets
        for length in (24, 44)
    ]
    non_secrets = [
        "getUserAccountBalanceByCustomerId",
        "src/main/resources/application",
        "the_quick_brown_fox_jumps_over",
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "aZ1aZ1aZ1aZ1aZ1aZ1aZ1aZ1",
        "XXXXXXXXXXXXXXXXXXXX1234",
        "-" * 40,
        "Donaudampfschifffahrtsgesellschaft",
        "40213377819905562284",
        "state-of-the-art-results",
        random_text(rng, 300),
    ]
    spans_by_doc = dict(
        find_secrets(
            documents(spark, enumerate(f"é {token}." for token in keys + non_secrets))
        ).collect()
    )
    for doc_id, token in enumerate(keys + non_secrets):
        flagged = [
            tuple(span) for span in spans_by_doc[doc_id] if span.kind == "random"
        ]
        assert flagged == (
            [(2, 2 + len(token), "random")] if token in keys else []
        ), token


def test_detects_plain_short_and_prefixed_keys_within_false_discovery_rate(spark):
    rng = random.Random(6)
    cases = [
        ("", "base62", 15),
        ("", "base62", 10),
        ("", "lower", 24),
        ("", "upper", 20),
        ("", "letters", 24),
        ("", "decimal", 30),
        ("", "base62", 24),
        ("live_key_", "hex_upper", 32),
        ("https://files.example.org/api/v2/downloads/", "base62", 32),
        ("storage/shared/exports/", "base64_url", 43),
    ]
    keys = [
        (case, "".join(rng.choices(randomness.ENCODING_ALPHABETS[case[1]], k=case[2])))
        for case in cases * 200
    ]
    words = [
        random_text(rng, rng.randint(2, 4))
        .replace(" ", "")
        .replace("é", "e")
        .replace("ß", "s")
        for _ in range(9000)
    ]
    texts = [f"é {case[0]}{key} end" for case, key in keys] + [
        " ".join(words),
        " ".join(map(str.capitalize, words)),
    ]
    spans_by_doc = dict(find_secrets(documents(spark, enumerate(texts))).collect())

    def is_detected(doc_id: int, key: str) -> bool:
        start = texts[doc_id].index(key)
        return any(
            span.kind == "random" and span.start <= start <= span.end - len(key)
            for span in spans_by_doc[doc_id]
        )

    true_positives = Counter(
        case for doc_id, (case, key) in enumerate(keys) if is_detected(doc_id, key)
    )
    assert min(true_positives[case] for case in cases) >= 180, true_positives
    false_positives = len(spans_by_doc[len(keys)]) + len(spans_by_doc[len(keys) + 1])
    assert false_positives < 0.05 * true_positives.total()


def reference_randomness_tests(token: str) -> list[float]:
    """Return reference p-values for the four randomness tests, using exact normal and chi-squared tails."""
    classes = next(
        classes
        for classes in randomness.SYMBOL_CLASSES.values()
        if set(token) <= set("".join(classes))
    )
    alphabet, length = "".join(classes), len(token)

    def uniformity_p_value(groups) -> float:
        observed = np.array([sum(map(token.count, group)) for group in groups])
        expected = np.array([len(group) for group in groups]) * length / len(alphabet)
        half_chi2 = ((observed - expected) ** 2 / expected).sum() / 2 + 1e-12
        shape = (len(groups) - 1) / 2
        return 1 - sum(
            math.exp(
                (shape + k) * math.log(half_chi2)
                - half_chi2
                - math.lgamma(shape + k + 1)
            )
            for k in range(400)
        )

    def independence_p_value(scores: list[float]) -> float:
        return math.erfc(
            abs(np.dot(scores[1:], scores[:-1])) / math.sqrt(2 * (length - 1))
        )

    ranks = np.arange(len(alphabet))
    signs = [
        1 if 2 * alphabet.index(symbol) < len(alphabet) else -1 for symbol in token
    ]
    z_scores = [
        (sorted(alphabet).index(symbol) - ranks.mean()) / ranks.std()
        for symbol in token
    ]
    return [
        uniformity_p_value(alphabet),
        uniformity_p_value(classes),
        independence_p_value(signs),
        independence_p_value(z_scores),
    ]


def test_randomness_tests_match_reference(spark):
    rng, token_col = random.Random(7), col("token")
    alphabets = list(randomness.ENCODING_ALPHABETS.values()) * 30
    df = make_df(
        spark,
        "token string",
        [
            ("".join(rng.choices(alphabet, k=rng.randint(9, 60))),)
            for alphabet in alphabets
        ],
    )
    for token, p_values in df.select(
        token_col,
        randomness.run_randomness_tests(
            token_col, randomness.infer_encoding(token_col)
        ),
    ).collect():
        assert list(p_values) == pytest.approx(
            reference_randomness_tests(token), rel=0.06, abs=0.004
        ), token


def test_p_values_are_near_uniform_for_random_tokens_and_small_for_biased_tokens(spark):
    rng = random.Random(5)
    tokens = [
        "".join(rng.choices(alphabet, k=40))
        for alphabet in randomness.ENCODING_ALPHABETS.values()
        for _ in range(250)
    ]
    biased_tokens = {
        "symbols": "".join(rng.choices("07af", k=60)),
        "classes": "".join(rng.sample("abcdefghijklmnopqrstuvwxyzQ7", 28)),
        "runs": "".join(
            rng.choice("01234567") + rng.choice("89abcdef") for _ in range(20)
        ),
        "serial": "".join(sorted(tokens[0])),
    }
    token_col = col("token")
    p_values_col = randomness.run_randomness_tests(
        token_col, randomness.infer_encoding(token_col)
    )
    df = make_df(
        spark,
        "token string",
        [(token,) for token in [*tokens, *biased_tokens.values()]],
    ).repartition(2)
    results = {
        row[0]: row[1:]
        for row in df.select(
            token_col, p_values_col, randomness.combine_p_values(p_values_col)
        ).collect()
    }

    p_values = np.array([results[token][1] for token in tokens])
    assert all(
        abs((p_values < alpha).mean() - alpha) < 0.01 + alpha / 8
        for alpha in (0.001, 0.05, 0.25, 0.5)
    )
    assert all(
        results[token][0][test_name] < 1e-4
        for test_name, token in biased_tokens.items()
    )


def test_non_random_tokens_raise_fdr_cutoff_only_in_their_stratum(spark):
    uniform = list(np.linspace(0.002, 1, 400))
    rows = (
        [("crowded", p) for p in uniform + [0.003] * 900]
        + [("clean", p) for p in uniform]
        + [("lone", 0.002)]
    )
    rows += [("lower", 0.3), *[("words", p**6) for p in uniform * 9]]
    tokens = [(*row, i) for i, row in enumerate(rows)] + [("copied", 0.002, -1)] * 500
    df = make_df(spark, "encoding string, p_value double, token_hash long", tokens)
    cutoffs = estimate_fdr_cutoffs(
        df.withColumn("length", explode(lit([14, 24]))), 0.05
    )
    short_cutoffs, long_cutoffs = (
        {
            name: cutoff
            for (name, token_length), cutoff in cutoffs.items()
            if token_length == length
        }
        for length in (14, 24)
    )
    assert short_cutoffs == {"crowded": 2**-8, "clean": P_VALUE_CUTOFFS[0]}
    assert long_cutoffs == {
        **short_cutoffs,
        "lone": P_VALUE_CUTOFFS[0],
        "copied": P_VALUE_CUTOFFS[0],
        "lower": 2**-4,
        "words": 0.5,
    }


def test_redaction_merges_overlapping_spans(spark):
    span_lists = [
        [(0, 2, "a"), (4, 8, "a"), (5, 6, "b"), (8, 9, "b")],
        [(9, 11, "a")],
        [],
    ]
    df = make_df(
        spark, f"place int, spans {spans.SPANS_TYPE}", list(enumerate(span_lists))
    )
    redacted_df = df.select(
        "place", spans.redact_spans(lit("01😀3456789x"), col("spans"), "*")
    )
    assert values(redacted_df) == [
        (0, "*😀3*9x"),
        (1, "01😀345678*"),
        (2, "01😀3456789x"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(documents(spark, [])).isEmpty()
