"""Secret detection using known credential patterns and statistical randomness tests.

Every token long enough to be a key, including words and numbers, is scored with the tests in ``randomness``. A token
that fails is split and its parts are tested, since a key may follow a path or a prefix. In a large corpus some
non-random tokens pass by chance, especially short ones. The p-value cutoff is therefore calibrated on the whole
corpus for each encoding and length, to bound the estimated false discovery rate (FDR).
"""

import math
from collections.abc import Mapping, Sequence
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count_if,
    create_map,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    log2,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    when,
    xxhash64,
)

from lendloom.functions.measures import is_true
from lendloom.llm import randomness
from lendloom.llm.expressions import bind_once, text_or_empty
from lendloom.llm.spans import tag_spans, sort_spans, find_regexp_spans
from lendloom.operators.lineage import materialise
from lendloom.operators.reshape import union_all

PATTERN_KINDS = ("assign", "access", "hex")
SECRET_KINDS = (*PATTERN_KINDS, "random")

ASSIGNED_VALUE_TEMPLATE = r"""[:=]\x20*["']?([A-Za-z0-9+/_.=-]{%d,})"""
ASSIGNMENT_PATTERN = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*"""
    + ASSIGNED_VALUE_TEMPLATE % 1
)
MIN_ASSIGNED_VALUE_LENGTH = 12
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{14,}"

# Character classes tried at every position list their characters explicitly: Java's regex engine uses a lookup
# table for those, but checks ranges one by one.
HEX_KEY_PATTERN = f"[{digits}abcdef]{{16,}}"

# Character classes for each tokenisation level: a whole token, a path segment, and a part between any separators.
TOKEN_CHAR_CLASSES = tuple(
    f"[{ascii_letters}{digits}{separators}]" for separators in ("+/_-", "+_-", "")
)

# Candidate p-value cutoffs for each (encoding, length) stratum, from the most lenient to the strictest.
P_VALUE_CUTOFFS = tuple(2.0**-power for power in range(10, 0, -1))

# The (minimum length, minimum p-value) for flagging a token without support from others in its stratum.
# Words and numbers look much more random than non-random text in a mixed alphabet does.
PLAIN_ENCODINGS = ("decimal", "lower", "upper")
ALONE_IF_MIXED = (16, 2.0**-10)
ALONE_IF_PLAIN = (24, 2.0**-4)

# Otherwise the stratum needs this many tokens with a p-value of at least 0.5, and a cutoff low enough for an
# excess of false positives to be detectable.
COMPANY, STRICTEST_IN_COMPANY = 20, 2.0**-4


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.05, min_bits: int = 48
) -> DataFrame:
    """Return ``doc_id`` and the secret ``spans`` of every row, sorted by start and then in ``SECRET_KINDS`` order.

    A token is a candidate key if its alphabet and length can encode ``min_bits``: by default 8 base64 characters,
    11 lowercase letters or 15 digits. Anything shorter is easy to brute-force and cannot be told apart from a word.

    Each kind is matched independently, so spans of different kinds may overlap. Texts are scanned in full
    regardless of length; null and empty texts have no spans. Ids are passed through, so null ids and duplicate
    rows each produce an output row. Other columns are not read. Empty input gives an empty result.
    """
    cutoffs = estimate_fdr_cutoffs(
        compute_token_p_values(docs, min_bits), false_discovery_rate
    )
    secret_spans = concat(
        find_pattern_spans(text_or_empty()),
        find_random_token_spans(text_or_empty(), cutoffs, min_bits),
    )
    return docs.select("doc_id", sort_spans(secret_spans, SECRET_KINDS).alias("spans"))


def find_pattern_spans(text: Column) -> Column:
    """Return the spans of credential assignments, cloud access keys and long hexadecimal strings."""
    # Prefilter on a long assigned value: few texts have one, and it is far cheaper than trying every credential
    # name at every position.
    prefiltered_text = when(
        text.rlike(ASSIGNED_VALUE_TEMPLATE % MIN_ASSIGNED_VALUE_LENGTH), text
    ).otherwise("")
    assignments = F.filter(
        find_regexp_spans(prefiltered_text, ASSIGNMENT_PATTERN),
        lambda match: F.length(regexp_extract(match["value"], ASSIGNMENT_PATTERN, 2))
        >= MIN_ASSIGNED_VALUE_LENGTH,
    )
    return concat(
        tag_spans(assignments, "assign"),
        tag_spans(find_regexp_spans(text, ACCESS_KEY_PATTERN), "access"),
        tag_spans(find_regexp_spans(text, HEX_KEY_PATTERN), "hex"),
    )


def compute_token_p_values(docs: DataFrame, min_bits: int) -> DataFrame:
    """Score the distinct tokens at each tokenisation level, keeping those that reach the most lenient cutoff.

    The result has ``encoding``, rounded ``length``, ``p_value`` and ``token_hash``.
    """
    token = col("token")
    remaining = docs.select(text_or_empty().alias("token"))
    passed_by_level = []
    for pattern in _build_token_patterns(
        min_bits, shortest_word=math.ceil(min_bits / math.log2(52))
    ):
        tokens = remaining.select(
            explode(regexp_extract_all(token, lit(pattern), 0)).alias("token")
        ).distinct()
        scored = materialise(
            tokens.select(token, inline(array(_score_token(token, min_bits))))
        )
        remaining = scored.filter(
            ~is_true(col("p_value") >= P_VALUE_CUTOFFS[0]) & token.rlike("[^A-Za-z0-9]")
        )
        passed_by_level.append(scored.filter(col("p_value") >= P_VALUE_CUTOFFS[0]))
    return union_all(passed_by_level).select(
        "encoding", "length", "p_value", xxhash64(token).alias("token_hash")
    )


def estimate_fdr_cutoffs(
    tokens: DataFrame, false_discovery_rate: float
) -> dict[tuple[str, int], float]:
    """Return, per encoding and length, the most lenient cutoff whose estimated FDR is within the bound.

    This uses Storey's two-group estimator. Random tokens have uniform p-values while non-random text almost never
    exceeds 0.5, so twice the count above 0.5 estimates the number of random tokens. Any excess over their expected
    count at a cutoff is treated as false positives. The count's upper confidence limit is used, so that a single
    key is still detected if it is long enough. Strata where keys cannot be told apart from non-random text get no
    cutoff. Tokens are deduplicated before counting. At most 120 rows per encoding are collected to the driver.
    """
    counts_by_cutoff = array(
        *[count_if(col("p_value") >= cutoff) for cutoff in P_VALUE_CUTOFFS]
    )
    strata = tokens.distinct().groupBy("encoding", "length").agg(counts_by_cutoff)
    cutoffs = {}
    for encoding, length, pass_counts in strata.collect():
        num_above_half = pass_counts[-1]
        max_random_tokens = 2 * (num_above_half + 2 * math.sqrt(num_above_half) + 3)
        min_standalone_length, min_standalone_cutoff = (
            ALONE_IF_PLAIN if encoding in PLAIN_ENCODINGS else ALONE_IF_MIXED
        )
        for cutoff, count in zip(P_VALUE_CUTOFFS, pass_counts):
            allows_standalone = (
                length >= min_standalone_length and cutoff >= min_standalone_cutoff
            )
            has_support = num_above_half >= COMPANY and cutoff <= STRICTEST_IN_COMPANY
            if (allows_standalone or has_support) and count * (
                1 - false_discovery_rate
            ) <= max_random_tokens * (1 - cutoff):
                cutoffs[encoding, length] = cutoff
                break
    return cutoffs


def find_random_token_spans(
    text: Column, cutoffs: Mapping[tuple[str, int], float], min_bits: int
) -> Column:
    """Return spans of tokens that reach the cutoff for their encoding and length, recursing into those that do not."""
    entries = [
        lit(item)
        for (name, length), cutoff in cutoffs.items()
        for item in (f"{name}:{length}", cutoff)
    ]
    cutoff_map = create_map(*entries).cast("map<string, double>")

    def meets_cutoff(score: Column) -> Column:
        return (
            score["p_value"]
            >= cutoff_map[concat_ws(":", score["encoding"], score["length"])]
        )

    def find_spans(segment: Column, offset: Column, patterns: Sequence[str]) -> Column:
        def match_to_spans(match: Column) -> Column:
            token = match["value"]
            start = offset + match["start"]
            token_span = array(
                struct(start.alias("start"), (offset + match["end"]).alias("end"))
            )
            spans = when(
                bind_once(_score_token(token, min_bits), meets_cutoff), token_span
            )
            if patterns[1:]:
                spans = spans.when(
                    token.rlike("[^A-Za-z0-9]"), find_spans(token, start, patterns[1:])
                )
            return spans.otherwise(array())

        return flatten(
            transform(find_regexp_spans(segment, patterns[0]), match_to_spans)
        )

    # Skip words shorter than every length that has a cutoff: they would fail anyway, and make up most of any text.
    word_lengths = [
        length
        for name, length in cutoffs
        if randomness.ENCODING_ALPHABETS[name].isalpha()
    ]
    return tag_spans(
        find_spans(
            text,
            lit(0),
            _build_token_patterns(min_bits, min(word_lengths, default=1000)),
        ),
        "random",
    )


def _build_token_patterns(min_bits: int, shortest_word: int) -> list[str]:
    """Build one regex per tokenisation level, matching maximal runs of its characters that are long enough.

    Letter-only tokens must be at least ``shortest_word`` long. Single-case words need more letters to encode
    ``min_bits``, so shorter ones are filtered out before they are copied and shuffled.
    """
    min_length = max(2, math.ceil(min_bits / 6))
    min_single_case_length = math.ceil(min_bits / math.log2(26))
    min_word_lengths = {
        ascii_lowercase: min_single_case_length,
        ascii_letters: shortest_word,
        ascii_uppercase: min_single_case_length,
    }
    short_word_pattern = "|".join(
        f"[{letters}]{{0,{length - 1}}}+"
        for letters, length in min_word_lengths.items()
    )
    return [
        f"(?<!{char_class})(?={char_class}{{{min_length}}})(?!(?:{short_word_pattern})(?!{char_class})){char_class}++"
        for char_class in TOKEN_CHAR_CLASSES
    ]


def _score_token(token: Column, min_bits: int) -> Column:
    """Return a token's ``encoding``, ``length`` and ``p_value``, or null if it is too short for its encoding.

    The length is rounded down to its three most significant bits, so tokens are bucketed with others within 25%
    of their length.
    """
    length = octet_length(token)
    length_bucket = length - length % F.pow(
        2, greatest(F.length(F.bin(length)) - 3, lit(0))
    ).cast("int")

    def score_with_encoding(encoding: Column) -> Column:
        p_value = randomness.combine_p_values(
            randomness.run_randomness_tests(token, encoding)
        )
        result = struct(
            encoding["name"].alias("encoding"),
            length_bucket.alias("length"),
            p_value.alias("p_value"),
        )
        return when(
            length * log2(octet_length(encoding["alphabet"])) >= min_bits, result
        )

    return bind_once(randomness.infer_encoding(token), score_with_encoding)
