"""Statistical randomness tests for a single token, implemented as column expressions.

A token's encoding is the smallest common alphabet that contains all its symbols. Under the null hypothesis that
the symbols were drawn from that alphabet independently and uniformly, every p-value here is close to uniform.
Names, paths, counters and other non-random text give p-values near 0.
"""

import re
from itertools import accumulate, pairwise
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    cbrt,
    coalesce,
    exp,
    get,
    greatest,
    instr,
    lit,
    log,
    octet_length,
    signum,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from lendloom.llm.expressions import array_sum, bind_once

# Lowercase letters grouped by frequency in European languages: vowels, then common, mid-frequency and rare consonants.
LETTER_CLASSES = ("aeiou", "dhlmnrst", "bcfgkpv", "jqwxyz")

# Alphabets used to encode keys, smallest first, each split into symbol classes that non-random text uses unevenly.
SYMBOL_CLASSES = {
    "decimal": ("01234", "56789"),
    "hex": (digits, "abcdef"),
    "hex_upper": (digits, "ABCDEF"),
    "lower": LETTER_CLASSES,
    "upper": tuple(letters.upper() for letters in LETTER_CLASSES),
    "base32": ("234567", ascii_uppercase),
    "base36": (digits, ascii_lowercase),
    "base36_upper": (digits, ascii_uppercase),
    "letters": (ascii_uppercase, *LETTER_CLASSES),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (digits, ascii_uppercase, ascii_lowercase, "+/"),
    "base64_url": (digits, ascii_uppercase, ascii_lowercase, "-_"),
}
ENCODING_ALPHABETS = {
    name: "".join(classes) for name, classes in SYMBOL_CLASSES.items()
}

_MIN_P_VALUE = 1e-300


def infer_encoding(token: Column) -> Column:
    """Return the smallest encoding whose alphabet contains all of the token's symbols, or null if there is none.

    The struct has ``name``, ``alphabet`` (symbols ordered by class), ``sorted`` (symbols in sort order), ``middle``
    (the alphabet's 1-based midpoint) and ``classes`` (each class's first and last position relative to ``middle``).
    """

    def build_encoding_struct(name: str, alphabet: str) -> Column:
        class_bounds = pairwise(accumulate(map(len, SYMBOL_CLASSES[name]), initial=0))
        midpoint = (len(alphabet) + 1) / 2
        classes = array(
            *[
                lit([start + 1 - midpoint, end - midpoint])
                for start, end in class_bounds
            ]
        )
        sorted_alphabet = "".join(sorted(alphabet))
        fields = {
            "name": name,
            "alphabet": alphabet,
            "sorted": sorted_alphabet,
            "middle": midpoint,
            "classes": classes,
        }
        return struct(*[lit(value).alias(field) for field, value in fields.items()])

    return coalesce(
        *[
            when(
                token.rlike(rf"\A[{re.escape(alphabet)}]++\z"),
                build_encoding_struct(name, alphabet),
            )
            for name, alphabet in ENCODING_ALPHABETS.items()
        ]
    )


def run_randomness_tests(token: Column, encoding: Column) -> Column:
    """Return the ``symbols``, ``classes``, ``runs`` and ``serial`` p-values for a token of two or more symbols."""
    alphabet_size = octet_length(encoding["alphabet"]).cast("double")

    def to_centred_positions(alphabet: Column) -> Column:
        return transform(
            split(token, ""),
            lambda symbol: instr(alphabet, symbol) - encoding["middle"],
        )

    return bind_once(
        to_centred_positions(encoding["alphabet"]),
        lambda values: struct(
            _symbol_uniformity_test(values, alphabet_size).alias("symbols"),
            _class_uniformity_test(values, encoding["classes"], alphabet_size).alias(
                "classes"
            ),
            _runs_test(values).alias("runs"),
            _serial_correlation_test(
                to_centred_positions(encoding["sorted"]), alphabet_size
            ).alias("serial"),
        ),
    )


def combine_p_values(p_values: Column) -> Column:
    """Combine the four p-values using Fisher's method, with Brown's correction for dependence between tests.

    The runs and serial correlation tests measure much the same thing, so the four tests count as three: three
    quarters of Fisher's statistic is chi-squared with six degrees of freedom, whose tail has a closed form.
    """

    def compute_tail_probability(results: Column) -> Column:
        log_p_values = [
            log(greatest(results[name], lit(_MIN_P_VALUE)))
            for name in ("symbols", "classes", "runs", "serial")
        ]
        return bind_once(
            -0.75 * sum(log_p_values),
            lambda half_stat: exp(-half_stat)
            * (1 + half_stat + half_stat * half_stat / 2),
        )

    return bind_once(p_values, compute_tail_probability)


def _symbol_uniformity_test(values: Column, alphabet_size: Column) -> Column:
    def build_state(
        last_value: Column, run_length: Column, sum_of_squares: Column
    ) -> Column:
        return struct(
            last_value.alias("last"),
            run_length.alias("run"),
            sum_of_squares.alias("squares"),
        )

    def merge(acc: Column, value: Column) -> Column:
        run_length = when(value == acc["last"], acc["run"] + 1).otherwise(1.0)
        return build_state(value, run_length, acc["squares"] + 2 * run_length - 1)

    squared_counts = aggregate(
        sort_array(values), build_state(lit(0.0), lit(0.0), lit(0.0)), merge
    )["squares"]
    return _chi_squared_sf(
        alphabet_size * squared_counts / size(values) - size(values), alphabet_size - 1
    )


def _class_uniformity_test(
    values: Column, classes: Column, alphabet_size: Column
) -> Column:
    """Run a chi-squared test on symbol class counts. Pooling symbols gives it statistical power on short tokens too."""

    def chi_squared_term(class_bounds: Column) -> Column:
        first, last = class_bounds[0], class_bounds[1]
        expected = (last - first + 1) / alphabet_size * size(values)
        return (
            F.pow(
                size(F.filter(values, lambda value: value.between(first, last)))
                - expected,
                2,
            )
            / expected
        )

    return _chi_squared_sf(
        array_sum(transform(classes, chi_squared_term), "double"), size(classes) - 1.0
    )


def _runs_test(values: Column) -> Column:
    """Test runs above and below the alphabet's midpoint. Under the null, each step flips sign with probability 0.5."""
    signs = transform(values, lambda value: signum(value))
    return _two_sided_p_value(_sum_adjacent_products(signs) / sqrt(size(values) - 1))


def _serial_correlation_test(values: Column, alphabet_size: Column) -> Column:
    variance = (alphabet_size * alphabet_size - 1) / 12
    return _two_sided_p_value(
        _sum_adjacent_products(values) / variance / sqrt(size(values) - 1)
    )


def _sum_adjacent_products(values: Column) -> Column:
    def sum_products(bound_values: Column) -> Column:
        next_values = F.slice(bound_values, 2, size(bound_values))
        return array_sum(
            transform(
                next_values, lambda value, index: value * get(bound_values, index)
            ),
            "double",
        )

    return bind_once(values, sum_products)


def _chi_squared_sf(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Approximate the chi-squared survival function using the Wilson-Hilferty cube-root transformation."""
    variance = 2 / (9 * degrees_of_freedom)
    return _normal_sf(
        (cbrt(statistic / degrees_of_freedom) - 1 + variance) / sqrt(variance)
    )


def _two_sided_p_value(z: Column) -> Column:
    return 2 * _normal_sf(F.abs(z))


def _normal_sf(z: Column) -> Column:
    """Compute the normal survival function using Page's logistic approximation, accurate to 0.0002 everywhere."""
    return bind_once(z, lambda x: 1 / (1 + exp(1.5976 * x + 0.070566 * F.pow(x, 3))))
