"""Group spelling variants by mapping each rare word to a much more frequent word at edit distance 1.

An insertion or deletion changes one element of a word's letter multiset and a substitution changes two, so words one
edit apart share a ``PartEnum`` signature. Signatures alone would also match all anagrams, so the join key includes a
second lossless filter: a single edit leaves either the first or the last half of the shorter word unchanged.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    length,
    levenshtein,
    lit,
    octet_length,
    overlay,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from lendloom.llm.expressions import bind_once, text_or_empty
from lendloom.llm.part_enum import PartEnum
from lendloom.operators.joins import broadcast_if_small, lookup_join
from lendloom.operators.lineage import materialise
from lendloom.operators.reshape import explode_records

LATIN_WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"
DEFAULT_SIGNATURE_SCHEME = PartEnum(distance=2)

# Buckets with more words than this are split by edit position before pairs are generated.
MAX_BUCKET_SIZE = 64

# Spark's built-in levenshtein is the fastest check for words up to this length, but takes quadratic time.
MAX_TYPICAL_WORD_LENGTH = 100


def extract_words(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every run of Latin-1 letters in the full texts, with A to Z lowercased.

    Null and empty texts produce no rows, duplicate rows are not deduplicated, and other columns are not read.
    """
    lowered = translate(text_or_empty(), ascii_uppercase, ascii_lowercase)
    return docs.select(
        "doc_id",
        explode(regexp_extract_all(lowered, lit(LATIN_WORD_PATTERN), 0)).alias("word"),
    )


def group_variants(
    occurrences: DataFrame,
    *,
    min_length: int = 5,
    min_count: int = 3,
    min_ratio: float = 2,
    scheme: PartEnum = DEFAULT_SIGNATURE_SCHEME,
    largest_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return one row per ``word`` with at least ``min_length`` code points and a count ``n`` of at least ``min_count``.

    ``n_near`` is the number of such words at edit distance 1. The most frequent of them, with ties broken by
    code-point order, is the word's preferred ``form`` if its count ``form_n`` is at least ``min_ratio`` times ``n``;
    otherwise both are null. ``root`` is the word reached by following ``form`` links transitively.

    Words may be of any length and script. Every row counts as an occurrence, including duplicates. Null words are
    ignored, other columns are not read, and empty input gives an empty result.
    """
    if min_ratio <= 1:
        raise ValueError(
            "A form must be more frequent than its variant, or forms could go round in a circle"
        )
    eligible_words = occurrences.select("word").filter(
        length("word") >= max(min_length, 1)
    )
    word_counts = (
        eligible_words.groupBy("word")
        .agg(count("*").alias("n"))
        .filter(col("n") >= min_count)
    )
    words = materialise(
        word_counts.withColumn("signatures", scheme.signatures(col("word")))
    )

    symmetric_pairs = explode_records(
        {
            "word": col(word_col),
            "near": struct(
                (-col(count_col)).alias("rarity"), col(other_col).alias("word")
            ),
        }
        for word_col, other_col, count_col in [
            ("word", "other", "other_n"),
            ("other", "word", "n"),
        ]
    )
    neighbours = (
        find_one_edit_pairs(words, scheme, largest_bucket)
        .select(symmetric_pairs)
        .groupBy("word")
        .agg(count("*").alias("n_near"), F.min("near").alias("best"))
    )
    form = when(-col("best.rarity") >= min_ratio * col("n"), col("best"))
    forms = materialise(
        words.join(neighbours, "word", "left").select(
            "word",
            form["word"].alias("form"),
            "n",
            zeroifnull("n_near").alias("n_near"),
            (-form["rarity"]).alias("form_n"),
        )
    )
    with_roots = forms.join(_find_roots(forms), "word", "left")
    return with_roots.select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def find_one_edit_pairs(
    words: DataFrame,
    scheme: PartEnum = DEFAULT_SIGNATURE_SCHEME,
    largest_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each ``(word, other)`` pair one edit apart once, given distinct words with ``n`` and ``signatures``."""
    word, other = col("word"), col("other")
    is_match = when(
        octet_length(other) <= MAX_TYPICAL_WORD_LENGTH, levenshtein(word, other) == 1
    )
    return (
        generate_candidate_pairs(words, scheme, largest_bucket)
        .filter(is_match.otherwise(_is_one_edit_apart(word, other)))
        .distinct()
    )


def generate_candidate_pairs(
    words: DataFrame,
    scheme: PartEnum = DEFAULT_SIGNATURE_SCHEME,
    largest_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return the pairs that share a bucket, possibly with duplicates. ``word`` is the shorter, or else sorts first.

    In an oversized bucket, words are paired only if they also match outside one position, which holds exactly for
    words one edit apart. A word therefore has at most ``largest_bucket`` false positives in each of its few buckets.
    """
    word = col("word")
    is_longer = col("is_longer")
    signatures = col("signatures")
    insertion_signatures = array(
        *[signatures[index] for index in scheme.enough_for_one_difference()]
    )
    entries = (
        words.select("*", _prefix_suffix_keys(word))
        .withColumn(
            "signature",
            explode(when(is_longer, insertion_signatures).otherwise(signatures)),
        )
        .select("word", "n", "is_longer", xxhash64("signature", "half").alias("bucket"))
    )
    oversized_buckets = broadcast_if_small(
        entries.groupBy("bucket").count().filter(col("count") > largest_bucket)
    )
    sub_bucket_keys = when(col("count").isNull(), lit([0])).otherwise(
        _edit_position_keys(word, is_longer)
    )
    # Each key has few rows at this point, so a window performs the self-join with one shuffle instead of two.
    candidates = collect_list(struct("word", "n", "is_longer")).over(
        Window.partitionBy("key")
    )
    return (
        lookup_join(entries, oversized_buckets, ["bucket"])
        .withColumn("cell", explode(sub_bucket_keys))
        .select(xxhash64("bucket", "cell").alias("key"), "word", "n", "is_longer")
        .withColumn("partners", candidates)
        .filter(~is_longer & (size("partners") > 1))
        .select(
            "word", "n", inline("partners").alias("other", "other_n", "other_is_longer")
        )
        .filter(col("other_is_longer") | (word < col("other")))
        .drop("other_is_longer")
    )


def _prefix_suffix_keys(word: Column) -> Column:
    """Explode a word into prefix and suffix blocking keys, as the longer word of a pair (``is_longer``) and not."""
    records = []
    for is_longer in (False, True):
        shorter_length = length(word) - int(is_longer)
        prefix_length = shiftright(shorter_length, 1)
        for side, half in enumerate(
            [F.left(word, prefix_length), F.right(word, shorter_length - prefix_length)]
        ):
            records.append(
                {
                    "is_longer": is_longer,
                    "half": xxhash64(shorter_length, lit(side), half),
                }
            )
    return explode_records(records)


def _edit_position_keys(word: Column, is_longer: Column) -> Column:
    """Return blocking keys that two words share if they differ by one substitution or one deletion."""
    any_position = lit(0)

    def deletion_key(position: Column) -> Column:
        remainder = overlay(word, lit(""), position, 1)
        return xxhash64(when(is_longer, any_position).otherwise(position), remainder)

    keys = array_distinct(transform(sequence(lit(1), length(word)), deletion_key))
    return when(is_longer, keys).otherwise(
        array_append(keys, xxhash64(any_position, word))
    )


def _is_one_edit_apart(word: Column, other: Column) -> Column:
    """Check in linear time whether two different words are identical after their first mismatch."""
    length_diff = length(other) - length(word)
    char_matches = zip_with(
        split(word, ""), split(other, ""), lambda left, right: left.eqNullSafe(right)
    )
    return length_diff.between(0, 1) & bind_once(
        array_position(char_matches, False).cast("int"),
        lambda pos: (pos > 0)
        & (substr(word, pos + 1 - length_diff) == substr(other, pos + 1)),
    )


def _find_roots(forms: DataFrame) -> DataFrame:
    """Find the ``root`` of each word that has a form by pointer doubling. Counts grow along a chain, so it is short."""
    pointers = forms.filter(col("form").isNotNull()).select(
        "word", col("form").alias("root")
    )
    while True:
        next_hops = materialise(
            lookup_join(pointers, pointers.toDF("root", "further"), ["root"])
        )
        if next_hops.filter(col("further").isNotNull()).isEmpty():
            return pointers
        pointers = next_hops.select("word", coalesce("further", "root").alias("root"))
