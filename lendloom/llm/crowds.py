"""Split oversized MinHash buckets into small ones without losing any similar pair.

Pages generated from the same template collide in every MinHash band, so banding cannot separate them. Prefix
filtering can (Xiao, Wang, Lin and Yu, WWW 2008): with shingles ordered from rarest to most frequent, similar documents
must share a shingle within a short prefix. The same holds for the shingles after that match, so a bucket that is still
oversized is split recursively on the next shared shingle. Buckets stay small however many documents collide.

Shingles that occur in exactly the same documents, such as those of a phrase in a template slot, are merged into one
weighted block.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, desc, greatest, lit, xxhash64

from lendloom.operators.joins import broadcast_if_small, lookup_join
from lendloom.operators.lineage import materialise
from lendloom.operators.reshape import union_all

DOCUMENT_COLUMNS = ["doc_id", "component_id", "n_shingles"]

# Approximate cost, in comparisons, of shuffling a text to one additional bucket.
PLACING_COST = 30
# Split a bucket only if its cost drops below this fraction, which keeps the recursion depth logarithmic.
WORTHWHILE_SHARE = 0.8


def with_minority_counts(members: DataFrame) -> DataFrame:
    """Keep buckets that span multiple components and add ``strays``, the member count outside the largest component."""
    component_sizes = members.groupBy("bucket", "component_id").count()
    minority_counts = (
        component_sizes.groupBy("bucket")
        .agg((F.sum("count") - F.max("count")).alias("strays"))
        .filter("strays > 0")
    )
    return lookup_join(members, minority_counts, ["bucket"], "inner")


def work(members: DataFrame) -> float:
    """Estimate the cost, in comparisons, of comparing every member with its bucket's minority members (``strays``)."""
    return members.agg(F.sum(_bucket_cost())).first()[0] or 0


def find_shared_blocks(shingles: DataFrame) -> DataFrame:
    """Return the blocks of each ``entry`` that also occur in other components.

    An entry is a document (``DOCUMENT_COLUMNS``) with one of its texts. ``weight`` is the block's shingle count,
    ``rest`` the suffix sum of weights from this block to the most frequent one, and ``shared`` the entry's total weight.
    """
    shingle_stats = shingles.groupBy("shingle").agg(
        count("*").alias("holders"),
        bit_xor("entry").alias("block"),
        (F.min("component_id") < F.max("component_id")).alias("is_shared"),
    )
    entry_window = Window.partitionBy("entry")
    frequency_window = entry_window.orderBy(desc("holders"), "block")
    return materialise(
        lookup_join(
            shingles,
            broadcast_if_small(shingle_stats.filter("is_shared").drop("is_shared")),
            ["shingle"],
            "inner",
        )
        .groupBy("entry", *DOCUMENT_COLUMNS, "holders", "block")
        .agg(count("*").alias("weight"))
        .withColumns(
            {
                "rest": F.sum("weight").over(frequency_window),
                "shared": F.sum("weight").over(entry_window),
            }
        )
        .drop("holders")
    )


def build_prefix_buckets(
    blocks: DataFrame, threshold: float, few_strays: int
) -> DataFrame:
    """Build buckets so that any two similar documents from different components share one, regardless of their bands.

    Each row has the ``DOCUMENT_COLUMNS``, the ``shared`` shingle count, a ``bucket`` and its minority count ``strays``.
    That count exceeds ``few_strays`` only where splitting the bucket would save too little work.
    """
    entries = blocks.filter(col("rest") == col("shared"))
    # End every entry with an empty sentinel block, so that pairs with no further shared blocks still share a bucket.
    sentinels = entries.withColumns(dict.fromkeys(["block", "weight", "rest"], lit(0)))
    entry_blocks = blocks.unionByName(sentinels).select(
        "entry", "block", "weight", "rest"
    )
    initial_state = dict.fromkeys(["bucket", "matched", "smallest"], lit(0)) | {
        "ahead": col("shared")
    }
    members = _split_buckets(
        entries.select("entry", *DOCUMENT_COLUMNS, "shared").withColumns(initial_state),
        entry_blocks,
        threshold,
    )

    leaf_buckets = []
    while not (oversized := members.filter(col("strays") > few_strays)).isEmpty():
        sub_buckets = _split_buckets(oversized, entry_blocks, threshold)
        cost_budget = oversized.select(
            "bucket", (WORTHWHILE_SHARE * _bucket_cost()).alias("saving")
        )
        savings = (
            cost_budget.union(sub_buckets.select("parent", -_bucket_cost()))
            .groupBy("bucket")
            .agg(F.sum("saving").alias("saving"))
        )
        buckets_to_split = materialise(
            savings.filter(col("saving") > 0).select("bucket")
        )
        leaf_buckets.append(
            lookup_join(members, buckets_to_split, ["bucket"], "left_anti")
        )
        members = lookup_join(
            sub_buckets, buckets_to_split.toDF("parent"), ["parent"], "left_semi"
        )
    return union_all([*leaf_buckets, members]).select(
        *DOCUMENT_COLUMNS, "shared", "bucket", "strays"
    )


def _bucket_cost() -> Column:
    return (col("strays") + PLACING_COST).cast("double")


def _split_buckets(
    members: DataFrame, entry_blocks: DataFrame, threshold: float
) -> DataFrame:
    """Assign each member to one sub-bucket per block that could be the next it shares with a similar member.

    ``matched`` counts the shingles in the blocks that define a bucket, and ``ahead`` the member's shingles after the
    last of those blocks. A member is pruned if their sum cannot reach the threshold against the bucket's ``smallest``
    member, because it then cannot reach it against any other.
    """
    min_similarity = Fraction(str(threshold))
    n_shingles = col("n_shingles")
    matched, ahead, weight, rest = map(col, ["matched", "ahead", "weight", "rest"])

    def can_reach_threshold(overlap: Column) -> Column:
        min_union_size = n_shingles + greatest(col("smallest") - overlap, lit(0))
        return (
            overlap * min_similarity.denominator
            >= min_union_size * min_similarity.numerator
        )

    reassigned = materialise(
        lookup_join(
            members,
            entry_blocks,
            ["entry"],
            "inner",
            where=(rest <= ahead) & can_reach_threshold(matched + rest),
        ).select(
            "entry",
            *DOCUMENT_COLUMNS,
            "shared",
            col("bucket").alias("parent"),
            xxhash64("bucket", "block").alias("bucket"),
            (matched + weight).alias("matched"),
            (rest - weight).alias("ahead"),
        )
    )
    min_sizes = reassigned.groupBy("bucket").agg(F.min(n_shingles).alias("smallest"))
    return materialise(
        with_minority_counts(
            lookup_join(reassigned, min_sizes, ["bucket"], "inner").filter(
                can_reach_threshold(matched + ahead)
            )
        )
    )
