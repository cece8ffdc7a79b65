"""PartEnum signatures (Arasu, Ganti and Kaushik, VLDB 2006) over the characters of a word.

A word is encoded as a binary vector with one dimension for its first 'a', its second 'a', its first 'b' and so on.
The dimensions are hash-partitioned into groups, and each group into parts. If two vectors differ in at most
``distance`` dimensions, some group contains at most ``distance // groups`` of the differences, so the vectors agree on
all but that many of its parts. Each such combination of parts has a signature, so close vectors always share one.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    flatten,
    length,
    lit,
    pmod,
    replace,
    split,
    transform,
    xxhash64,
)

from lendloom.llm.expressions import bind_once


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for vectors within a Hamming ``distance``. More ``parts`` give more, stricter signatures."""

    distance: int = 2
    groups: int = 1
    parts: int = 4

    def __post_init__(self):
        if self.parts <= self.distance // self.groups:
            raise ValueError("A group needs more parts than it can hold differences")

    def choices(self) -> list[tuple[int, ...]]:
        """Return the part indices covered by each signature, numbered across all groups."""
        parts_per_signature = self.parts - self.distance // self.groups
        group_starts = range(0, self.groups * self.parts, self.parts)
        return [
            choice
            for start in group_starts
            for choice in combinations(
                range(start, start + self.parts), parts_per_signature
            )
        ]

    def enough_for_one_difference(self) -> list[int]:
        """Return the indices of a few signatures with no part common to all, so vectors at distance 1 share one."""
        choices, indices = self.choices(), []
        common_parts = set(range(self.groups * self.parts))
        while common_parts:
            indices.append(
                min(
                    range(len(choices)),
                    key=lambda index: len(common_parts.intersection(choices[index])),
                )
            )
            common_parts.intersection_update(choices[indices[-1]])
        return indices

    def signatures(self, word: Column) -> Column:
        """Return one 64-bit hash per combination of parts. Hash collisions can only add false-positive candidates."""

        def hash_parts(dimensions: Column) -> Column:
            def hash_part(part: Column) -> Column:
                part_dimensions = F.filter(
                    dimensions,
                    lambda dimension: pmod(dimension, self.groups * self.parts) == part,
                )
                return aggregate(
                    part_dimensions,
                    lit(0).cast("long"),
                    lambda acc, dimension: acc.bitwiseXOR(dimension),
                )

            return transform(lit(list(range(self.groups * self.parts))), hash_part)

        def combine_hashes(part_hashes: Column) -> Column:
            indexed_choices = enumerate(self.choices())
            return array(
                *[
                    xxhash64(lit(index), *[part_hashes[part] for part in choice])
                    for index, choice in indexed_choices
                ]
            )

        return bind_once(bind_once(_hash_dimensions(word), hash_parts), combine_hashes)


def _hash_dimensions(word: Column) -> Column:
    """Return the hashes of the non-zero dimensions of the word's vector."""

    def hash_occurrences(letter: Column) -> Column:
        count = length(word) - length(replace(word, letter, lit("")))
        return transform(
            array_repeat(letter, count), lambda char, index: xxhash64(char, index)
        )

    return flatten(transform(array_distinct(split(word, "")), hash_occurrences))
