import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lendloom.llm.packing import DEFAULT_TOKENIZER, pack_documents
from lendloom.llm.tokenising import BatchTokeniser
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text

FRAGMENTS = [
    *" \n\t\r\v\x1c\x85\xa0 　'.,-",
    "'s",
    "'ll",
    "a",
    "Zb",
    "7",
    "é",
    "中",
    "😀",
    "<|endoftext|>",
]


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / name))


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_cached_encoding_matches_reference_tokenizer(name):
    reference = load_reference_tokenizer(name)
    tokenizer = BatchTokeniser(reference.to_str())

    @settings(max_examples=500, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
            min_size=1,
            max_size=5,
        )
    )
    def check(texts):
        ids, offsets = tokenizer.encode(pa.array(texts))
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            doc_token_ids.tolist() for doc_token_ids in np.split(ids, offsets[1:-1])
        ] == expected

    check()


def test_each_token_is_in_one_chunk_and_each_chunk_is_one_sequence(spark):
    rng = random.Random(15)
    reference = load_reference_tokenizer(DEFAULT_TOKENIZER)
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        random_text(rng, 100_000),
        *[random_text(rng, size) for size in range(60)],
    ]
    texts += [
        "<|endoftext|>one",
        "one  <|endoftext|> two",
        "one<|endoftext|><|endoftext|>",
    ]
    rows = [*enumerate(texts), (None, "no id"), (20, texts[20])]
    expected = Counter()
    for doc_id, text in rows:
        ids = [*reference.encode(text or "", add_special_tokens=False).ids, 1]
        start = 0
        while start < len(ids):
            length = min(64, 1 << (len(ids) - start).bit_length() - 1)
            expected[
                doc_id,
                start,
                length,
                len(ids),
                np.array(ids[start : start + length], "<u4").tobytes(),
            ] += 1
            start += length

    chunks = sorted(
        pack_documents(documents(spark, rows), 1, 64).collect(),
        key=lambda chunk: chunk.sequence_id,
    )
    assert (
        Counter(
            (row.doc_id, row.start, row.length, row.doc_tokens, bytes(row.ids))
            for row in chunks
        )
        == expected
    )
    assert [(chunk.sequence_id, chunk.offset) for chunk in chunks] == [
        (i, 0) for i in range(len(chunks))
    ]
    buckets = sorted(Counter(chunk.length for chunk in chunks).items(), reverse=True)
    expected_order = [
        (length, index) for length, size in buckets for index in range(size)
    ]
    assert [(chunk.length, chunk.index_in_bucket) for chunk in chunks] == expected_order


def test_empty_input(spark):
    assert pack_documents(documents(spark, []), 1).isEmpty()


def test_max_length_must_be_a_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(documents(spark, []), 1, 1000)
