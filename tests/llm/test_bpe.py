import random
import sys

import pytest
import tiktoken

from moodwire.llm import bpe
from moodwire.llm.bpe import ByteBpe
from moodwire.llm.queries import load_tokenizer
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents
from tests.support import rows, settings

SINGLE_BYTES = tuple(bytes([byte]) for byte in range(256))
PIECES = [*"ab1 \n\t'\x00\x1c\x85\xa0▁﻿́é中🚢²", "'ll", "  ", "<unk>", "<|endoftext|>"]


def encode_with_spark(spark, tokenizer, texts):
    df = documents(spark, list(enumerate(texts)), "ids")
    df = df.withColumn("ids", tokenizer.encode("text"))
    decoded_rows = rows(df, "doc_id", "ids", tokenizer.decode("ids"))
    round_trip_df = df.withColumn("tokens", tokenizer.round_trip("text"))
    assert rows(round_trip_df, "doc_id", "tokens.*") == decoded_rows
    return [row[1:] for row in decoded_rows]


def encode_with_tiktoken(tokenizer, texts):
    ranks = {token: rank for rank, token in enumerate(tokenizer.tokens)}
    reference = tiktoken.Encoding(
        "peer", pat_str=tokenizer.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return [
        (reference.encode_ordinary(text or ""), (text or "").encode()) for text in texts
    ]


def test_token_ids_match_tiktoken_and_round_trip(spark):
    tokenizer = load_tokenizer()
    rng = random.Random(3)
    texts = ["".join(rng.choices(PIECES, k=30)) for _ in range(300)]
    texts += [text for _, text in EDGE_CASE_DOCUMENTS] + [
        "a" * 70_001,
        " " * 5_000,
        "=" * 999,
    ]
    texts.append("".join(token.decode(errors="ignore") for token in tokenizer.tokens))

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}):
        result = encode_with_spark(spark, tokenizer, texts)

    assert result == encode_with_tiktoken(tokenizer, texts)


def test_whitespace_runs_are_not_split(spark):
    spaces = [char for char in map(chr, range(sys.maxunicode + 1)) if char.isspace()]
    tokenizer = ByteBpe(
        (*SINGLE_BYTES, *(f"{space} {space}".encode() for space in spaces))
    )
    texts = [
        f"a{space} {space}{suffix}"
        for space in spaces
        for suffix in ("", "b", " b", " ")
    ]

    assert encode_with_spark(spark, tokenizer, texts) == encode_with_tiktoken(
        tokenizer, texts
    )


def test_custom_pattern_can_match_across_words(spark):
    tokenizer = ByteBpe((*SINGLE_BYTES, b"a b"), pattern=r"[^,]+|,")

    assert encode_with_spark(spark, tokenizer, ["a b,a b"]) == [
        ([256, 44, 256], b"a b,a b")
    ]


def test_merges_respect_pre_token_boundaries_with_small_cache(spark, monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_PRE_TOKENS", 8)
    tokenizer = ByteBpe(
        (*SINGLE_BYTES[::-1], b"a\xff", b"\xff ", b"a|", b"| ", b"a ", b"ab")
    )
    rng = random.Random(5)
    texts = ["".join(rng.choices("ab |\x00ÿǿ", k=40)) for _ in range(100)]

    assert encode_with_spark(spark, tokenizer, texts) == encode_with_tiktoken(
        tokenizer, texts
    )


def test_batch_of_null_and_empty_texts_has_no_token_ids(spark):
    assert (
        encode_with_spark(spark, ByteBpe(SINGLE_BYTES), [None, ""]) == [([], b"")] * 2
    )


def test_lower_ranks_merge_first_and_exact_vocabulary_match_skips_merges(spark):
    tokenizer = ByteBpe((*SINGLE_BYTES, b"bc", b"ab", b"xyz", b""))

    assert encode_with_spark(spark, tokenizer, ["abc", "xyz"]) == [
        ([97, 256], b"abc"),
        ([258], b"xyz"),
    ]
    assert encode_with_spark(spark, tokenizer, []) == []


def test_null_and_unknown_ids_decode_to_null(spark):
    id_lists = [None, [], [97, 255], [97, None], [256], [-1]]
    df = spark.createDataFrame(
        enumerate(id_lists), "number int, ids array<int>"
    ).coalesce(1)

    decoded = rows(df, "number", ByteBpe(SINGLE_BYTES).decode("ids"))

    assert [value for _, value in decoded] == [None, b"", b"a\xff", None, None, None]


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256 single bytes"):
        ByteBpe(SINGLE_BYTES[1:])
