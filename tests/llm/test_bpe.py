import unicodedata

import pytest
import tiktoken

from macroframe.llm.bpe import (
    SPLIT_PATTERN,
    decode_tokens,
    encode_texts,
    read_ranks,
    serialize_model,
)
from macroframe.llm.queries import read_documents, token_report
from macroframe.session import create_small_df
from tests.building import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    documents,
    random_strings,
    random_sentence,
    sha256,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def reference_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_token_ids_match_tiktoken_and_round_trip(spark):
    fragments = [
        *" \n\t\r\x1c\x85 　▁Ā'sTa1٣é漢😀!",
        "  ",
        "'ll",
        "<unk>",
        "<|endoftext|>",
        " the",
        "aaa",
    ]
    assigned_chars = "".join(
        c
        for c in map(chr, range(0x30000))
        if unicodedata.category(c) not in ("Cn", "Cs")
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *random_strings(fragments, 500, 30),
        "a" * 30_001,
        " " * 5000,
        random_sentence(1, 100_000),
        "'s".join(assigned_chars),
    ]
    ranks = read_ranks()
    encoded_df = encode_texts(documents(spark, texts), ranks)
    reference_encode = reference_encoder(ranks)
    actual = rows(decode_tokens(encoded_df, ranks), "doc_id", "token_ids", "decoded")
    assert [
        doc_id
        for doc_id, ids, _ in actual
        if ids != reference_encode(texts[doc_id] or "")
    ] == []
    assert [decoded for *_, decoded in actual] == [
        (text or "").encode() for text in texts
    ]


def test_prefers_whole_token_match_then_merges_by_rank_and_position(spark):
    ranks = BYTE_RANKS | {b"bc": 256, b"ab": 257, b"aa": 258, b"xyz": 259}
    texts = ["abc", "aaa", "xyz", "xyzx"]
    actual = collect_column(encode_texts(documents(spark, texts), ranks), "token_ids")
    assert (
        actual
        == [[97, 256], [258, 97], [259], [120, 121, 122, 120]]
        == list(map(reference_encoder(ranks), texts))
    )


def test_invalid_token_ids_decode_to_null(spark):
    tokens_df = create_small_df(
        spark,
        enumerate([[0xC3], None, [], [97, 256], [-1], [None]]),
        "doc_id int, token_ids array<int>",
    )
    assert collect_column(decode_tokens(tokens_df, BYTE_RANKS), "decoded") == [
        b"\xc3",
        b"",
        b"",
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(
    "ranks", [{b"a": 0}, BYTE_RANKS | {b"ab": 300}, BYTE_RANKS | {b"ab": 255}]
)
def test_rejects_incomplete_vocabulary(ranks):
    with pytest.raises(ValueError):
        serialize_model(ranks)


def test_report_hashes_token_ids_and_decoded_bytes(spark, small_sample):
    reference_encode = reference_encoder(read_ranks())
    expected = [
        (
            doc_id,
            len(ids := reference_encode(text)),
            sha256(",".join(map(str, ids))),
            sha256(text),
        )
        for doc_id, text in rows(read_documents(spark, small_sample), "doc_id", "text")
    ]
    assert rows(token_report(spark, small_sample)) == expected
