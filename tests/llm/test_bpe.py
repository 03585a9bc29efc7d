import hashlib
import random
import sys
import unicodedata

import pyarrow as pa
import pytest
import tiktoken

from tests.helpers import assert_rows, make_df, rows_of
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    run_corpus_sql,
    make_docs_df,
    make_edge_case_docs_df,
)
from thermospell.llm import bpe, queries, word_memo


def make_tiktoken_encoder(ranks, pattern=word_memo.SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def assert_matches_tiktoken(ranks, texts, pattern=word_memo.SPLIT_PATTERN):
    encoder = bpe.BacktrackingEncoder(
        *bpe.build_latin1_vocabulary(ranks), {}, {}, pattern
    )
    batches = (
        pa.array(texts[start : start + 1000], pa.binary())
        for start in range(0, len(texts), 1000)
    )
    actual = [ids for batch in batches for ids in encoder.encode(batch).to_pylist()]
    reference_encode = make_tiktoken_encoder(ranks, pattern)
    assert [
        text[:40]
        for text, ids in zip(texts, actual, strict=True)
        if ids != reference_encode(text)
    ] == []


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(queries.get_vocabulary_path(queries.RANKS_FILE))


@pytest.mark.parametrize("pattern", [word_memo.SPLIT_PATTERN, r"\S+ ?|\s"])
def test_matches_tiktoken_on_random_token_sequences_and_long_runs(
    ranks, monkeypatch, pattern
):
    monkeypatch.setattr(bpe, "MEMO_PAIRS", 1000)
    monkeypatch.setattr(word_memo, "MEMO_BYTES", 60_000)
    rng = random.Random(0)
    tokens = [token.strip() for token in ranks]
    texts = [
        b"".join(rng.choices(tokens, k=rng.randint(1, 6))).decode(errors="ignore")
        for _ in range(5000)
    ]
    texts += [
        "".join(rng.choices(" \n\t\x1c\x85  'stdA1.é", k=12)) for _ in range(3000)
    ]
    texts += [unit * 5001 for unit in ("a", "ab", " ", "=-", "0", "漢", "🙂")]
    assert_matches_tiktoken(ranks, texts, pattern)


def test_pretokenization_matches_tiktoken_for_every_character(ranks):
    characters = [
        chr(code)
        for code in range(sys.maxunicode + 1)
        if unicodedata.category(chr(code)) != "Cs"
    ]
    assert_matches_tiktoken(ranks, [f"{character}'s" for character in characters])


@pytest.mark.parametrize("seed", range(20))
def test_matches_tiktoken_with_arbitrary_rank_order_and_unreachable_tokens(seed):
    rng = random.Random(seed)
    merged_tokens = dict.fromkeys(
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(60)
    )
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([byte]) for byte in range(256)), *merged_tokens]
        )
    }
    assert_matches_tiktoken(
        ranks, ["".join(rng.choices("abc", k=rng.randint(1, 40))) for _ in range(300)]
    )


def test_edge_case_rows_round_trip(spark, ranks):
    encode = make_tiktoken_encoder(ranks)
    expected = [
        (doc_id, encode(text or ""), (text or "").encode())
        for doc_id, text, *_ in EDGE_CASE_DOCS
    ]
    assert_rows(
        bpe.decode(bpe.encode(make_edge_case_docs_df(spark), ranks), ranks), expected
    )


def test_decodes_null_and_unknown_ids(spark, ranks):
    schema = "n int, token_ids array<int>, decoded string"
    df = make_df(
        spark, [(1, None, "x"), (2, [ranks[b"a"], None, -1, 10**9], "x")], schema
    )
    assert rows_of(bpe.decode(df, ranks).drop("token_ids")) == [
        (1, b""),
        (2, "a���".encode()),
    ]


def test_rejects_vocabulary_with_missing_byte_tokens(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.encode(make_docs_df(spark, []), {b"a": 0})


def test_empty_input(spark, ranks):
    assert rows_of(bpe.decode(bpe.encode(make_docs_df(spark, []), ranks), ranks)) == []


def test_query_digests_match_tiktoken(spark, sample_dir, ranks):
    encode = make_tiktoken_encoder(ranks)
    expected = []
    for doc_id, text, digest in run_corpus_sql(
        "SELECT doc_id, text, sha256(text) FROM documents", sample_dir
    ):
        ids = encode(text)
        expected.append(
            (
                doc_id,
                len(ids),
                hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                digest,
            )
        )
    assert_rows(queries.bpe_round_trip(spark, sample_dir), expected)
