import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.helpers import assert_rows, make_df, rows_of
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    run_corpus_sql,
    make_docs_df,
    make_edge_case_docs_df,
    make_random_text,
)
from thermospell.llm import queries
from thermospell.llm.addressable_codes import (
    ShardReader,
    find_optimal_widths,
    write_shard,
)
from thermospell.llm.token_files import (
    read_token_files,
    read_tokens_at,
    write_token_files,
)
from thermospell.llm.tokenizing import (
    BatchTokenizer,
    load_tokenizer,
    get_token_byte_lengths,
)


def reference_token_ids(texts, name=queries.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(queries.get_vocabulary_path(name))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def write(docs_df, output_dir, **options):
    return write_token_files(
        docs_df,
        str(output_dir),
        queries.get_vocabulary_path(queries.TOKENIZER_FILE),
        2,
        **options,
    )


def serialize_shard(ids):
    sink = pa.BufferOutputStream()
    write_shard(
        sink, pa.array([-5, None]), np.array([0, 1, len(ids)]), np.array(ids, np.int32)
    )
    return sink.getvalue()


SKEWED_IDS = np.random.default_rng(0).zipf(1.25, 3000).clip(max=2**31 - 1).tolist()


@pytest.mark.parametrize(
    "ids",
    [
        [0],
        [0] * 64,
        [2**31 - 1] * 513,
        [0, 1, 255, 256, 65_535, 65_536] * 171,
        SKEWED_IDS,
    ],
)
def test_shard_round_trips_with_bulk_and_random_access(ids):
    shard = ShardReader(pa.BufferReader(serialize_shard(ids)))
    assert (
        shard.tokens().tolist()
        == ids
        == [shard.token_at(index) for index in range(len(ids))]
    )
    assert (shard.doc_ids().to_pylist(), shard.offsets().tolist()) == (
        [-5, None],
        [0, 1, len(ids)],
    )
    with pytest.raises(IndexError):
        shard.token_at(len(ids))


def test_small_ids_compress_well_and_random_access_reads_few_bytes():
    class CountingFile:
        bytes_read = 0

        def read_at(self, size, offset):
            self.bytes_read += size
            return serialized[offset : offset + size]

    ids, file = SKEWED_IDS * 30, CountingFile()
    serialized = serialize_shard(ids)
    n_levels = len(find_optimal_widths(np.array(ids)))
    assert n_levels > 2 and len(serialized) < 1.3 * len(ids)
    shard, file.bytes_read = ShardReader(file), 0
    assert shard.token_at(87_000 + ids.index(2**31 - 1)) == 2**31 - 1
    assert file.bytes_read <= 80 * n_levels


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_batch_tokenizer_matches_whole_text_encoding(name, monkeypatch):
    monkeypatch.setattr("thermospell.llm.word_memo.MEMO_BYTES", 20_000)
    rng = random.Random(0)
    tokenizer = load_tokenizer(queries.get_vocabulary_path(name))
    fragments = [*"    \n\t\x1c\x85   　'sA1.é—漢", "the", "'ll", "<|endoftext|>"]
    batch_tokenizer = BatchTokenizer(tokenizer, get_token_byte_lengths(tokenizer), {})
    for _ in range(10):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(300)
        ]
        assert batch_tokenizer.encode(
            pa.array(["cut off", *texts], pa.binary())[1:]
        ).to_pylist() == reference_token_ids(texts, name)


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path):
    write(make_edge_case_docs_df(spark), tmp_path, shard_tokens=100)
    stored_df = read_token_files(spark, str(tmp_path))
    encoded = reference_token_ids([text for _, text, *_ in EDGE_CASE_DOCS])
    assert_rows(
        stored_df.drop("start"),
        [(row[0], [*ids, 2]) for row, ids in zip(EDGE_CASE_DOCS, encoded)],
    )
    starts, doc_ids, tokens = zip(
        *rows_of(stored_df.select("start", "doc_id", "token_ids"))
    )
    assert doc_ids[:3] == (None, None, None) and list(doc_ids[3:]) == sorted(
        doc_ids[3:]
    )
    assert starts == tuple(accumulate(map(len, tokens), initial=0))[:-1]


def test_random_access_across_shards_ignores_orphan_files(spark, setting, tmp_path):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = [make_random_text(i, i) for i in range(40)]
    output_dir = tmp_path / "a corpus"
    assert (
        write(
            make_docs_df(spark, list(enumerate(texts))), output_dir, shard_tokens=90
        ).count()
        > 8
    )
    (output_dir / "shards" / "lost.dac").write_bytes(b"half a shard")
    stream = [token for ids in reference_token_ids(texts) for token in (*ids, 2)]
    expected = [
        *enumerate(stream),
        (0, stream[0]),
        (-1, None),
        (len(stream), None),
        (2**62, None),
        (None, None),
    ]
    assert_rows(
        read_tokens_at(
            make_df(spark, [row[:1] for row in expected], "position bigint"),
            str(output_dir),
        ),
        expected,
    )
    with pytest.raises(FileExistsError):
        write(make_docs_df(spark, []), output_dir)


def test_empty_input(spark, tmp_path):
    assert (
        rows_of(write(make_docs_df(spark, []), tmp_path))
        == rows_of(read_token_files(spark, str(tmp_path)))
        == []
    )


def test_query_digests_match_reference_tokenizer(spark, sample_dir):
    doc_ids, texts = zip(
        *run_corpus_sql(
            "SELECT doc_id, text FROM documents ORDER BY doc_id", sample_dir
        )
    )
    tokens = [np.array([*ids, 2], "<u4") for ids in reference_token_ids(texts)]
    expected = zip(
        doc_ids,
        accumulate(map(len, tokens), initial=0),
        map(len, tokens),
        map(zlib.crc32, tokens),
    )
    assert_rows(queries.stored_token_digests(spark, sample_dir), expected)
