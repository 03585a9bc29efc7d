import random
import re

import pytest
from xxhash import xxh64

from tests.helpers import assert_rows, make_df, rows_of
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    run_corpus_sql,
    make_docs_df,
    make_edge_case_docs_df,
    make_random_text,
)
from thermospell.llm import queries, simhash


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 3]
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        f"{xxh64(' '.join(shingle).encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_fingerprint_groups(fingerprints, max_distance):
    return reference_connected_components(
        fingerprints,
        (
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if ((a ^ b) % 2**64).bit_count() <= max_distance
        ),
    )


def expected_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows]
    groups = reference_fingerprint_groups(
        {fingerprint for _, fingerprint in fingerprints}, 2
    )
    for doc_id, fingerprint in fingerprints:
        ids = [
            other_id for other_id, other in fingerprints if other in groups[fingerprint]
        ]
        yield doc_id, f"{fingerprint:016x}", min(
            (member_id for member_id in ids if member_id is not None), default=None
        ), len(ids)


def test_edge_case_rows(spark):
    assert_rows(
        simhash.near_duplicate_groups(make_edge_case_docs_df(spark)),
        expected_groups(EDGE_CASE_DOCS),
    )


def test_query_matches_brute_force(spark, sample_dir):
    expected = expected_groups(
        run_corpus_sql("SELECT doc_id, text FROM documents", sample_dir)
    )
    assert_rows(queries.simhash_groups(spark, sample_dir), expected)


def test_successive_text_prefixes_are_grouped_transitively(spark):
    words = make_random_text(0, 500).split()
    rows = [(length * 37 % 101, " ".join(words[:length])) for length in range(400, 500)]
    expected = list(expected_groups(rows))
    assert 3 * len({row[2] for row in expected}) < len({row[1] for row in expected})
    assert_rows(simhash.near_duplicate_groups(make_docs_df(spark, rows)), expected)


@pytest.mark.parametrize(
    "distance, cell_bits, bands",
    [(0, 12, 1), (2, 12, 3), (2, 12, 8), (3, 12, 5), (2, 4, 3)],
)
def test_components_of_chains_and_dense_clusters_match_brute_force(
    spark, setting, monkeypatch, distance, cell_bits, bands
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    monkeypatch.setattr(simhash, "_band_count", lambda *_: bands)
    rng, fingerprints = random.Random(1), set()
    for _ in range(8):
        fingerprint = rng.getrandbits(64)
        for _ in range(25):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 4))
            )
            fingerprints.add(fingerprint)
    # These fingerprints have one set bit per segment, so they all have the same embedding.
    fingerprints |= {
        int("01" * 24 + "".join(rng.choices(["01", "10"], k=8)), 2) for _ in range(60)
    }
    fingerprints = {fingerprint - 2**63 for fingerprint in fingerprints}
    fingerprints_df = make_df(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint bigint"
    )
    edges = rows_of(simhash.link_fingerprints(fingerprints_df, distance, cell_bits))
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_fingerprint_groups(fingerprints, distance)


def test_drop_near_duplicates_keeps_one_original_row_per_group(spark, either_join):
    docs_df = make_edge_case_docs_df(spark)
    deduplicated_rows = rows_of(simhash.drop_near_duplicates(docs_df))
    assert set(deduplicated_rows) <= set(rows_of(docs_df))
    assert [row[0] for row in deduplicated_rows] == [
        -(2**63),
        1,
        4,
        6,
        7,
        8,
        10,
        10,
        None,
    ]


def test_empty_input(spark):
    assert rows_of(simhash.near_duplicate_groups(make_docs_df(spark, []))) == []
