"""Test SimHash fingerprints and near-duplicate groups against brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import spark_partition_id

from barograph.llm import jobs
from barograph.llm.components import EDGE_SCHEMA, find_connected_components
from barograph.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_near_duplicate, generate_text
from tests.support import assert_same_rows, collect_rows

MULTI_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
}


def compute_expected_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    bit_columns = zip(
        *(f"{xxhash.xxh64(shingle, seed=42).intdigest():064b}" for shingle in shingles)
    )
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(shingles)] for column in bit_columns
        ),
        2,
    )


def groups_of(nodes, edges):
    groups = {node: {node} for node in nodes}
    for left, right in edges:
        if groups[left] is not groups[right]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def compute_expected_clusters(fingerprints, max_distance=4):
    return groups_of(
        fingerprints,
        (
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if ((a ^ b) % 2**64).bit_count() <= max_distance
        ),
    )


def compute_expected_duplicates(rows):
    fingerprints = [compute_expected_fingerprint(text) for _, text in rows]
    groups = compute_expected_clusters(set(fingerprints))
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        member_ids = [
            other_id
            for (other_id, _), other_fp in zip(rows, fingerprints)
            if other_fp in groups[fingerprint] and other_id is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


def test_job_matches_brute_force_on_sample_data(spark, sample_dir, sample_rows):
    expected = [
        (i, f"{fingerprint:016x}", min_id)
        for i, fingerprint, min_id in compute_expected_duplicates(
            sample_rows("documents", "doc_id", "text")
        )
    ]
    assert_same_rows(jobs.simhash_groups(spark, sample_dir), expected)


def test_grouping_handles_edge_case_short_and_long_texts(documents):
    long_text = generate_text("long", 70_000)
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(
            [
                long_text,
                make_near_duplicate(long_text, 1, 9),
                "A\x0bB",
                "a b",
                "one two three four five",
                "É",
                "é",
            ]
        ),
    ]
    actual = collect_rows(find_near_duplicate_groups(documents(rows)))
    assert_same_rows(
        [
            (doc_id, fingerprint % 2**64, min_id)
            for doc_id, fingerprint, min_id in actual
        ],
        compute_expected_duplicates(rows),
    )


@pytest.mark.parametrize(
    "settings",
    [
        SimHash(),
        SimHash(tile_rows=20),
        SimHash(max_distance=0),
        SimHash(max_distance=7, key_parts=1),
    ],
    ids=["default", "crowded", "copies", "wide"],
)
def test_edges_yield_same_clusters_as_pairwise_hamming_distance(table, settings):
    rng = random.Random(4)
    centres = [rng.getrandbits(64) for _ in range(5)] + [0] * 5
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 9)))
        for _ in range(700)
    )
    fingerprints = (
        np.array([rng.choice(centres) ^ mask for mask in flip_masks], np.uint64)
        .view(np.int64)
        .tolist()
    )
    edges = collect_rows(
        build_fingerprint_edges(
            table("fingerprint bigint", zip(fingerprints)), settings
        )
    )
    assert groups_of(fingerprints, edges) == compute_expected_clusters(
        fingerprints, settings.max_distance
    )


def test_connected_components_of_chain_and_star_graphs_across_partitions(
    table, settings
):
    nodes = random.Random(5).sample(range(-500, 500), 600)
    edges = [
        *zip(nodes[:299], nodes[1:300]),
        *((max(nodes[300:]), node) for node in nodes[300:]),
    ]
    with settings(MULTI_PARTITION_CONF):
        roots = collect_rows(find_connected_components(table(EDGE_SCHEMA, edges)))
    expected_roots = {
        node: min(group) for node, group in groups_of(nodes, edges).items()
    }
    assert_same_rows(
        roots, [(node, root) for node, root in expected_roots.items() if node > root]
    )


def test_duplicate_rows_are_salted_across_partitions_without_broadcast(
    documents, settings
):
    rows = [(None, generate_text("copied", 9))] * 400 + [
        (5, generate_text("copied", 9)),
        *EDGE_CASE_ROWS,
    ]
    salting_conf = {
        "spark.barograph.broadcastBytes": "-1",
        "spark.barograph.rowsPerSalt": "10",
    }
    with settings(
        MULTI_PARTITION_CONF
        | salting_conf
        | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        actual = collect_rows(
            find_near_duplicate_groups(documents(rows)).withColumn(
                "task", spark_partition_id()
            )
        )
    assert_same_rows(
        [
            (doc_id, fingerprint % 2**64, min_id)
            for doc_id, fingerprint, min_id, _ in actual
        ],
        compute_expected_duplicates(rows),
    )
    assert (
        np.bincount([partition_id for *_, partition_id in actual]).max() < len(rows) / 2
    )


def test_deduplication_keeps_one_row_per_group(documents):
    text = generate_text("base", 3000)
    docs_df = documents(
        [
            (None, text),
            (7, make_near_duplicate(text, 1)),
            (3, make_near_duplicate(text, 2)),
            (3, make_near_duplicate(text, 2)),
            *EDGE_CASE_ROWS,
        ]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        {(3, make_near_duplicate(text, 2)), EDGE_CASE_ROWS[0], *EDGE_CASE_ROWS[3:]},
    )
    assert drop_near_duplicates(docs_df.limit(0)).isEmpty()


def test_deduplication_handles_skewed_data_without_broadcast(documents, settings):
    rows = (
        [(None, generate_text("copied", 9))] * 50
        + [(8, generate_text("other", 9))] * 50
        + [(4, generate_text("other", 9)), *EDGE_CASE_ROWS]
    )
    with settings(
        {"spark.barograph.broadcastBytes": "-1", "spark.barograph.rowsPerSalt": "10"}
    ):
        deduped_df = drop_near_duplicates(documents(rows))
    assert deduped_df.columns == documents(rows).columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        {rows[0], rows[100], EDGE_CASE_ROWS[0], *EDGE_CASE_ROWS[3:]},
    )


def test_dropping_few_duplicates_does_not_shuffle_text(documents, plan_of):
    docs_df = documents([(n, generate_text(n // 2, 9)) for n in range(6)])
    assert "Exchange hashpartitioning" not in plan_of(drop_near_duplicates(docs_df))
