"""Tests that the manifest matches a reference Merkle tree built level by level in memory."""

import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from hemline.llm.merkle import MerkleConfig, build_manifest
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, add_conflicting_columns
from tests.support import (
    assert_native,
    configured,
    executed_operators,
    frame,
    collect_rows,
)

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def compute_leaf_hash(row):
    values = (row.get(name) for name in MerkleConfig.fields)
    return digest(
        *("-" if x is None else f"{len(str(x).encode())}:{x}" for x in values)
    )


def tree(nodes, fan_out):
    """Return the Merkle root and an inclusion proof for each leaf."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for proof, position in zip(proofs, positions):
            siblings, index = sibling_groups[position // fan_out], position % fan_out
            proof.append(
                {
                    "before": "".join(siblings[:index]),
                    "after": "".join(siblings[index + 1 :]),
                }
            )
        nodes, positions = [digest(*siblings) for siblings in sibling_groups], [
            position // fan_out for position in positions
        ]
    return nodes[0], proofs


def build_reference_tree(rows, fan_out=2):
    """Return the expected root hash and the sorted manifest entries."""

    def sort_key(row):
        lang, doc_id = row.get("lang"), row.get("doc_id")
        return (
            lang is not None,
            (lang or "").encode(),
            doc_id is not None,
            doc_id,
            compute_leaf_hash(row),
        )

    groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda x: x.get("lang"))
    ]
    subtrees = [
        tree([compute_leaf_hash(row) for row in group], fan_out) for group in groups
    ]
    root, subroot_proofs = tree([subroot for subroot, _ in subtrees], fan_out)
    return root, [
        {
            "key": row.get("doc_id"),
            "group": row.get("lang"),
            "leaf": compute_leaf_hash(row),
            "position": position,
            "subroot": subroot,
            "proof": proofs[position] + subroot_proof,
        }
        for group, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for position, row in enumerate(group)
    ]


def assert_manifest(manifest, rows):
    root, entries = build_reference_tree(rows, manifest.layout.fan_out)
    assert manifest.root == root
    assert sorted(collect_rows(manifest.entries()), key=repr) == sorted(
        entries, key=repr
    )
    assert dict(manifest.subroots.collect()) == {
        x["group"]: x["subroot"] for x in entries
    }


@pytest.mark.parametrize(("fan_out", "tile_nodes"), [(2, 4), (3, 9)])
def test_manifest_matches_reference_for_varied_group_sizes_and_edge_cases(
    spark, fan_out, tile_nodes
):
    rng = random.Random(4)
    group_sizes = {
        None: 3,
        "": 1,
        "-": 2,
        "top": 4,
        "Z": 5,
        "é": 9,
        "😀": 16,
        "￿": 17,
        "en": 82,
    }
    rows = [
        {
            "doc_id": rng.randint(-99, 999),
            "source": "web",
            "lang": lang,
            "text": generate_text(rng, 3),
        }
        for lang, size in group_sizes.items()
        for _ in range(size)
    ]
    rows += [
        {"doc_id": 7, "lang": "odd", "n_chars": 0, "text": text}
        for text in EDGE_CASE_TEXTS
    ]
    rows += [
        {"lang": "odd"},
        rows[-1],
        rows[-1],
        {"lang": "odd", "text": "long " * 200_000},
    ]
    docs = add_conflicting_columns(
        frame(spark, SCHEMA, rows).repartition(3), "leaf", "key", "position"
    )
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, spark_conf), executed_operators(spark) as operators:
        assert_manifest(
            build_manifest(docs, MerkleConfig(fan_out=fan_out, tile_nodes=tile_nodes)),
            rows,
        )
    assert_native(operators)


def test_single_row_root_equals_leaf_hash(spark):
    rows = [{"doc_id": 1, "text": "only"}]
    manifest = build_manifest(frame(spark, SCHEMA, rows))
    assert manifest.root == compute_leaf_hash(rows[0])
    assert_manifest(manifest, rows)


def test_detects_modified_missing_and_added_rows(spark):
    rows = [{"doc_id": n, "lang": "ab"[n % 2], "text": f"text {n}"} for n in range(9)]
    rows.append({"doc_id": 8, "lang": "a", "text": "same key"})
    manifest = build_manifest(frame(spark, SCHEMA, rows))
    # Deliberately corrupt a copy of the dataset.
    modified_row = rows[3] | {"text": "text three"}
    added_row = {"doc_id": 20, "lang": "a", "text": "new"}
    corrupted_df = frame(
        spark, SCHEMA, [*rows[:2], modified_row, *rows[4:], added_row, rows[0]]
    )
    verification_df = manifest.verify(corrupted_df)
    failures = {
        row["key"]: row
        for row in collect_rows(verification_df.filter(~col("verified")))
    }
    assert verification_df.count() == len(rows) and failures.keys() == {2, 3}
    assert failures[2]["folded_root"] is None
    node_hash = compute_leaf_hash(modified_row)
    for step in failures[3]["proof"]:
        node_hash = digest(step["before"], node_hash, step["after"])
    assert failures[3]["folded_root"] == node_hash
    assert sorted(
        row["key"] for row in collect_rows(manifest.unlisted(corrupted_df))
    ) == [3, 20]


def test_empty_input_has_no_root(spark):
    docs = frame(spark, SCHEMA, [])
    manifest = build_manifest(docs)
    assert manifest.root is None and manifest.verify(docs).isEmpty()
