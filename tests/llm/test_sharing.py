"""Test detection of features shared by multiple documents."""

from collections import defaultdict

import numpy as np

from platterwatch.llm.hashing import mix64
from platterwatch.llm.sharing import feature_keys, find_shared_features
from platterwatch.llm.workspace import Workspace
from tests.builders import collect_sorted_rows
from tests.llm.corpora import make_documents_df


def test_hot_key_is_stored_and_joined_as_few_lists_without_losing_documents(
    spark, monkeypatch
):
    def extract_features(batch):
        ids = batch["doc_id"].to_numpy()
        # Each document has three features: one common to all, one shared with a neighbour, and one unique.
        features = np.stack([0 * ids + 1, 10_000 + ids // 2, 20_000 + ids], axis=1)
        return mix64(features.ravel().astype(np.uint64)), np.repeat(
            np.arange(len(ids)), 3
        )

    docs_df = make_documents_df(
        spark, [(doc_id, "text") for doc_id in range(4000)]
    ).select("doc_id", "text")
    docs_table = docs_df.toArrow()
    hashes, row_indices = extract_features(docs_table)
    doc_ids_by_key = defaultdict(list)
    for key, doc_id in zip(
        feature_keys(hashes, 8).tolist(),
        docs_table["doc_id"].to_numpy()[row_indices].tolist(),
    ):
        doc_ids_by_key[key].append(doc_id)
    shared_key_stats = {
        key: (len(ids), min(ids)) for key, ids in doc_ids_by_key.items() if len(ids) > 1
    }

    with Workspace(spark, "sharing") as workspace:
        stored_dfs, original_store = [], workspace.store
        monkeypatch.setattr(
            workspace,
            "store",
            lambda df: stored_dfs.append(original_store(df)) or stored_dfs[-1],
        )
        actual = collect_sorted_rows(
            find_shared_features(docs_df, extract_features, 8, workspace)
        )
        assert actual == sorted(
            (doc_id, key, *shared_key_stats[key])
            for key in shared_key_stats
            for doc_id in doc_ids_by_key[key]
        )
        assert 0 < stored_dfs[0].filter("waiting_in IS NOT NULL").count() < 20
