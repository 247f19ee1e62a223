import random

import pytest

from bronzegate.llm import documents
from bronzegate.llm.linking import JaccardSimilarity, group_similar
from tests.helpers import frame, records
from tests.llm.corpus import find_connected_components, is_jaccard_similar


@pytest.mark.parametrize(
    "broadcast_bytes, outsiders", [(0, 8), (documents.BROADCAST_BYTES, 8), (0, 256)]
)
def test_large_bucket_clusters_match_brute_force(
    spark, monkeypatch, broadcast_bytes, outsiders
):
    monkeypatch.setattr(documents, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    base_sets = [set(rng.sample(range(10**6), size)) for size in (5, 12, 40, 40, 90)]
    sets = [
        set(
            rng.sample(
                sorted(base_set), len(base_set) - rng.randint(0, len(base_set) // 4)
            )
        )
        | {rng.randrange(30) for _ in range(rng.randint(0, len(base_set) // 5))}
        for base_set in base_sets
        for _ in range(30)
    ]
    contents_df = frame(
        spark,
        [(item, list(values)) for item, values in enumerate(sets)],
        "item bigint, content array<bigint>",
    )
    members_df = contents_df.selectExpr("item", "1L AS copies", "7L AS bucket")
    roots = records(
        group_similar(
            members_df,
            lambda items_df: contents_df.join(items_df, "item"),
            JaccardSimilarity(80),
            outsiders,
        )
    )
    expected = find_connected_components(
        len(sets), lambda i, j: is_jaccard_similar(sets[i], sets[j], 80)
    )
    assert 10 < len(set(expected)) < 120
    assert {row["item"]: row["root"] for row in roots} == {
        item: root for item, root in enumerate(expected) if item != root
    }


def test_rejects_out_of_range_similarity_threshold():
    with pytest.raises(ValueError):
        JaccardSimilarity(0)
