"""Tests that pruning skewed regions skips only the comparisons that cannot produce a new near-duplicate link."""

from ledgermart.llm.crowds import prune_skewed_regions
from ledgermart.sources.scratch import materialize
from tests.llm.support import create_documents_df, generate_text
from tests.support import create_df, collect_sorted_rows

MEMBER_SCHEMA = {"region": "bigint", "doc_id": "bigint", "component": "bigint"}


def run_thinning(spark, members, documents, skewed_regions, shingle_size):
    regions = create_df(
        spark, [(region,) for region in skewed_regions], {"region": "bigint"}
    )
    remaining_df = prune_skewed_regions(
        create_df(spark, members, MEMBER_SCHEMA),
        regions,
        create_documents_df(spark, documents),
        shingle_size,
        80,
        materialize,
    )
    return collect_sorted_rows(remaining_df, "region", "doc_id")


def test_prunes_templated_documents_except_unmerged_near_duplicates(spark):
    documents = [
        (
            doc_id,
            f"{generate_text(0, 150)} {generate_text(doc_id, 25, vocabulary=10**9)}",
        )
        for doc_id in range(1, 2001)
    ]
    documents += [(2001, f"{documents[6][1]} more"), (2002, f"{documents[8][1]} more")]
    existing_components = {2002: 9}
    members = [
        (0, doc_id, existing_components.get(doc_id, doc_id)) for doc_id, _ in documents
    ]
    non_skewed_members = [(1, 1, 1), (1, 2, 2)]
    assert run_thinning(spark, members + non_skewed_members, documents, [0], 5) == [
        (0, 7),
        (0, 2001),
        (1, 1),
        (1, 2),
    ]


def test_keeps_pair_when_any_text_meets_similarity_threshold(spark):
    at_threshold = [
        (1, "a b c d e f g h one"),
        (2, "a b c d e f g h two"),
        (2, "quite another text"),
        (2, None),
    ]
    below_threshold = [(3, "p q r s t u v three"), (4, "p q r s t u v four")]
    members = [(0, 1, 1), (0, 2, 2), (1, 3, 3), (1, 4, 4)]
    assert run_thinning(spark, members, at_threshold + below_threshold, [0, 1], 1) == [
        (0, 1),
        (0, 2),
    ]
