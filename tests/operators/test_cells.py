"""Candidate pair generation in nested cells, and the shuffle cost of scoring the pairs."""

from collections import defaultdict
from math import ceil
from random import Random

from retailmart.operators.cells import build_candidate_groups
from retailmart.plans.search import related
from retailmart.plans.search.index import SearchIndex
from retailmart.workspace import materialize
from tests.support import configured, create_df, measure_shuffle_bytes


def test_pairs_each_item_with_all_cell_members_in_bounded_groups(spark):
    rng = Random(0)
    paths = [(n, [0, 1, 2]) for n in range(60)] + [(60, [0, 1]), (61, [0, 1, 2, 3])]
    for item in range(62, 100):
        branch = rng.randrange(10, 20)
        paths.append((item, [0, branch, 100 * branch + rng.randrange(3)]))
    members = defaultdict(set)
    for item, cells in paths:
        for cell in cells:
            members[cell].add(item)
    selected_cells = {
        item: min(cells, key=lambda c: ceil(len(members[c]) / 2))
        for item, cells in paths
    }

    groups = build_candidate_groups(
        create_df(spark, "item long, cells array<long>", paths), 2
    ).collect()
    candidate_pairs = {
        (query, target)
        for row in groups
        for query in row.seekers
        for target in row.targets
    }
    assert candidate_pairs == {
        (item, other)
        for item, cell in selected_cells.items()
        for other in members[cell]
    }
    assert max(len(side) for row in groups for side in row) <= 30


def test_related_documents_do_not_shuffle_term_weights_per_pair(spark, tmp_path):
    rng = Random(0)
    topics = [[f"w{rng.getrandbits(40):x}" for _ in range(100)] for _ in range(8)]
    texts = [
        (f"{topic_id}_{n}.md", " ".join(words * 3 + rng.choices(words, k=10)))
        for topic_id, words in enumerate(topics)
        for n in range(30)
    ]
    corpus_df = create_df(spark, "path string, text string", texts)
    index = SearchIndex.build(
        corpus_df, create_df(spark, "word string", []), str(tmp_path)
    )
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
    }
    with configured(spark, large_table_conf):
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: materialize(related.find_related_documents(index))
        )
    assert 0 < shuffle_bytes / index.postings.count() < 150
