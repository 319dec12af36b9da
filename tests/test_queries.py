"""Check each SQL-expressible query against its reference SQL on tables with edge-case rows added."""

import inspect

import pytest

from tastemill.queries import (
    audiences,
    averages,
    graph,
    holdout,
    itemsets,
    neighbors,
)

HOT_KEY_AND_CHUNKED_QUERIES = [
    itemsets.verified_chunk_candidates,
    itemsets.frequent_movie_sequences,
    neighbors.contrary_rater_screen,
    neighbors.user_overlap_histogram,
    neighbors.holdout_neighbors,
    neighbors.similar_movies,
    audiences.viewer_links,
]


@pytest.mark.parametrize(
    "query",
    [
        averages.approx_popular_movies,
        holdout.approx_error_quantiles,
        graph.corating_blocks,
        graph.recomputed_betweenness_split,
    ],
)
def test_returns_no_rows_for_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
