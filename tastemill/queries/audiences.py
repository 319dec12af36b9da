"""Viewer overlap queries on the main ratings table, where popular movies yield too many pairs to list."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.jobs.communities import link_table
from tastemill.operators import corating, modularity
from tastemill.plans.stages import new_shared_path
from tastemill.queries.graph import group_terms_sql, roots_sql
from tastemill.queries.neighbors import histogram_sql, overlap_sql
from tastemill.sources.tables import read_table

TOP_MOVIES = 60

_OVERLAP_SQL = overlap_sql("ratings")

_GRAPH_SQL = f"""
    WITH RECURSIVE {_OVERLAP_SQL},
    arcs AS (
        SELECT unnest([user_a, user_b]) AS id, unnest([user_b, user_a]) AS neighbor
        FROM shared WHERE n_shared >= 3
    )
"""


def viewer_overlap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the viewer pairs that have zero, one, two or more rated movies in common."""
    return corating.overlap_histogram(read_table(spark, data_dir, "ratings"))


VIEWER_OVERLAP_HISTOGRAM_SQL = histogram_sql("ratings")


def viewer_hit_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group viewers into equivalence classes by which of the 60 most-rated movies they rated.

    `n_links` counts the other viewers who share at least three of those movies with a class member.
    """
    return corating.hit_classes(read_table(spark, data_dir, "ratings"), TOP_MOVIES)


VIEWER_HIT_CLASSES_SQL = f"""
    WITH {_OVERLAP_SQL},
    hits AS (
        SELECT movie_id AS hit FROM rated GROUP BY hit
        ORDER BY count(*) DESC, hit LIMIT {TOP_MOVIES}
    ),
    held AS (
        SELECT user_id, coalesce(list(hit ORDER BY hit) FILTER (hit IS NOT NULL), []) AS movie_ids
        FROM rated LEFT JOIN hits ON hit = movie_id GROUP BY user_id
    ),
    classes AS (
        SELECT min(user_id) AS class_id, movie_ids, count(*) AS n_users FROM held GROUP BY movie_ids
    )
    SELECT classes.*, count(user_id) AS n_links
    FROM classes LEFT JOIN held
        ON user_id <> class_id AND len(list_intersect(classes.movie_ids, held.movie_ids)) >= 3
    GROUP BY ALL
"""


def viewer_links(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Write and return each viewer's degree and connected component in the co-rating graph.

    Two viewers share an edge if they have at least three rated movies in common.
    """
    output = output or new_shared_path(spark, "viewer-links")
    return link_table(spark, read_table(spark, data_dir, "ratings"), output)


VIEWER_LINKS_SQL = f"""
    {_GRAPH_SQL}, {roots_sql("SELECT 0, id, neighbor FROM arcs")},
    degrees AS (
        SELECT user_id, count(neighbor) AS degree
        FROM (SELECT DISTINCT user_id FROM rated) LEFT JOIN arcs ON id = user_id GROUP BY ALL
    )
    SELECT user_id, degree, coalesce(root, user_id) AS component_id,
        count(*) OVER (PARTITION BY coalesce(root, user_id)) AS component_size
    FROM degrees LEFT JOIN roots ON id = user_id
"""


def viewer_gender_modularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the modularity of the co-rating graph with viewers grouped by gender.

    This measures whether viewers of the same gender share movies more than expected by chance.
    """
    graph = corating.graph(read_table(spark, data_dir, "ratings"))
    viewers = read_table(spark, data_dir, "viewers")
    return modularity.with_total_modularity(
        modularity.compute_modularity_terms_from_degrees(graph, viewers, "gender")
    )


VIEWER_GENDER_MODULARITY_SQL = f"{_GRAPH_SQL}, {group_terms_sql('gender')}"
