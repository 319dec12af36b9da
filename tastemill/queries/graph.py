"""Co-rating graph queries: structure, centrality and communities.

Two panel users share an edge if they rated at least three of the same movies.
"""

from pyspark.sql import DataFrame, SparkSession

from tastemill.jobs.communities import (
    betweenness_report,
    block_table,
    circle_report,
    community_report,
)
from tastemill.operators import (
    communities,
    components,
    corating,
    modularity,
    paths,
    splitting,
)
from tastemill.plans.stages import new_shared_path, materialize
from tastemill.queries.neighbors import OVERLAP_SQL
from tastemill.sources.tables import read_table, read_tables, write_table

_GRAPH_SQL = f"""
    WITH RECURSIVE {OVERLAP_SQL},
    edges AS (SELECT user_a AS src, user_b AS dst, n_shared FROM shared WHERE n_shared >= 3),
    arcs AS (SELECT unnest([src, dst]) AS id, unnest([dst, src]) AS neighbor, * FROM edges)
"""

_PATHS_SQL = f"""
    {_GRAPH_SQL},
    paths(source, id, hops, n_paths) USING KEY (source, id) AS (
        SELECT DISTINCT id, id, 0, 1::DOUBLE FROM arcs
        UNION ALL
        SELECT p.source, a.neighbor, p.hops + 1, sum(p.n_paths)
        FROM paths AS p JOIN arcs AS a USING (id)
        ANTI JOIN recurring.paths AS seen ON seen.source = p.source AND seen.id = a.neighbor
        GROUP BY ALL
    )
"""

_SCORES_SQL = f"""
    {_PATHS_SQL},
    onward AS (
        SELECT head.source, head.id, head.hops, sum(tail.n_paths / whole.n_paths) AS flow
        FROM paths AS head JOIN paths AS tail ON tail.source = head.id
        JOIN paths AS whole ON whole.source = head.source AND whole.id = tail.id
        WHERE head.hops + tail.hops = whole.hops GROUP BY ALL
    ),
    scored AS (
        SELECT src, dst, sum(p.n_paths * flow) / 2 AS betweenness,
            floor(round(betweenness * 10, 6)) / 10 AS score
        FROM arcs JOIN paths AS p USING (id)
        JOIN onward ON onward.source = p.source AND onward.id = neighbor
        WHERE onward.hops = p.hops + 1 GROUP BY src, dst
    ),
    steps AS (
        SELECT row_number() OVER (ORDER BY score DESC) AS cut_step, score,
            (sum(count(*)) OVER (ORDER BY score) - count(*))::BIGINT AS edges_left
        FROM scored GROUP BY score QUALIFY sum(count(*)) OVER (ORDER BY score) > 1000
    )
"""


def roots_sql(directed_edges_sql: str) -> str:
    """Build CTEs that find connected components by minimum-label propagation.

    The input query returns `graph, id, neighbor` rows. The `roots` CTE labels each vertex with
    the smallest ID in its component, separately for each graph.
    """
    return f"""
        links(graph, id, neighbor) AS MATERIALIZED ({directed_edges_sql}),
        roots(graph, id, root) USING KEY (graph, id) AS (
            SELECT graph, id, least(id, min(neighbor)) FROM links GROUP BY graph, id
            UNION ALL
            SELECT known.graph, known.id, min(changed.root)
            FROM roots AS changed JOIN links USING (graph, id)
            JOIN recurring.roots AS known ON known.graph = links.graph AND known.id = neighbor
            WHERE changed.root < known.root GROUP BY ALL
        )
    """


def group_terms_sql(group_col: str) -> str:
    """Build SQL for the per-group and total modularity of `arcs`, grouped by a `viewers` column."""
    return f"""
        terms AS (
            SELECT own.{group_col}, count(DISTINCT id) AS n_members,
                count(*) FILTER (own.{group_col} IS NOT DISTINCT FROM other.{group_col}) // 2
                    AS inner_edges,
                count(*) AS degree_sum,
                inner_edges / m - (degree_sum / (2 * m)) ** 2 AS modularity_term
            FROM (SELECT *, count(*) OVER () // 2 AS m FROM arcs)
            LEFT JOIN viewers AS own ON own.user_id = id
            LEFT JOIN viewers AS other ON other.user_id = neighbor
            GROUP BY own.{group_col}, m
        )
        SELECT *, sum(modularity_term) OVER () AS modularity FROM terms
    """


_REMAINING_ARCS_SQL = """
    SELECT cut_step, id, neighbor FROM arcs JOIN scored USING (src, dst)
    JOIN steps ON scored.score < steps.score
    UNION ALL SELECT 0, id, neighbor FROM arcs
"""

_SWEEP_SQL = f"""
    {_SCORES_SQL}, {roots_sql(_REMAINING_ARCS_SQL)},
    pieces AS (
        SELECT graph AS cut_step, count(DISTINCT id) AS n_vertices, count(*) // 2 AS n_edges
        FROM roots JOIN links USING (graph, id) GROUP BY graph, root
    ),
    sweep AS (
        SELECT cut_step, score, edges_left,
            ((SELECT count(DISTINCT id) FROM arcs) - coalesce(sum(n_vertices - 1), 0))::BIGINT
                AS n_communities,
            coalesce(1 - sum(n_edges * n_edges) / (edges_left * edges_left), 0) AS modularity
        FROM steps LEFT JOIN pieces USING (cut_step) GROUP BY cut_step, score, edges_left
    ),
    best AS (
        SELECT coalesce(first(cut_step ORDER BY modularity DESC, cut_step), 0) AS graph
        FROM sweep WHERE modularity > 0
    ),
    members AS (
        SELECT id AS user_id, coalesce(root, id) AS community_id,
            count(*) OVER (PARTITION BY coalesce(root, id)) AS community_size
        FROM (SELECT DISTINCT id FROM arcs)
        LEFT JOIN (FROM roots JOIN best USING (graph)) USING (id)
    )
"""


def corating_edges(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Write the co-rating edges and their shared-movie counts to a table and return it."""
    return write_table(
        _build_edges(spark, data_dir),
        output or new_shared_path(spark, "corating-edges"),
    )


CORATING_EDGES_SQL = f"{_GRAPH_SQL} FROM edges"


def approx_corating_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the edges, skipping each user's two most popular movies when pairing users."""
    return corating.approximate_edges(_read_ratings(spark, data_dir))


def corating_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the degree of each user, including isolated users."""
    return corating.graph(_read_ratings(spark, data_dir)).degrees()


CORATING_DEGREES_SQL = f"""
    {_GRAPH_SQL}
    SELECT user_id, count(neighbor) AS degree
    FROM (SELECT DISTINCT user_id FROM rated) LEFT JOIN arcs ON id = user_id GROUP BY ALL
"""


def corating_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's connected component, identified by its smallest user ID."""
    return corating.graph(_read_ratings(spark, data_dir)).components()


CORATING_COMPONENTS_SQL = f"""
    {_GRAPH_SQL}, {roots_sql("SELECT 0, id, neighbor FROM arcs")}
    SELECT user_id, coalesce(root, user_id) AS component_id,
        count(*) OVER (PARTITION BY coalesce(root, user_id)) AS component_size
    FROM (SELECT DISTINCT user_id FROM rated) LEFT JOIN roots ON id = user_id
"""


def corating_blocks(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Return the members of each biconnected component (block).

    Each row includes the number of users that removing the member would disconnect.
    """
    output = output or new_shared_path(spark, "blocks")
    return block_table(spark, _read_ratings(spark, data_dir), output)


_WITHOUT_EACH_USER_SQL = """
    SELECT source, id, if(neighbor = source, id, neighbor) FROM paths JOIN arcs USING (id)
    WHERE id <> source
"""

CORATING_BLOCKS_SQL = f"""
    {_PATHS_SQL}, {roots_sql(_WITHOUT_EACH_USER_SQL)},
    losses AS (
        SELECT graph AS user_id, count(*) AS n_blocks, (sum(size) - max(size))::BIGINT AS n_cut_off
        FROM (SELECT graph, root, count(*) AS size FROM roots GROUP BY ALL) GROUP BY graph
    ),
    sides AS (
        SELECT src, dst, list_sort(list(DISTINCT [graph, root])) AS pieces
        FROM arcs JOIN roots USING (id) JOIN losses ON user_id = graph
        WHERE n_blocks > 1 OR graph IN (SELECT min(id) FROM paths GROUP BY source) GROUP BY ALL
    ),
    blocks AS (
        SELECT min([src, dst]) AS name, list_distinct(list(src) || list(dst)) AS members,
            count(*) AS block_edges
        FROM sides GROUP BY pieces
    )
    SELECT name[1] AS block_src, name[2] AS block_dst, user_id, len(members) AS block_size,
        block_edges, n_blocks, n_cut_off
    FROM (SELECT *, unnest(members) AS user_id FROM blocks) JOIN losses USING (user_id)
"""


def corating_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return graph size and connectivity statistics at increasing shared-movie thresholds."""
    return corating.threshold_sweep(_read_ratings(spark, data_dir), (3, 5, 8, 12, 16))


CORATING_THRESHOLD_SWEEP_SQL = f"""
    {_GRAPH_SQL}, thresholds(graph) AS (VALUES (3), (5), (8), (12), (16)),
    {roots_sql("SELECT graph, id, neighbor FROM arcs JOIN thresholds ON n_shared >= graph")}
    SELECT graph AS min_shared, coalesce(sum(size), 0)::BIGINT AS n_vertices,
        (SELECT count(*) FROM edges WHERE n_shared >= graph) AS n_edges,
        count(size) AS n_components, coalesce(max(size), 0) AS largest_component
    FROM thresholds
    LEFT JOIN (SELECT graph, count(*) AS size FROM roots GROUP BY graph, root) USING (graph)
    GROUP BY graph
"""


def occupation_modularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute modularity by occupation, comparing within-occupation edge counts with chance."""
    graph = corating.graph(_read_ratings(spark, data_dir))
    viewers = read_table(spark, data_dir, "viewers")
    return modularity.with_total_modularity(
        modularity.compute_modularity_terms_from_degrees(graph, viewers, "occupation")
    )


OCCUPATION_MODULARITY_SQL = f"{_GRAPH_SQL}, {group_terms_sql('occupation')}"


def shortest_path_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance and number of shortest paths for each pair of connected users."""
    return paths.count_shortest_paths(_build_component_graph(spark, data_dir))


SHORTEST_PATH_COUNTS_SQL = f"""
    {_PATHS_SQL} SELECT source AS src, id AS dst, hops, n_paths FROM paths WHERE source < id
"""


def user_closeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute harmonic closeness per non-isolated user, to find central and peripheral users."""
    return paths.compute_closeness(
        _build_component_graph(spark, data_dir)
    ).withColumnRenamed("id", "user_id")


USER_CLOSENESS_SQL = f"""
    {_PATHS_SQL}
    SELECT source AS user_id, count(*) AS n_reached, avg(hops) AS mean_hops, max(hops) AS max_hops,
        sum(1 / hops) AS closeness
    FROM paths WHERE hops > 0 GROUP BY source
"""


def corating_edge_betweenness(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Return each edge's exact betweenness and one-decimal score, and write a sorted report."""
    output = output or new_shared_path(spark, "betweenness")
    scored_edges = betweenness_report(spark, _read_ratings(spark, data_dir), output)
    return scored_edges.select("src", "dst", "betweenness", "score")


CORATING_EDGE_BETWEENNESS_SQL = f"{_SCORES_SQL} FROM scored"


def user_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute betweenness per non-isolated user, to find users who bridge communities."""
    vertex_betweenness = paths.compute_vertex_betweenness(
        paths.compute_edge_betweenness(_build_component_graph(spark, data_dir))
    )
    return vertex_betweenness.toDF("user_id", "component_id", "degree", "betweenness")


USER_BETWEENNESS_SQL = f"""
    {_SCORES_SQL}
    SELECT id AS user_id, min(source) AS component_id, count(*) FILTER (hops = 1) AS degree,
        sum(n_paths * flow - 1) FILTER (hops > 0) / 2 AS betweenness
    FROM paths JOIN onward USING (source, id, hops) GROUP BY id
"""


def approx_edge_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate edge betweenness from at most 1000 sampled sources per component.

    Runtime is linear in the number of edges.
    """
    estimates = paths.compute_edge_betweenness(
        _build_component_graph(spark, data_dir), paths.MAX_SAMPLED_SOURCES
    )
    result = estimates.select("src", "dst", "n_vertices", "betweenness")
    return result.toDF("src", "dst", "component_size", "approx_betweenness")


def edge_cut_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the step at which community detection removes each edge, or null if it is kept."""
    return communities.cut_schedule(_build_scored_edges(spark, data_dir))


EDGE_CUT_SCHEDULE_SQL = f"""
    {_SCORES_SQL} SELECT src, dst, score, cut_step FROM scored LEFT JOIN steps USING (score)
"""


def modularity_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the modularity and community count after each edge-removal step."""
    return communities.modularity_sweep(_build_scored_edges(spark, data_dir)).drop(
        "squares"
    )


MODULARITY_SWEEP_SQL = f"{_SWEEP_SQL} FROM sweep"


def corating_communities(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Return each non-isolated user's community at the step with the highest modularity.

    Also writes the `betweenness` and `communities` reports under `output`.
    """
    output = output or new_shared_path(spark, "communities")
    report_paths = f"{output}/betweenness", f"{output}/communities"
    return community_report(spark, _read_ratings(spark, data_dir), *report_paths)


CORATING_COMMUNITIES_SQL = f"{_SWEEP_SQL} FROM members"


def high_modularity_communities(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Detect high-modularity communities within each connected component and write a report."""
    return circle_report(
        spark,
        _read_ratings(spark, data_dir),
        output or new_shared_path(spark, "circles"),
    )


def community_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community's size, modularity term on the original graph and top genres."""
    scored_edges = _build_scored_edges(spark, data_dir)
    members = materialize(communities.best_communities(scored_edges))
    tables = read_tables(spark, data_dir, "panel_ratings", "movies")
    return modularity.build_community_profiles(scored_edges, members, *tables)


COMMUNITY_PROFILES_SQL = f"""
    {_SWEEP_SQL}, favourites AS (
        SELECT community_id, genres AS top_genres
        FROM members JOIN rated USING (user_id) JOIN movies USING (movie_id)
        WHERE genres IS NOT NULL GROUP BY community_id, genres
        QUALIFY row_number() OVER (PARTITION BY community_id ORDER BY count(*) DESC, genres) = 1
    )
    SELECT own.community_id, own.community_size AS n_members,
        count(*) FILTER (own.community_id = other.community_id) // 2 AS inner_edges,
        count(*) FILTER (own.community_id <> other.community_id) AS outer_edges,
        inner_edges / m - (count(*) / (2 * m)) ** 2 AS modularity_term, top_genres
    FROM (SELECT *, count(*) OVER () // 2 AS m FROM arcs)
    JOIN members AS own ON own.user_id = id JOIN members AS other ON other.user_id = neighbor
    LEFT JOIN favourites ON favourites.community_id = own.community_id
    GROUP BY own.community_id, own.community_size, m, top_genres
"""


def recomputed_betweenness_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each component once with Girvan-Newman, recomputing betweenness after each removal."""
    return splitting.split_components(_build_component_graph(spark, data_dir))


def _read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "panel_ratings")


def _build_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return corating.edges(_read_ratings(spark, data_dir))


def _build_component_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    return components.with_component_stats(materialize(_build_edges(spark, data_dir)))


def _build_scored_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return communities.score_edges(_build_edges(spark, data_dir))
