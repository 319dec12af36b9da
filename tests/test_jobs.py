"""End-to-end tests that run jobs through the CLI on synthetic text files and check the exact output."""

import re

import pytest

from tastemill import cli
from tastemill.jobs.averages import movie_report
from tastemill.jobs.itemsets import frequent_sets
from tastemill.queries.holdout import HOLDOUT_TRUTH_SQL
from tastemill.sources import reports
from tastemill.sources.inputs import normalize_ratings
from tastemill.sources.text import RejectedLineError
from tests.comparing import assert_matches_sql, assert_rows_equal, read_report
from tests.datasets import make_df

USER_LINES = [
    "1::M::25::4::QA-1",
    "2::M::30::4::QA-1",
    "3::F::41::0::QB-2",
    "4::Male",
    "5::Female",
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that writes list arguments to input files and resolves '@name' under tmp_path."""

    def run_job(*args):
        argv = []
        for position, arg in enumerate(args):
            if isinstance(arg, list):
                (tmp_path / f"input{position}").write_text(
                    "".join(f"{x}\n" for x in arg)
                )
                arg = f"@input{position}"
            argv.append(str(arg).replace("@", f"{tmp_path}/"))
        cli.main(argv, spark)

    return run_job


def test_movie_averages_overwrite_output_of_interrupted_run(run, tmp_path):
    (tmp_path / "out" / "_temporary").mkdir(parents=True)
    (tmp_path / "out" / "part-99999").write_text("left over\n")
    ratings = [
        "1::10::5::0",
        "2::10::4::0",
        "2::10::2::0",
        "3::10::2::0",
        "9::10::1::0",
        "1::9::4",
    ]
    run("movie-averages", ratings, USER_LINES, "@out")
    assert read_report(tmp_path / "out") == "9,M,4.0\n10,F,2.0\n10,M,3.66666666667\n"


def test_genre_averages_do_not_split_or_quote_genres(run, tmp_path):
    movies = [
        '1::A, "B" (1999)::Drama|Crime',
        "2::C::Crime|Drama",
        '3::D::Kids, "own" ',
    ]
    run(
        "genre-averages",
        ["1::1::5", "1::2::4", "2::2::3", "3::3::1"],
        USER_LINES,
        movies,
        "@out",
    )
    expected = 'Crime|Drama,M,3.5\nDrama|Crime,M,5.0\nKids, "own" ,F,1.0\n'
    assert read_report(tmp_path / "out") == expected


def test_genre_averages_read_merged_catalog(run, tmp_path):
    run("merge-catalog", ["1::A::Drama", "2::B::Crime"], "@catalog", "@quarantine")
    run("merge-catalog", ["2::B::Comedy", "broken"], "@catalog", "@quarantine")
    run("genre-averages", ["1::1::5", "1::2::4"], USER_LINES, "@catalog", "@out")
    assert read_report(tmp_path / "out") == "Comedy,M,4.0\nDrama,M,5.0\n"


def test_analyze_writes_parquet_table(spark, run, small_dir, tmp_path):
    run("analyze", "holdout.holdout_truth", small_dir, "@out")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")), HOLDOUT_TRUTH_SQL, small_dir
    )


def test_malformed_line_fails_job_unless_input_is_ingested_first(run, tmp_path):
    ratings = ["1::10::5", "1;10;4"]
    with pytest.raises(RejectedLineError, match="line 2: missing_field"):
        run("movie-averages", ratings, USER_LINES, "@out")
    run("ingest", "ratings-dat", ratings, "@table", "@quarantine")
    run("movie-averages", "@table", USER_LINES, "@out")
    assert read_report(tmp_path / "out") == "10,M,5.0\n"


@pytest.mark.parametrize(
    ("case", "options", "expected"),
    [
        (1, [], "(2), (9), (10)\n(2, 9), (2, 10), (9, 10)\n(2, 9, 10)\n"),
        (2, ["--chunks", 2], "(3), (5)\n(3, 5)\n"),
    ],
)
def test_frequent_sets(run, tmp_path, case, options, expected):
    baskets = {1: [10, 9, 2], 2: [2, 9, 10, 10], 4: [2, 7, 7], 3: [2, 7, 8], 5: [7, 8]}
    ratings = [
        f"{user}::{movie}::3::0" for user, movies in baskets.items() for movie in movies
    ]
    run("frequent-sets", case, ratings, USER_LINES, 2, "@out", *options)
    assert read_report(tmp_path / "out") == expected


def test_predict_neighbors_writes_predictions_and_error_report(run, tmp_path):
    ratings = ["u,m,r,t", "1,1,1,0", "1,2,3,0", "2,1,2,0", "2,2,4,0", "1,10,2.5,0"]
    ratings += [f"{user},10,5,0" for user in range(2, 7)]
    run(
        "predict-neighbors",
        ratings,
        ["u,m", "1,10", "1,9"],
        "@out",
        "--error-report",
        "@errors",
    )
    assert read_report(tmp_path / "out") == "userID,movieID,rating\n1,9,2.0\n1,10,4.0\n"
    assert read_report(tmp_path / "errors").splitlines() == [
        ">=0 and <1: 0",
        ">=1 and <2: 1",
        ">=2 and <3: 0",
        ">=3 and <4: 0",
        ">=4: 0",
        "RMSE = 1.5",
    ]


def test_multi_part_report_is_sorted_and_has_one_header(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    predictions_df = session.range(500).selectExpr(
        "499 - id user_id", "1 movie_id", "2.5d prediction"
    )
    reports.write_predictions(predictions_df, str(tmp_path))
    assert len(list(tmp_path.glob("part-*"))) > 1
    lines = read_report(tmp_path).splitlines()
    assert lines == ["userID,movieID,rating", *(f"{user},1,2.5" for user in range(500))]


def test_communities_and_betweenness(run, tmp_path):
    edges = [(1, 2), (1, 3), (2, 3), (3, 9), (9, 10), (9, 11), (10, 11)]
    rater_pairs = [edge for edge in edges for _ in range(3)]
    ratings = [
        f"{user},{movie},1,0"
        for movie, users in enumerate(rater_pairs)
        for user in users
    ]
    run("communities", ["u,m,r,t", *ratings], "@edges", "@groups", "--min-edges", 0)
    scores = [1.0, 4.0, 4.0, 9.0, 4.0, 4.0, 1.0]
    expected = [f"({a},{b},{score})" for (a, b), score in zip(edges, scores)]
    assert read_report(tmp_path / "edges").splitlines() == expected
    assert read_report(tmp_path / "groups") == "[1, 2, 3]\n[9, 10, 11]\n"


@pytest.mark.parametrize("task_entries", [1, 3, 4, 100])
def test_each_community_is_one_line_regardless_of_task_count(
    spark, tmp_path, monkeypatch, task_entries
):
    monkeypatch.setattr(reports, "TASK_ENTRIES", task_entries)
    rows = [
        *((8, user) for user in range(8, 15)),
        (1, 1),
        (1, 2),
        (1, 30),
        (5, 5),
        (6, 6),
    ]
    members_df = make_df(spark, rows, "community_id long, user_id long").repartition(
        task_entries
    )
    reports.write_communities(members_df, str(tmp_path))
    assert read_report(tmp_path) == "[1, 2, 30]\n[5]\n[6]\n[8, 9, 10, 11, 12, 13, 14]\n"
    assert (
        max(len(part.read_text().split()) for part in tmp_path.glob("part-*"))
        <= task_entries
    )
    assert (tmp_path / "_SUCCESS").exists()


@pytest.mark.parametrize(
    "command",
    [
        "movie-averages ratings.dat users.dat",
        "genre-averages ratings.dat users.dat movies.dat",
        "frequent-sets 1 ratings.dat users.dat 3",
        "predict-neighbors ratings.csv pairs.csv",
        "predict-factors --iterations 2 ratings.csv pairs.csv",
        "betweenness ratings.csv",
    ],
)
def test_text_and_parquet_inputs_produce_same_report(spark, run, tmp_path, command):
    rating_values = [1.0, 10.0, 4.5, -1.0, 3.0, 0.0, 5.0]
    ratings = [
        (u, m, rating_values[(u * m + u) % 7]) for u in range(1, 6) for m in range(1, 5)
    ]
    tables = {
        "ratings": (ratings, "user_id long, movie_id long, rating double"),
        "pairs": ([(1, 1), (2, 3), (4, 1)], "user_id long, movie_id long"),
        "users": (list(enumerate("FMMFM")), "user_id long, gender string"),
        "movies": (
            [(1, "A", "Drama"), (3, "B", "")],
            "movie_id long, title string, genres string",
        ),
    }
    for name, (rows, schema) in tables.items():
        for suffix, separator, header in [
            ("dat", "::", ""),
            ("csv", ",", "\ufeffsome,names\n"),
        ]:
            make_df(spark, rows, schema).write.parquet(
                f"{tmp_path}/table-{name}.{suffix}"
            )
            lines = "".join(f"{separator.join(map(str, row))}\n" for row in rows)
            (tmp_path / f"text-{name}.{suffix}").write_text(header + lines + header)
    for kind in ("text", "table"):
        run(
            *(f"@{kind}-{arg}" if "." in arg else arg for arg in command.split()),
            f"@{kind}",
        )
    text_tokens, table_tokens = (
        re.split(r"[,()\s]+", read_report(tmp_path / k)) for k in ("text", "table")
    )
    assert len(text_tokens) > 4
    for text_token, table_token in zip(text_tokens, table_tokens, strict=True):
        assert text_token == table_token or float(text_token) == pytest.approx(
            float(table_token), abs=1e-4
        )


def test_rejects_output_path_that_overlaps_input(spark, run, tmp_path):
    run("ingest", "ratings-dat", ["1::10::5"], "@data/ratings", "@quarantine")
    for output in (
        "@data/ratings",
        "@data/../data/ratings/",
        "@data",
        "@data/ratings/inner",
    ):
        with pytest.raises(FileExistsError, match="overlaps"):
            run("movie-averages", "@data/ratings", USER_LINES, output)
    ratings = spark.read.parquet(f"{tmp_path}/data/ratings").filter("rating > 0")
    with pytest.raises(FileExistsError, match="overlaps"):
        movie_report(spark, ratings, "unused", f"{tmp_path}/data/ratings")
    assert ratings.count() == 1


def test_delivered_sets_ignore_rating_and_use_latest_gender(spark, run, tmp_path):
    ratings = [
        f"{user}::{fields}" for user in range(1, 7) for fields in ("4", " 17::11::x")
    ]
    users = [f"{user}::M" for user in range(1, 7)] + ["6::F"]
    run(
        "delivered-sets",
        [*ratings, "1::x::5", "6::9", "5::9"],
        users,
        "@out",
        "@quarantine",
    )
    assert read_report(tmp_path / "out") == "(4), (17)\n(4, 17)\n"
    rejected_df = spark.read.parquet(f"{tmp_path}/quarantine").select(
        "line_no", "status"
    )
    assert_rows_equal(rejected_df, [(13, "bad_id")])


def test_refresh_excludes_all_holdout_pairs_from_both_sources(spark, run, tmp_path):
    ratings = [
        "u,m,r",
        "1,1,1",
        "1,2,3",
        "1,10,2.5",
        *(f"{user},10,5" for user in range(2, 7)),
    ]
    new_ratings = ["u,m,r", "02,1,2", "2,2,4", "1,9,0", "1,3,eleven"]
    run(
        "refresh-recommenders",
        ratings,
        ["u,m", "1,9"],
        new_ratings,
        ["u,m", "1,10", "1"],
        "@out",
    )
    assert (
        read_report(tmp_path / "out/neighbors")
        == "userID,movieID,rating\n1,9,2.0\n1,10,4.0\n"
    )
    assert read_report(tmp_path / "out/factors").splitlines()[1] == "1,9,2.0"
    assert read_report(tmp_path / "out/neighbors.errors").endswith(
        f"RMSE = {3.125**0.5}\n"
    )
    assert len(read_report(tmp_path / "out/factors.errors").splitlines()) == 6
    rejected_df = spark.read.parquet(f"{tmp_path}/out/quarantine").select("status")
    assert_rows_equal(rejected_df, [("bad_rating",), ("missing_field",)])


def test_clusters_writes_one_report_per_input_file(run, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a").write_text(
        "0,0,0,0,x\n1,0,0,0,y\n\n2,0,0,0, y\n10,0,0,.5,z\n"
    )
    (tmp_path / "in" / "b").write_text("1,2,3,4,w\n")
    run("clusters", "@in", 2, "@out")
    assert read_report(tmp_path / "out" / "batch_id=0").splitlines() == [
        "cluster:z",
        "[10.0, 0.0, 0.0, 0.5, 'z']",
        "Number of points in this cluster:1",
        "",
        "cluster:y",
        "[2.0, 0.0, 0.0, 0.0, 'y']",
        "[0.0, 0.0, 0.0, 0.0, 'x']",
        "[1.0, 0.0, 0.0, 0.0, 'y']",
        "Number of points in this cluster:3",
        "",
        "Number of points wrongly assigned:1",
    ]
    expected = (
        "cluster:w\n[1.0, 2.0, 3.0, 4.0, 'w']\nNumber of points in this cluster:1\n\n"
    )
    assert read_report(tmp_path / "out" / "batch_id=1") == expected


def test_output_path_with_unrelated_files_is_not_overwritten(run, tmp_path):
    (tmp_path / "home").mkdir()
    (tmp_path / "home" / "notes").write_text("keep")
    for output in ("@home", "@home/notes"):
        with pytest.raises(FileExistsError):
            run("movie-averages", ["1::10::5"], USER_LINES, output)
    assert (tmp_path / "home" / "notes").read_text() == "keep"


def test_movie_report_accepts_ratings_normalized_from_custom_schema(spark, tmp_path):
    rows = [("01", 7, "4.5"), ("1", 7, "good"), ("guest", 7, "1")]
    reviews_df = make_df(spark, rows, "who string, film int, stars string")
    users_df = make_df(spark, [(1, "F")], "user_id long, gender string")
    movie_report(
        spark,
        normalize_ratings(reviews_df, "who", "film", "stars"),
        users_df,
        str(tmp_path),
    )
    assert read_report(tmp_path) == "7,F,4.5\n"


def test_sequences_require_strictly_increasing_first_timestamps(spark, run, tmp_path):
    histories = {
        1: [(7, 10), (8, 20), (9, 30), (7, 40)],
        2: [(7, 1), (8, 2), (9, 3)],
        3: [(7, 5), (8, 5)],
    }
    lines = [
        f"{user}::{movie}::?::{time}"
        for user in histories
        for movie, time in histories[user]
    ]
    for min_support in (1, 2):
        run("frequent-sequences", [*lines, "3::9::4"], min_support, "@out")
    singletons = [([7], 1, 3, None), ([8], 1, 3, None), ([9], 1, 2, None)]
    pairs = [([7, 8], 2, 2, 2 / 3), ([7, 9], 2, 2, 2 / 3), ([8, 9], 2, 2, 2 / 3)]
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out"),
        [*singletons, *pairs, ([7, 8, 9], 3, 2, 1.0)],
    )


def test_screen_raters_quarantines_valid_rows_of_anticorrelated_rater(
    spark, run, tmp_path
):
    typical = [
        (user, movie, float(movie)) for user in (1, 2, 3, 4) for movie in range(1, 6)
    ]
    low_activity = [(5, movie, 6.0 - movie) for movie in range(1, 5)]
    anticorrelated = [(6, movie, 6.0 - movie) for movie in (1, 1, 2, 3, 4, 5)]
    lines = [
        f"{u},{m},{r},60"
        for u, m, r in [
            *typical,
            *low_activity,
            *anticorrelated,
            (6, 9, 99),
            (1, 9, -1),
        ]
    ]
    for _ in range(2):
        run("screen-raters", ["user,movie,rating,time", *lines], "@out")
    for name, rows in {
        "screened": typical + low_activity,
        "quarantine": anticorrelated,
    }.items():
        output_df = spark.read.parquet(f"{tmp_path}/out/{name}")
        output_df = output_df.selectExpr(
            "user_id", "movie_id", "rating", "minute(rated_at)"
        )
        assert_rows_equal(output_df, [(*row, 1) for row in rows])


def test_table_clusters_treats_all_input_files_as_one_table(run, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a").write_text("0,0,0,0,x\n9,0,0,0,y\n")
    (tmp_path / "in" / "b").write_text("1,0,0,0,x\n")
    run("table-clusters", "@in", 2, "@out")
    assert read_report(tmp_path / "out") == (
        "cluster:y\n[9.0, 0.0, 0.0, 0.0, 'y']\nNumber of points in this cluster:1\n\n"
        "cluster:x\n[0.0, 0.0, 0.0, 0.0, 'x']\n[1.0, 0.0, 0.0, 0.0, 'x']\n"
        "Number of points in this cluster:2\n\n"
    )
    with pytest.raises(ValueError, match="number of clusters"):
        run("table-clusters", "@missing", 0, "@unused")


def test_links_and_blocks_are_written_as_parquet_tables(spark, run, tmp_path):
    movies_by_user = {1: [1, 2], 2: [1, 2, 3, 4], 3: [3, 4], 4: [1, 9]}
    ratings = [
        "user,movie",
        *(
            f"{user},{movie}"
            for user in movies_by_user
            for movie in movies_by_user[user]
        ),
    ]
    for job in ("links", "blocks"):
        run(job, ratings, f"@{job}", "--min-shared", 2)
    links, blocks = (
        spark.read.parquet(str(tmp_path / job)) for job in ("links", "blocks")
    )
    assert_rows_equal(links, [(1, 1, 1, 3), (2, 2, 1, 3), (3, 1, 1, 3), (4, 0, 4, 1)])
    assert_rows_equal(
        blocks.select("user_id", "n_cut_off"), [(1, 0), (2, 1), (2, 1), (3, 0)]
    )
