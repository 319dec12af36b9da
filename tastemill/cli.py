"""Command-line interface. Arguments and help come from each job's signature and docstring."""

import argparse
import inspect
import time
from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession

from tastemill.jobs import (
    averages,
    clusters,
    communities,
    deliveries,
    itemsets,
    predictions,
)
from tastemill.jobs.analyses import analyze
from tastemill.jobs.screening import screen_raters
from tastemill.plans.stages import temporary_stages
from tastemill.session import build_session
from tastemill.sources import layouts, reports

JOBS = {
    "movie-averages": averages.movie_report,
    "genre-averages": averages.genre_report,
    "frequent-sets": itemsets.frequent_sets,
    "frequent-sequences": itemsets.frequent_sequences,
    "predict-factors": predictions.predict_with_factors,
    "predict-neighbors": predictions.predict_with_neighbors,
    "predict-blend": predictions.predict_with_blend,
    "screen-raters": screen_raters,
    "add-users": predictions.add_users,
    "betweenness": communities.betweenness_report,
    "communities": communities.community_report,
    "circles": communities.circle_report,
    "blocks": communities.block_table,
    "links": communities.link_table,
    "clusters": clusters.cluster_report,
    "table-clusters": clusters.table_report,
    "best-clusters": clusters.silhouette_report,
    "ingest": deliveries.ingest,
    "delivered-averages": deliveries.delivered_genre_report,
    "delivered-sets": deliveries.delivered_movie_sets,
    "refresh-recommenders": deliveries.refresh_recommenders,
    "merge-ratings": deliveries.merge_ratings,
    "merge-catalog": deliveries.merge_catalog,
    "analyze": analyze,
}

LAYOUTS = {
    "ratings-dat": layouts.RATINGS_DAT,
    "users-dat": layouts.USERS_DAT,
    "movies-dat": layouts.MOVIES_DAT,
    "ratings-csv": layouts.RATINGS_CSV,
    "pairs-csv": layouts.PAIRS_CSV,
    "points": layouts.build_labeled_points_layout(),
}


def parse(argv: Sequence[str] | None = None) -> partial:
    """Parse the arguments and return the selected job as a callable that takes a SparkSession."""
    parser = argparse.ArgumentParser(prog="tastemill")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_argument(subparser, parameter)
    args = vars(parser.parse_args(argv))
    if "layout" in args:
        args["layout"] = LAYOUTS[args["layout"]]
    return partial(JOBS[args.pop("job")], **args)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job, clean up its intermediate results, and print the elapsed time."""
    job, start_time = parse(argv), time.monotonic()
    spark = spark or build_session(f"tastemill {job.func.__name__}")
    with temporary_stages(spark):
        job(spark)
    print(reports.ELAPSED_LINE % (time.monotonic() - start_time))


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type = {int: int, int | None: int, float: float}.get(parameter.annotation, str)
    option = "--" + parameter.name.replace("_", "-")
    if parameter.annotation is layouts.Layout:
        parser.add_argument(parameter.name, choices=LAYOUTS)
    elif parameter.kind is not parameter.KEYWORD_ONLY:
        parser.add_argument(parameter.name, type=arg_type)
    elif parameter.annotation is bool:
        parser.add_argument(option, action="store_true")
    else:
        help_text = (
            "a location" if parameter.default is None else "default: %(default)s"
        )
        parser.add_argument(
            option, type=arg_type, default=parameter.default, help=help_text
        )
