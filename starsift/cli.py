"""Compute recommendations, word statistics and user samples from raw review and payment files."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from starsift.functions.hashing import DEFAULT_SEED, exact_fraction
from starsift.jobs import analyses, ingest, refresh
from starsift.models.selection import PENALTIES, VOCABULARY_SIZES
from starsift.operators.ratings import MIN_ITEMS, MIN_RATERS
from starsift.operators.similarity import NEIGHBORS
from starsift.operators.text import VOCABULARY_SIZE
from starsift.plans import named_queries
from starsift.session import start_session
from starsift.sources.deliveries import read_lines, stream_lines
from starsift.sources.payments import USER_FIELD_INDEX
from starsift.sources.sinks import write_result
from starsift.sources.versioned import VersionedTable
from starsift.streaming.payments import start_ingest, start_sample_stats
from starsift.streaming.ratings import start_latest_ratings
from starsift.streaming.runner import StreamJobContext

_FORMATS = ("parquet", "json", "csv", "orc")
_PREVIEW_ROWS = 80
_MERGE_FUNCTIONS = {
    "ratings": refresh.merge_rating_deliveries,
    "word-sums": refresh.merge_word_deliveries,
    "user-moments": refresh.merge_payment_deliveries,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.run(args)


def _recommend(args: argparse.Namespace) -> None:
    """Write all observed and predicted ratings for the target products."""
    spark = start_session()
    targets = args.targets or read_lines(spark, args.targets_file)
    model_params = {
        "min_raters": args.min_raters,
        "min_items": args.min_products,
        "neighbors": args.neighbors,
    }
    _print_line_counts(
        analyses.recommend_from_files(
            spark,
            args.reviews,
            targets,
            args.output,
            args.strict,
            args.format,
            **model_params,
        )
    )


def _build_history(args: argparse.Namespace) -> None:
    """Write each rating with its validity interval and the product and reviewer statistics just before it."""
    _print_line_counts(
        analyses.history_from_files(
            start_session(), args.reviews, args.output, args.strict
        )
    )


def _replay(args: argparse.Namespace) -> None:
    """Write point-in-time ratings for the target products from a stored rating history."""
    spark = start_session()
    targets = args.targets or read_lines(spark, args.targets_file)
    model_params = args.min_raters, args.min_products, args.neighbors
    recommendations = analyses.recommend_as_of(
        spark, args.history, args.time, targets, *model_params
    )
    _preview(write_result(recommendations, args.output, args.format))


def _compute_associations(args: argparse.Namespace) -> None:
    """Write the frequent words most strongly associated with high and low ratings."""
    spark = start_session()
    _print_line_counts(
        analyses.associations_from_files(
            spark, args.reviews, args.output, args.strict, args.format, args.words
        )
    )


def _select_model(args: argparse.Namespace) -> None:
    """Tune the text regression's vocabulary size and penalty on held-out reviewers, and save the best model."""
    spark = start_session()
    _print_line_counts(
        analyses.select_model_from_files(
            spark, args.reviews, args.output, args.strict, args.words, args.penalties
        )
    )


def _score(args: argparse.Namespace) -> None:
    """Write the predicted rating for each review using a saved text model."""
    _print_line_counts(
        analyses.score_from_files(
            start_session(),
            args.reviews,
            args.model,
            args.output,
            args.strict,
            args.format,
        )
    )


def _sample(args: argparse.Namespace) -> None:
    """Show the mean and standard deviation of payment amounts for a sample of users."""
    spark = start_session()
    options = {"key_index": args.user_field, "method": args.method, "seed": args.seed}
    _print_line_counts(
        analyses.sample_stats_from_files(
            spark, args.payments, args.fractions, **options
        )
    )


def _stream_sample(args: argparse.Namespace) -> None:
    """Update the mean and standard deviation of amounts for a sample of users as payment files arrive."""
    context = StreamJobContext(start_session(), args.output, args.interval)
    _preview(
        start_sample_stats(
            context, args.payments, args.fractions, args.user_field, args.seed
        ).result()
    )


def _stream_payments(args: argparse.Namespace) -> None:
    """Append incoming payment files to a typed table and a quarantine table."""
    _preview(
        start_ingest(
            StreamJobContext(start_session(), args.output, args.interval), args.folder
        ).result()
    )


def _stream_ratings(args: argparse.Namespace) -> None:
    """Maintain the latest rating per reviewer and product as review files arrive."""
    context = StreamJobContext(start_session(), args.output, args.interval)
    _preview(
        start_latest_ratings(context, stream_lines(context.spark, args.folder)).result()
    )


def _validate(args: argparse.Namespace) -> None:
    """Show whether each review delivery would be accepted in strict mode."""
    _preview(
        ingest.validate_reviews(start_session(), args.landing).orderBy(
            "accepted", "batch_no"
        )
    )


def _ingest(args: argparse.Namespace) -> None:
    """Load new deliveries into a typed table and a quarantine table."""
    ingest_fn = (
        ingest.ingest_reviews if args.kind == "reviews" else ingest.ingest_payments
    )
    target = ingest_fn(start_session(), args.landing, args.output, args.numbered)
    print(
        f"{target.records.read().count()} records, {target.quarantine.read().count()} lines in quarantine"
    )


def _refresh(args: argparse.Namespace) -> None:
    """Merge new deliveries into a stored table of ratings, word sums or user moments."""
    table = VersionedTable(start_session(), args.table)
    _MERGE_FUNCTIONS[args.kind](table, args.landing)
    print(
        f"version {table.version} holds {len(table.marks.get('deliveries', []))} deliveries"
    )


def _query(args: argparse.Namespace) -> None:
    """Run a named query on a warehouse directory."""
    query = named_queries()[args.name]
    spark = start_session()
    if "output" in inspect.signature(query).parameters:
        _preview(query(spark, args.warehouse, output=args.output))
    else:
        result = query(spark, args.warehouse)
        _preview(write_result(result, args.output) if args.output else result)


def _list_queries(_: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in named_queries().items():
        print(f"{name:34}{inspect.getdoc(query).splitlines()[0]}")


def _print_line_counts(job_result: analyses.JobResult) -> None:
    _preview(job_result.result)
    print(f"read {job_result.n_lines} lines, skipped {job_result.n_skipped}")


def _preview(df: DataFrame) -> None:
    df.show(_PREVIEW_ROWS, truncate=60)


def _parse_fraction(text: str) -> float:
    try:
        return float(exact_fraction(float(text)))
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _parse_epoch_seconds(text: str) -> int:
    try:
        dt = datetime.fromisoformat(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    return int(dt.replace(tzinfo=dt.tzinfo or timezone.utc).timestamp())


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starsift", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    output_options = argparse.ArgumentParser(add_help=False)
    output_options.add_argument(
        "--output", required=True, help="a new folder for the result"
    )
    file_output_options = argparse.ArgumentParser(
        add_help=False, parents=[output_options]
    )
    file_output_options.add_argument("--format", choices=_FORMATS, default="parquet")

    review_options = argparse.ArgumentParser(add_help=False)
    review_options.add_argument(
        "reviews", help="a file, folder or pattern of JSON-lines files"
    )
    review_options.add_argument(
        "--strict",
        action="store_true",
        help="fail on a malformed line instead of skipping it",
    )

    payment_options = argparse.ArgumentParser(add_help=False)
    payment_options.add_argument(
        "payments", help="headerless comma-separated files, with the amount last"
    )
    payment_options.add_argument(
        "fractions",
        nargs="+",
        type=_parse_fraction,
        help="shares of the users, in (0, 1]",
    )
    payment_options.add_argument(
        "--user-field",
        type=int,
        default=USER_FIELD_INDEX,
        help="the user's position, from 0",
    )
    payment_options.add_argument("--seed", type=int, default=DEFAULT_SEED)

    recommender_options = argparse.ArgumentParser(add_help=False)
    recommender_options.add_argument(
        "--min-raters", type=int, default=MIN_RATERS, help="raters that a product needs"
    )
    recommender_options.add_argument(
        "--min-products",
        type=int,
        default=MIN_ITEMS,
        help="such products that a reviewer needs",
    )
    recommender_options.add_argument(
        "--neighbors",
        type=int,
        default=NEIGHBORS,
        help="similar products kept per target",
    )
    targets_group = recommender_options.add_mutually_exclusive_group(required=True)
    targets_group.add_argument("--targets", nargs="+", metavar="ASIN")
    targets_group.add_argument(
        "--targets-file", help="text files with one product per line"
    )
    add_command(
        "recommend",
        _recommend,
        review_options,
        file_output_options,
        recommender_options,
    )
    add_command("history", _build_history, review_options, output_options)
    replay_parser = add_command(
        "replay", _replay, file_output_options, recommender_options
    )
    replay_parser.add_argument("history", help="a table written by the history command")
    replay_parser.add_argument(
        "time",
        type=_parse_epoch_seconds,
        help="an ISO date or time, in UTC unless it names a zone",
    )

    associate_parser = add_command(
        "associate", _compute_associations, review_options, file_output_options
    )
    associate_parser.add_argument(
        "--words",
        type=int,
        default=VOCABULARY_SIZE,
        help="how many common words to test",
    )
    select_parser = add_command(
        "select-model", _select_model, review_options, output_options
    )
    select_parser.add_argument(
        "--words",
        nargs="+",
        type=int,
        default=VOCABULARY_SIZES,
        help="the vocabulary sizes to try",
    )
    select_parser.add_argument(
        "--penalties",
        nargs="+",
        type=float,
        default=PENALTIES,
        help="the ridge penalties to try",
    )
    score_parser = add_command("score", _score, review_options, file_output_options)
    score_parser.add_argument(
        "--model", required=True, help="a folder written by the select-model command"
    )
    add_command("sample", _sample, payment_options).add_argument(
        "--method", choices=("exact", "hash"), default="exact"
    )

    streaming_options = argparse.ArgumentParser(add_help=False)
    streaming_options.add_argument(
        "--output", required=True, help="the stream's folder; use it again to resume"
    )
    streaming_options.add_argument(
        "--interval",
        help="keep running and look for files this often, such as '1 minute'",
    )
    add_command("stream-sample", _stream_sample, payment_options, streaming_options)
    add_command("stream-payments", _stream_payments, streaming_options).add_argument(
        "folder", help="where the files arrive"
    )
    add_command("stream-ratings", _stream_ratings, streaming_options).add_argument(
        "folder", help="where the files arrive"
    )

    landing_help = "a folder of batch_no=<number> subfolders"
    add_command("validate", _validate).add_argument("landing", help=landing_help)
    ingest_parser = add_command("ingest", _ingest)
    ingest_parser.add_argument("kind", choices=("reviews", "payments"))
    ingest_parser.add_argument("landing", help=landing_help)
    ingest_parser.add_argument(
        "--output", required=True, help="the folder of the two tables"
    )
    ingest_parser.add_argument(
        "--numbered", action="store_true", help="each line starts with its id and a tab"
    )
    refresh_parser = add_command("refresh", _refresh)
    refresh_parser.add_argument("kind", choices=_MERGE_FUNCTIONS)
    refresh_parser.add_argument("landing", help=landing_help)
    refresh_parser.add_argument("--table", required=True, help="the table's folder")

    query_parser = add_command("query", _query)
    query_parser.add_argument("name", choices=named_queries(), metavar="name")
    query_parser.add_argument(
        "warehouse", help="a folder of <table>.parquet files or folders"
    )
    query_parser.add_argument(
        "--output",
        help="a new folder for what the query stores, or else for its result",
    )
    add_command("list", _list_queries)
    return parser
