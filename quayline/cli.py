"""Command-line interface: run a job, query measures or stream the change feed."""

import argparse
import datetime
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quayline.errors import DataContractError
from quayline.plans.analytics import measure_query
from quayline.plans.catalogue import JOBS, sort_for_display, get_job_description
from quayline.plans.incremental import FEED_DIR
from quayline.plans.inputs import load_current_corrections
from quayline.plans.view import View
from quayline.reports.pack import Snapshot
from quayline.semantic.measures import SCENARIO_PARAMETERS, Scenario, glossary
from quayline.semantic.periods import GRAINS
from quayline.semantic.query import CALCULATIONS, DATE_ROLES, MeasureQuery
from quayline.semantic.security import EXECUTIVE, MARKET_MANAGER, User
from quayline.session import build_session
from quayline.sources.raw import stream_table
from quayline.sources.warehouse import Warehouse
from quayline.streaming.landing import BronzeIngest, SilverClean
from quayline.streaming.late_rate import DailyLateRate
from quayline.streaming.order_risk import OrderRisk

log = logging.getLogger("quayline")

VIEW_OPTIONS = ("output", "include", "manager", "all_years", *SCENARIO_PARAMETERS)
RUN_OPTIONS = (*VIEW_OPTIONS, "batch_id", "as_of", "use_corrected_labels")
UNSET_VALUES = (None, False, [])


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 for a data contract violation and 2 for a usage error."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.command(args)
    except DataContractError as error:
        log.error("%s", error)
        return 1
    except ValueError as error:
        parser.error(str(error))
    return 0


def list_jobs(args: argparse.Namespace) -> None:
    """List the jobs, or describe one."""
    if args.job:
        print(inspect.getdoc(JOBS[args.job]))
        return
    for name, job in JOBS.items():
        print(f"{name:28}{get_job_description(job)}")


def list_measures(_: argparse.Namespace) -> None:
    """List the measures and their descriptions."""
    for name, description in glossary().items():
        print(f"{name:28}{description}")


def run(args: argparse.Namespace) -> None:
    """Run one job."""
    job = JOBS[args.job]
    parameters = inspect.signature(job).parameters
    options = {
        name: value
        for name in RUN_OPTIONS
        if (value := getattr(args, name)) not in UNSET_VALUES
    }
    if "view" in parameters:
        options = {
            name: value for name, value in options.items() if name not in VIEW_OPTIONS
        }
        include = _group_values_by_name(args.include)
        hidden_years = () if args.all_years else parameters["view"].default.hidden_years
        options["view"] = View(
            include, _build_user(args), _build_scenario(args), args.output, hidden_years
        )
    if unsupported := sorted(options.keys() - parameters.keys()):
        raise ValueError(
            f"{args.job} doesn't take --{unsupported[0].replace('_', '-')}"
        )
    _write_or_show(
        job(_get_or_create_session(args), args.data, **options), args, args.job
    )


def ask(args: argparse.Namespace) -> None:
    """Query measures at any grouping, with filters, a period calculation and row-level security."""
    query = MeasureQuery(
        measures=args.measures,
        by=args.by,
        include=_group_values_by_name(args.include),
        exclude=_group_values_by_name(args.exclude),
        start=args.start,
        end=args.end,
        grain=args.grain,
        calculation=args.calculation,
        date_role=args.date_role,
        subtotals=args.subtotals,
        top=args.top,
        compare=args.compare,
        scenario=_build_scenario(args),
    )
    _write_or_show(
        measure_query(
            _get_or_create_session(args),
            args.data,
            args.output,
            query,
            _build_user(args),
        ),
        args,
    )


def page(args: argparse.Namespace) -> None:
    """Read one dataset from the latest published report pack."""
    snapshot = Snapshot(Warehouse(_get_or_create_session(args), args.output))
    _write_or_show(snapshot.read(args.dataset, _build_user(args)), args, args.dataset)


def watch(args: argparse.Namespace) -> None:
    """Update all streaming tables from the change feed."""
    if not args.output:
        raise ValueError(
            "streams need --output, to find their progress again after a restart"
        )
    spark = _get_or_create_session(args)
    warehouse = Warehouse(spark, args.output)
    feed = stream_table(spark, args.data, FEED_DIR)
    jobs = (
        BronzeIngest(warehouse, feed),
        SilverClean(
            warehouse, feed, load_current_corrections(spark, args.data, args.output)
        ),
        DailyLateRate(warehouse, feed),
        OrderRisk(warehouse, feed),
    )
    active_queries = [job.start(args.every) for job in jobs]
    while active_queries:
        active_queries = [
            query for query in active_queries if not query.awaitTermination(timeout=1)
        ]


def _get_or_create_session(args: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(
        args.master, dict(args.conf)
    )


def _build_user(args: argparse.Namespace) -> User:
    return (
        User(EXECUTIVE) if args.manager is None else User(MARKET_MANAGER, args.manager)
    )


def _build_scenario(args: argparse.Namespace) -> Scenario:
    return Scenario(args.freight_surcharge, args.moq_threshold, args.rebate_shift)


def _write_or_show(result: DataFrame, args: argparse.Namespace, name: str = "") -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        sort_for_display(result, name).show(args.show, truncate=False)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _group_values_by_name(pairs: Sequence[tuple[str, str]]) -> dict[str, list[str]]:
    values: dict[str, list[str]] = {}
    for name, value in pairs:
        values.setdefault(name, []).append(value)
    return values


def _build_parser() -> argparse.ArgumentParser:
    date_kwargs = {"type": datetime.date.fromisoformat, "metavar": "YYYY-MM-DD"}
    key_value_kwargs = {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }

    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--master", help="Spark master, unless spark-submit names it"
    )
    session_parser.add_argument("--conf", help="a Spark setting", **key_value_kwargs)
    source_parser = argparse.ArgumentParser(add_help=False, parents=[session_parser])
    source_parser.add_argument("--data", required=True, help="folder of the raw tables")
    source_parser.add_argument("--output", help="root of the warehouse")
    user_parser = argparse.ArgumentParser(add_help=False)
    user_parser.add_argument(
        "--manager", metavar="EMAIL", help="see only this manager's markets"
    )
    view_parser = argparse.ArgumentParser(add_help=False, parents=[user_parser])
    view_parser.add_argument(
        "--include", help="keep lines with this value", **key_value_kwargs
    )
    view_parser.add_argument(
        "--freight-surcharge", type=float, default=0.0, help="0.1 is 10%%"
    )
    view_parser.add_argument(
        "--moq-threshold", type=int, default=0, help="minimum order quantity"
    )
    view_parser.add_argument(
        "--rebate-shift", type=float, default=0.0, help="0.01 is one point"
    )
    result_parser = argparse.ArgumentParser(add_help=False)
    result_parser.add_argument(
        "--save", help="write the whole result to this new Parquet folder"
    )
    result_parser.add_argument(
        "--show", type=int, default=20, help="otherwise, the rows to print"
    )

    parser = argparse.ArgumentParser(prog="quayline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(command=handler)
        return subparser

    add_command("jobs", list_jobs).add_argument(
        "job", nargs="?", choices=JOBS, metavar="JOB"
    )
    add_command("glossary", list_measures)

    run_parser = add_command("run", run, source_parser, view_parser, result_parser)
    run_parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="see the command 'jobs'"
    )
    run_parser.add_argument(
        "--all-years", action="store_true", help="show the hidden years too"
    )
    run_parser.add_argument(
        "--batch-id", help="the id with which a load stamps its rows"
    )
    run_parser.add_argument(
        "--as-of", help="the first day that a model may not learn from", **date_kwargs
    )
    run_parser.add_argument(
        "--use-corrected-labels",
        action="store_true",
        help="key gold on repaired place names",
    )

    ask_parser = add_command("ask", ask, source_parser, view_parser, result_parser)
    ask_parser.add_argument("measures", nargs="+", help="see the command 'glossary'")
    ask_parser.add_argument(
        "--by", nargs="+", default=[], help="attributes to group by"
    )
    ask_parser.add_argument(
        "--exclude", help="leave out lines with this value", **key_value_kwargs
    )
    ask_parser.add_argument("--start", help="first day selected", **date_kwargs)
    ask_parser.add_argument("--end", help="last day selected", **date_kwargs)
    ask_parser.add_argument("--grain", choices=GRAINS)
    ask_parser.add_argument("--calculation", choices=CALCULATIONS, default="Current")
    ask_parser.add_argument("--date-role", choices=DATE_ROLES, default="order_date")
    ask_parser.add_argument("--subtotals", action="store_true")
    ask_parser.add_argument(
        "--top", type=int, help="only the groups highest in the first measure"
    )
    ask_parser.add_argument(
        "--compare", help="add share and position among this one of --by"
    )

    page_parser = add_command("page", page, session_parser, user_parser, result_parser)
    page_parser.add_argument(
        "dataset", help="a name from the pack's manifest, or 'manifest'"
    )
    page_parser.add_argument("--output", required=True, help="root of the warehouse")

    watch_parser = add_command("watch", watch, source_parser)
    watch_parser.add_argument(
        "--every", help="such as '1 minute'; without it, stop when caught up"
    )
    return parser
