"""Argument parser for the CLI, with one subcommand per job."""

from argparse import ArgumentParser
from collections.abc import Callable
from datetime import date

from taplake.catalog import GRAINS, LOCATION
from taplake.cli import jobs
from taplake.functions.places import PLACE_KEYS
from taplake.queries import all_queries


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="taplake",
        description="A bronze, silver and gold lake for a brewery catalog.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True)

    def add_job(
        handler: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        job = subparsers.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        job.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(job)
        return job

    job = add_job(
        jobs.refresh, _lake, _service, _silver_layout, _known_fields, _gold_layout
    )
    job.add_argument(
        "--run-id",
        help="a name for the run; started again under it, the run skips what it finished",
    )
    # A failed feed keeps its previous pull, so it should not block the counts of the other feeds.
    job.set_defaults(max_stale_share=1.0)

    job = add_job(jobs.pull, _lake, _service)
    job.add_argument(
        "--replace-newer",
        action="store_true",
        help="let a replayed pull replace one of a later day",
    )
    job.set_defaults(max_stale_share=0.0)

    job = add_job(jobs.silver, _lake, _bronze_format, _silver_layout, _known_fields)
    job.add_argument(
        "--quarantine",
        action="store_true",
        help="set malformed JSON aside, and keep known fields only",
    )

    add_job(jobs.gold, _lake, _gold_layout)

    job = add_job(jobs.show, _lake, _bronze_format, _known_fields, _rows)
    tables = ["bronze", "pulls", "silver", *GRAINS]
    job.add_argument(
        "table",
        nargs="?",
        choices=tables,
        help="a layer, bronze's manifest, or a grain of gold",
    )

    job = add_job(jobs.reconcile, _lake, _bronze_format)
    job.add_argument(
        "--quarantine",
        action="store_true",
        help="malformed JSON was set aside, as streams always do",
    )

    job = add_job(jobs.convert, _lake, _bronze_format)
    job.add_argument("target", help="the folder of the other lake")

    add_job(jobs.audit, _lake)

    job = add_job(jobs.crosswalk, _lake, _bronze_format)
    job.add_argument(
        "--aliases",
        help="a Parquet table of abbreviations and renames; without it they are learned",
    )

    job = add_job(jobs.compact, _lake)
    job.add_argument("target", help="the folder of the new table")
    job.add_argument(
        "--max-file-rows",
        type=int,
        default=50_000,
        help="the most rows in a file (default: %(default)s)",
    )

    job = add_job(jobs.merge, _lake, _pulls, _silver_layout)
    job.add_argument(
        "--start-from",
        help="a Parquet table of the whole catalog, which first replaces silver",
    )

    job = add_job(jobs.backfill, _lake, _pulls)
    job.add_argument(
        "--day",
        type=date.fromisoformat,
        action="append",
        help="replace only this day; repeat for more",
    )

    add_job(jobs.stream, _lake, _bronze_format, _silver_layout, _gold_layout, _every)
    add_job(jobs.follow, _lake, _pulls, _gold_layout, _every)
    add_job(jobs.watch, _lake, _every)

    job = add_job(jobs.query, _rows)
    job.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of: %(choices)s"
    )
    job.add_argument("data_dir", help="the folder of the input tables")
    job.add_argument(
        "--output", help="write the result here as Parquet instead of printing it"
    )
    return parser


def _lake(job: ArgumentParser) -> None:
    job.add_argument("lake", help="the folder that holds bronze, silver and gold")


def _pulls(job: ArgumentParser) -> None:
    job.add_argument(
        "pulls", help="a folder of Parquet files with the records of daily pulls"
    )


def _service(job: ArgumentParser) -> None:
    source_group = job.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--url", action="append", help="a paged feed; repeat for more, numbered from 1"
    )
    source_group.add_argument(
        "--feeds", help="a Parquet table of feeds, with feed_id and url"
    )
    source_group.add_argument(
        "--replay", help="a Parquet log of responses to use instead of a live service"
    )
    job.add_argument(
        "--lanes",
        type=int,
        default=4,
        help="parallel requests per feed (default: %(default)s)",
    )
    job.add_argument(
        "--complete-only",
        action="store_true",
        help="never land a pull that is empty or cut short",
    )
    job.add_argument(
        "--max-stale-share",
        type=float,
        help="share of feeds that may fail (default: %(default)s)",
    )
    job.add_argument(
        "--retry-delay",
        type=float,
        default=60,
        help="seconds before a retry (default: %(default)s)",
    )


def _bronze_format(job: ArgumentParser) -> None:
    job.add_argument(
        "--json-lines",
        action="store_true",
        help="bronze files hold one record per line",
    )
    job.add_argument(
        "--salvage",
        action="store_true",
        help="keep the whole records of arrays that are cut off",
    )


def _known_fields(job: ArgumentParser) -> None:
    help_text = "keep only the catalog's known fields, which saves the pass that infers the schema"
    job.add_argument("--known-fields", action="store_true", help=help_text)
    job.add_argument(
        "--other-fields",
        action="store_true",
        help="likewise, but keep all other keys in one map column",
    )


def _silver_layout(job: ArgumentParser) -> None:
    job.add_argument(
        "--place-keys",
        choices=PLACE_KEYS,
        default="ascii",
        help="how place names are normalized",
    )
    job.add_argument(
        "--aliases", help="a Parquet table of abbreviations and renames to expand"
    )
    job.add_argument(
        "--crosswalk",
        help="the table of the crosswalk job, to apply to folded place keys",
    )
    job.add_argument(
        "--folders-by",
        choices=LOCATION,
        default="city",
        help="the finest folders (default: %(default)s)",
    )


def _gold_layout(job: ArgumentParser) -> None:
    def parse_file_count(text: str) -> int | None:
        return int(text) or None

    job.add_argument(
        "--gold-files",
        type=parse_file_count,
        default=1,
        help="files per gold table; 0 picks them by size",
    )


def _every(job: ArgumentParser) -> None:
    job.add_argument(
        "--every", help="keep running with a batch this often, such as '5 minutes'"
    )


def _rows(job: ArgumentParser) -> None:
    job.add_argument(
        "--rows",
        type=int,
        default=35,
        help="the most rows to print (default: %(default)s)",
    )
