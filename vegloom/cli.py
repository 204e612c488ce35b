"""Export, check and analyse vegetation surveys on Spark."""

import inspect
import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from pathlib import Path

from pyspark.sql import DataFrame

from vegloom.catalogue import discover_jobs
from vegloom.changes.report import StoredReport, UnknownVersionError
from vegloom.conventions import Conventions
from vegloom.operators.filters import InvalidDateError
from vegloom.operators.grid import PAGE_WIDTH
from vegloom.plans.corrections import returned_corrections
from vegloom.plans.delivery import (
    CorruptEditionError,
    deliver_report,
    restore_verified_edition,
    verify_edition,
)
from vegloom.plans.report import Sink, export_database_report, export_report
from vegloom.plans.revisions import (
    MAX_LOSS_FRACTION,
    ExcessiveLossError,
    publish_revision,
)
from vegloom.session import build_session
from vegloom.sources.database import DatabaseTable, UnstableSplitError
from vegloom.sources.publishing import (
    NotPublishedError,
    VersionedOutput,
    publish_table,
    publishing_together,
)
from vegloom.sources.sheets import InvalidSheetError, reimport_sheets, write_sheets
from vegloom.sources.tables import (
    AmbiguousOrderError,
    MissingColumnsError,
    load_table,
    read_observations,
    write_table,
)
from vegloom.sources.workbook_import import reimport_workbooks
from vegloom.sources.workbooks import SPREADSHEET_WIDTH, write_workbooks
from vegloom.streaming.daily_edits import DailyEditCountStream
from vegloom.streaming.edit_sessions import EditSessionStream
from vegloom.streaming.intake import ExtractIngestionStream
from vegloom.streaming.report import (
    CellStream,
    HeaderStream,
    ReportStream,
    SummaryStream,
)
from vegloom.streaming.watchlist import WatchlistStream

# Maps each streaming job name to its class and the static tables it requires.
STREAMS = {
    "cells": (CellStream, ["observations"]),
    "headers": (HeaderStream, []),
    "summary": (SummaryStream, ["observations"]),
    "report": (ReportStream, ["observations"]),
    "intake": (ExtractIngestionStream, []),
    "daily-edits": (DailyEditCountStream, []),
    "edit-sessions": (EditSessionStream, []),
    "watchlist": (WatchlistStream, ["taxon_reference", "survey_locations"]),
}

_HANDLED_ERRORS = (
    AmbiguousOrderError,
    CorruptEditionError,
    ExcessiveLossError,
    InvalidDateError,
    InvalidSheetError,
    MissingColumnsError,
    NotPublishedError,
    UnknownVersionError,
    UnstableSplitError,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command, exiting with a one-line error message if the job rejects its input."""
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.action(arguments)
    except _HANDLED_ERRORS as error:
        raise SystemExit(f"vegloom: {error}") from error


def _export(arguments: Namespace) -> None:
    """Export the survey report from stored observations."""
    options = _get_report_options(arguments)
    export_report(
        _read_source(arguments, options["conventions"]), arguments.out, **options
    )
    _current(arguments)


def _deliver(arguments: Namespace) -> None:
    """Export the survey report with a table of contents and a checksum manifest."""
    options = _get_report_options(arguments)
    deliver_report(
        _read_source(arguments, options["conventions"]), arguments.out, **options
    )
    _current(arguments)


def _verify(arguments: Namespace) -> None:
    """Verify the delivered report in an output folder, or a copy of one, against its manifest."""
    spark = build_session()
    output = VersionedOutput(spark, arguments.out)
    edition_path = output.current() if output.history() else arguments.out
    verify_edition(spark, edition_path)
    print(f"{edition_path} is intact")


def _export_live(arguments: Namespace) -> None:
    """Export the report maintained by a streaming job without stopping the stream."""
    report = StoredReport(build_session(), arguments.stream)
    report.export(
        arguments.out, arguments.version, arguments.page_width, _sink(arguments)
    )
    _current(arguments)


def _revise(arguments: Namespace) -> None:
    """Publish the report's long-format tables with a diff, unless data loss exceeds the limit."""
    conventions = Conventions(**arguments.conventions)
    observations = _read_source(arguments, conventions)
    publish_revision(observations, arguments.out, arguments.max_loss, conventions)
    _current(arguments)


def _export_database(arguments: Namespace) -> None:
    """Read observations over JDBC, save a snapshot and export its report."""
    source = DatabaseTable(
        **{f.name: getattr(arguments, f.name) for f in fields(DatabaseTable)}
    )
    options = _get_report_options(arguments) | {"order_by": arguments.order_by}
    export_database_report(build_session(), source, arguments.out, **options)
    _current(arguments)


def _current(arguments: Namespace) -> None:
    """Print the path of the current edition in an output folder."""
    print(VersionedOutput(build_session(), arguments.out).current())


def _unused(arguments: Namespace) -> None:
    """List the previous editions and uncommitted drafts in an output folder."""
    for path in VersionedOutput(build_session(), arguments.out).unused_paths():
        print(path)


def _restore(arguments: Namespace) -> None:
    """Roll an output folder back to a previous edition, unless manifest verification fails."""
    restore_verified_edition(
        build_session(), arguments.out, Path(arguments.edition).name
    )


def _reimport(arguments: Namespace) -> None:
    """Convert a folder of report sheets back into a table of plant records."""
    reimport = reimport_workbooks if arguments.workbooks else reimport_sheets
    publish_table(reimport(build_session(), arguments.sheets), arguments.out, "records")
    _current(arguments)


def _corrections(arguments: Namespace) -> None:
    """List the cells that were corrected in returned copies of a report's workbooks."""
    corrections_df = returned_corrections(
        build_session(), arguments.sent, arguments.returned
    )
    publish_table(corrections_df, arguments.out, "corrections")
    _current(arguments)


def _run(arguments: Namespace) -> None:
    """Run a built-in job on a folder of tables and publish its result with any tables it writes."""
    spark = build_session()
    job = discover_jobs()[arguments.job]
    options = (
        {"folder": arguments.out}
        if "folder" in inspect.signature(job).parameters
        else {}
    )
    with publishing_together(spark, arguments.out) as edition:
        write_table(job(spark, arguments.tables, **options), edition, arguments.job)
    _current(arguments)


def _stream(arguments: Namespace) -> None:
    """Incrementally update a table from the Parquet files that arrive in an input folder."""
    job_cls, static_tables = STREAMS[arguments.job]
    if static_tables and not arguments.tables:
        raise SystemExit(
            f"vegloom: --tables must name a folder with {' and '.join(static_tables)}"
        )
    spark = build_session()
    static_dfs = (load_table(spark, arguments.tables, name) for name in static_tables)
    job = job_cls(spark, arguments.out, *static_dfs)
    job.follow(arguments.inbox, every=arguments.every)
    publish_table(job.result(), arguments.out, "result")
    _current(arguments)


def _list(_: Namespace) -> None:
    """List the built-in jobs and their descriptions."""
    print(
        "\n".join(
            f"{name:32} {inspect.getdoc(job)}" for name, job in discover_jobs().items()
        )
    )


def _read_source(arguments: Namespace, conventions: Conventions) -> DataFrame:
    order_by = arguments.order_by
    attributes = conventions.attributes
    return read_observations(
        build_session(), arguments.format, order_by, attributes, path=arguments.source
    )


def _sink(arguments: Namespace) -> Sink:
    return write_workbooks if arguments.workbooks else write_sheets


def _get_report_options(arguments: Namespace) -> dict:
    option_names = ("surveys", "observers", "dates", "page_width")
    return {name: getattr(arguments, name) for name in option_names} | {
        "conventions": Conventions(**arguments.conventions),
        "sink": _sink(arguments),
    }


def _load_json_file(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _add_report_options(parser: ArgumentParser) -> None:
    parser.add_argument("--surveys", help="comma-separated parts of survey numbers")
    parser.add_argument("--observers", help="comma-separated parts of observer names")
    parser.add_argument(
        "--dates", help="comma-separated first field days, as YYYY-MM-DD"
    )
    _add_sheet_options(parser)
    _add_source_options(parser)


def _add_sheet_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--page-width",
        type=int,
        default=PAGE_WIDTH,
        help=f"surveys per sheet (default {PAGE_WIDTH}; a spreadsheet holds {SPREADSHEET_WIDTH})",
    )
    parser.add_argument(
        "--workbooks", action="store_true", help="write .xlsx files, not CSV"
    )


def _add_source_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--order-by",
        nargs="+",
        default=(),
        help="columns that order a source without src_seq",
    )
    parser.add_argument(
        "--conventions",
        type=_load_json_file,
        default={},
        help="JSON file of other labels or attributes",
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="vegloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, action: Callable[[Namespace], None]) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        if action is not _list:
            subparser.add_argument("--out", required=True, help="folder for the output")
        return subparser

    export_parser = add_command("export", _export)
    deliver_parser = add_command("deliver", _deliver)
    revise_parser = add_command("revise", _revise)
    for command_parser in (export_parser, deliver_parser, revise_parser):
        command_parser.add_argument("source", help="path of the observations")
        command_parser.add_argument(
            "--format", default="parquet", help="a Spark source that stores types"
        )
    _add_report_options(export_parser)
    _add_report_options(deliver_parser)
    _add_source_options(revise_parser)
    revise_parser.add_argument(
        "--max-loss",
        type=float,
        default=MAX_LOSS_FRACTION,
        help=f"share of the published fields that may vanish (default {MAX_LOSS_FRACTION})",
    )

    live_parser = add_command("export-live", _export_live)
    live_parser.add_argument("stream", help="output folder of the stream 'report'")
    live_parser.add_argument(
        "--version", type=int, help="batches of changes to include (default all)"
    )
    _add_sheet_options(live_parser)

    database_parser = add_command("export-database", _export_database)
    database_parser.add_argument("url", help="JDBC address of the database")
    database_parser.add_argument("table", help="table or view of the observations")
    database_parser.add_argument(
        "--properties",
        type=_load_json_file,
        default={},
        help="JSON file of user, password and so on",
    )
    database_parser.add_argument("--split-column", default=DatabaseTable.split_column)
    database_parser.add_argument(
        "--split-never-changes",
        action="store_true",
        help="no edit alters the split column",
    )
    database_parser.add_argument(
        "--lock",
        action="store_true",
        help="make writers wait, so all connections see one instant",
    )
    database_parser.add_argument(
        "--connections", type=int, default=DatabaseTable.connections
    )
    _add_report_options(database_parser)

    add_command("current", _current)
    add_command("verify", _verify)
    add_command("unused", _unused)
    add_command("restore", _restore).add_argument("edition", help="its name or path")

    reimport_parser = add_command("reimport", _reimport)
    reimport_parser.add_argument("sheets", help="folder of report sheets")
    reimport_parser.add_argument(
        "--workbooks", action="store_true", help="read .xlsx files, not CSV"
    )

    corrections_parser = add_command("corrections", _corrections)
    corrections_parser.add_argument(
        "sent", help="folder of the workbooks as they were handed out"
    )
    corrections_parser.add_argument("returned", help="folder of the corrected copies")

    run_parser = add_command("run", _run)
    run_parser.add_argument(
        "job", choices=discover_jobs(), metavar="JOB", help="see the list command"
    )
    run_parser.add_argument(
        "--tables", required=True, help="folder of <table>.parquet inputs"
    )

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--inbox", required=True, help="folder in which Parquet files arrive"
    )
    stream_parser.add_argument(
        "--tables", help="folder of the static tables, if the job needs any"
    )
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )

    add_command("list", _list)
    return parser
