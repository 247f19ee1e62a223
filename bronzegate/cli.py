"""Command-line interface: ``python -m bronzegate <command>``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
import uuid
from collections.abc import Sequence
from datetime import UTC, date, datetime
from pathlib import Path
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from bronzegate import trade
from bronzegate.declarations import (
    Declaration,
    entities_from_config,
    read_config,
    read_declarations,
)
from bronzegate.errors import (
    IncompatibleSchemaChangeError,
    RunFailedError,
    SchemaMismatchError,
)
from bronzegate.plans.entity_fetch import fetch_and_sync
from bronzegate.plans.entity_sync import EntitySync
from bronzegate.plans.export_validation import validate_files
from bronzegate.plans.file_check import FileCheck
from bronzegate.plans.provisioning import provision
from bronzegate.plans.route_fetch import fetch_and_load, fetch_routes
from bronzegate.plans.route_load import RouteLoader
from bronzegate.queries.catalogue import all_queries
from bronzegate.runs import DateWindow, Run
from bronzegate.session import session_builder
from bronzegate.sources.clients import Client, EntityClient, PageClient
from bronzegate.sources.pages import with_landing_ids
from bronzegate.storage.tables import Lakehouse


def _create_lakehouse(options: argparse.Namespace) -> Lakehouse:
    """Create the lakehouse. A new session uses the Hive metastore so that tables outlive the process."""
    spark = (
        SparkSession.getActiveSession()
        or session_builder().enableHiveSupport().getOrCreate()
    )
    return Lakehouse(spark, options.database, options.location)


def _build_run(options: argparse.Namespace) -> Run:
    return Run(
        options.run_id,
        options.executor_run_id or str(options.run_id),
        str(uuid.uuid4()),
        options.started_at,
        options.business_time,
        DateWindow(options.first_day, options.last_day),
    )


def _load_declarations(
    options: argparse.Namespace, defaults: Sequence[Declaration]
) -> Sequence[Declaration]:
    return read_declarations(options.config) if options.config else defaults


def _create_client(options: argparse.Namespace, client_class: type[Client]) -> Client:
    retry_kwargs = {} if options.waits is None else {"waits": options.waits}
    return client_class(options.request, options.credentials, **retry_kwargs)


def _read_accounts(options: argparse.Namespace, lake: Lakehouse) -> DataFrame | None:
    return lake.spark.read.parquet(options.accounts) if options.accounts else None


def _read_landed_responses(options: argparse.Namespace, lake: Lakehouse) -> DataFrame:
    return lake.spark.read.parquet(options.responses).filter(
        f"run_id = {options.run_id}"
    )


def _provision(options: argparse.Namespace) -> int:
    lake = _create_lakehouse(options)
    for table in provision(lake, _load_declarations(options, trade.TABLES)):
        print(f"{table.name}: {len(table.layout.schema)} columns")
    return 0


def _fetch_routes(options: argparse.Namespace) -> int:
    lake = _create_lakehouse(options)
    client = _create_client(options, PageClient)
    accounts_df = _read_accounts(options, lake)
    connections = options.connections
    report = fetch_routes(
        lake,
        _build_run(options),
        options.routes,
        client,
        accounts_df,
        connections,
        afresh=options.afresh,
    )
    print(
        f"start {report.journal.start_no}: the responses are in {report.journal.folder}"
    )
    report.raise_for_failures()
    return 0


def _load_routes(options: argparse.Namespace) -> int:
    lake = _create_lakehouse(options)
    run = _build_run(options)
    declarations = {
        table.name: table for table in _load_declarations(options, trade.ROUTES)
    }
    if unknown_routes := [
        route for route in options.routes or () if route not in declarations
    ]:
        raise RunFailedError(
            run.run_id, [f"{route}: no table is declared" for route in unknown_routes]
        )
    if options.request:
        routes = [declarations[route] for route in options.routes or declarations]
        client = _create_client(options, PageClient)
        accounts_df = _read_accounts(options, lake)
        report = fetch_and_load(
            lake,
            run,
            routes,
            client,
            accounts_df,
            options.connections,
            afresh=options.afresh,
        )
    else:
        responses_df = with_landing_ids(_read_landed_responses(options, lake))
        report = RouteLoader(lake, responses_df, list(declarations.values())).load(
            run, options.routes
        )
    for result in report.routes:
        print(
            f"{result.route}: {result.status}, {result.written or 0} rows written, {result.volume.rows} in the table"
        )
    report.raise_for_failures()
    return 0


def _sync_entities(options: argparse.Namespace) -> int:
    entities = (
        entities_from_config(read_config(options.config))
        if options.config
        else trade.ENTITIES
    )
    lake = _create_lakehouse(options)
    run = _build_run(options)
    if options.request:
        client = _create_client(options, EntityClient)
        tenants = _read_accounts(options, lake)
        tenants = tenants or lake.spark.range(1, 2, numPartitions=1).toDF("tenant_id")
        report = fetch_and_sync(
            lake,
            run,
            entities,
            client,
            tenants,
            options.connections,
            options.scope_parameters,
        )
    else:
        report = EntitySync(lake, _read_landed_responses(options, lake), entities).run(
            run, options.scope_parameters
        )
    for entity, tenants in report.tenants.items():
        print(
            f"{entity}: {tenants.get('valid', 0)} of {sum(tenants.values())} tenants synced"
        )
    report.raise_for_failures()
    return 0


def _validate(options: argparse.Namespace) -> int:
    lake = _create_lakehouse(options)
    separators = (options.source_separator, options.separator)
    summary = validate_files(
        lake, options.source, options.target, options.entity, options.key, separators
    ).first()
    if summary is None:
        print("neither export has a header", file=sys.stderr)
        return 1
    print(json.dumps(summary.asDict(), ensure_ascii=False))
    return 0 if summary.matches else 1


def _check_file(options: argparse.Namespace) -> int:
    lake = _create_lakehouse(options)
    target_df = lake.table(options.table).read()
    check = FileCheck(
        lake, options.table, options.file, target_df, options.key, options.separator
    ).run()
    summary = check.comparison.verdict().first().asDict() | {
        "broken_records": check.broken_records.read().count()
    }
    summary["matches"] &= not summary["broken_records"]
    print(json.dumps(summary))
    return 0 if summary["matches"] else 1


def _list_queries(options: argparse.Namespace) -> int:
    for name, query in all_queries().items():
        print(f"{name}: {inspect.getdoc(query)}")
    return 0


def _query(options: argparse.Namespace) -> int:
    result_df = all_queries()[options.name](
        session_builder().getOrCreate(), options.data_dir
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)
    return 0


def _add_service_arguments(
    subparser: argparse.ArgumentParser, or_landed: bool = True
) -> None:
    """Add the options that configure the source of API responses."""
    source = subparser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--request",
        type=resolve_name,
        help="module:function that asks the service, on the executors",
    )
    if or_landed:
        source.add_argument("--responses", help="a Parquet table of landed responses")
    subparser.add_argument(
        "--credentials",
        type=resolve_name,
        default=str,
        help="module:function that gives a token",
    )
    subparser.add_argument(
        "--accounts",
        help="a Parquet table of each fetch_id or tenant_id to ask for; by default one",
    )
    subparser.add_argument(
        "--connections",
        type=int,
        help="the most requests at a time; by default one per core",
    )
    subparser.add_argument(
        "--waits",
        type=float,
        nargs=2,
        help="the seconds before the second and the third try",
    )


def _build_parser() -> argparse.ArgumentParser:
    lakehouse_parser = argparse.ArgumentParser(add_help=False)
    lakehouse_parser.add_argument("--database", default="bronze")
    lakehouse_parser.add_argument(
        "--location",
        required=True,
        help="the folder of the database, on shared storage",
    )

    run_parser = argparse.ArgumentParser(add_help=False, parents=[lakehouse_parser])
    run_parser.add_argument(
        "--run-id", type=int, required=True, help="pass the same again to retry a run"
    )
    run_parser.add_argument(
        "--executor-run-id", help="the scheduler's id of the run; by default the run id"
    )
    run_parser.add_argument(
        "--business-time", type=datetime.fromisoformat, required=True
    )
    run_parser.add_argument(
        "--started-at", type=datetime.fromisoformat, default=datetime.now(UTC)
    )
    run_parser.set_defaults(first_day=None, last_day=None)

    route_parser = argparse.ArgumentParser(add_help=False, parents=[run_parser])
    route_parser.add_argument("--first-day", type=date.fromisoformat)
    route_parser.add_argument("--last-day", type=date.fromisoformat)
    route_parser.add_argument(
        "--afresh",
        action="store_true",
        help="ask again for the pages that the run has answers to",
    )

    parser = argparse.ArgumentParser(prog="bronzegate")
    commands = parser.add_subparsers(required=True, metavar="command")

    command = commands.add_parser(
        "provision",
        parents=[lakehouse_parser],
        help="create or widen the declared tables",
    )
    command.add_argument(
        "--config",
        type=Path,
        help="a YAML or JSON file of tables, in place of the built-in ones",
    )
    command.set_defaults(action=_provision)

    command = commands.add_parser(
        "fetch-routes",
        parents=[route_parser],
        help="fetch one run's report pages, or resume that",
    )
    _add_service_arguments(command, or_landed=False)
    command.add_argument(
        "--routes", nargs="+", default=[route.name for route in trade.ROUTES]
    )
    command.set_defaults(action=_fetch_routes)

    command = commands.add_parser(
        "load-routes", parents=[route_parser], help="load one run's report pages"
    )
    _add_service_arguments(command)
    command.add_argument(
        "--config",
        type=Path,
        help="a YAML or JSON file of tables, in place of the built-in ones",
    )
    command.add_argument(
        "--routes",
        nargs="+",
        help="by default, all that are declared and, if landed, were fetched",
    )
    command.set_defaults(action=_load_routes)

    command = commands.add_parser(
        "sync-entities", parents=[run_parser], help="sync one run's CRM lists"
    )
    _add_service_arguments(command)
    command.add_argument(
        "--config",
        type=Path,
        help="a YAML or JSON file of entities, in place of the built-in ones",
    )
    command.add_argument(
        "--scope-parameters",
        type=json.loads,
        help="JSON: for each entity, the values of its scope",
    )
    command.set_defaults(action=_sync_entities)

    command = commands.add_parser(
        "check-file", parents=[lakehouse_parser], help="compare a CSV file with a table"
    )
    command.add_argument("--file", required=True, help="a CSV file or a folder of them")
    command.add_argument("--separator", default=",")
    command.add_argument("--table", required=True)
    command.add_argument("--key", nargs="+", required=True)
    command.set_defaults(action=_check_file)

    command = commands.add_parser(
        "validate", parents=[lakehouse_parser], help="compare two CSV exports"
    )
    command.add_argument("--entity", required=True)
    command.add_argument("--key", nargs="+", required=True)
    command.add_argument(
        "--source", required=True, help="a CSV file or a folder of them"
    )
    command.add_argument("--source-separator", default=",")
    command.add_argument("--target", required=True)
    command.add_argument(
        "--separator",
        default="\t",
        help="the separator of the target files; a tab by default",
    )
    command.set_defaults(action=_validate)

    commands.add_parser("queries", help="list the ready-made queries").set_defaults(
        action=_list_queries
    )

    command = commands.add_parser("query", help="run a ready-made query")
    command.add_argument("name", choices=all_queries(), metavar="name")
    command.add_argument("data_dir")
    command.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    command.set_defaults(action=_query)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if a run had failures or two exports don't match."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    options = _build_parser().parse_args(argv)
    try:
        return options.action(options)
    except (
        IncompatibleSchemaChangeError,
        RunFailedError,
        SchemaMismatchError,
    ) as error:
        print(error, file=sys.stderr)
        return 1
