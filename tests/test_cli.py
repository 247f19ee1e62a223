"""Tests for the CLI, run in-process against the test Spark session."""

import json

from bronzegate.cli import main
from bronzegate.queries.catalogue import all_queries
from bronzegate.trade import EMP
from tests.helpers import bag
from tests.landed import VISITS, make_responses_df, make_page_response


def run_cli(lake, command, *arguments):
    return main(
        [
            command,
            "--database",
            lake.database,
            "--location",
            lake.location,
            *map(str, arguments),
        ]
    )


def test_load_routes_exits_with_1_on_schema_mismatch(spark, lake, tmp_path, capsys):
    employee = {
        "empref": "007",
        "buyerid": 1,
        "salerepname": "A",
        "supervisorname": "-",
        "salereptype": None,
    }
    make_responses_df(
        spark,
        make_page_response(1, 1, "emp", [employee]),
        make_page_response(2, 2, "emp", [{"empref": "1"}]),
    ).write.parquet(f"{tmp_path}/pages")
    assert run_cli(lake, "provision") == 0
    for run_id, exit_code in ((1, 0), (2, 1)):
        run_args = [
            "--responses",
            tmp_path / "pages",
            "--run-id",
            run_id,
            "--business-time",
            "2025-04-01",
        ]
        assert run_cli(lake, "load-routes", *run_args) == exit_code
    captured = capsys.readouterr()
    assert (
        "emp: loaded, 1 rows written, 1 in the table" in captured.out
        and "emp: schema_mismatch" in captured.err
    )


def make_fake_request_fn():
    """Return fake request and login functions for both services, nested so they are pickled by value for executors."""

    def send_request(request):
        employee = dict.fromkeys(EMP.columns) | {
            "empref": "007",
            "buyerid": 1,
            "salerepname": request.token,
        }
        return 200, json.dumps(
            {
                "data": [employee],
                "currentPage": 1,
                "totalPages": 1,
                "ids": [{"Id": 1}, {"Id": 2}],
            }
        )

    return send_request, lambda: "made-up token"


REQUEST, LOG_IN = make_fake_request_fn()


def test_fetch_load_check_file_and_sync_with_custom_request_function(
    lake, tmp_path, capsys
):
    run_args = [
        "--run-id",
        1,
        "--business-time",
        "2025-04-01",
        "--request",
        f"{__name__}:REQUEST",
        "--waits",
        0,
        0,
    ]
    assert (
        run_cli(
            lake,
            "fetch-routes",
            *run_args,
            "--credentials",
            f"{__name__}:LOG_IN",
            "--routes",
            "emp",
        )
        == 0
    )
    # The load has no credentials, so the token can only come from the stored response.
    assert run_cli(lake, "load-routes", *run_args, "--routes", "emp") == 0
    (tmp_path / "emp.csv").write_text(
        "buyerid,empref,salerepname,supervisorname,salereptype\n1,007,made-up token,,\n"
    )
    assert (
        run_cli(
            lake,
            "check-file",
            "--file",
            tmp_path / "emp.csv",
            "--table",
            "emp",
            "--key",
            "empref",
        )
        == 0
    )

    (tmp_path / "entities.yaml").write_text(
        "Item: {load_type: full, api_response_path: ids, primary_key: [Id], filter_pattern: 'Id > {least}',\n"
        "  spark_schema: {Id: {data_type: IntegerType, nullable: false}}}"
    )
    scope_args = [
        "--config",
        tmp_path / "entities.yaml",
        "--scope-parameters",
        '{"Item": {"least": 1}}',
    ]
    assert run_cli(lake, "sync-entities", *run_args, *scope_args) == 0
    assert bag(lake.table("item").read(), "id") == {(2,): 1}


def test_validate_prints_result_as_json(lake, tmp_path, capsys):
    (tmp_path / "source.csv").write_text("id,price\n1,12.50\n")
    (tmp_path / "target.csv").write_text("price\tid\n12.5\t1\n")
    file_args = [
        "--source",
        tmp_path / "source.csv",
        "--target",
        tmp_path / "target.csv",
    ]
    assert (
        run_cli(lake, "validate", "--entity", "prices", "--key", "id", *file_args) == 0
    )
    assert json.loads(capsys.readouterr().out)["matches"]


def test_queries_are_listed_with_descriptions_and_can_be_run(
    spark, odd, tmp_path, capsys
):
    main(["queries"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions.keys() == all_queries().keys()
        and "None" not in descriptions.values()
    )
    assert (
        main(["query", "recon_verdict", odd.folder, "--output", f"{tmp_path}/verdict"])
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/verdict").count() == 1


def test_provision_creates_tables_from_config_file(lake, tmp_path):
    columns = [
        {"name": "TechExecutorRunID", "type": "string"},
        {"name": "day", "type": "string", "nullable": False},
        {"name": "id", "type": "int"},
    ]
    config_path = tmp_path / "tables.json"
    config_path.write_text(
        json.dumps(
            {
                "tables": [
                    {"name": "visits", "columns": columns, "partition_by": ["day"]}
                ]
            }
        )
    )
    assert run_cli(lake, "provision", "--config", config_path) == 0
    layout = lake.table("visits").layout
    assert (layout.schema, layout.partition_by) == (VISITS.schema, ("day",))
