"""Tests for incremental dimension loads, including interruptions, placeholders and deletions."""

from datetime import date
from pathlib import Path

import pytest

from starloom.plans import dimensions
from starloom.plans.nightly import LOADS, run_each_night, run_nightly
from starloom.queries.streams import dim_concurrent_writers
from starloom.queries.workspace import create_warehouse
from starloom.sources.readers import FolderSource
from starloom.storage.checkpoints import freeze
from starloom.storage.load_log import LoadFailedError
from starloom.warehouse.model import CUSTOMER, DIMENSIONS, EMPLOYEE, SHIPPER, SUPPLIER
from tests.comparison import collect_sorted_rows
from tests.failures import stop_before_commit
from tests.source_folder import EXTRACT_DATES, lsn

OPEN_END_DATE = date(2099, 12, 31)


def make_customer(customer_id, name, **values):
    return {"customer_id": customer_id, "company_name": name, **values}


def history(warehouse, dimension=CUSTOMER):
    columns = [
        dimension.key,
        *dimension.business_key,
        "company_name",
        "start_date",
        "end_date",
    ]
    return collect_sorted_rows(warehouse[dimension].read(), *columns)


def test_resumed_incremental_loads_match_single_run(warehouse, odd_folder):
    source = FolderSource(warehouse.spark, odd_folder)
    with stop_before_commit("dim_employees", commits_allowed=2):
        run_each_night(source, warehouse)
    run_each_night(source, warehouse)
    successful_loads = collect_sorted_rows(
        warehouse.load_log.read().filter("status = 'success'"), "run_date", "table_name"
    )
    assert set(successful_loads) == {
        (extract_date, name) for extract_date in EXTRACT_DATES for name in LOADS
    }
    parts = [table.snapshot().parts for table in warehouse.tables()]
    assert run_nightly(source, warehouse) == dict.fromkeys(LOADS, 0)
    assert [table.snapshot().parts for table in warehouse.tables()] == parts
    for table, expected_table in zip(
        warehouse.tables(), create_warehouse(source, LOADS).tables()
    ):
        assert collect_sorted_rows(table.read().drop("version")) == collect_sorted_rows(
            expected_table.read().drop("version")
        )


def test_only_new_and_closed_versions_are_written(tables, warehouse):
    extracts = [
        [
            make_customer("A", "one"),
            make_customer("B", None),
            make_customer("C", "gone"),
        ],
        [make_customer("A", "One"), make_customer("B", None, fax="untracked")],
        [make_customer("A", "one"), make_customer("B", "")],
    ]
    rows_written = []
    for extract_date, rows in zip(EXTRACT_DATES, extracts):
        tables.extract("src_customers", extract_date, *rows)
        rows_written.append(
            dimensions.load_customers(tables.source(), warehouse, extract_date)
        )
    assert rows_written == [3, 2, 4]
    assert history(warehouse) == [
        (1, "A", "one", EXTRACT_DATES[0], EXTRACT_DATES[1]),
        (2, "B", None, EXTRACT_DATES[0], EXTRACT_DATES[2]),
        (3, "C", "gone", EXTRACT_DATES[0], OPEN_END_DATE),
        (4, "A", "One", EXTRACT_DATES[1], EXTRACT_DATES[2]),
        (5, "A", "one", EXTRACT_DATES[2], OPEN_END_DATE),
        (6, "B", "", EXTRACT_DATES[2], OPEN_END_DATE),
    ]


def test_rerun_loads_corrected_and_late_rows_for_same_date(tables, warehouse):
    def run_loads():
        rows_written = run_nightly(
            tables.source(), warehouse, loads=["dim_geography", "dim_customer"]
        )
        return list(rows_written.values())

    tables.extract("src_customers", EXTRACT_DATES[0], make_customer("A", "typo"))
    assert run_loads() == [0, 1]
    (extract_file,) = Path(tables.path, "src_customers.parquet").iterdir()
    extract_file.unlink()
    tables.extract(
        "src_customers",
        EXTRACT_DATES[0],
        make_customer("A", "right"),
        make_customer("B", "late"),
    )
    tables.add("src_orders", {"order_id": 1, "ship_city": "Bern"})
    assert [run_loads(), run_loads()] == [[1, 3], [0, 0]]
    assert collect_sorted_rows(warehouse[CUSTOMER].current(), "company_name") == [
        ("late",),
        ("right",),
    ]


def test_link_managers_rewrites_only_rows_with_changed_manager_key(tables, warehouse):
    employees = [
        {"employee_id": 2, "reports_to": 1},
        {"employee_id": 3, "reports_to": 2},
    ]
    rows_written = []
    for extract_date, title in zip(EXTRACT_DATES, ["Head", "President"]):
        tables.extract(
            "src_employees",
            extract_date,
            {"employee_id": 1, "title": title},
            *employees
        )
        for load in (dimensions.load_employees, dimensions.link_managers):
            rows_written.append(load(tables.source(), warehouse))
    assert rows_written == [3, 2, 2, 1]
    managers = collect_sorted_rows(
        warehouse[EMPLOYEE].read(), "employee_key", "manager_key"
    )
    assert managers == [(1, None), (2, 4), (3, 2), (4, None)]


def test_failed_load_skips_downstream_loads(tables, warehouse):
    tables.extract("src_shippers", EXTRACT_DATES[0], {"shipper_id": 1})
    Path(tables.path, "src_territories.parquet", "broken.parquet").write_text(
        "not Parquet"
    )
    with pytest.raises(LoadFailedError):
        run_nightly(tables.source(), warehouse)
    unsuccessful_df = warehouse.load_log.read().filter("status <> 'success'")
    assert collect_sorted_rows(unsuccessful_df, "table_name", "status") == [
        ("dim_territories", "failed"),
        ("employee_territories", "skipped"),
    ]
    assert warehouse[SHIPPER].read().count() == 1


def test_member_is_closed_on_first_missing_extract_date(tables, warehouse):
    for extract_date, customer_ids in zip(EXTRACT_DATES, ["ABC", "AC", "A", "A"]):
        tables.extract(
            "src_customers",
            extract_date,
            *(make_customer(customer_id, None) for customer_id in customer_ids)
        )
    dimensions.load_customers(tables.source(), warehouse)
    dimensions.close_missing_members(tables.source(), warehouse[CUSTOMER])
    assert [row[-1] for row in history(warehouse)] == [
        OPEN_END_DATE,
        EXTRACT_DATES[1],
        EXTRACT_DATES[2],
    ]


def test_replayed_delete_does_not_close_reinserted_supplier(spark, tables, warehouse):
    def delete(commit_number, deleted_on):
        schema = "supplier_id bigint, lsn string, deleted_on date"
        return warehouse[SUPPLIER].retire(
            spark.createDataFrame([(1, lsn(commit_number), deleted_on)], schema)
        )

    def load_extract(extract_date):
        tables.extract("src_suppliers", extract_date, {"supplier_id": 1})
        dimensions.load_suppliers(tables.source(), warehouse)

    load_extract(EXTRACT_DATES[0])
    assert [
        delete(5, EXTRACT_DATES[1]),
        delete(6, EXTRACT_DATES[1]),
        delete(5, EXTRACT_DATES[1]),
    ] == [1, 1, 0]
    load_extract(EXTRACT_DATES[2])
    assert [
        delete(5, EXTRACT_DATES[1]),
        delete(6, EXTRACT_DATES[3]),
        delete(7, EXTRACT_DATES[3]),
    ] == [0, 0, 1]
    assert [row[-2:] for row in history(warehouse, SUPPLIER)] == [
        EXTRACT_DATES[:2],
        EXTRACT_DATES[2:],
    ]


def test_source_missing_loaded_extract_closes_no_members(
    tables, warehouse, empty_folder
):
    tables.extract("src_customers", EXTRACT_DATES[0], make_customer("A", "a"))
    dimensions.load_customers(tables.source(), warehouse)
    empty_source = FolderSource(warehouse.spark, empty_folder)
    assert dimensions.close_missing_members(empty_source, warehouse[CUSTOMER]) == 0


def test_stale_extract_does_not_undo_delete(spark, tables, warehouse):
    for extract_date, name in zip(EXTRACT_DATES, ["old", "new"]):
        tables.extract(
            "src_suppliers", extract_date, {"supplier_id": 1, "company_name": name}
        )
    dimensions.load_suppliers(tables.source(), warehouse, EXTRACT_DATES[0])
    deletes_df = spark.createDataFrame(
        [(1, EXTRACT_DATES[2])], "supplier_id bigint, deleted_on date"
    )
    assert [warehouse[SUPPLIER].retire(deletes_df) for _ in range(2)] == [1, 0]
    dimensions.load_suppliers(tables.source(), warehouse)
    assert history(warehouse, SUPPLIER) == [
        (1, 1, "old", EXTRACT_DATES[0], EXTRACT_DATES[2])
    ]


def test_concurrent_nightly_loads_and_consumers_preserve_dimension_integrity(
    spark, odd_folder
):
    audit = {
        row.dimension: row
        for row in dim_concurrent_writers(spark, odd_folder).collect()
    }
    assert all(audit[dimension.name].members for dimension in DIMENSIONS)
    assert audit["product"].placeholders and audit["supplier"].retired
    assert {row[-4:] for row in audit.values()} == {(0, 0, 0, 0)}
