"""Test landing of delivered files using synthetic records, some deliberately malformed."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources import landing, typed_csv
from tallyhouse.sources.deliveries import (
    CSV_DELIVERIES_SCHEMA,
    FolderDelivery,
    TableDelivery,
)
from tallyhouse.sources.feeds import Clients
from tests.sample import make_folder_delivery, write_files
from tests.support import assert_rows, rows, table, values

ORDERS_FEED = Clients.default().feed("client_c_orders")
XML = Clients.default().feed("client_a_transactions_xml")
NOW = datetime(2026, 1, 16, 3)
CSV_HEADER = "order_id,customer_id,order_date,order_status\n\n"


def make_table_delivery(*files: tuple[str, str | None, str | None]) -> TableDelivery:
    return TableDelivery.of_csv(
        table(CSV_DELIVERIES_SCHEMA, *((*file, NOW) for file in files))
    )


def found_in(folder: Path) -> FolderDelivery:
    return FolderDelivery.found_in(
        SparkSession.active(), str(folder), Clients.default(), NOW
    )


def test_fields_are_trimmed_unquoted_and_nulled(store):
    records = {
        " a , b\t,c,d": ("a", "b\t", "c", "d"),
        ' "a, b" ," c ","say ""hi""",12" pan': ("a, b", " c ", 'say "hi"', '12" pan'),
        'NULL,"null","",Null': (None, None, None, "Null"),
        ",,,": (None, None, None, None),
        "é,a\rb, ," + "x" * 100_000: ("é", "a\rb", " ", "x" * 100_000),
    }
    text = "﻿banner\r\n1,2,3,4\r\n" + "\r\n  \n".join(records)
    landing.land_csv(
        make_table_delivery(("f", ORDERS_FEED.table, text)), [ORDERS_FEED], store
    )
    expected = [
        (3 + 2 * index, *fields) for index, fields in enumerate(records.values())
    ]
    assert (
        rows(store.read(ORDERS_FEED.table), "row_seq", *ORDERS_FEED.columns) == expected
    )


def test_malformed_records_are_quarantined_with_line_and_reason(store):
    records = {
        "a,b,c": "field_count",
        "a,b,c,d,": "field_count",
        "a;b;c;d": "field_count",
        'a,"b,c,d': "bad_quotes",
        'a,"b"x,c,d': "bad_quotes",
        'a,b,c,"d""': "bad_quotes",
    }
    landing.land_csv(
        make_table_delivery(("f", ORDERS_FEED.table, CSV_HEADER + "\n".join(records))),
        [ORDERS_FEED],
        store,
    )
    expected = [
        (line_number, *record)
        for line_number, record in enumerate(records.items(), start=3)
    ]
    assert (
        rows(store.read(landing.CSV_QUARANTINE_TABLE), "row_seq", "line", "reason")
        == expected
    )
    assert rows(store.read(ORDERS_FEED.table)) == []


def test_load_history_records_status_of_each_file(store):
    delivery = make_table_delivery(
        ("1", ORDERS_FEED.table, CSV_HEADER + "a,b,c,d"),
        ("2", ORDERS_FEED.table, CSV_HEADER + "a,b,c,d\nend of file"),
        ("3", ORDERS_FEED.table, CSV_HEADER + "a\nb"),
        ("4", ORDERS_FEED.table, ""),
        ("5", ORDERS_FEED.table, None),
        ("6", None, CSV_HEADER + "a,b,c,d"),
    )
    for _ in range(2):
        landing.land_csv(delivery, [ORDERS_FEED], store)
    history = store.read(landing.CSV_HISTORY_TABLE).select(*landing.CSV_HISTORY_COLUMNS)
    assert rows(history.drop("target_table")) == [
        ("1", "LOADED", 1, 1, 0, None),
        ("2", "PARTIALLY_LOADED", 2, 1, 1, 4),
        ("3", "LOAD_FAILED", 2, 0, 2, 3),
        ("4", "LOADED", 0, 0, 0, None),
        ("5", "SKIPPED", 0, 0, 0, None),
        ("6", "SKIPPED", 0, 0, 0, None),
    ]


def test_skipped_file_is_landed_once_content_arrives(store):
    for text in (None, CSV_HEADER + "a,b,c,d", CSV_HEADER + "sent,again,c,d"):
        landing.land_csv(
            make_table_delivery(("f", ORDERS_FEED.table, text)), [ORDERS_FEED], store
        )
    assert values(store.read(ORDERS_FEED.table), "order_id") == ["a"]


def test_duplicate_file_in_delivery_is_landed_once(store):
    landing.land_csv(
        make_table_delivery(*[("f", ORDERS_FEED.table, CSV_HEADER + "a,b,c,d")] * 2),
        [ORDERS_FEED],
        store,
    )
    assert values(store.read(ORDERS_FEED.table), "order_id") == ["a"]
    assert values(store.read(landing.CSV_HISTORY_TABLE), "rows_loaded") == [1]


def test_incremental_landing_reads_only_new_files(store, tmp_path):
    old_path = "inbound/c/day=1/Order.csv"
    new_path = "inbound/c/déjà vu +100%/Order.csv"
    write_files(tmp_path, {old_path: CSV_HEADER + "a,b,c,d"})
    landing.land_csv(found_in(tmp_path), [ORDERS_FEED], store)
    write_files(tmp_path, {new_path: CSV_HEADER + "a,b,c,d"})
    delivery = found_in(tmp_path)
    (tmp_path / old_path).unlink()
    landing.land_csv(delivery, [ORDERS_FEED], store)
    assert values(store.read(ORDERS_FEED.table), "source_file") == [old_path, new_path]


@pytest.mark.parametrize("split_bytes", [1, 7, 4_096])
def test_file_lines_are_independent_of_split_size(tmp_path, split_bytes):
    lines = ["a,é", "", "x" * 40, "b\rc", "\ufeffd", "last\r"]
    write_files(
        tmp_path, {"big": "\ufeff" + "\r\n".join(lines), "small": "a\n", "_empty": ""}
    )
    lines_df = replace(found_in(tmp_path), split_bytes=split_bytes).lines()
    big_file_rows = [("big", *line) for line in enumerate(lines, start=1)]
    expected = [("_empty", 1, ""), *big_file_rows, ("small", 1, "a"), ("small", 2, "")]
    assert rows(lines_df, "source_file", "row_seq", "line") == expected


def test_shared_inbox_routes_by_folder_and_records_every_file(spark, tmp_path):
    json_table = "client_c_transactions_json"
    product_csv = CSV_HEADER + "S1,Lamp,Desk,1,USD,true"
    files = {
        "inbound/a/.keep": ("", "A", None, "SKIPPED", 0),
        "inbound/a/1/ClientA_Transactions.xml": ("", "A", XML.table, "REJECTED", 0),
        "inbound/a/ClientA_Transactions.xml": (
            '<a client="C"/>',
            "A",
            XML.table,
            "MISFILED",
            0,
        ),
        "inbound/a/Products.csv": (product_csv, "A", "client_a_products", "LOADED", 1),
        "inbound/a/_late_Orders.csv": (CSV_HEADER, "A", None, "SKIPPED", 0),
        "inbound/archive/Products.csv": (product_csv, None, None, "MISFILED", 0),
        "inbound/c/Products.csv": (product_csv, "C", None, "MISFILED", 0),
        "inbound/c/_late_transactions.json": (
            '{"client": " "}',
            "C",
            json_table,
            "LOADED",
            1,
        ),
    } | {
        f"inbound/c/_{n}/x/Order.csv": ("", "C", ORDERS_FEED.table, "LOADED", 0)
        for n in range(9)
    }
    warehouse = Warehouse.open(spark, None)
    delivery = make_folder_delivery(
        tmp_path, {name: file[0] for name, file in files.items()}, warehouse
    )
    for _ in range(2):
        warehouse.land(delivery)
    history = landing.read_load_history(
        warehouse.store, warehouse.clients.feeds("transactions")
    )
    assert_rows(history, [(name, *file[1:], 0) for name, file in files.items()])
    assert values(warehouse.table("client_a_products"), "source_file") == [
        "inbound/a/Products.csv"
    ]
    assert (
        values(warehouse.table(landing.FILE_QUARANTINE_TABLE), "reason")
        == ["other_client"] * 2
    )
    quarantined = warehouse.table(landing.quarantine_table(XML))
    assert values(quarantined, "reason") == ["other_client", "unreadable"]


def test_corrected_file_is_loaded_and_file_changed_after_load_is_quarantined(
    spark, tmp_path
):
    warehouse = Warehouse.open(spark, None)
    xml_path = "inbound/a/ClientA_Transactions.xml"
    csv_path = "inbound/c/Order.csv"
    for xml, record in [("<SalesData", "a,b,c,d"), ("<SalesData/>", "other,b,c,d")]:
        warehouse.land(
            make_folder_delivery(
                tmp_path, {xml_path: xml, csv_path: CSV_HEADER + record}, warehouse
            )
        )
    assert rows(
        landing.read_load_history(warehouse.store, [XML]), "source_file", "status"
    ) == [
        (xml_path, "LOADED"),
        (xml_path, "REJECTED"),
        (csv_path, "CHANGED"),
        (csv_path, "LOADED"),
    ]
    assert values(warehouse.table(ORDERS_FEED.table), "order_id") == ["a"]
    assert values(warehouse.table(landing.FILE_QUARANTINE_TABLE), "reason") == [
        "changed_after_load"
    ]


def test_documents_are_landed_unchanged_or_quarantined(store, tmp_path):
    valid_xml = "<SalesData>\r\n <!-- é --> </SalesData>\n"
    truncated_xml = "<SalesData><Trans"
    names = [
        f"inbound/a/ClientA_Transactions_{suffix}"
        for suffix in ("1.xml", "2.xml", "3.txt")
    ]
    write_files(tmp_path, dict(zip(names, [valid_xml, truncated_xml, valid_xml])))
    for _ in range(2):
        landing.land_documents(found_in(tmp_path), XML, store)
    assert rows(store.read(XML.table)) == [(names[0], valid_xml, NOW)]
    quarantined = rows(store.read(landing.quarantine_table(XML)))
    assert quarantined == [(names[1], truncated_xml, NOW, "unreadable")]
    history = store.read(landing.history_table_name(XML))
    assert values(history, "status") == ["LOADED", "REJECTED", "SKIPPED"]


def test_typed_csv_round_trip(store, tmp_path):
    schema = "`Plan Name` string, id bigint, fee decimal(12,2), day date, at timestamp_ntz, paid boolean"
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 1)
    typed_values = (2**62 + 1, Decimal("-0.05"), date(2025, 2, 28), timestamp, True)
    texts = [
        " padded ",
        'a,"b"',
        "two\nlines",
        "two\r\nlines",
        "back\\",
        "#é",
        "null",
        '"',
        "\r",
    ]
    records = [(text, *typed_values) for text in texts] + [(None,) * 6] * 2
    typed_csv.export_csv(
        table(schema, *records, ("", *typed_values)), str(tmp_path / "export")
    )
    loaded = typed_csv.load_typed_csv(store, "plans", str(tmp_path / "export"), schema)
    assert loaded.dtypes == table(schema).dtypes
    assert_rows(loaded, [*records, (None, *typed_values)])


@pytest.mark.parametrize("text", ["id,fee\n1,free\n", "fee,id\n1,2\n"])
def test_typed_csv_rejects_invalid_values_and_headers(store, tmp_path, text):
    write_files(tmp_path, {"fees.csv": text})
    with pytest.raises(Py4JJavaError):
        typed_csv.load_typed_csv(store, "fees", str(tmp_path), "id int, fee int")
    assert "fees" not in store
