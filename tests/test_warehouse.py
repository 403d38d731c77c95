"""End-to-end tests from source files to marts, using synthetic data and hand-computed results."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame

from tallyhouse.models import facts
from tallyhouse.models.dimensions import Calendar
from tallyhouse.plans import catalog, constrained_star, maintenance, order_gate
from tallyhouse.plans.onboarding import (
    summarize_marts_by_client,
    onboard_clients,
    find_unpopulated_columns,
)
from tallyhouse.plans.warehouse import TEST_RESULTS, Warehouse
from tallyhouse.sources.feeds import Clients
from tests.sample import (
    CORRECTIONS,
    FIRST_DELIVERY,
    make_csv,
    make_folder_delivery,
    make_xml,
)
from tests.support import column, rows, values

NEW_CLIENT_CONFIG = """
[B]
key = 2
name = "Client B"
source_folder = "b"

[B.customers]
table = "b_buyers"
files = "buyers.txt"
separator = "|"
leading_lines = 0
columns = ["name", "number"]
mapping.customer_id = "number"
mapping.last_name = { source = "name", word = -1 }

[B.orders]
table = "b_orders"
files = "orders.txt"
separator = "\t"
leading_lines = 0
columns = ["order_id", "customer_id", "day"]
mapping.order_date = { source = "day", date_format = "dd.MM.yyyy" }

[B.transactions]
table = "b_receipts"
files = "*.xml"
format = "xml"
client_label = "@shop"
batch_time = "Head/Made"
transactions = "Body/Receipt"
items = "Line"
mapping.transaction_id = "@no"
mapping.order_id = "For/@order"
mapping.customer_id = "For/#text"
mapping.sku = "@article"
mapping.quantity = { source = "Count", default = "1" }
mapping.unit_price = { source = "Price", decimal_comma = true }
"""
NEW_CLIENT_FILES = {
    "b/buyers.txt": "Ida von Berg|K1",
    "b/orders.txt": "N1\tK1\t02.12.2025",
    "b/1.xml": '<All><Body><Receipt no="R1"><For order="N1">K1</For>'
    '<Line article="S1"><Price>1.200,50</Price></Line></Receipt></Body></All>',
}


def test_staging_deduplicates_orders_and_quarantines_rejected_records(sample):
    assert rows(sample.table("stg_orders"), "client_id", "order_id", "channel") == [
        ("A", "N1", "Web"),
        ("A", "N2", "Mobile"),
        ("A", "N4", "Web"),
        ("C", "N1", None),
        ("C", "N7", None),
    ]
    rejected = rows(
        sample.table("stg_orders_quarantine"), "order_id", "is_duplicate", "order_date"
    )
    assert rejected == [("N3", False, None), ("N3", True, date(2025, 11, 12))]


def test_only_unexpected_negative_payments_are_flagged(sample):
    flags = rows(sample.table("stg_payments"), "payment_id", "has_negative_amt")
    assert flags == [("P1", False), ("P2", False), ("P3", True)]


def test_dimensions_have_sequential_surrogate_keys_and_unknown_member(sample):
    attributes = (
        "customer_key",
        "client_key",
        "customer_id",
        "full_name",
        "loyalty_tier",
    )
    assert rows(sample.table("dim_customer"), *attributes, "is_email_valid") == [
        (-1, 1, "UNKNOWN", "Unknown Customer", "UNKNOWN", False),
        (1, 1, "K1", "Ada Quill", "GOLD", True),
        (2, 1, "K2", "Bo Reed", "UNKNOWN", False),
        (3, 1, "UNKNOWN", None, "UNKNOWN", False),
        (4, 3, "K1", "Cy van", "PLATINUM", True),
        (5, 3, "K3", None, "UNKNOWN", False),
    ]
    products = rows(sample.table("dim_product"), "product_key", "sku", "is_price_valid")
    assert products == [
        (-1, "UNKNOWN", False),
        (1, "S1", True),
        (2, "S2", False),
        (3, "S9", True),
    ]
    assert set(values(sample.table("dim_date"), "built_at")) == {sample.run_time}


def test_line_fact_joins_within_client_and_preserves_all_lines(sample):
    keys = ("customer_key", "product_key", "date_key", "payment_type_key")
    assert rows(
        sample.table("fact_orders"), "transaction_id", *keys, "quantity", "line_total"
    ) == [
        ("T1", 1, 1, 20251110, 2, 2, 20),
        ("T1", 1, 2, 20251110, 2, 1, Decimal("4.50")),
        ("T2", -1, -1, 20251201, 4, 1, 10),
        ("T3", 2, 1, -1, 4, None, 0),
        ("U1", 4, 3, 20251224, 3, 3, 36),
        ("U2", -1, -1, -1, 1, 1, 7),
    ]
    assert values(sample.table("stg_transactions_quarantine"), "reason") == [
        "no_transaction_id"
    ]


def test_header_fact_sums_signed_lines_before_taking_absolute_value(sample):
    measures = (
        "order_status",
        "order_count",
        "item_count",
        "total_line_amount",
        "payment_amount",
    )
    assert rows(sample.table("fact_transactions"), "transaction_id", *measures) == [
        ("T1", "COMPLETED", 1, 2, Decimal("15.50"), Decimal("24.50")),
        ("T2", "COMPLETED", 1, 1, 10, 10),
        ("T3", "Unknown", 1, 1, 0, 5),
        ("U1", "COMPLETED", 1, 1, 36, 36),
        ("U2", "Unknown", 0, 1, 7, 7),
    ]


def test_fact_with_null_dimension_key_raises():
    with pytest.raises(SparkRuntimeException, match="null dimension key"):
        facts.require_non_null_keys(column("customer_key bigint", 1, None)).collect()


def test_date_dimension_covers_custom_range(spark):
    dates_df = Calendar(date(2024, 12, 29), date(2024, 12, 30)).dimension(spark)
    assert rows(
        dates_df, "date_key", "week_of_year", "day_of_week", "day_name", "is_weekend"
    ) == [
        (-1, None, None, "Unknown", None),
        (20241229, 52, 0, "Sunday", True),
        (20241230, 1, 1, "Monday", False),
    ]


def test_data_tests_pass_on_sample_and_detect_missing_dimension_member(warehouse):
    assert values(warehouse.test(), "status") == ["pass"] * 37
    warehouse.store.overwrite(
        "dim_product", warehouse.table("dim_product").where("sku != 'S1'")
    )
    failures_df = warehouse.test(["fact_orders"]).where("status != 'pass'")
    assert rows(failures_df, "column_name", "fail_value") == [("product_key", 2)]
    assert warehouse.table(TEST_RESULTS).count() == 37 + 7


def test_extended_build_persists_reports_derived_from_stored_facts(warehouse):
    warehouse.build(["marts", "summary", "report"], extended=True)
    read = warehouse.store.read
    assert rows(read("revenue_by_client")) == [("Client A", 20), ("Client C", 36)]
    assert rows(read("average_order_value")) == [
        ("Client A", 1, Decimal("15.50"), Decimal("15.50")),
        ("Client C", 1, 36, 36),
    ]
    assert rows(read("master_product_revenue")) == [
        ("A", "S1", "HDMI Cable 2m", 2, 3, 56)
    ]
    assert rows(
        read("payment_reconciliation"), "order_id", "refunded_amount", "outcome"
    ) == [
        ("N1", 12, "matched"),
        ("N8", 0, "no_lines"),
    ]
    assert rows(
        read("anomaly_audit").where("transaction_id <= 'T2'"), "anomaly_notes"
    ) == [
        ("has_negative_amt",),
        ("has_negative_qty|has_negative_amt|has_invalid_ref|has_missing_sku",),
        ("is_duplicate|has_negative_qty",),
    ]


def test_interrupted_build_publishes_nothing_and_resumes_from_failed_model(
    warehouse, monkeypatch
):
    def interrupt(_warehouse: Warehouse) -> None:
        raise InterruptedError

    def build_with_failing_model(model: str) -> DataFrame:
        with monkeypatch.context() as patch:
            patch.setitem(
                catalog.MODELS, model, replace(catalog.MODELS[model], derive=interrupt)
            )
            reopened = Warehouse.open(warehouse.spark, None, warehouse.store.root)
            return reopened.build(selected_models, run_id="night")

    def get_model_folders() -> set[str]:
        return {
            folder
            for model in selected_models
            for folder in warehouse.store.folders(model)
        }

    selected_models = ["dim_client", "fact_transactions"]
    folders_before = get_model_folders()
    with pytest.raises(InterruptedError):
        build_with_failing_model("fact_transactions")
    assert get_model_folders() == folders_before

    summary_df = build_with_failing_model("dim_client")
    assert get_model_folders().isdisjoint(folders_before)
    assert rows(summary_df) == [
        ("dim_client", "dimension", 3, None, None),
        ("fact_transactions", "fact", 5, Decimal("68.50"), 3),
    ]


def test_models_are_selected_by_name_or_layer():
    selected = catalog.select_models(["fact", "dim_order"])
    assert [model.name for model in selected] == [
        "dim_order",
        "fact_orders",
        "fact_transactions",
    ]
    assert (len(catalog.select_models()), len(catalog.select_models(["marts"]))) == (
        12,
        7,
    )
    with pytest.raises(ValueError, match="fact_ordres"):
        catalog.select_models(["fact_ordres"])


def test_corrections_update_both_facts_and_are_idempotent(warehouse, tmp_path):
    late_delivery = make_folder_delivery(tmp_path, CORRECTIONS, warehouse)
    repairs = maintenance.apply_corrections(warehouse, late_delivery)
    assert rows(
        repairs, "transaction_id", "new_customer_key", "old_date_key", "new_date_key"
    ) == [
        ("T2", 6, 20251201, 20251201),
        ("T3", 2, -1, 20251113),
    ]
    changes = rows(warehouse.table(maintenance.CUSTOMER_CHANGES_TABLE))
    assert changes == [(1, "unchanged"), (2, "updated"), (6, "inserted")]

    log_df = warehouse.table(maintenance.KEY_REPAIR_TABLES["fact_transactions"])
    assert rows(
        log_df, "transaction_id", "payment_method", "old_customer_key", "item_count"
    ) == [
        ("T2", None, -1, 1),
        ("T3", "Voucher", 2, 1),
    ]
    keys = (
        "transaction_id",
        "customer_key",
        "date_key",
        "unmatched_customer",
        "unmatched_date",
    )
    lines_df, headers_df = warehouse.tables("fact_orders", "fact_transactions")
    assert set(rows(headers_df, *keys)) == set(rows(lines_df, *keys))

    mart_rows = [rows(mart) for mart in warehouse.tables("dim_customer", "fact_orders")]
    assert [len(mart) for mart in mart_rows] == [7, 6]
    assert rows(maintenance.apply_corrections(warehouse, late_delivery)) == []
    assert [
        rows(mart) for mart in warehouse.tables("dim_customer", "fact_orders")
    ] == mart_rows


def test_corrections_abort_without_committing_on_fact_key_mismatch(warehouse, tmp_path):
    without_orders = warehouse.using(
        {"stg_orders": warehouse.table("stg_orders").limit(0)}
    )
    without_orders.publish("fact_transactions")
    versions_before = warehouse.store.versions()
    with pytest.raises(maintenance.FactKeyMismatchError):
        maintenance.apply_corrections(
            warehouse, make_folder_delivery(tmp_path, CORRECTIONS, warehouse)
        )
    assert warehouse.store.versions() == versions_before


def test_line_counts_and_amounts_reconcile_per_source_document(sample):
    assert [row[2:] for row in rows(sample.table("source_to_fact_reconciliation"))] == [
        (4, 0, 5, 1, 0, 4, Decimal("6.50"), 1, 29, Decimal("34.50")),
        (1, 0, 1, 0, 1, 0, -20, -20, 0, 0),
        (3, 1, 2, 0, 0, 2, 43, 0, 0, 43),
    ]


def test_parent_rejection_cascades_to_child_rows(warehouse, tmp_path):
    extra_files = {
        "inbound/a/2/Orders.csv": make_csv("N8,UNKNOWN,2025-11-10,PENDING,Web"),
        "inbound/a/2/ClientA_Transactions.xml": make_xml(
            ("T7", "N4", "K2", "PayPal", 1, ("S1", 10**12, 1), ("S2", 1, 1)),
            ("T8", "N8", "K1", "PayPal", 1, ("S1", 1, 1)),
            ("T" * 51, "N1", "K1", "PayPal", 1, ("S1", 1, 1)),
        ),
    }
    warehouse.land(make_folder_delivery(tmp_path, extra_files, warehouse))
    assert rows(constrained_star.load_star(warehouse)) == [
        ("dim_customer", 1, "UNKNOWN", "unique"),
        ("fact_lines_flagged", 1, "T7", "bad_type"),
        ("fact_lines_flagged", 1, "T7", "foreign_key"),
        ("fact_lines_flagged", 1, "T8", "foreign_key"),
        ("fact_lines_flagged", 1, "T" * 51, "too_long"),
        ("fact_lines_flagged", 3, "U2", "not_null"),
        ("fact_order_summary", 1, "N4", "bad_type"),
        ("fact_order_summary", 1, "N8", "foreign_key"),
    ]
    lines_df, orders_df = warehouse.tables("constrained_lines", "constrained_orders")
    assert (lines_df.count(), dict(lines_df.dtypes)["line_total"]) == (
        6,
        "decimal(14,2)",
    )
    payment_type_keys = rows(
        orders_df.where("order_id = 'N1'"), "client_id", "payment_type_key"
    )
    assert payment_type_keys == [("A", None), ("C", 3)]


def test_orphan_lines_are_quarantined_or_raise_in_strict_mode(warehouse):
    with pytest.raises(order_gate.OrphanLinesError, match="2 lines"):
        order_gate.validate_and_publish_lines(warehouse, strict=True)
    assert order_gate.VALID_LINES_TABLE not in warehouse

    orphans = rows(
        order_gate.validate_and_publish_lines(warehouse), "transaction_id", "reason"
    )
    assert orphans == [("T3", "order_rejected"), ("U2", "no_order_id")]
    assert warehouse.table(order_gate.VALID_LINES_TABLE).count() == 4


def test_client_onboarding_requires_only_config(warehouse, tmp_path):
    registry = Clients.from_toml(NEW_CLIENT_CONFIG)
    schemas = {
        model.name: warehouse.table(model.name).dtypes
        for model in catalog.select_models()
    }
    files = make_folder_delivery(
        tmp_path, NEW_CLIENT_FILES, replace(warehouse, clients=registry)
    )

    updated_warehouse = onboard_clients(warehouse, registry, files)
    assert {name: updated_warehouse.table(name).dtypes for name in schemas} == schemas
    assert rows(summarize_marts_by_client(updated_warehouse)) == [
        (1, "A", "Client A", True, 3, 2, 3, 4, 3, 3, Decimal("34.50")),
        (2, "B", "Client B", True, 1, 0, 1, 1, 0, 1, Decimal("1200.50")),
        (3, "C", "Client C", True, 2, 1, 2, 2, 1, 1, 43),
    ]


def test_csv_sales_are_staged_as_transaction_lines(spark, tmp_path):
    warehouse = Warehouse.open(spark, None, clients=Clients.packaged("client_b.toml"))
    sales_csv = (
        "head\nV1;N1;05.11.2025;K1;S1;2;4,10;;8,20\nV1;N1;2025-11-05;K1;S2;1;4.10;;8,20"
    )
    warehouse.land(
        make_folder_delivery(tmp_path, {"inbound/b/Sales.csv": sales_csv}, warehouse)
    )
    assert rows(
        warehouse.table("stg_transactions"), "sku", "order_date", "unit_price"
    ) == [
        ("S1", "2025-11-05", Decimal("4.10")),
        ("S2", None, None),
    ]
    unpopulated = find_unpopulated_columns(warehouse, warehouse.clients)
    assert [name for table, name in unpopulated if table == "client_b_sales"] == [
        "payment_method"
    ]


def test_ingestion_skips_files_already_in_external_raw_table(sample, tmp_path):
    sample.table("client_c_orders").write.parquet(
        str(tmp_path / "raw/client_c_orders.parquet")
    )
    warehouse = Warehouse.open(sample.spark, str(tmp_path / "raw"))
    feed = warehouse.clients.feed("client_c_orders")
    paths = ["inbound/c/Order.csv", "inbound/c/new/Order.csv"]
    files = dict.fromkeys(paths, make_csv("N9,K1,2025-12-01,NEW"))
    warehouse.land(make_folder_delivery(tmp_path / "inbound", files, warehouse), [feed])
    assert values(warehouse.raw(feed), "order_id") == ["N1", "N7", "N9"]


def test_warehouse_supports_single_client_without_payments(spark, tmp_path):
    warehouse = Warehouse.open(spark, None, clients=Clients.default().only("A"))
    warehouse.land(make_folder_delivery(tmp_path, FIRST_DELIVERY, warehouse))
    assert rows(warehouse.table("stg_payments")) == []
    assert values(warehouse.table("product_master_map"), "member_count") == [1, 1]


@pytest.mark.parametrize(
    ("old", "new"),
    [
        ('mapping.customer_id = "number"', 'mapping.customer_id = "numbr"'),
        ("mapping.last_name", "mapping.surname"),
        ('"name"', '"reason"'),
        ("[B.orders]", "[B.returns]"),
        ('format = "xml"', 'format = "yaml"'),
        ('separator = "|"', 'separator = "||"'),
        ("key = 2", "key = 1"),
    ],
)
def test_invalid_client_config_fails_fast(old, new):
    with pytest.raises(ValueError):
        Clients.default().updated(
            Clients.from_toml(NEW_CLIENT_CONFIG.replace(old, new))
        )
