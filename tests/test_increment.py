"""Tests comparing incremental warehouse updates with full rebuilds. All records are synthetic."""

from dataclasses import replace
from datetime import datetime

import pytest

from tallyhouse.plans import increment
from tallyhouse.plans.warehouse import RUN_TIME_COLUMN, Warehouse
from tallyhouse.sources.manifests import Manifests
from tests.sample import (
    CORRECTIONS,
    make_csv,
    make_folder_delivery,
    make_json,
    make_xml,
)
from tests.support import get_final_plan, rows, values

SECOND_DELIVERY = {
    **CORRECTIONS,
    "inbound/a/next/Orders.csv": make_csv(
        "N6,K9,2025-11-02,PENDING,Web", "N7,,2025-11-02,PENDING,Web"
    ),
    "inbound/c/next/Customer.CSV": make_csv(",No Id,,,yes"),
    "inbound/c/next/Product.csv": make_csv(
        "S1,Awaited Lamp,Desk,7,USD,true", "S9,Renamed,Wires,1,USD,true"
    ),
    "inbound/c/next/Payments.csv": make_csv(
        "P1,N1,PayPal,99,USD,FAILED", "P4,N7,PayPal,5,USD,PENDING"
    ),
    "inbound/a/next/ClientA_Transactions_5.xml": make_xml(
        ("T1", "N1", "K1", "CreditCard", "30", ("S1", 2, "10"), ("S1", 1, "5.50")),
        ("T5", "N6", "K9", "PayPal", "3", ("S7", 1, "3")),
        (" ", "N6", "K9", "PayPal", "3", ("S7", 1, "3")),
    ),
    "inbound/c/next/transactions.json": make_json(
        ("U2", None, None, "PayPal", 1, ("S9", 1, 1))
    ),
}
DIMENSION_KEYS = {
    "dim_customer": ("customer_key", "customer_id"),
    "dim_product": ("product_key", "sku"),
}


def contents(warehouse: Warehouse) -> dict[str, list[tuple]]:
    """Collect all stored tables, mapping customer and product surrogate keys to natural keys."""
    rows_by_table = {}
    for name in warehouse.store.names():
        df = warehouse.table(name).drop(RUN_TIME_COLUMN)
        for dimension, (key, natural_key) in DIMENSION_KEYS.items():
            if key in df.columns:
                lookup_df = warehouse.table(dimension).select(
                    key, "client_key", natural_key
                )
                df = df.join(
                    lookup_df.toDF(key, f"{key}_client", f"{key}_id"), key
                ).drop(key)
        rows_by_table[name] = rows(df)
    return rows_by_table


def test_update_matches_full_rebuild_and_preserves_surrogate_keys(warehouse, tmp_path):
    delivery = make_folder_delivery(tmp_path, SECOND_DELIVERY, warehouse)
    for _ in range(2):
        increment.update(warehouse, delivery)
    assert rows(
        warehouse.table("dim_customer"), "customer_key", "client_key", "customer_id"
    ) == [
        (-1, 1, "UNKNOWN"),
        (1, 1, "K1"),
        (2, 1, "K2"),
        (3, 1, "UNKNOWN"),
        (4, 3, "K1"),
        (5, 3, "K3"),
        (6, 1, "K9"),
        (7, 3, None),
    ]
    updated_tables = contents(warehouse)
    assert len(updated_tables["fact_orders"]) == 9

    warehouse.build()
    assert updated_tables == contents(warehouse)


def test_backdated_records_replace_existing_records(warehouse, tmp_path):
    backdated_files = {
        "inbound/a/old/Customer.csv": make_csv(
            "K2,Bob,Reed,bob@shop.example,GOLD,Web,1"
        ),
        "inbound/a/old/Orders.csv": make_csv(
            "N1,K1,someday,PENDING,Web",
            "N2,K9,2025-11-03,PENDING,Web",
            "N3,K2,2025-11-04,PENDING,",
        ),
        "inbound/a/old/ClientA_Transactions.xml": make_xml(
            ("T1", "N1", "K1", "BankTransfer", "20", ("S1", 2, "10"))
        ),
        "inbound/c/old/Payments.csv": make_csv("P1,N1,PayPal,777,USD,SETTLED"),
        "inbound/c/old/transactions.json": make_json(
            ("U1", "N1", "K1", None, 1, ("S9", -3, 12))
        ),
    }
    original_keys = rows(warehouse.table("dim_customer"), "customer_key", "customer_id")
    backdated_warehouse = replace(warehouse, run_time=datetime(2025, 11, 1))
    increment.update(
        warehouse, make_folder_delivery(tmp_path, backdated_files, backdated_warehouse)
    )
    assert (
        rows(warehouse.table("dim_customer"), "customer_key", "customer_id")
        == original_keys
    )
    assert values(warehouse.table("stg_payments"), "amount") == [-12, 0, 777]
    updated_tables = contents(warehouse)

    warehouse.build()
    assert updated_tables == contents(warehouse)


def test_update_appends_new_sale_and_refreshes_materialized_reports(
    warehouse, tmp_path
):
    warehouse.build(["fact_lines_flagged", "revenue_by_month"])
    assert values(warehouse.table("revenue_by_month"), "revenue") == [20, 43]
    original_files = set(warehouse.table("fact_orders").inputFiles())

    sale = make_json(("U9", "N1", "K1", "PayPal", 1000, ("S9", 1, 1000)))
    delivery = make_folder_delivery(
        tmp_path, {"inbound/c/9/transactions.json": sale}, warehouse
    )
    increment.update(warehouse, delivery)
    assert original_files < set(warehouse.table("fact_orders").inputFiles())
    assert "Join" not in get_final_plan(warehouse.table("fact_orders"))
    assert values(warehouse.table("revenue_by_month"), "revenue") == [20, 1043]


def test_interrupted_update_does_not_commit_manifest(warehouse, tmp_path, monkeypatch):
    def raise_interrupted(*_args):
        raise InterruptedError

    manifests = Manifests(warehouse.spark, f"{warehouse.store.root}/_manifests")
    original_manifest = manifests.latest()
    monkeypatch.setattr("tallyhouse.models.staging.judged_orders", raise_interrupted)
    with pytest.raises(InterruptedError):
        increment.update(
            warehouse, make_folder_delivery(tmp_path, CORRECTIONS, warehouse)
        )
    assert manifests.latest() == original_manifest
