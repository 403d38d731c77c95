"""Test reports and marts on a small synthetic dataset against hand-calculated results.

Edge cases: client A's order N1 has line items in two months, N3 and client C's N5 fall outside
the date dimension, Ada and Bo tie on spend, and no client C line item has a parseable quantity.
"""

from collections.abc import Iterator
from concurrent.futures import Future
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tallyhouse.jobs.listing import JOBS
from tallyhouse.sources.feeds import Clients
from tests.sample import make_json, make_xml
from tests.support import Output, assert_same_rows, started, table

OCTOBER = datetime(2025, 10, 1, 2)
DECEMBER = datetime(2025, 12, 2, 2)

# For each raw CSV table, the records loaded in October and those loaded in December.
RECORDS = {
    "client_a_customers": (
        ["K1,Ada,Quill,ada@x.example,GOLD,Web,true", "K2,Bo,Reed,bo@x,SILVER,Web,true"],
        ["K1,Ada,Quill,ada@x.example,PLATINUM,Web, true"],
    ),
    "client_c_customers": (
        ["K1,Cy van Dorn,cy@x.example,UNKNOWN,yes"],
        ["K1,Cy van Berg,cy@x.example,,yes"],
    ),
    "client_a_orders": (
        [
            "N1,K1,2025-11-28,COMPLETED,Web",
            "N2,K2,2025-12-03,PENDING,Mobile",
            "N3,K1,2025-10-30,COMPLETED,Web",
            "N4,K9,2025-12-10,CANCELLED, ",
            "N6,K1,2025-12-09,COMPLETED,Web",
        ],
        ["N1,K1,,COMPLETED,Web"],
    ),
    "client_c_orders": (["N1,K1,2025-12-24,COMPLETED", "N5,K1,2026-01-02,PENDING"], []),
    "client_a_products": (["S1,Lamp,Desk,10,USD,true", "S2,Pad,Desk,0,USD,true"], []),
    "client_c_products": (["S1,Cable,Wires,5,USD,true"], []),
    "client_c_payments": (
        ["P1,N1,PayPal,30,USD,SETTLED", "P2,N1,PayPal,-10,USD,refunded"],
        ["P3,N5,Cash,8,USD,SETTLED", "P4,N9,,free,USD,"],
    ),
}
XML_FILES = [
    (
        make_xml(
            ("T1", "N1", "K1", "CreditCard", 20, ("S1", 2, 10)),
            day="2025-11-28",
            hour=8,
        ),
        OCTOBER,
    ),
    (
        make_xml(
            ("T2", "N1", "K1", "PayPal", 10, ("S1", 1, 10)),
            ("T3", "N2", "K2", "PayPal", 99, ("S1", 4, 10), ("S2", 1, -5)),
            day="2025-12-03",
            hour=8,
        ),
        DECEMBER,
    ),
    (
        make_xml(("T4", "N3", "K1", "Voucher", 10, ("S1", 1, 10)), day="2025-10-30"),
        DECEMBER,
    ),
    (
        make_xml(("T5", "N6", "K1", "PayPal", 6, ("S2", 1, 6)), day="2025-12-09"),
        DECEMBER,
    ),
]
JSON_FILE = make_json(
    ("U1", "N1", "K1", "PayPal", 30, ("S1", "many", 5)),
    ("U2", None, "K7", None, None, ("S9", "some", 1)),
)
VISITS = (
    "visit_id long, client_id string, customer_id string, event_name string, page_url string",
    *[
        (
            1,
            "A",
            "K1",
            "checkout",
            "https://shop.example/a?utm_source=mail&utm_medium=link",
        )
    ]
    * 2,
    (2, "C", "K1", "CHECKOUT", "shop.example?utm_medium=link&utm_source=mail"),
    (3, "A", "K1", "view", "http://shop.example/b?utm_source=mail&utm_medium=link"),
    (4, "A", " ", "checkout", "shop.example/?utm_source="),
    (5, "A", None, None, None),
)
SUBSCRIPTION_PERIODS = (
    "subscription_id long, seats int, "
    + ", ".join(
        f"{name} decimal(12,2)" for name in ("fee", "discount", "tax", "billed")
    ),
    (1, 2, *map(Decimal, (10, 2, 1, 9))),
    (1, None, Decimal(30), None, None, Decimal(31)),
    (2, 0, None, None, None, None),
)

EXPECTED = {
    "revenue_by_month": [(2025, 11, "November", 20), (2025, 12, "December", 56)],
    "monthly_volume": [
        (2025, 11, "November", 1, 1, 30),
        (2025, 12, "December", 5, 5, 71),
    ],
    "top_customers_by_spend": [
        (1, "Ada Quill", "Client A", 40),
        (2, "Bo Reed", "Client A", 40),
    ],
    "weekly_revenue_growth": [
        ("Client A", date(2025, 10, 27), 10, None, None),
        ("Client A", date(2025, 11, 24), 20, None, None),
        ("Client A", date(2025, 12, 1), 50, 20, 1.5),
        ("Client A", date(2025, 12, 8), 6, 50, -0.88),
        ("Client C", date(2025, 12, 22), None, None, None),
    ],
    "revenue_by_tier_as_of": [
        ("Client A", "GOLD", 2, 30),
        ("Client A", "PLATINUM", 2, 16),
        ("Client A", "SILVER", 1, 40),
        ("Client C", "UNKNOWN", 1, None),
        ("Client C", None, 1, None),
    ],
    "revenue_by_order_context": [
        ("A", "Mobile", "PENDING", 3, 1, 1, 40),
        ("A", "Web", "COMPLETED", 2, 1, 1, 20),
        ("A", "Web", "COMPLETED", 3, 2, 2, 16),
        ("A", "Web", "COMPLETED", None, 1, 1, 10),
        ("C", None, "COMPLETED", 3, 1, 1, None),
        ("C", None, None, None, 1, 0, None),
    ],
    "customer_cohort_value": [
        (1, date(2025, 11, 24), 0, 1, 1, 30, 30.0),
        (1, date(2025, 11, 24), 2, 1, 1, 6, 36.0),
        (1, date(2025, 12, 1), 0, 1, 1, 45, 45.0),
        (3, date(2025, 12, 22), 0, 1, 1, 0, 0.0),
    ],
    "fact_order_summary": [
        ("A", "N1", 1, 20251128, 2, 30, 30, None),
        ("A", "N1", 1, None, 2, 30, 30, "is_duplicate|has_missing_date"),
        ("A", "N2", 2, 20251203, 2, 35, 99, None),
        ("A", "N3", 1, None, 1, 10, 10, None),
        ("A", "N4", None, 20251210, 0, None, None, "has_invalid_ref"),
        ("A", "N6", 1, 20251209, 1, 6, 6, None),
        ("C", "N1", 3, 20251224, 1, None, 30, None),
        ("C", "N5", 3, None, 0, None, None, None),
    ],
    "fact_payments": [
        ("P1", "N1", 3, 3, 20251224, 3, 30, "USD", "SETTLED", False, False, False),
        ("P2", "N1", 3, 3, 20251224, 3, -10, "USD", "refunded", True, False, False),
        ("P3", "N5", 3, 3, -1, 4, 8, "USD", "SETTLED", False, False, False),
        ("P4", "N9", 3, -1, -1, 4, None, "USD", None, False, False, True),
    ],
    "fact_grain_reconciliation": [
        (1, "T3", 1, 45, 35, 99, True, True),
        (3, "U1", 1, 0, 0, 30, False, True),
    ],
    "dim_order": [
        (-1, "UNKNOWN", 1, -1, -1),
        (1, "N1", 1, 2, 2),
        (2, "N2", 1, 3, 1),
        (3, "N3", 1, 2, 2),
        (4, "N4", 1, 1, -1),
        (5, "N6", 1, 2, 2),
        (6, "N1", 3, 2, -1),
        (7, "N5", 3, 3, -1),
    ],
    "daily_customer_summary": [
        (1, 1, -1, 10, 1, 1),
        (1, 1, 20251128, 30, 1, 2),
        (1, 1, 20251209, 6, 1, 1),
        (1, 2, 20251203, 45, 1, 2),
        (3, -1, -1, 0, 0, 1),
        (3, 3, 20251224, 0, 1, 1),
    ],
    "orders_without_transactions": [
        ("A", "N4", "K9", date(2025, 12, 10), "CANCELLED"),
        ("C", "N5", "K1", date(2026, 1, 2), "PENDING"),
    ],
    "unmatched_key_monitor": [
        (1, OCTOBER.date(), 1, 0, 0, 0, 1, 20),
        (1, DECEMBER.date(), 5, 0, 0, 1, 5, 71),
        (3, DECEMBER.date(), 2, 1, 1, 1, 1, 0),
    ],
    "unmatched_key_worklist": [
        (1, "date", "N3", 1, 10, DECEMBER),
        (3, "customer", "K7", 1, 0, DECEMBER),
        (3, "date", None, 1, 0, DECEMBER),
        (3, "product", "S9", 1, 0, DECEMBER),
    ],
    "payment_type_mapping": [
        ("BankTransfer", 1, False, 0, 0),
        ("Cash", 4, True, 0, 1),
        ("CreditCard", 2, False, 1, 0),
        ("PayPal", 3, False, 5, 2),
        ("Unknown", 4, False, 1, 1),
        ("Voucher", 4, True, 1, 0),
    ],
    "refund_summary": [
        (3, date(2025, 12, 1), "PayPal", 1, 30, 10, 20, 1 / 3),
        (3, date(2026, 1, 1), "Unknown", 0, 8, 0, 8, 0.0),
        (3, None, "Unknown", 0, 0, 0, 0, None),
    ],
    "payment_status_summary": [
        (-1, "Unknown", None, 1, 0),
        (1, "REFUNDED", True, 1, -10),
        (2, "SETTLED", True, 2, 38),
    ],
    "conflicting_records": [
        ("client_a_customers", "K1", 2, "loyalty_tier"),
        ("client_a_orders", "N1", 2, "order_date"),
        ("client_c_customers", "K1", 2, "customer_name|segment"),
    ],
    "intraday_volume": [
        ("A", 8, "Morning", 2, 3, 0.6),
        ("A", None, "Unknown", 2, 2, 0.4),
        ("C", None, "Unknown", 1, 2, 1.0),
    ],
    "url_attribution": [
        ("shop.example", "mail", "link", 3, 1, 2, 1 / 3),
        ("shop.example", None, None, 1, 1, 0, 1.0),
        (None, None, None, 1, 0, 0, 0.0),
    ],
    "null_safe_billing_metrics": [(1, 41, 38, 1, 19.0, 0.05), (2, 0, 0, 0, None, None)],
}
# Columns to compare per job. Jobs not listed here are compared on all columns.
COMPARED_COLUMNS = {
    "fact_order_summary": (
        "client_id order_id customer_key date_key item_count total_amount payment_amount "
        "anomaly_notes"
    ).split()
}


@pytest.fixture(scope="module")
def outputs(tmp_path_factory) -> Iterator[dict[str, Future[Output]]]:
    raw_rows = {
        name: [
            (
                *(field or None for field in record.split(",")),
                f"{loaded_at}.csv",
                loaded_at,
                row_seq,
            )
            for loaded_at, records in zip((OCTOBER, DECEMBER), batches, strict=True)
            for row_seq, record in enumerate(records)
        ]
        for name, batches in RECORDS.items()
    }
    raw_rows["client_a_transactions_xml"] = [
        (f"ClientA_Transactions_{index}.xml", *file)
        for index, file in enumerate(XML_FILES)
    ]
    raw_rows["client_c_transactions_json"] = [
        ("transactions.json", JSON_FILE, DECEMBER)
    ]
    tables = {
        name: (Clients.default().feed(name).schema, *rows)
        for name, rows in raw_rows.items()
    }

    raw_dir = tmp_path_factory.mktemp("raw")
    for name, content in (
        tables | {"web_visits": VISITS, "subscription_periods": SUBSCRIPTION_PERIODS}
    ).items():
        pq.write_table(table(*content).toArrow(), raw_dir / f"{name}.parquet")
    jobs = {name: JOBS[name] for name in (*EXPECTED, "source_anomaly_report")}
    with started(jobs, str(raw_dir)) as futures:
        yield futures


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(outputs, name):
    columns, actual_rows = outputs[name].result()
    indices = [columns.index(column) for column in COMPARED_COLUMNS.get(name, columns)]
    assert_same_rows(
        ([row[index] for index in indices] for row in actual_rows), EXPECTED[name]
    )


def test_anomaly_report_counts_per_raw_table_and_includes_zero_counts(outputs):
    counts = outputs["source_anomaly_report"].result().rows
    assert len(counts) == 24
    assert [row for row in counts if row[2]] == [
        ("client_a_customers", "duplicate_key", 1, 3),
        ("client_a_customers", "invalid_email", 1, 3),
        ("client_a_orders", "duplicate_key", 1, 6),
        ("client_a_orders", "missing_date", 1, 6),
        ("client_a_orders", "unknown_customer", 1, 6),
        ("client_a_products", "invalid_price", 1, 2),
        ("client_c_customers", "duplicate_key", 1, 2),
        ("client_c_payments", "unknown_order", 1, 4),
    ]
