"""A small sample delivery covering every data quality issue the warehouse must handle.

All people, addresses and sales are synthetic test data.
"""

import json
from collections.abc import Mapping
from pathlib import Path

from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.deliveries import FolderDelivery


def write_files(folder: Path, files: Mapping[str, str]) -> str:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def make_folder_delivery(
    folder: Path, files: Mapping[str, str], warehouse: Warehouse
) -> FolderDelivery:
    return FolderDelivery.found_in(
        warehouse.spark,
        write_files(folder, files),
        warehouse.clients,
        warehouse.run_time,
    )


def make_csv(*records: str) -> str:
    return "\n".join(["header", "", *records, ""])


def make_xml(
    *transactions: tuple, day: str = "2025-11-20", hour: int | None = None
) -> str:
    """Build an XML sales document from transaction tuples.

    Each tuple is (id, order, customer, method, amount, *items), and each item is
    (SKU, quantity, price).
    """

    def render_item(sku: str, quantity: object, price: object) -> str:
        return (
            f"<Item><SKU>{sku}</SKU><Quantity>{quantity}</Quantity>"
            f'<UnitPrice currency="USD">{price}</UnitPrice></Item>'
        )

    elements = [
        f"<Transaction><TransactionID>{txn}</TransactionID>"
        f"<Order><OrderID>{order}</OrderID><OrderDate>{day}</OrderDate>"
        f"<Customer><CustomerID>{customer}</CustomerID></Customer></Order>"
        f"<Items>{''.join(render_item(*item) for item in items)}</Items>"
        f"<Payment><Method>{method}</Method><Amount>{amount}</Amount></Payment></Transaction>"
        for txn, order, customer, method, amount, *items in transactions
    ]
    generated_at_attr = "" if hour is None else f' generatedAt="{day}T{hour:02}:30:00Z"'
    return f"<SalesData{generated_at_attr}>{''.join(elements)}</SalesData>"


def make_json(*transactions: tuple) -> str:
    """Build a JSON document in client C's format from the same tuples as :func:`make_xml`."""
    records = [
        {
            "id": txn,
            "order": {"id": order, "date": "2025-12-24", "customer": {"id": customer}},
            "items": [
                {"sku": sku, "qty": qty, "price": {"amount": price}}
                for sku, qty, price in items
            ],
            "payment": {"method": method, "total": amount},
        }
        for txn, order, customer, method, amount, *items in transactions
    ]
    return json.dumps({"transactions": records})


FIRST_DELIVERY = {
    "inbound/a/Customer.csv": make_csv(
        "K1,Ada,Quill,ada@shop.example,GOLD,Web,true",
        "K2,Bo,Reed,bo@shop,,Referral,0",
        "UNKNOWN,,,,TIN,Web,maybe",
        "",
        "K1,Ada,Quill,ada.later@shop.example,PLATINUM,Web,true",
    ),
    "inbound/a/Orders.csv": make_csv(
        "N1,K1,2025-11-10,COMPLETED,Web",
        "N2,K9,2025-12-01,COMPLETED,Mobile     <-- unknown customer",
        "N3,K2,,PENDING,Web",
        "N3,K2,2025-11-12,PENDING,Web",
        "N4,K2,2026-01-02,CANCELLED,Web",
        "N5,too short",
    ),
    "inbound/a/Products.csv": make_csv(
        "S1,HDMI Cable 2m,Cables,10,USD,true", 'S2,"Pad, XL",Desk,-4.5,USD,1'
    ),
    "inbound/a/ClientA_Transactions_1.xml": make_xml(
        (
            "T1",
            "N1",
            "K1",
            "CreditCard",
            "24.50",
            ("S1", 2, "10.00"),
            ("S2", 1, "-4.50"),
        ),
        ("T2", "N2", "K9", "", "-10", ("", -1, "10")),
        ("T3", "N3", "K2", "Voucher", "5", ("S1", "many", "5")),
        ("", "N1", "K1", "PayPal", "1", ("S1", 1, "1")),
    ),
    "inbound/a/ClientA_Transactions_2.xml": make_xml(
        ("T1", "N1", "K1", "PayPal", "9", ("S1", -2, "10.0"))
    ),
    "inbound/a/ClientA_Transactions_3.xml": "<SalesData><Transaction>",
    "inbound/a/ClientA_Transactions_4.txt": make_xml(
        ("T4", "N4", "K2", "PayPal", "9", ("S1", 1, "9"))
    ),
    "inbound/c/Customer.CSV": make_csv(
        "K1,Cy van Dorn,cy@mail.example,vip,yes", "K3,,,,no"
    ),
    "inbound/c/Order.csv": make_csv(
        "N1,K1,2025-12-24,COMPLETED", "N7,K3,2025-12-25,PENDING"
    ),
    "inbound/c/Product.csv": make_csv("S9,hdmi-cabel 2M,Wires,12.00,USD,true"),
    "inbound/c/Payments.csv": make_csv(
        "P1,N1,PayPal,36.00,USD,SETTLED",
        "P2,N1,PayPal,-12.00,USD,refunded",
        "P3,N8,Cash,0,USD,SETTLED",
        "P1,N1,PayPal,36.00,USD,SETTLED",
    ),
    "inbound/c/transactions.json": make_json(
        ("U1", "N1", "K1", "PayPal", 36, ("S9", 3, 12.0)),
        ("U1", "N1", "K1", "PayPal", 36),
        ("U2", None, "UNKNOWN", "BankTransfer", "7", ("S1", "1", "7")),
    ),
}

CORRECTIONS = {
    "inbound/a/late/Customer.csv": make_csv(
        "K9,Eve,Late,eve@shop.example,SILVER,Web,true",
        "K2,Bo,Reed,bo@old.example,,Referral,0",
        "K2,Bo,Reed,bo@shop.example,,Referral,0",
        "K1,Ada,Quill,ada@shop.example,GOLD,Fair,true",
    ),
    "inbound/a/late/Orders.csv": make_csv(
        "N3,K2,2025-11-13,PENDING,Web", "N1,K1,2025-11-30,PENDING,Web"
    ),
}
