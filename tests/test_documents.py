"""Tests for XML and JSON flattening, using the standard library parsers as a reference.

All documents are synthetic, and many are intentionally malformed.
"""

import json
from collections import Counter
from collections.abc import Iterator
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from random import Random
from xml.etree import ElementTree

from pyspark.sql import DataFrame

from tallyhouse.quality.drift import profile_element_paths
from tallyhouse.sources.documents import DocumentReader
from tallyhouse.sources.feeds import Clients, DocumentFeed
from tests.support import assert_rows, get_final_plan, rows, table

XML, JSON = Clients.default().feeds("transactions")
LOADED_AT = datetime(2025, 12, 1, 2)
POSITION_COLUMNS = ("source_file", "txn_pos", "item_pos")
COMPARED_COLUMNS = (
    *POSITION_COLUMNS,
    "transaction_id",
    "last_name",
    "sku",
    "unit_price",
)

XML_ITEM = "<Items><Item><SKU>s</SKU></Item></Items>"
VALID_XML = f"<SalesData><Transaction>{XML_ITEM}</Transaction></SalesData>"
VALID_JSON = '{"transactions": [{"items": [{"sku": "s"}]}]}'


def make_file_name(feed: DocumentFeed, index: int) -> str:
    return f"{index:04d}/{'ClientA_Transactions.xml' if feed is XML else 'transactions.json'}"


def raw(feed: DocumentFeed, *texts: str | None) -> DataFrame:
    files = [
        (make_file_name(feed, index), text, LOADED_AT)
        for index, text in enumerate(texts)
    ]
    return table(feed.schema, *files).repartition(2)


def get_parse_statuses(
    feed: DocumentFeed, texts: list[str | None]
) -> dict[str | None, str]:
    status_rows = rows(
        DocumentReader(feed).describe(raw(feed, *texts)), "source_file", "status"
    )
    return {text: status for text, (_, status) in zip(texts, status_rows, strict=True)}


def parse_amount(text: str | None) -> Decimal | None:
    try:
        return Decimal(text or "").quantize(Decimal("0.01"), ROUND_HALF_UP)
    except InvalidOperation:
        return None


def xml_lines(text: str) -> Iterator[tuple]:
    def get_direct_text(node: ElementTree.Element, path: str) -> str | None:
        element = node.find(path)
        text_nodes = (
            []
            if element is None
            else [element.text, *(child.tail for child in element)]
        )
        return "".join(filter(None, text_nodes)).strip(" \t\r\n") or None

    try:
        root = ElementTree.fromstring(text)
    except ElementTree.ParseError:
        return
    for txn_pos, txn in enumerate(root.findall("Transaction"), start=1):
        name_path = "Order/Customer/Name"
        last_name = get_direct_text(txn, f"{name_path}/LastName") or get_direct_text(
            txn, f"{name_path}/LastLastName"
        )
        header = get_direct_text(txn, "TransactionID"), last_name
        for item_pos, item in enumerate(txn.findall("Items/Item"), start=1):
            sku = get_direct_text(item, "SKU")
            price = get_direct_text(item, "UnitPrice")
            if sku or price:
                yield txn_pos, item_pos, *header, sku, parse_amount(price)


def json_lines(text: str) -> Iterator[tuple]:
    def get_field(node: object, *path: str) -> object:
        for key in path:
            node = node.get(key) if isinstance(node, dict) else None
        return json.dumps(node) if isinstance(node, bool) else node

    def enumerate_array(array: object) -> enumerate:
        return enumerate(array if isinstance(array, list) else [], start=1)

    try:
        document = json.loads(text, parse_float=str, parse_int=str)
    except ValueError:
        return
    for txn_pos, txn in enumerate_array(get_field(document, "transactions")):
        name = get_field(txn, "order", "customer", "name")
        header = get_field(txn, "id"), name and name.split(" ")[-1]
        for item_pos, item in enumerate_array(get_field(txn, "items")):
            yield txn_pos, item_pos, *header, get_field(item, "sku"), parse_amount(
                get_field(item, "price", "amount")
            )


def random_xml(rng: Random) -> str:
    texts = [
        "7",
        " -1.005\n",
        "",
        " ",
        "a &amp; &#233;",
        "<![CDATA[<SKU>&]]>",
        "1<!-- x -->2",
    ]
    fillers = [
        "",
        "",
        "\n  ",
        "<!-- <Item> -->",
        "<Extra><SKU>no</SKU></Extra>",
        "<?note x?>",
    ]
    if rng.random() < 0.5:
        texts += ["1<b>0</b>2", "a <![CDATA[b]]> c", "<b>3</b>", "A<!--c--> <!--d-->B"]
        fillers += [
            "<sku>no</sku>",
            "<ITEM><SKU>no</SKU></ITEM>",
            "<transaction/>",
            "stray",
        ]

    def make_element(name: str, *children: str) -> str:
        attribute = rng.choice(["", "", ' currency="USD"'])
        shuffled = rng.sample(children, len(children))
        content = "".join(child + rng.choice(fillers) for child in shuffled)
        full_element = (
            f"<{name}{attribute}>{content if children else rng.choice(texts)}</{name}>"
        )
        return rng.choices(
            [full_element, f"<{name}{attribute}/>", ""], weights=[20, 1, 1]
        )[0]

    def make_transaction() -> str:
        name = make_element(
            "Name", make_element("LastName"), make_element("LastLastName")
        )
        count = rng.randint(1, 3)
        items = [
            make_element("Item", make_element("SKU"), make_element("UnitPrice"))
            for _ in range(count)
        ]
        order = make_element("Order", make_element("Customer", name))
        return make_element(
            "Transaction",
            make_element("TransactionID"),
            order,
            make_element("Items", *items),
        )

    text = make_element(
        "SalesData", *(make_transaction() for _ in range(rng.randint(1, 3)))
    )
    return text[: rng.randint(0, len(text))] if rng.random() < 0.1 else text


def random_json(rng: Random) -> str:
    def make_scalar() -> object:
        return rng.choice(["a b c", " x ", "", 'é"\\', "-1.005", 7, 2.675, True, None])

    def maybe_corrupt(value: object) -> object:
        return (
            value if rng.random() < 0.85 else rng.choice([None, 5, "text", [], {}, [1]])
        )

    def make_object(**fields: object) -> object:
        sampled = [field for field in fields.items() if rng.random() < 0.95]
        return maybe_corrupt(
            dict(rng.sample(sampled, len(sampled)))
            | {"extra": {"sku": "no"}, "SKU": "no"}
        )

    def make_transaction() -> object:
        items = [
            make_object(sku=make_scalar(), price=make_object(amount=make_scalar()))
            for _ in range(rng.randint(1, 3))
        ]
        return make_object(
            id=make_scalar(),
            order=make_object(customer=make_object(name=make_scalar())),
            items=maybe_corrupt(items),
        )

    document = make_object(
        transactions=maybe_corrupt([make_transaction() for _ in range(3)])
    )
    text = json.dumps(document, indent=rng.choice([None, 2]))
    return text[: rng.randint(0, len(text))] if rng.random() < 0.1 else text


def assert_flatten_matches_reference(feed: DocumentFeed, texts: list[str]) -> None:
    flatten = xml_lines if feed is XML else json_lines
    expected = [
        (make_file_name(feed, n), *row)
        for n, text in enumerate(texts)
        for row in flatten(text)
    ]
    assert expected
    assert_rows(
        DocumentReader(feed).lines(raw(feed, *texts)).select(*COMPARED_COLUMNS),
        expected,
    )


def test_random_xml_documents():
    rng = Random(8)
    assert_flatten_matches_reference(XML, [random_xml(rng) for _ in range(600)])


def test_random_json_documents():
    rng = Random(9)
    assert_flatten_matches_reference(JSON, [random_json(rng) for _ in range(600)])


def test_json_documents_with_duplicate_keys():
    rng = Random(10)
    texts = [
        random_json(rng).replace("{", '{"note": 1, "note": 2, ', 1) for _ in range(300)
    ]
    assert_flatten_matches_reference(JSON, texts)


def test_json_values_are_unaffected_by_duplicate_keys_or_document_size():
    items = '[{"sku": {"b": [1.50, "|"]}, "price": {"amount": 1.00499999999999999999}}]'
    transactions = [
        f'{{"id": 12345678.90, "order": "{{\\"id\\": \\"X\\"}}", "items": {items}}}',
        '{"id": "7|", "order": {"id": -1e2}, "items": [{"sku": false}]}',
        '{"items": "[{}]"}',
    ]
    extra_fields = ['"z": 1', '"z": 1, "z": 2', f'"z": "{"z" * 17_000_000}"']
    texts = [
        f'{{{extra}, "transactions": [{", ".join(transactions)}]}}'
        for extra in extra_fields
    ]
    lines_df = DocumentReader(JSON).lines(raw(JSON, *texts))
    expected = [
        ("12345678.9", None, '{"b":[1.5,"|"]}', 1),
        ("7|", "-100.0", "false", None),
    ]
    assert_rows(
        lines_df.select("transaction_id", "order_id", "sku", "unit_price"), expected * 3
    )


def test_xml_entity_expansion_is_bounded():
    def make_xml_with_dtd(internal_subset: str, sku: str) -> str:
        return f"<!DOCTYPE SalesData [{internal_subset}]>" + VALID_XML.replace(
            ">s<", f">{sku}<"
        )

    nested_entities = """<!-- <!ENTITY a "no"> --><!ENTITY b 'x]'><!ENTITY a "1 &b;"><!ENTITY a "no">"""
    assert_flatten_matches_reference(
        XML,
        [
            make_xml_with_dtd(nested_entities, "&a;&amp;<![CDATA[&a;]]>"),
            make_xml_with_dtd("", "s"),
        ],
    )
    exponential_entities = "".join(
        f'<!ENTITY e{n} "&e{n + 1};&e{n + 1};">' for n in range(40)
    )
    attacks = [
        make_xml_with_dtd(exponential_entities + '<!ENTITY e40 "x">', "&e0;"),
        make_xml_with_dtd('<!ENTITY a "&a;">', "&a;"),
    ]
    assert set(get_parse_statuses(XML, attacks).values()) == {"REJECTED"}


def test_large_documents_are_not_truncated():
    transaction = f"<Transaction>{XML_ITEM}<!-- note --></Transaction>\n"
    for suffix in ("", "<sku/>"):
        assert_flatten_matches_reference(
            XML, [f"<SalesData>{transaction * 9_000}{suffix}</SalesData>"]
        )


def test_rejects_malformed_xml():
    valid = [
        VALID_XML,
        "<Other/>",
        f'<?xml version="1.0"?>\n<!-- a -->{VALID_XML}\n<!-- b -->\n',
    ]
    invalid = [
        None,
        "",
        " \n",
        "plain text",
        "<!-- only a comment -->",
        VALID_XML[:-1],
        VALID_XML.removesuffix("</SalesData>"),
        VALID_XML + VALID_XML,
        VALID_XML + "junk",
        VALID_XML.replace(">s<", ">a & b<"),
        VALID_XML.replace("</SKU>", "</sku>"),
        VALID_XML.replace("</Items>", "</Items><Extra><a></b></Extra>"),
        VALID_XML.replace("</Items>", "</Items><Extra>&nothing;</Extra>"),
    ]
    expected = dict.fromkeys(valid, "LOADED") | dict.fromkeys(invalid, "REJECTED")
    assert get_parse_statuses(XML, valid + invalid) == expected


def test_xml_external_entities_cannot_read_local_files(tmp_path):
    private_file = tmp_path / "private.txt"
    private_file.write_text("leaked")
    doctype = f'<!DOCTYPE SalesData [<!ENTITY file SYSTEM "{private_file.as_uri()}">]>'
    raw_df = raw(XML, doctype + VALID_XML.replace(">s<", ">&file;<"))
    assert rows(DocumentReader(XML).lines(raw_df)) == []


def test_json_must_be_exactly_one_object():
    valid = [VALID_JSON, " {} \n", '{"transactions": 5}', '{"a": 1, "a": 2}']
    invalid = [
        None,
        "",
        "null",
        "7",
        '"text"',
        "[]",
        f"[{VALID_JSON}]",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    invalid += [
        VALID_JSON[:-1],
        VALID_JSON * 2,
        f"{VALID_JSON},{VALID_JSON}",
        "{}]",
        '{"a": 1,}',
    ]
    invalid += ['{},{"#end":true}', '{},{"#end":"true"}]']
    expected = dict.fromkeys(valid, "LOADED") | dict.fromkeys(invalid, "REJECTED")
    assert get_parse_statuses(JSON, valid + invalid) == expected


def test_envelopes_contain_client_label_batch_time_and_transaction_count():
    batch_time = datetime(2025, 12, 1, 8)
    columns = ("client_label", "batch_time", "transaction_count")
    xml_df = raw(
        XML,
        '<SalesData client="A" generatedAt="2025-12-01T08:00:00Z"><Transaction/>'
        "<Old><Transaction/></Old><Transaction>text</Transaction></SalesData>",
        '<SalesData client="" CLIENT="Z" generatedAt="today"></SalesData>',
        "<cut",
    )
    json_df = raw(
        JSON,
        '{"client": "A", "batchTimestamp": "2025-12-01T08:00:00Z", "transactions": [null, 1]}',
        '{"batchTimestamp": 5, "transactions": {"id": 1}}',
        "{",
    )
    for feed, raw_df in [(XML, xml_df), (JSON, json_df)]:
        envelopes_df = DocumentReader(feed).envelopes(raw_df)
        assert rows(envelopes_df, *columns) == [("A", batch_time, 2), (None, None, 0)]


def test_misnamed_files_are_skipped():
    raw_df = table(XML.schema, ("ClientA_Transactions_4.txt", VALID_XML, LOADED_AT))
    assert rows(DocumentReader(XML).describe(raw_df), "status") == [("SKIPPED",)]
    assert rows(DocumentReader(XML).contents(raw_df)) == []


def test_xml_drift_counts_all_elements_in_well_formed_files():
    def iter_paths(node: ElementTree.Element, prefix: str = "") -> Iterator[str]:
        yield prefix + node.tag
        for child in node:
            yield from iter_paths(child, f"{prefix}{node.tag}/")

    rng = Random(11)
    texts = [
        text for text in (random_xml(rng) for _ in range(50)) if any(xml_lines(text))
    ]
    expected = Counter(
        path for text in texts for path in iter_paths(ElementTree.fromstring(text))
    )
    profile_df = profile_element_paths(raw(XML, *texts, None, "<Cut><Off>"), XML)
    assert_rows(profile_df.select("element_path", "occurrences"), expected.items())


def test_drift_streams_documents_to_python_instead_of_sending_arrow_batches():
    profile_df = profile_element_paths(raw(XML, "<a><b/><b/></a>", None), XML)
    assert rows(profile_df, "element_path", "occurrences") == [("a", 1), ("a/b", 2)]
    plan = get_final_plan(profile_df)
    assert "BatchEvalPython" in plan and "Arrow" not in plan


def test_json_drift_flags_undeclared_keys():
    text = '{"transactions": [{"id": 1, "tags": [[{"id": null}]]}, {"id": 2}], "\\ud800": 0}'
    profile_df = profile_element_paths(
        raw(JSON, text, text, '{"cut": ', '[{"a": 1}]', '{"a": NaN}', None), JSON
    )
    assert rows(
        profile_df, "element_path", "occurrences", "file_count", "is_known"
    ) == [
        ("?", 2, 2, False),
        ("transactions", 2, 2, True),
        ("transactions/id", 4, 2, True),
        ("transactions/tags", 2, 2, False),
        ("transactions/tags/id", 2, 2, False),
    ]
