"""Test cross-client product matching and category suggestions using synthetic product names."""

from tallyhouse.models.categories import with_suggested_category
from tallyhouse.models.product_master import build_master_dimension, build_master_map
from tests.support import column, rows, table, values

CATALOGUE_SCHEMA = "product_name string, category string"


def test_products_are_linked_only_through_cross_client_matches():
    products = table(
        "client_id string, sku string, product_name string",
        ("A", "1", "Garden Hose 10"),
        ("C", "1", "garden-hose 1022"),
        ("A", "2", "Garden Hose 102233"),
        ("A", "3", "Copper Kettle"),
        ("A", "4", "Copper Kettle"),
        ("A", "5", "Tin Mug"),
        ("C", "5", "Tin Mug"),
        ("C", "6", None),
        ("C", "", "Copper Kettle"),
    )
    master_map = build_master_map(products, ["A", "C"])
    linked = rows(
        master_map.where("member_count > 1"), "client_id", "sku", "master_name"
    )
    assert linked == [(*member, "Garden Hose 10") for member in ["A1", "A2", "C1"]]
    assert values(build_master_dimension(master_map), "member_count") == [
        1,
        1,
        1,
        1,
        1,
        3,
    ]


def test_suggestions_use_distinctive_tokens_and_fall_back_to_most_common_category():
    catalogue = table(
        CATALOGUE_SCHEMA,
        ("Large Tent", "Camping"),
        ("Large Pan", "Kitchen"),
        ("Large Pot", "Kitchen"),
        ("Large Rake", "Garden"),
        ("Tent", " "),
        (None, "Camping"),
    )
    products = column(
        "product_name string", "LARGE blue TENT", "large rake", "Kazoo", "!!"
    )
    assert rows(with_suggested_category(products, catalogue)) == [
        ("!!", "Kitchen"),
        ("Kazoo", "Kitchen"),
        ("LARGE blue TENT", "Camping"),
        ("large rake", "Garden"),
    ]


def test_suggestion_is_null_without_training_data():
    products = column("product_name string", "Tent")
    assert rows(with_suggested_category(products, table(CATALOGUE_SCHEMA))) == [
        ("Tent", None)
    ]
