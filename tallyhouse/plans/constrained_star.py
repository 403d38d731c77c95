"""Star schema with enforced constraints, for consumers that cannot tolerate invalid rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType

from tallyhouse.functions.parsing import AMOUNT_TYPE, PRICE_TYPE
from tallyhouse.operators.union import union_by_name
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.quality.table_contract import Field, ForeignKey, TableContract
from tallyhouse.runtime import run_in_parallel, scratch_scope


def _id(name: str) -> Field:
    return Field(name, max_length=50, not_null=True)


_IS_ACTIVE_FIELD = Field("is_active", BooleanType(), default="true")
_SOURCE_FILE_FIELD = Field("source_file", max_length=200)
_CUSTOMER_FOREIGN_KEY = ForeignKey(["customer_key"], "constrained_customers")

# Table contract for each model's constrained copy. The first field is the natural key.
CONTRACTS = {
    "dim_customer": TableContract(
        table="constrained_customers",
        fields=(
            _id("customer_id"),
            Field("first_name", max_length=100),
            Field("last_name", max_length=100),
            Field("full_name", max_length=200),
            Field("email", max_length=200),
            Field("signup_source", max_length=100),
            _IS_ACTIVE_FIELD,
        ),
        unique=("client_key", "customer_id"),
    ),
    "dim_product": TableContract(
        table="constrained_products",
        fields=(
            _id("sku"),
            Field("product_name", max_length=200),
            Field("category", max_length=100),
            Field("unit_price", PRICE_TYPE),
            Field("currency", max_length=10, default="USD"),
            _IS_ACTIVE_FIELD,
        ),
        unique=("client_key", "sku"),
    ),
    "fact_order_summary": TableContract(
        table="constrained_orders",
        fields=(
            _id("order_id"),
            Field("total_amount", AMOUNT_TYPE),
            Field("payment_amount", AMOUNT_TYPE),
            _SOURCE_FILE_FIELD,
        ),
        foreign_keys=(_CUSTOMER_FOREIGN_KEY,),
    ),
    "fact_lines_flagged": TableContract(
        table="constrained_lines",
        fields=(
            _id("transaction_id"),
            _id("order_id"),
            Field("line_total", AMOUNT_TYPE),
            Field("payment_amount", AMOUNT_TYPE),
            _SOURCE_FILE_FIELD,
        ),
        foreign_keys=(
            _CUSTOMER_FOREIGN_KEY,
            ForeignKey(["product_key"], "constrained_products"),
            ForeignKey(["client_key", "order_id"], "constrained_orders"),
        ),
    ),
}

_LOAD_ORDER = (
    ("dim_customer", "dim_product"),
    ("fact_order_summary",),
    ("fact_lines_flagged",),
)


@scratch_scope()
def load_star(warehouse: Warehouse) -> DataFrame:
    """Publish the constrained and quarantine tables atomically and return the violations.

    Enforces referential integrity: no accepted row references a missing or rejected row. Dimension
    rows are deduplicated by natural key, keeping the lowest surrogate key.
    """
    warehouse = warehouse.reusing(*_LOAD_ORDER[0]).reusing("fact_lines_flagged")
    with warehouse.store.draft() as (draft, _):

        def load_model(model: str) -> None:
            df = warehouse.table(model)
            if "client_key" not in df.columns:
                df = df.select("*", warehouse.clients.key())
            CONTRACTS[model].load(df, df.columns[:1], draft, clean_text=False)

        for models in _LOAD_ORDER:
            run_in_parallel(load_model, models)
    return union_by_name(
        warehouse.store.read(contract.quarantine_table).select(
            lit(model).alias("model"),
            "client_key",
            col(contract.fields[0].name).alias("natural_key"),
            "violation",
        )
        for model, contract in CONTRACTS.items()
    )
