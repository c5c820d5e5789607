"""Retail data model: schemas of the four source tables and the dimensions built from them."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from starhouse.functions.parsing import DATE, PRICE, QUANTITY, SERIAL, TEXT, Kind

OPEN_END_DATE = date(9999, 12, 31)
"""Sentinel expiry date for the current version of a dimension row."""

RUN_DATE = date(2026, 9, 19)
"""Business date for the named queries, fixed for reproducible results. Jobs take their own date."""

WALK_IN_CUSTOMER = "CU1"
"""Customer ID that point-of-sale systems use for anonymous shoppers."""

VALIDITY_TYPES = {
    "effective_date": "date",
    "expiry_date": "date",
    "is_current": "boolean",
}


def to_ddl(types: Mapping[str, str]) -> str:
    """Build a Spark DDL schema string from a mapping of column names to types."""
    return ", ".join(f"{name} {data_type}" for name, data_type in types.items())


@dataclass(frozen=True, eq=False)
class Entity:
    """A source table definition: its ordered columns and required ID columns, primary key first."""

    name: str
    columns: Mapping[str, Kind]
    ids: tuple[str, ...]

    @property
    def key(self) -> str:
        return self.ids[0]

    @property
    def attributes(self) -> list[str]:
        return [name for name in self.columns if name != self.key]

    @property
    def types(self) -> dict[str, str]:
        return {name: kind.data_type for name, kind in self.columns.items()}

    @property
    def source(self) -> str:
        """Name of the raw input table for this entity."""
        return f"raw_{self.name}"


@dataclass(frozen=True, eq=False)
class Dimension:
    """A star schema dimension built from a master data table.

    ``shown`` maps sales summary column names to the dimension columns that supply them.
    Setting ``tracked`` makes it an SCD Type 2 dimension: a change in any tracked column creates a new
    version, and the first version is effective from the date in the entity's ``starts_on`` column.
    """

    role: str
    entity: Entity
    shown: Mapping[str, str]
    tracked: tuple[str, ...] = ()
    starts_on: str | None = None

    @property
    def name(self) -> str:
        return f"dim_{self.role}"

    @property
    def key(self) -> str:
        return self.entity.key

    @property
    def surrogate(self) -> str:
        return f"{self.role}_sk"

    @property
    def attributes(self) -> list[str]:
        return [name for name in self.entity.attributes if name != self.starts_on]

    @property
    def untracked(self) -> list[str]:
        return [name for name in self.attributes if name not in self.tracked]

    @property
    def types(self) -> dict[str, str]:
        entity_types = {
            name: self.entity.types[name] for name in (self.key, *self.attributes)
        }
        return {
            self.surrogate: "bigint",
            **entity_types,
            **(VALIDITY_TYPES if self.tracked else {}),
        }

    @property
    def columns(self) -> list[str]:
        return list(self.types)


CUSTOMERS = Entity(
    "customers",
    {
        "customer_id": TEXT,
        "customer_name": TEXT,
        "email": TEXT,
        "city": TEXT,
        "state": TEXT,
        "signup_date": DATE,
    },
    ids=("customer_id",),
)
PRODUCTS = Entity(
    "products",
    {"product_id": TEXT, "product_name": TEXT, "category": TEXT, "price": PRICE},
    ids=("product_id",),
)
STORES = Entity(
    "stores",
    {"store_id": TEXT, "store_name": TEXT, "city": TEXT, "state": TEXT},
    ids=("store_id",),
)
SALES = Entity(
    "sales",
    {
        "sale_id": SERIAL,
        "sale_date": DATE,
        "customer_id": TEXT,
        "product_id": TEXT,
        "store_id": TEXT,
        "quantity": QUANTITY,
        "unit_price": PRICE,
    },
    ids=("sale_id", "customer_id", "product_id", "store_id"),
)
ENTITIES = (CUSTOMERS, PRODUCTS, STORES, SALES)

DIM_CUSTOMER = Dimension(
    "customer",
    CUSTOMERS,
    shown={
        "customer_id": "customer_id",
        "customer_name": "customer_name",
        "customer_city": "city",
        "customer_state": "state",
    },
    tracked=("city", "state"),
    starts_on="signup_date",
)
DIM_PRODUCT = Dimension(
    "product",
    PRODUCTS,
    shown={
        "product_id": "product_id",
        "product_name": "product_name",
        "category": "category",
    },
)
DIM_STORE = Dimension(
    "store",
    STORES,
    shown={
        "store_id": "store_id",
        "store_name": "store_name",
        "store_city": "city",
        "store_state": "state",
    },
)
DIMENSIONS = (DIM_CUSTOMER, DIM_PRODUCT, DIM_STORE)

FACT = "fact_sales"
FACT_TYPES = {
    "sale_id": "bigint",
    "sale_date": "date",
    **{dimension.surrogate: "bigint" for dimension in DIMENSIONS},
    "quantity": "bigint",
    "unit_price": "double",
    "sales_amount": "double",
}
GOLD_TYPES = {
    **{dimension.name: dimension.types for dimension in DIMENSIONS},
    FACT: FACT_TYPES,
}
