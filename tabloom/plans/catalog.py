"""The marketplace datasets: keys, date columns, dependency levels and daily sizes.

Specs are plain values.  Operators never name a dataset; plans look specs up here.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from tabloom.operators.keys import Dependency


@dataclass(frozen=True)
class ParentLink:
    """A foreign key of a dataset filled from a parent dataset's key pool."""

    parent: str
    dependency: Dependency


@dataclass(frozen=True)
class DatasetSpec:
    name: str
    keys: tuple[str, ...]
    date_column: str | None
    level: int
    daily_rows: int
    parents: tuple[ParentLink, ...] = field(default_factory=tuple)
    batch_column: str = "batch_date"
    # 'profile': columns drawn from the dataset's own profile; 'postal_region': postal
    # codes drawn from the parent pool and placed in their region (geolocation).
    generator: str = "profile"

    @property
    def dated(self) -> bool:
        return self.date_column is not None


ORDER_TS = "order_purchase_timestamp"


def _link(parent: str, fk: str, pk: str, strategy: str, order_by: str | None = None) -> ParentLink:
    return ParentLink(parent, Dependency(fk, pk, strategy, order_by))


# Daily targets: order tables follow the daily mix of 250k orders, 500k lines, 250k
# payments and 200k reviews; the other datasets follow their configured daily sizes.
MARKETPLACE: dict[str, DatasetSpec] = {
    s.name: s
    for s in [
        DatasetSpec("products", ("product_id",), None, 0, 10_000),
        DatasetSpec("sellers", ("seller_id",), None, 0, 3_000),
        DatasetSpec("customers", ("customer_id", "customer_unique_id"), None, 0, 52_000),
        DatasetSpec(
            "geolocation", ("geolocation_zip_code_prefix",), None, 1, 5_000,
            (_link("customers", "geolocation_zip_code_prefix", "customer_zip_code_prefix", "random"),),
            generator="postal_region",
        ),
        DatasetSpec(
            "shop_orders", ("order_id",), ORDER_TS, 1, 250_000,
            (_link("customers", "customer_id", "customer_id", "random"),),
        ),
        DatasetSpec(
            "order_items", ("order_id", "order_item_id"), "shipping_limit_date", 2, 500_000,
            (
                _link("shop_orders", "order_id", "order_id", "recent", ORDER_TS),
                _link("products", "product_id", "product_id", "random"),
                _link("sellers", "seller_id", "seller_id", "random"),
            ),
        ),
        DatasetSpec(
            "order_payments", ("order_id", "payment_sequential"), None, 2, 250_000,
            (_link("shop_orders", "order_id", "order_id", "recent", ORDER_TS),),
        ),
        DatasetSpec(
            "order_reviews", ("review_id", "order_id"), None, 2, 200_000,
            (_link("shop_orders", "order_id", "order_id", "recent", ORDER_TS),),
        ),
    ]
}

DATASETS = tuple(MARKETPLACE)
ORDER_TABLES = ("shop_orders", "order_items", "order_payments", "order_reviews")

# Backfill sizes per order: 1 order, 2 lines, 1 payment, 0.8 reviews.
BACKFILL_RATIOS = {"shop_orders": 1.0, "order_items": 2.0, "order_payments": 1.0, "order_reviews": 0.8}


def by_level(names) -> list[str]:
    """Dataset names with parents first."""
    return sorted(names, key=lambda n: (MARKETPLACE[n].level, list(MARKETPLACE).index(n)))


def specs_for_names(names) -> list[DatasetSpec]:
    return [MARKETPLACE[n] for n in names]
