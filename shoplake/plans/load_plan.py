"""The warehouse load as one lazy plan per entity.

``WarehouseLoad`` wires the entity loads together in dependency order:
customers first (their key map resolves every other entity's customers),
then orders and the facts of known customers, then the product facts, the
product dimensions built from them, and finally product keys on the facts.
Each property is built on first use and reused, so a job that needs only
orders never reads the reviews. Nothing runs until an action.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import dimensions as D
from shoplake.operators import loads as LD
from shoplake.session import materialize
from shoplake.sources.landing import read_landing


class WarehouseLoad:
    """Load of one landing folder into a warehouse, as lazy DataFrames.

    ``existing`` maps warehouse table names to the tables before this load
    (absent for a first load into an empty warehouse). ``keys=False`` skips
    surrogate-key numbering (the key columns stay null) for jobs that never
    read them. ``join_opts`` tune hot-key handling of lookup joins.
    ``write_cleaned`` writes each landing table's cleaned rows once, for loads
    that also need rejects and counts: the landing tables are then read once.
    """

    def __init__(self, spark: SparkSession, landing_dir: str, *, keys: bool = True,
                 run_ts: dt.datetime | None = None, existing: dict[str, DataFrame] | None = None,
                 calendar: tuple[dt.date, dt.date] = D.DEFAULT_CALENDAR,
                 join_opts: dict | None = None, write_cleaned: bool = False):
        self.spark = spark
        self.landing_dir = landing_dir
        self.keys = keys
        self.run_ts = run_ts
        self.existing = existing or {}
        self.calendar = calendar
        self.join_opts = join_opts or {}
        self.stage = partial(materialize, purpose="cleaned") if write_cleaned else LD.computed_when_used
        #: Product facts that failed to load: products are built from the others.
        self.left_out: set[str] = set()
        self._landing: dict[str, DataFrame] = {}

    def landing(self, name: str) -> DataFrame:
        if name not in self._landing:
            self._landing[name] = read_landing(self.spark, self.landing_dir, name)
        return self._landing[name]

    # ----------------------------------------------------------------- customers and orders
    @cached_property
    def customers(self) -> LD.EntityLoad:
        return LD.load_customers(self.landing("customers_master"), self.existing.get("customers"),
                                 self.run_ts, self.keys, self.stage)

    @property
    def customer_keys(self) -> DataFrame:
        """customer_id → customer_pk of every customer in the table after this load."""
        return self.customers.table.select("customer_id", "customer_pk")

    @cached_property
    def _orders(self) -> tuple[LD.EntityLoad, DataFrame]:
        earlier = self.customers.table if "customers" in self.existing else None
        return LD.load_orders(self.landing("payment_transactions"), self.customers.chosen,
                              self.existing.get("orders"), self.run_ts, self.keys,
                              customers_table=earlier, stage=self.stage, **self.join_opts)

    @property
    def orders(self) -> LD.EntityLoad:
        return self._orders[0]

    @property
    def quarantine(self) -> DataFrame:
        """Every payment record that did not become an order, with its reason."""
        return self._orders[1]

    # ----------------------------------------------------------------- facts of customers
    @cached_property
    def reviews_unkeyed(self) -> LD.EntityLoad:
        return LD.load_reviews(self.landing("customer_reviews"), self.customer_keys,
                               self.existing.get("reviews"), self.run_ts, self.keys,
                               stage=self.stage, **self.join_opts)

    @cached_property
    def tickets(self) -> LD.EntityLoad:
        return LD.load_support_tickets(self.landing("support_tickets"), self.customer_keys,
                                       self.existing.get("support_tickets"), self.keys,
                                       stage=self.stage, **self.join_opts)

    @cached_property
    def sends(self) -> LD.EntityLoad:
        return LD.load_marketing_sends(self.landing("email_sends"), self.customer_keys,
                                       self.existing.get("marketing_sends"), self.keys,
                                       stage=self.stage, **self.join_opts)

    @cached_property
    def campaigns(self) -> LD.EntityLoad:
        return LD.load_campaigns(self.landing("marketing_campaigns"),
                                 self.existing.get("campaigns"), self.keys, self.stage)

    # ----------------------------------------------------------------- product facts
    @cached_property
    def prices_unkeyed(self) -> LD.EntityLoad:
        return LD.load_competitor_prices(self.landing("competitor_pricing"),
                                         self.existing.get("competitor_pricing"), self.keys, self.stage)

    @cached_property
    def inventory_unkeyed(self) -> LD.EntityLoad:
        return LD.load_inventory(self.landing("inventory_adjustments"),
                                 self.existing.get("inventory_adjustments"), self.keys, self.stage)

    @property
    def product_facts(self) -> dict[str, DataFrame]:
        """The product facts as tables after this load (product keys not yet attached)."""
        return {name: self.entity(name, keyed=False).table
                for name in ("reviews", "competitor_pricing", "inventory_adjustments")
                if name not in self.left_out}

    @cached_property
    def products(self) -> DataFrame:
        return D.build_products(self.product_facts, self.existing.get("products"), self.run_ts)

    @cached_property
    def dim_products(self) -> DataFrame:
        return D.build_dim_products(self.product_facts, self.existing.get("dim_products"),
                                    self.run_ts, self.keys)

    def _keyed(self, load: LD.EntityLoad) -> LD.EntityLoad:
        table = D.attach_product_keys(load.table, self.dim_products, **self.join_opts)
        new = D.attach_product_keys(load.new, self.dim_products, **self.join_opts)
        return LD.EntityLoad(load.entity, table, new, load.chosen, load.rejects,
                             load.superseded, load.records)

    @cached_property
    def reviews(self) -> LD.EntityLoad:
        return self._keyed(self.reviews_unkeyed)

    @cached_property
    def prices(self) -> LD.EntityLoad:
        return self._keyed(self.prices_unkeyed)

    @cached_property
    def inventory(self) -> LD.EntityLoad:
        return self._keyed(self.inventory_unkeyed)

    @cached_property
    def dim_date(self) -> DataFrame:
        return D.build_dim_date(self.spark, *self.calendar)

    # ----------------------------------------------------------------- all entities
    def replace(self, name: str, value) -> None:
        """Swap a built step for an equivalent one, e.g. a written table read back."""
        self.__dict__[name] = value

    def entity(self, name: str, keyed: bool = True) -> LD.EntityLoad:
        """An entity's load; ``keyed=False`` skips product keys (same rows and counts)."""
        return {
            "customers": lambda: self.customers, "orders": lambda: self.orders,
            "reviews": lambda: self.reviews if keyed else self.reviews_unkeyed,
            "competitor_pricing": lambda: self.prices if keyed else self.prices_unkeyed,
            "support_tickets": lambda: self.tickets, "marketing_sends": lambda: self.sends,
            "campaigns": lambda: self.campaigns,
            "inventory_adjustments": lambda: self.inventory if keyed else self.inventory_unkeyed,
        }[name]()

    def table(self, name: str) -> DataFrame:
        """A warehouse table after this load."""
        if name == "products":
            return self.products
        if name == "dim_products":
            return self.dim_products
        if name == "dim_date":
            return self.dim_date
        return self.entity(name).table
