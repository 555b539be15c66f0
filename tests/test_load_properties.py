"""Property-based tests comparing successive loads with a row-by-row reference model. Customers are synthetic."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.sales import make_delivery, sale
from tests.support import rows
from tillstar import Warehouse, run_load, stage_sales
from tillstar.schemas import FACTS, STAGING

DATE_KEYS = {"2024-01-15": 20240115, "2/29/2024": 20240229, "2/30/2024": None}

sales = st.builds(
    sale,
    name=st.sampled_from(["Ana", "ana", None, None]),
    email=st.sampled_from(
        ["a@example.com", "b@example.com", "c@example.com", "", None]
    ),
    product=st.sampled_from(["Pen", "Pen ", "Ink", None]),
    category=st.sampled_from(["Office", None]),
    day=st.sampled_from(list(DATE_KEYS)),
)


class ReferenceModel:
    """Row-by-row Python implementation of the load rules."""

    def __init__(self):
        self.staged = []
        self.customers = []
        self.products = []
        self.facts = {}

    def load(self, batch):
        self.staged += batch
        pending = {
            key: row
            for key, row in enumerate(self.staged, start=1)
            if key not in self.facts
        }
        for row in pending.values():
            for members, member in (
                (self.customers, row[0:2]),
                (self.products, row[2:4]),
            ):
                if member[0] is not None and member not in members:
                    members.append(member)
        for key, (_, email, product, _, day, *_) in pending.items():
            foreign_keys = (
                self.first(self.customers, 1, email),
                self.first(self.products, 0, product),
                DATE_KEYS[day],
            )
            if None not in foreign_keys:
                self.facts[key] = foreign_keys
        return len(pending.keys() & self.facts), len(pending.keys() - self.facts)

    @staticmethod
    def first(members, field_index, value):
        matches = (
            key
            for key, member in enumerate(members, start=1)
            if member[field_index] == value
        )
        return None if value is None else next(matches, None)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    deliveries=st.lists(
        st.lists(sales, min_size=4, max_size=12), min_size=2, max_size=3
    )
)
def test_loads_match_reference_model(spark, tmp_path_factory, deliveries):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("model"))).initialise()
    model = ReferenceModel()
    for batch in deliveries:
        stage_sales(warehouse, make_delivery(spark, batch))
        result = run_load(warehouse)
        assert (result.records_processed, result.errors_count) == model.load(batch)

    facts = rows(
        warehouse.state().with_lineage(FACTS),
        "staging_id",
        "customer_id",
        "product_id",
        "date_key",
    )
    assert facts == sorted(
        (key, *foreign_keys) for key, foreign_keys in model.facts.items()
    )
    expected_flags = [
        (key, key in model.facts) for key in range(1, len(model.staged) + 1)
    ]
    assert rows(warehouse.read(STAGING), "id", "processed") == expected_flags
