"""Example user-defined table function (UDTF) that releases a partner's orders against its credit limit."""

from collections.abc import Iterator

import pyarrow as pa

DECISION_SCHEMA = "order_no string, partner_id bigint, amount decimal(18,2), decision string, credit_left decimal(28,2)"


class ReleaseOrders:
    """Release each order that the remaining credit covers.

    Held orders consume no credit, so later, smaller orders may still be released.
    """

    def __init__(self):
        self.credit = None

    def eval(self, orders: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        if self.credit is None:
            self.credit = orders["credit_limit"][0].as_py()
        decisions, balances = [], []
        for amount in orders["amount"].to_pylist():
            is_covered = (amount or 0) <= self.credit
            self.credit -= (amount or 0) if is_covered else 0
            decisions.append("released" if is_covered else "held")
            balances.append(self.credit)
        batch = orders.select(["order_no", "partner_id", "amount"]).append_column(
            "decision", pa.array(decisions)
        )
        yield batch.append_column(
            "credit_left", pa.array(balances, pa.decimal128(28, 2))
        )
