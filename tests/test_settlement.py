from collections import Counter
from decimal import Decimal
import random

from keyedjobs.operators.accounts import settle


def test_credits_pay_the_oldest_charges(spark):
    """Made-up ledgers, settled here cent by cent."""
    chance = random.Random(5)
    entries = [(n, 1 if n % 3 else n % 7, n, Decimal(chance.randint(-9, 9)) / 100) for n in range(300)]
    entries += [(1000, 50, 1, Decimal("-0.05")), (1001, 50, 2, Decimal("0.03")), (1002, 51, 1, Decimal("0.04"))]
    cents = {}
    for line_id, account, _, amount in entries:
        side = cents.setdefault(account, ([], []))[amount < 0]
        side += [line_id] * int(abs(amount) * 100)
    paid, unpaid = Counter(), Counter()
    for account, (charges, credits) in cents.items():
        paid.update((charge, credit, account) for charge, credit in zip(charges, credits))
        unpaid.update((charge, account) for charge in charges[len(credits) :])
    payments, open_charges = settle(spark.createDataFrame(entries, "line_id bigint, account_id bigint, entry_no bigint, amount decimal(18,2)"))
    assert {tuple(row[:3]): int(row.paid * 100) for row in payments.collect()} == paid
    assert {tuple(row[:2]): int(row.unpaid * 100) for row in open_charges.collect()} == unpaid
