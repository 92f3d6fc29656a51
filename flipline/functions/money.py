"""Money arithmetic: decimals of two places, rounded half-even."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(12,2)"

#: Multiplier over the lowest merchant-fulfilled offer so that our price still
#: wins the buy box, and the one used when there is no buy box.  They are kept
#: apart because they are tuned separately.
BUY_BOX_MULT = Decimal("1.15")
NO_BUY_BOX_MULT = Decimal("1.15")

#: Fee estimate value that marks a failed estimate.
FAILED_FEE = Decimal("-1.00")


def money(col: Column) -> Column:
    """Round half-even to cents and type as money."""
    return F.bround(col, 2).cast(MONEY)


def present(col: Column) -> Column:
    """A price that counts: zero and null are both missing."""
    return F.when(col != 0, col)


def my_price(comp: Column, fba: Column, merch: Column,
             buy_box_mult: Decimal = BUY_BOX_MULT,
             no_buy_box_mult: Decimal = NO_BUY_BOX_MULT) -> Column:
    """Selling price from buy box ``comp``, lowest FBA ``fba`` and lowest merchant ``merch``.

    With an FBA price and no merchant price the FBA price is taken as it is,
    even under a lower buy box; otherwise the least of the present values,
    with the merchant price marked up.  Null when nothing is present.
    """
    c, f, m = present(comp), present(fba), present(merch)
    mult = F.when(c.isNotNull(), F.lit(buy_box_mult)).otherwise(F.lit(no_buy_box_mult))
    marked = m * mult
    # least() skips nulls, which is exactly "least of the present values".
    chosen = F.when(f.isNotNull() & m.isNull(), f).otherwise(F.least(c, f, marked))
    return money(chosen)


def net_profit(price: Column, cost: Column, fees: Column) -> Column:
    """``price - cost - fees``; null on a failed fee estimate or a missing term."""
    return F.when(fees != F.lit(FAILED_FEE), (price - cost - fees).cast(MONEY))
