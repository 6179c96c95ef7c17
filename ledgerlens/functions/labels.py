"""Display labels for dashboard values, computed as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One crore, the unit the amount labels are printed in.
CRORE = 1e7


def title_case(c: Column) -> Column:
    """Upper-case every letter that starts the text or follows a non-letter.

    All other letters become lower case, so 'peer-to-peer payments' gives
    'Peer-To-Peer Payments' (``initcap`` would only capitalise after spaces).
    The text is split after every non-letter and each piece is capitalised.
    """
    pieces = F.split(c, r"(?<=[^\p{L}])", -1)
    capitalised = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))
    )
    return F.when(c.isNotNull(), F.array_join(capitalised, ""))


def format_count(c: Column) -> Column:
    """Comma thousands separators and no decimals: 1234567 gives '1,234,567'."""
    return F.format_number(c, 0)


def format_crore(amount: Column) -> Column:
    """Amount in crores with two decimals and a ' Cr' suffix.

    Rounds the exact binary value half to even, as printf-style formatting
    does, so 1250000 gives '0.12 Cr' and 26750000 gives '2.67 Cr'.
    """
    scaled = amount.cast("double") / F.lit(CRORE)
    return F.concat(F.call_function("format_number", scaled, F.lit("0.00")), F.lit(" Cr"))
