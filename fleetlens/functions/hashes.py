"""Query and plan hash conversions.

Events record a 64-bit hash as an unsigned decimal; the plan cache stores the same bits as a signed
integer and displays them in hexadecimal.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, lpad, when

from fleetlens.functions.columns import ColumnLike, as_column, bind_once
from fleetlens.functions.text import regexp_extract_or_null


def signed_hash(unsigned_text: ColumnLike) -> Column:
    """Reinterpret an unsigned decimal string as a signed bigint; null unless in 0 to 2^64 - 1."""
    signed_limit = Decimal(2**63)
    modulus = Decimal(2**64)

    def to_signed(number: Column) -> Column:
        return (
            when(number < signed_limit, number)
            .when(number < modulus, number - modulus)
            .cast("bigint")
        )

    return bind_once(
        regexp_extract_or_null(unsigned_text, r"\A0*([0-9]{1,20})\z").cast(
            "decimal(20,0)"
        ),
        to_signed,
    )


def hash_to_hex(signed_hash: ColumnLike) -> Column:
    """Format a hash as ``0x`` followed by 16 uppercase hexadecimal digits."""
    return concat(lit("0x"), lpad(F.hex(signed_hash), 16, "0"))


def clear_sign_bit(signed_hash: ColumnLike) -> Column:
    """Keep the low 63 bits, which match between events and the plan cache in all server versions."""
    return as_column(signed_hash).bitwiseAND(2**63 - 1)
