"""Case- and accent-insensitive name comparison."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lower, regexp_replace

from fleetlens.functions.columns import ColumnLike
from fleetlens.session import register_pickle_by_value

register_pickle_by_value(__name__)


def _decompose(names: pa.Array) -> pa.Array:
    return pc.utf8_normalize(names, "NFD")


def fold_case_and_accents(name: ColumnLike) -> Column:
    """Normalize a name to NFD, strip its combining marks and convert it to lowercase.

    Spark has no Unicode normalization, so that step runs as a vectorized Arrow UDF. Spark's
    accent-insensitive collations are unsuitable because they also equate the German sharp s
    (U+00DF) with ``ss``.
    """
    decomposed = arrow_udf(_decompose, "string")(name)
    return lower(regexp_replace(decomposed, r"\p{M}", ""))
