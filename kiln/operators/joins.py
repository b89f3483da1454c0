"""Join helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BROADCAST_BYTES = 32 << 20
#: Rows looked at by the size check; more count as too many.
BROADCAST_ROWS = 1_000_000


def _width(name: str, kind: T.DataType) -> Column:
    """About how many bytes a value takes."""
    if isinstance(kind, (T.StringType, T.BinaryType)):
        size = F.octet_length(name)
    elif isinstance(kind, (T.ArrayType, T.MapType)):
        size = F.octet_length(F.to_json(F.struct(name))) if not isinstance(kind, T.ArrayType) or isinstance(kind.elementType, (T.StringType, T.ArrayType, T.StructType)) else F.size(name) * 8
    else:
        size = F.lit(16)
    return F.coalesce(size.cast("long"), F.lit(0)) + 16


def broadcast_if_small(df: DataFrame, byte_limit: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only when it takes at most about ``byte_limit`` bytes.

    The check stops at ``BROADCAST_ROWS`` rows, so it is cheap even on a large side; beyond either
    limit the side is returned unmarked and Spark chooses the join by itself.
    """
    widths = sum((_width(f"`{f.name}`", f.dataType) for f in df.schema), F.lit(0))
    n, size = df.limit(BROADCAST_ROWS + 1).agg(F.count(F.lit(1)), F.sum(widths)).first()
    return F.broadcast(df) if n <= BROADCAST_ROWS and (size or 0) <= byte_limit else df
