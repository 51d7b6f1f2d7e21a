"""Binary encoding of string IDs to reduce shuffle size, as shuffle codecs compress hex poorly.

The encoding is lossless for any string and preserves equality. Packed IDs can be joined, grouped
and counted, but they do not preserve sort order.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HEX, _TEXT = "X'00'", "X'01'"


def pack_ids(df: DataFrame, id_cols: Collection[str]) -> DataFrame:
    """Encode any `id_cols` present in `df` as binary, roughly halving lowercase hex IDs in size."""

    def pack_expr(name: str) -> str:
        is_hex = f"octet_length({name}) % 2 = 0 AND {name} NOT RLIKE '[^0-9a-f]'"
        return f"if({is_hex}, concat({_HEX}, unhex({name})), concat({_TEXT}, binary({name})))"

    return df.withColumns(
        {name: F.expr(pack_expr(name)) for name in df.columns if name in id_cols}
    )


def unpack_ids(df: DataFrame, id_cols: Collection[str]) -> DataFrame:
    """Decode columns encoded by `pack_ids` back to strings."""

    def unpack_expr(name: str) -> str:
        payload = f"substring({name}, 2)"
        return f"if(substring({name}, 1, 1) = {_HEX}, lower(hex({payload})), string({payload}))"

    return df.withColumns(
        {name: F.expr(unpack_expr(name)) for name in df.columns if name in id_cols}
    )
