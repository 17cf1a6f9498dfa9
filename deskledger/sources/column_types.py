"""Type inference and casting for columns read as strings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from deskledger.functions.numbers import lossless_type_mask, narrowest_type, parse_as


def infer_types(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Infer the narrowest lossless Spark type for each column in a single pass over all rows."""
    if not columns:
        return {}
    return dict(
        zip(
            columns,
            df.agg(
                *(
                    narrowest_type(lossless_type_mask(name)).alias(name)
                    for name in columns
                )
            ).first(),
        )
    )


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the string columns listed in `types`. Values that can't be parsed as the target type become null."""
    casts = {
        name: parse_as(name, types[name])
        for name in df.columns
        if types.get(name, "string") != "string"
    }
    return df.withColumns(casts) if casts else df
