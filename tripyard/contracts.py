"""Declared columns of a table, checked before anything is written to it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T


class ContractViolation(ValueError):
    """The frame's columns differ from the declared contract; nothing was written."""


def require_contract(df: DataFrame, contract: T.StructType) -> None:
    """Raise ``ContractViolation`` unless ``df`` has exactly the contract's column names and types."""
    actual = [(f.name, f.dataType) for f in df.schema.fields]
    wanted = [(f.name, f.dataType) for f in contract.fields]
    if actual != wanted:
        names = dict(actual)
        missing = [n for n, _ in wanted if n not in names]
        extra = [n for n, _ in actual if n not in dict(wanted)]
        retyped = [n for n, t in wanted if n in names and names[n] != t]
        raise ContractViolation(
            f"columns do not match the contract: missing {missing}, unexpected {extra}, retyped {retyped}"
        )
