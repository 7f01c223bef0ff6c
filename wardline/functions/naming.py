"""Column-name normalisation for raw extract headers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def snake_case(name: str) -> str:
    """Header to column name: strip, lower-case, space/-// to ``_``, drop ``(),``.

    Repeated underscores are kept (``A - B`` becomes ``a___b``).
    """
    out = name.strip().lower()
    for ch in (" ", "-", "/"):
        out = out.replace(ch, "_")
    for ch in ("(", ")", ","):
        out = out.replace(ch, "")
    return out


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`snake_case`; reject names that collide."""
    names = [snake_case(c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"normalised column names collide: {names}")
    return df.toDF(*names)
