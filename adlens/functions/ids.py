"""Device identifiers of an ad event."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.functions.text import not_blank
from adlens.schema import ID_COLUMNS


def is_identified() -> Column:
    """True when at least one of the fifteen identifier columns is not blank."""
    test = None
    for name, _ in ID_COLUMNS:
        t = not_blank(name)
        test = t if test is None else (test | t)
    return test


def primary_id() -> Column:
    """First non-blank identifier in priority order, as stored (no prefix, no trim)."""
    return F.coalesce(*[F.when(not_blank(name), F.col(name)) for name, _ in ID_COLUMNS])


def id_list() -> Column:
    """Every non-blank identifier in priority order, written 'PREFIX: value'."""
    return F.array_compact(
        F.array(
            *[
                F.when(not_blank(name), F.concat(F.lit(prefix + ": "), F.col(name)))
                for name, prefix in ID_COLUMNS
            ]
        )
    )


def id_columns() -> list[str]:
    return [name for name, _ in ID_COLUMNS]
