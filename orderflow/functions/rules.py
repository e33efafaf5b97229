"""Lifecycle and permission rules as column expressions built from ``config``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderflow import config


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _string_array(values) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def legal_moves(status: Column | str) -> Column:
    """Legal next statuses from ``status`` in lifecycle order; [] for final or unknown text."""
    s = _col(status)
    branches = None
    for name, moves in config.LEGAL_MOVES.items():
        cond = s == F.lit(name)
        branches = F.when(cond, _string_array(moves)) if branches is None else branches.when(cond, _string_array(moves))
    return F.coalesce(branches.otherwise(_string_array(())), _string_array(()))


def is_legal_move(from_status: Column | str, to_status: Column | str) -> Column:
    return F.coalesce(F.array_contains(legal_moves(from_status), _col(to_status)), F.lit(False))


def is_status(status: Column | str) -> Column:
    return F.coalesce(_col(status).isin(*config.STATUSES), F.lit(False))


def status_position(status: Column | str) -> Column:
    """1 to 5 in lifecycle order; null for unknown text."""
    pos = F.array_position(_string_array(config.STATUSES), _col(status))
    return F.when(pos > 0, pos.cast("int"))


def role_targets(role: Column | str) -> Column:
    """Statuses the role may set; [] for an unknown role."""
    r = _col(role)
    branches = None
    for name, targets in config.ROLE_TARGETS.items():
        cond = r == F.lit(name)
        branches = F.when(cond, _string_array(targets)) if branches is None else branches.when(cond, _string_array(targets))
    return F.coalesce(branches.otherwise(_string_array(())), _string_array(()))


def role_may_set(role: Column | str, status: Column | str) -> Column:
    return F.coalesce(F.array_contains(role_targets(role), _col(status)), F.lit(False))


def may_write_orders(role: Column | str) -> Column:
    return F.coalesce(_col(role).isin(*config.ORDER_WRITERS), F.lit(False))


def target_seconds(status: Column | str) -> Column:
    s = _col(status)
    branches = None
    for name, secs in config.TARGET_SECONDS.items():
        cond = s == F.lit(name)
        branches = F.when(cond, F.lit(secs)) if branches is None else branches.when(cond, F.lit(secs))
    return branches.otherwise(F.lit(0)).cast("int")
