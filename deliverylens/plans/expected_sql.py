"""Expected-result SQL of the queries, for checking them with an independent engine.

Each ``sql/<query>.sql`` file states in DuckDB SQL what the query of that
name returns, over views named ``user_actions``, ``courier_actions``,
``delivery_orders`` and ``products``.  Rounded figures are computed in
integer hundredths, halves away from zero, so the SQL engine's decimal
division cannot round them differently.
"""

from __future__ import annotations

from importlib import resources


def load_expected_sql() -> dict[str, str]:
    """Query name to its expected-result SQL text."""
    folder = resources.files("deliverylens.plans") / "sql"
    return {f.name[:-4]: f.read_text(encoding="utf-8") for f in folder.iterdir() if f.name.endswith(".sql")}
