"""Helpers that write DuckDB SQL for the reference queries that sit beside
the jobs. They state, in SQL over the same tables, what a job returns."""

from __future__ import annotations

from landfall.functions.cells import EDGE_WHITESPACE


def trim_edges(expr: str) -> str:
    """DuckDB expression trimming the same edge whitespace as ``edge_trim``."""
    chars = "".join(f"chr({ord(c)})" if i == 0 else f" || chr({ord(c)})" for i, c in enumerate(EDGE_WHITESPACE))
    return f"trim({expr}, {chars})"


def null_if_blank(expr: str) -> str:
    return f"nullif({trim_edges(expr)}, '')"


def int_value(expr: str) -> str:
    """Signed decimal int32 text -> INTEGER, else null (no trimming)."""
    return (f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') "
            f"THEN TRY_CAST({expr} AS INTEGER) END")


def long_value(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') "
            f"THEN TRY_CAST({expr} AS BIGINT) END")


DOUBLE_PATTERN = r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?)"


def double_value(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, '{DOUBLE_PATTERN}') "
            f"THEN CAST(regexp_replace({expr}, '[dDfF]$', '') AS DOUBLE) END")


DATE_PATTERN = r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})"


def epoch_millis(expr: str) -> str:
    """M/d/yyyy H:mm text -> UTC epoch milliseconds with month-end clamping."""
    def part(i):
        return f"CAST(regexp_extract({expr}, '{DATE_PATTERN}', {i}) AS BIGINT)"

    first = f"make_date(CAST({part(3)} AS INTEGER), CAST({part(1)} AS INTEGER), 1)"
    return (f"CASE WHEN {expr} IS NOT NULL THEN "
            f"(date_diff('day', DATE '1970-01-01', {first}) "
            f"+ least({part(2)}, day(last_day({first}))) - 1) * 86400000 "
            f"+ {part(4)} * 3600000 + {part(5)} * 60000 END")


def keyed(table: str = "invoice_cells") -> str:
    return (f"SELECT * FROM {table} WHERE {null_if_blank('InvoiceNo')} IS NOT NULL "
            f"AND {null_if_blank('StockCode')} IS NOT NULL")
