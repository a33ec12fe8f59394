"""The library's tables, code lists and reports by name, for people who query in SQL."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from lendlake.plans import reports
from lendlake.sources import schema as S
from lendlake.sources.tables import Library

#: Code lists as relations: name, columns and entries.
CODE_LISTS: dict[str, tuple[str, dict[int, str]]] = {
    "item_types": ("item_type_id int, item_type string", S.ITEM_TYPES),
    "item_statuses": ("item_status_id int, item_status string", S.ITEM_STATUSES),
    "repayment_methods": ("repayment_method_id int, repayment_method string", S.REPAYMENT_METHODS),
}
VIEWS: dict[str, Callable[[Library], DataFrame]] = {
    "loan_history_details": reports.loan_history_details,
    "loans_by_date": reports.loans_by_date,
}


def register_catalogue(lib: Library) -> dict[str, str]:
    """Registers every name in the session and returns each one's kind, ``table`` or ``view``.

    After it SQL can join the six state tables, the code lists and the two report views, and call the
    functions ``open_loan_count(member_id)`` and ``available_item_count(item_type_id)``. Names
    live as long as the session; registering again, for another folder, replaces them.
    """
    reports.register_sql_functions(lib)
    for name in S.STATE_TABLES:
        lib[name].createOrReplaceTempView(name)
    for name, (columns, codes) in CODE_LISTS.items():
        lib.spark.createDataFrame(list(codes.items()), columns).createOrReplaceTempView(name)
    for name, report in VIEWS.items():
        report(lib).createOrReplaceTempView(name)
    return {**dict.fromkeys([*S.STATE_TABLES, *CODE_LISTS], "table"), **dict.fromkeys(VIEWS, "view")}


def library_sql_views(lib: Library) -> DataFrame:
    """Registers the catalogue and lists it: name, kind and the number of rows SQL finds there."""
    kinds = register_catalogue(lib)
    return lib.spark.sql(" UNION ALL ".join(
        f"SELECT '{name}' AS name, '{kind}' AS kind, count(*) AS rows FROM {name}" for name, kind in kinds.items()))
