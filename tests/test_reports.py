"""Desk reports against their plain-SQL statements, on two sample scales."""

import pytest

from lendlake import jobs
from lendlake.plans import reports
from lendlake.sources import schema as S
from lendlake.sources.tables import Library
from oracle import assert_same

CASES = [
    ("search_catalog", reports.SEARCH_CATALOG_SQL, "year_of_publication"),
    ("loans_due_soon", reports.LOANS_DUE_SOON_SQL, None),
    ("overdue_loans", reports.OVERDUE_LOANS_SQL, "date_taken_out"),
    ("loan_history_details", reports.LOAN_HISTORY_DETAILS_SQL, None),
    ("loan_history_all_loans", reports.LOAN_HISTORY_ALL_LOANS_SQL, None),
    ("member_loan_history", reports.MEMBER_LOAN_HISTORY_SQL, "date_taken_out"),
    ("count_loans_on", reports.COUNT_LOANS_ON_SQL, None),
    ("loans_by_date", reports.LOANS_BY_DATE_SQL, None),
    ("open_loan_counts", reports.OPEN_LOAN_COUNTS_SQL, None),
    ("available_copy_counts", reports.AVAILABLE_COPY_COUNTS_SQL, None),
    ("archived_member_lookup", reports.ARCHIVED_MEMBER_LOOKUP_SQL, None),
    ("loans_per_day_range", reports.LOANS_PER_DAY_RANGE_SQL, None),
    ("copies_due_back_by_day", reports.COPIES_DUE_BACK_BY_DAY_SQL, None),
]


@pytest.mark.parametrize("name,sql,order", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_report_matches_sql(spark, request, scale, name, sql, order):
    folder = request.getfixturevalue(scale)
    assert_same(getattr(jobs, name)(spark, folder), sql, folder, ordered_by=order)


def test_count_loans_on_empty_day_is_zero(spark, small):
    out = reports.count_loans_on(Library.open(spark, small), "1800-01-01").collect()
    assert [tuple(r) for r in out] == [(0,)]


def test_lookups_for_unknown_keys_give_zero(spark, small):
    lib = Library.open(spark, small)
    assert [tuple(r) for r in reports.open_loan_counts(lib, [-5, -5]).collect()] == [(-5, 0)]
    got = {tuple(r) for r in reports.available_copy_counts(lib, [99, 1]).collect()}
    assert (99, 0) in got and len(got) == 2


def test_sql_functions(spark, small):
    lib = Library.open(spark, small)
    reports.register_sql_functions(lib)
    n = spark.sql("SELECT open_loan_count(7) AS n, available_item_count(99) AS z").collect()[0]
    expected = [r for r in reports.open_loan_counts(lib, [7]).collect()][0]["open_loans"]
    assert n["n"] == expected and n["z"] == 0
    assert spark.sql("SELECT sum(total_loans) FROM daily_loan_totals").first()[0] == lib.loans.count()
    assert spark.table("loan_history").count() == reports.loan_history_details(lib).count()


def test_search_wildcards(spark):
    from lendlake.functions.columns import like_pattern_regex
    import re
    def m(term, text):
        return re.search(like_pattern_regex(term.lower()).replace("(?s)", ""), text.lower(), re.S) is not None
    assert m("c_pper", "Copper Roofs") and not m("c_pper", "Cpper")
    assert m("[kl]etter", "Letters") and not m("[kl]etter", "Better")
    assert m("[a-c]at", "the bat") and not m("[^a-c]at", "the bat")
    assert m("a\\b", "xa\\by") and not m("a\\b", "ab")
    assert m("50%", "50 percent") and m("100.0", "100.0") and not m("100.0", "10000")


def test_search_terms_on_made_up_titles(spark):
    # Made-up catalogue rows for the test.
    rows = [(1, "Tidal Almanac", 2015), (2, "Copper Roofs", 2008), (3, "Letters of the Quay", 2019),
            (4, "Tide of Glass", 2012), (5, "Roofs of Slate", 2021), (9, "a\\b", 2000), (10, None, 2001),
            (11, "\u039f\u0394\u039f\u03a3", 1950)]
    copies = spark.createDataFrame(rows, "item_id long, item_title string, year_of_publication int")
    lib = Library(spark, None, {"copies": copies})

    def ids(term):
        return [r["item_id"] for r in reports.search_catalog(lib, term).collect()]

    assert ids("OF") == [5, 3, 4, 2]
    assert sorted(ids("t_d")) == [1, 4]
    assert ids("[kl]etters") == [3]
    assert ids("\u039f\u0394\u039f\u03a3") == [11]
    assert len(ids("")) == 7 and ids(None) == []
    assert ids("a\\b") == [9]
    years = [r["year_of_publication"] for r in reports.search_catalog(lib, "").collect()]
    assert years == sorted(years, reverse=True)


def test_moments_do_not_depend_on_the_session_time_zone(spark, small):
    lib, seen = Library.open(spark, small), []
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            seen.append(sorted(map(tuple, reports.overdue_loans(lib, "2025-01-01T00:30").collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert seen[0] == seen[1]


def test_all_loans_join_the_wide_catalogue_last(spark):
    """Joined earlier, titles and authors would be shuffled again with every loan."""
    lib = Library(spark, None, {name: spark.createDataFrame([], schema) for name, schema in S.STATE_TABLES.items()})
    plan = reports.loan_history_all_loans(lib)._jdf.queryExecution().analyzed().toString()
    joins = [line for line in plan.splitlines() if "Join " in line]
    assert len(joins) == 3 and "item_id" in joins[0]
