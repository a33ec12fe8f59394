"""Names registered for SQL users."""

from lendlake.plans import reports
from lendlake.plans.sql_catalogue import library_sql_views
from lendlake.sources.tables import Library


def test_all_names_can_be_queried_and_joined(spark, small):
    lib = Library.open(spark, small)
    listed = {r["name"]: (r["kind"], r["rows"]) for r in library_sql_views(lib).collect()}
    assert len(listed) == 11 and [k for k, _ in listed.values()].count("view") == 2
    assert listed["item_types"] == ("table", 4) and listed["repayment_methods"] == ("table", 2)
    assert listed["loans"][1] == lib.loans.count()
    assert listed["loan_history_details"][1] == reports.loan_history_details(lib).count()
    assert spark.sql("SELECT sum(total_loans) FROM loans_by_date").first()[0] == listed["loans"][1]
    joined = spark.sql("""
        SELECT count(*) FROM loans JOIN copies USING (item_id) JOIN item_types USING (item_type_id)
        JOIN item_statuses USING (item_status_id) JOIN members USING (member_id)
        LEFT JOIN overdue_fines f USING (loan_id) LEFT JOIN repayments r ON r.overdue_fine_id = f.overdue_fine_id
        LEFT JOIN repayment_methods USING (repayment_method_id) LEFT JOIN archived_members a ON a.member_id = loans.member_id
        LEFT JOIN loans_by_date ON loan_date = date_taken_out""").first()[0]
    assert joined > 0
    counts = {r["member_id"]: r["open_loans"] for r in reports.open_loan_counts(lib).collect()}
    member = max(counts, key=counts.get)
    assert spark.sql(f"SELECT open_loan_count({member}), open_loan_count(-5), available_item_count(77)").first()[:] == (counts[member], 0, 0)
