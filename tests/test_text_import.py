"""Typed import of text batches: round trip, faults by column, odd text."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from lendlake.sources import schema as S
from lendlake.sources.tables import Library
from lendlake.sources.text_import import convert, import_requests


def test_round_trip_of_all_request_tables(spark, small, tmp_path):
    lib = Library.open(spark, small)
    raw = {n: lib[n].select(*[F.concat(F.lit(" "), F.col(f.name).cast("string"), F.lit(" ")).alias(f.name)
                              if f.dataType.typeName() != "string" else F.col(f.name) for f in S.REQUEST_TABLES[n]])
           for n in S.REQUEST_TABLES}
    result = import_requests(raw, str(tmp_path / "run"))
    assert result.where("not converted").count() == 0
    for name, schema in S.REQUEST_TABLES.items():
        want = lib[name].distinct()
        got = spark.read.schema(schema).parquet(str(tmp_path / "run" / f"{name}.parquet"))
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_faults_are_named_and_kept_as_received(spark, tmp_path):
    columns = [f"{c} string" for c in S.PAYMENT_REQUESTS.fieldNames()]
    good = ("1", "2025-01-02 03:04:05.000006", " 7 ", "8", "-1.50", "2025-02-28", "1")
    rows = [good, good, ("2", None, "7", "8x", "1.505", "2025-02-30", "1.5"), ("x", "2025-01-02", "7", "8", "1", "2025-01-02", None),
            ("3", "02/01/2025", "99999999999999999999", "", "123456789.00", "20250102", "one"), ("4", None, None, None, None, None, None)]
    raw = spark.createDataFrame(rows, ", ".join(columns))
    got = {r["received"]["seq"]: r for r in convert(raw, S.PAYMENT_REQUESTS).collect()}
    assert len(got) == 5
    first = got["1"]
    assert first["failed"] == [] and first["requested_at"] == dt.datetime(2025, 1, 2, 3, 4, 5, 6)
    assert (first["member_id"], first["amount_repaid"], first["repayment_date"]) == (7, Decimal("-1.50"), dt.date(2025, 2, 28))
    assert got["2"]["failed"] == ["overdue_fine_id", "amount_repaid", "repayment_date", "repayment_method_id"]
    assert got["x"]["failed"] == ["seq"] and got["4"]["failed"] == []
    assert got["3"]["failed"] == [c for c in S.PAYMENT_REQUESTS.fieldNames() if c != "seq"]
    result = {r["seq"]: r for r in import_requests({"payment_requests": raw}, str(tmp_path / "r")).collect()}
    assert result[1]["converted"] and not result[2]["converted"] and result[2]["member_id"] is None
    aside = spark.read.parquet(str(tmp_path / "r/set_aside/payment_requests.parquet")).where("seq = '2'").first()
    assert aside["amount_repaid"] == "1.505" and aside["overdue_fine_id"] == "8x"
