"""Bodies must be one JSON value; repeated keys keep their last value; null ids fail a load."""

import datetime

import pytest

from lendscope.functions import json as J
from lendscope.plans.loads import loan_load_rows
from lendscope.sources import pages as P
from lendscope.sources.snapshot import snapshot_records

WHEN = datetime.datetime(2018, 1, 1)
PAGE = "page_id bigint, fetched_at timestamp_ntz, url string, body string"


@pytest.mark.parametrize("text,valid", [
    ('{"a":1}', True), (' {"a":[1]} ', True), ('{"a":1} x', False), ('{"a":1}{"b":1}', False),
    ('{"a":1}}', False), ('{"a":1},{"b":2}', False), ("", False), ('{"a":1,"a":2}', True),
])
def test_one_value(spark, text, valid):
    rows = J.keep_last_of_repeated_keys(spark.createDataFrame([(text,)], "t string"))
    assert rows.select(J.parse_strict("t").isNotNull()).first()[0] is valid


def test_repeated_keys_and_trailing_text_in_each_source(spark):
    # Made-up bodies.
    pages = spark.createDataFrame(
        [(1, WHEN, "loans/1", '{"loans":[],"loans":[{"id":5,"location":{"country":"X"}}]}'), (2, WHEN, "loans/2", '{"loans":[]} x')], PAGE
    )
    assert [r["rec"] is not None for r in P.loan_records(P.parse_loan_pages(pages)).collect()] == [True]
    assert [r["reason"] for r in P.loan_page_problems(P.parse_loan_pages(pages)).collect()] == ["unparsable"]
    listing = spark.createDataFrame([(1, WHEN, "partners", '{"partners":[]}{"b":1}')], PAGE)
    assert P.partner_listing(listing).first()["partners_array"] is None
    good = spark.createDataFrame([(0, '{"loan_id":1,"loan_id":2,"lender_ids":["a"]}')], "pos bigint, record string")
    assert snapshot_records(good).first()["loan_id"] == 2
    with pytest.raises(Exception, match="unparsable snapshot record"):
        snapshot_records(spark.createDataFrame([(0, '{"loan_id":1}}')], "pos bigint, record string")).collect()


def test_null_ids_stay_for_the_key_check_and_an_empty_newest_listing_sets_no_end(spark):
    # Made-up pages: the later newest listing has no records.
    record = '{"id":%s,"location":{"country":"X"}}'
    pages = spark.createDataFrame([
        (1, WHEN, "loans/1", '{"loans":[%s,%s]}' % (record % "null", record % 5)),
        (2, WHEN, "loans/newest", '{"loans":[{"id":3}]}'),
        (3, WHEN + datetime.timedelta(1), "loans/newest", '{"loans":[]}'),
    ], PAGE)
    stored = spark.createDataFrame([], "id bigint")
    assert {r["id"] for r in loan_load_rows(pages, stored).collect()} == {None, 5}
