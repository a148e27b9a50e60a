"""Statements cut into stretches, and records that may be merged, on small tables made up for the tests."""

import os

from pyspark.sql import functions as F

from subledger.operators.contacts import customer_merge_candidates
from subledger.operators.statements import customer_account_statements
from subledger.plans import jobs
from subledger.sources.tables import read_table


def test_balances_do_not_depend_on_where_lines_are_cut(spark, sf0001):
    customers, bills = read_table(spark, sf0001, "customers"), read_table(spark, sf0001, "bills")
    whole = customer_account_statements(customers, bills)
    cut = customer_account_statements(customers, bills, stretch=7)
    assert whole.count() > 0
    assert whole.exceptAll(cut).isEmpty() and cut.exceptAll(whole).isEmpty()


def test_last_balance_is_what_a_customer_owes(spark, sf0001):
    last = jobs.customer_account_statements(spark, sf0001).groupBy("customer_id").agg(
        F.max_by("balance", "line_no").alias("balance")
    )
    owed = jobs.customer_balance_statement(spark, sf0001)
    assert last.join(owed, "customer_id").where("balance != outstanding").isEmpty()


def test_same_name_within_a_contact_group(spark):
    # Made-up people; 1, 2 and 3 hang together through the phone of 2 and the address of 3.
    people = [
        (1, "Asha  Rao", "9000000001", "a@example.org"), (2, "Ben Roy", "9000000001", "b@example.org"),
        (3, " asha RAO\t", "9000000003", "B@example.org"), (4, "Asha Rao", "9000000004", None),
        (5, " ", "9000000005", None), (6, "", "9000000005", None),
    ]
    got = customer_merge_candidates(spark.createDataFrame(people, "id long, name string, phone string, email string"))
    assert sorted(map(tuple, got.collect())) == [(1, 1, 1, "asha rao", 2), (3, 1, 1, "asha rao", 2)]
    assert customer_merge_candidates(spark.createDataFrame([], "id long, name string, phone string, email string")).isEmpty()
