"""Copies, refunds, missing prices and unknown references, against values worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from cadenza.plans import audits
from tests.edge_store import AWKWARD_ROWS, write_edge_store


@pytest.fixture(scope="module")
def store(tmp_path_factory):
    return write_edge_store(str(tmp_path_factory.mktemp("awkward-store")), AWKWARD_ROWS)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_audits_name_the_awkward_rows(spark, store):
    assert rows(audits.duplicate_line_audit(spark, store)) == [(1, 2, True)]
    assert rows(audits.revenue_reconciliation(spark, store)) == [(5, D("1.00"), D("10.00"), D("-9.00"))]
    late = {r[0]: r[1:] for r in rows(audits.late_invoice_report(spark, store))}
    assert late[dt.date(2020, 3, 10)] == (1, 1, D("100.00"), 120) and late[dt.date(2020, 3, 20)][1] == 0
