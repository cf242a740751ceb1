"""Physical plans: no Python UDFs or cartesian products, marks pushed into scans."""

from __future__ import annotations

import contextlib
import io

from ledgerflow.operators.sales import affected_orders
from ledgerflow.plans import control
from ledgerflow.plans.landed import RUN_TS, two_step
from ledgerflow.plans.silver import sales_inputs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_affected_orders_plan_has_no_cartesian_product(spark, sf0001):
    s1, s2 = two_step(spark, sf0001)
    plan = plan_text(affected_orders(sales_inputs(s1), sales_inputs(s2)))
    assert not any(op in plan for op in FORBIDDEN)


def test_processing_mark_reaches_the_parquet_scan(spark, sf0001):
    plan = plan_text(control.rows_since_watermark(spark, sf0001))
    assert "PushedFilters" in plan and "GreaterThan(updated_at" in plan
