"""The physical plans stay JVM-side and read only what they need."""

import contextlib
import io
import os

import pytest

from returnlens.plans import orders


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [orders.state_return_report, orders.box_stats, orders.missing_profile,
                                 
                                 ])
def test_no_python_functions_in_plans(spark, data_root, job):
    text = plan_text(job(spark, os.path.join(data_root, "sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text


def test_flagship_scans_are_pruned_and_filtered(spark, data_root):
    text = plan_text(orders.state_return_report(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<sub_order_no:string>" in text
    assert "ReadSchema: struct<sub_order_num:string,order_status:string,state:string>" in text
    assert "IsNotNull(order_status)" in text
