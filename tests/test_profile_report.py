"""The profile report repeats what the single reports say."""

import os

import pytest

from returnlens.plans import orders


def test_sections_equal_the_single_reports(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    cells = {(r.section, r.item, r.measure): r for r in orders.eda_profile_report(spark, folder).collect()}
    for section, report, item in (("class_balance", orders.class_balance, "is_rto"), ("rate_by_weekday", orders.rate_by_weekday, "day_name"),
                                  ("rate_by_state", orders.state_return_report, "delivery_state"), ("missing_values", orders.missing_profile, "column_name"),
                                  ("duplicate_keys", orders.duplicate_keys, "table_name"), ("price_by_outcome", orders.price_by_outcome, "is_rto")):
        for row in report(spark, folder).collect():
            found = {m: r.value for (s, i, m), r in cells.items() if s == section and i == str(row[item])}
            assert found and all(value == pytest.approx(row[m]) for m, value in found.items())
    for number, row in enumerate(orders.table_preview(spark, folder).collect(), 1):
        assert cells["preview_linehaul_segments", str(number), "segment_id"].text == str(row.segment_id)
    assert len({i for s, i, _ in cells if s == "preview_labelled_orders"}) == 5
