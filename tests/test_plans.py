"""Plan shape: no Python UDFs, no products, filters and columns pushed to the scan."""

import contextlib
import io

import pytest

from fanlens.operators.usage import annotations
from fanlens.plans import charts, detection, exports, usage


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_time_range_reaches_the_scan(spark, sf0001):
    df = charts.time_range_readings_job(spark, sf0001)
    pushed = [line for line in plan_text(df).splitlines() if line.startswith("PushedFilters")]
    assert any("GreaterThanOrEqual(__time" in p and "LessThan(__time" in p for p in pushed)


def test_dimension_filters_reach_the_scan(spark, sf0001):
    text = plan_text(charts.filter_dimensions_job(spark, sf0001))
    assert "In(agent, [agent-1,agent-2])" in text and "Not(EqualTo(id,Fan1RPM))" in text
    assert "GreaterThanOrEqual(v,2000.0)" in text


def test_scans_read_only_needed_columns(spark, sf0001):
    text = plan_text(charts.distinct_count_job(spark, sf0001))
    assert "ReadSchema: struct<id:string,agent:string>" in text
    text = plan_text(usage.activity_per_day_job(spark, sf0001))
    assert "ReadSchema: struct<dttm:timestamp>" in text


def test_alert_summary_cuts_readings_to_the_range(spark, sf0001):
    text = plan_text(charts.alert_summary_job(spark, sf0001))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert any("GreaterThanOrEqual(__time" in p and "LessThan(__time" in p for p in pushed)


def test_annotation_layer_reads_its_tag_and_range_only(spark, data_root):
    tables = f"{data_root}/sf0.1"
    layer = exports.annotation_layer_job(spark, tables)
    pushed = [line for line in plan_text(layer).splitlines() if line.startswith("PushedFilters")]
    assert pushed and all("EqualTo(id,Fan1RPM)" in p and "GreaterThanOrEqual(__time" in p and "LessThan(__time" in p for p in pushed)
    every = exports.alert_annotations(detection.tumbling_alerts_job(spark, tables))
    since = charts.lookback_start(charts.CHART_UNTIL, charts.CHART_LOOKBACK)
    wanted = annotations(every, "alerts:Fan1RPM", since, charts.CHART_UNTIL).collect()
    assert wanted and sorted(layer.collect()) == sorted(wanted)


def test_aggregates_are_partial_before_the_shuffle(spark, sf0001):
    text = plan_text(detection.tumbling_alerts_job(spark, sf0001))
    assert text.count("HashAggregate") >= 2 and "partial_max" in text


def test_panes_are_dealt_by_window_before_they_are_put_together(spark, sf0001):
    physical = plan_text(detection.sliding_alerts_job(spark, sf0001)).split("\n\n")[0]
    windows = physical[: physical.index("Expand")]
    assert windows.rindex("Exchange") > windows.rindex("HashAggregate")


def test_readings_are_dealt_by_their_keys_before_they_are_compared(spark, sf0001):
    physical = plan_text(charts.distinct_readings_job(spark, sf0001)).split("\n\n")[0]
    assert physical.rindex("Exchange") > physical.rindex("HashAggregate")
