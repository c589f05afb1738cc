"""Physical-plan checks: batch jobs stay in the JVM, and fact rows never funnel into one task."""

from __future__ import annotations

import pytest

from recordflow.plans import drops, learning, places, tickets

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
JOBS = {
    "clean_tickets": tickets.clean_tickets, "null_profile": tickets.null_profile,
    "null_profile_by_source": tickets.null_profile_by_source, "value_shares": tickets.value_shares,
    "top_values": tickets.top_values, "key_counts": tickets.key_counts, "current_rows": tickets.current_rows,
    "monthly_category_counts": tickets.monthly_category_counts, "area_category_stats": tickets.area_category_stats,
    "top_streets_by_borough": tickets.top_streets_by_borough, "repeat_offender_plates": tickets.repeat_offender_plates,
    "approx_column_cardinality": tickets.approx_column_cardinality, "borough_group_counts": tickets.borough_group_counts,
    "match_drop_headers": drops.match_drop_headers, "attach_coordinates": places.attach_coordinates,
    "ticket_coordinate_check": places.ticket_coordinate_check, "frequency_replace": learning.frequency_replace,
    "ticket_hotspots": places.ticket_hotspots,
}


def _plan(df) -> list[str]:
    return [line for line in df._jdf.queryExecution().executedPlan().toString().split("\n") if line.strip()]


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_and_no_single_task_funnel(spark, small, name):
    lines = _plan(JOBS[name](spark, small))
    assert not any(node in line for line in lines for node in PYTHON_NODES)
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = lines[i + 1] if i + 1 < len(lines) else ""
            assert "Aggregate" in below or "Window" in below, f"{name}: {line.strip()} over {below.strip()}"


def test_scan_reads_only_needed_columns(spark, small):
    text = "\n".join(_plan(tickets.value_shares(spark, small)))
    assert "ReadSchema: struct<mes:string,color:string,marca_general:string,calle1:string" in text
    assert "categoria" not in text.split("ReadSchema: struct<mes")[1].split(">")[0]
