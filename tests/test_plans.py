"""Check exact plans against reference SQL on sample, edge-case (low limits) and empty tables."""

import importlib
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.odd_tables import write_edge_case_tables
from tests.support import assert_matches_sql, physical_plan
from tillwatch.plans import processing_sql, upkeep_sql
from tillwatch.plans.catalog import PLANS

MODULES_WITH_SQL = (
    "detection",
    "landing",
    "processing",
    "reports",
    "streams",
    "upkeep",
)

# Plans that generate IDs, mapped to (reference SQL for the other columns, generated columns).
PLANS_WITH_GENERATED_IDS = {
    "ingest_chunks": (processing_sql.CHUNK_CONTENTS, ["chunk_id", "path"]),
    "register_new_files": (upkeep_sql.UNREGISTERED_DELIVERIES, ["chunk_id"]),
    "flush_detections": (upkeep_sql.UNSTORED_DETECTIONS, ["detection_id"]),
}

EXACT_PLANS = [
    name for name, plan in PLANS.items() if plan.__module__.endswith(MODULES_WITH_SQL)
]


@pytest.fixture(scope="module")
def inputs(spark, cramped, sample_dir, odd_dir, tmp_path_factory):
    empty_dir = write_edge_case_tables(
        tmp_path_factory.mktemp("empty"), payment_count=0
    )
    return {
        "sample": (spark, sample_dir),
        "odd": (cramped, odd_dir),
        "empty": (spark, empty_dir),
    }


@pytest.fixture(scope="module")
def results(request, inputs):
    """Run the selected test cases concurrently, since one small plan leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]

    def run_plan(tables, name):
        result_df = PLANS[name](*inputs[tables])
        return result_df.toArrow(), physical_plan(result_df)

    pool = ThreadPoolExecutor(5)
    yield {
        (case["tables"], case["name"]): pool.submit(run_plan, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_PLANS)
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_plan_matches_reference_sql(inputs, results, tables, name):
    result, plan_text = results[tables, name].result()
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|SinglePartition", plan_text
    )

    sql_module = importlib.import_module(f"{PLANS[name].__module__}_sql")
    sql, id_columns = PLANS_WITH_GENERATED_IDS.get(name) or (
        getattr(sql_module, name.upper()),
        [],
    )
    for column in id_columns:
        assert len(set(result[column].to_pylist()) - {None, ""}) == len(result)
    assert_matches_sql(result.drop_columns(id_columns), inputs[tables][1], sql)
    if tables == "odd":
        assert len(result) > 0
