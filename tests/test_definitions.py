"""Check each deterministic plan against its SQL definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from hearthwatch.plans.catalog import PLANS
from tests import awkward
from tests.builders import collect_sorted_rows, write_tables

DATA_SETS = ["awkward", "sample"]


@pytest.fixture(scope="module")
def folders(awkward_folder, data_root):
    return {"awkward": awkward_folder, "sample": str(data_root / "sf0.01")}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases concurrently, since a single small plan leaves most cores idle."""

    def run_plan(plan, data_set):
        result_df = PLANS[plan](spark, folders[data_set])
        return result_df.columns, collect_sorted_rows(result_df)

    cases = [
        (item.callspec.params["plan"], item.callspec.params["data_set"])
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(run_plan, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "plan",
    [
        "region_alarm_backfill",
        "presence_alarm_backfill",
        "approx_chatty_devices",
        "home_routine_clusters",
        "metric_latest_upsert",
    ],
)
def test_plan_returns_no_rows_without_messages(spark, tmp_path, plan):
    assert (
        collect_sorted_rows(
            PLANS[plan](spark, write_tables(tmp_path, **awkward.LOOKUP_LISTS))
        )
        == []
    )
