"""Compare each exact query with its reference SQL on sample, dirty, outage and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfmark.queries import QUERIES
from shelfmark.specs import spec_sql, list_spec_queries
from tests.odd_tables import make_dirty_tables, make_outage_tables, write_tables
from tests.support import assert_matches_sql

SYNTHETIC_DATASETS = {
    "dirty": make_dirty_tables(seed=0),
    "outage": make_outage_tables(seed=1),
    "empty": {},
}


@pytest.fixture(scope="module", params=["sample", *SYNTHETIC_DATASETS])
def comparisons(request, spark, data_dir, tmp_path_factory):
    """Yield comparison futures by query name, run concurrently because small jobs mostly wait."""
    if request.param in SYNTHETIC_DATASETS:
        dataset_dir = write_tables(
            tmp_path_factory.mktemp(request.param), SYNTHETIC_DATASETS[request.param]
        )
    else:
        dataset_dir = data_dir / "sf0.001"

    def compare_with_sql(package, name):
        assert_matches_sql(
            QUERIES[name](spark, str(dataset_dir)), dataset_dir, spec_sql(package, name)
        )

    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(compare_with_sql, package, name)
            for package, name in list_spec_queries()
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for _, name in list_spec_queries()])
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
