"""Compare each named query with its reference SQL, where available, on sample, edge-case and empty tables."""

from functools import partial
from importlib import import_module
from importlib.util import find_spec

import pytest

from forgelake.catalog import named_queries
from forgelake.session import run_concurrently
from tests.support import assert_matches_sql

QUERIES = named_queries()


def get_reference_sql(query_name):
    module_name = QUERIES[query_name].__module__.replace(".queries", ".sql")
    return (
        getattr(import_module(module_name), query_name.upper(), None)
        if find_spec(module_name)
        else None
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(spark, sample_dir, awkward_dir, empty_dir, name):
    def check_query(data_dir):
        assert_matches_sql(
            QUERIES[name](spark, data_dir), data_dir, get_reference_sql(name)
        )

    run_concurrently(
        spark,
        *(
            partial(check_query, data_dir)
            for data_dir in (sample_dir, awkward_dir, empty_dir)
        )
    )


def test_only_estimates_and_models_lack_reference_sql():
    approximate = {
        name
        for name, query in QUERIES.items()
        if query.__module__.split(".")[1] in ("estimates", "learning")
    }
    assert {name for name in QUERIES if not get_reference_sql(name)} == approximate | {
        "contributor_communities"
    }
