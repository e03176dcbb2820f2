"""Tests each query against its reference SQL, if any, on typical, edge-case and empty data."""

import importlib
import importlib.util

import pytest

from chargelake.queries import PACKAGES, get_package_queries
from tests.compare import assert_matches_sql


def iter_sql_queries():
    for package in PACKAGES:
        if importlib.util.find_spec(f"chargelake.{package}.sql"):
            statements = vars(importlib.import_module(f"chargelake.{package}.sql"))
            for name, query in get_package_queries(package).items():
                if name.upper() in statements:
                    yield pytest.param(query, statements[name.upper()], id=name)


@pytest.mark.parametrize(("query", "statement"), list(iter_sql_queries()))
def test_query_matches_reference_sql(spark, any_data, query, statement):
    assert_matches_sql(query(spark, any_data), any_data, statement)
