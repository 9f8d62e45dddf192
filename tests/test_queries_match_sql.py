"""Compare every exact query with its DuckDB reference SQL on generated, edge-case and empty tables."""

import pytest

from martwright import queries
from martwright.errors import EmptyInputError, MissingInputError
from martwright.queries import cross_checks
from tests.comparison import assert_matches_sql, plans_for_large_input, run_selected

EMPTY_INPUT_ERRORS = {
    "files_to_facts": EmptyInputError,
    "weather_load": EmptyInputError,
    "weather_csv_load": MissingInputError,
}

pytestmark = pytest.mark.parametrize("name", cross_checks.names())


def comparisons(request, spark, folder: str):
    def compare(name: str) -> None:
        assert_matches_sql(
            queries.by_name()[name](spark, folder), cross_checks.sql(name), folder
        )

    return run_selected(request, spark, compare)


class TestGeneratedTables:
    @pytest.fixture(scope="class")
    @classmethod
    def outcomes(cls, request, spark, data_dir):
        with comparisons(request, spark, data_dir) as futures:
            yield futures

    def test_matches(self, outcomes, name):
        outcomes[name].result()


class TestAwkwardTablesWithThePlansForLargeInput:
    @pytest.fixture(scope="class")
    @classmethod
    def outcomes(cls, request, spark, awkward_dir):
        with plans_for_large_input(spark), comparisons(
            request, spark, awkward_dir
        ) as futures:
            yield futures

    def test_matches(self, outcomes, name):
        outcomes[name].result()


class TestEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def outcomes(cls, request, spark, empty_dir):
        with comparisons(request, spark, empty_dir) as futures:
            yield futures

    def test_matches_or_raises_expected_error(self, outcomes, name):
        if name in EMPTY_INPUT_ERRORS:
            assert isinstance(outcomes[name].exception(), EMPTY_INPUT_ERRORS[name])
        else:
            outcomes[name].result()
