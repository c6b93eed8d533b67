"""Test that the combined warehouse quality job matches the results of the individual checks."""

import pytest

from duebook.operators import quality
from duebook.operators.star import StarSchema
from duebook.queries import named_queries
from duebook.sources.tables import STAGED, read_star_schema
from tests.awkward_tables import make_edge_case_records, write_input_tables
from tests.helpers import assert_same_table, rows, run_sql, staged, get_reference_sql


@pytest.mark.parametrize(
    "records", [make_edge_case_records(), {}], ids=["awkward", "empty"]
)
def test_combined_checks_match_individual_checks(spark, any_size, tmp_path, records):
    data_dir = write_input_tables(tmp_path, records)
    star = read_star_schema(spark, data_dir)
    for name, result in quality.run_warehouse_checks(
        STAGED.read(spark, data_dir), star, star
    ).items():
        assert_same_table(
            result.toArrow(),
            run_sql(get_reference_sql(named_queries()[name]), data_dir),
        )


def test_valid_facts_have_no_missing_values_or_suspect_rows(spark):
    transactions = staged(spark, {})
    star = StarSchema.from_staging(transactions)
    assert quality.suspect_facts(star).isEmpty()
    results = quality.run_warehouse_checks(transactions, star, star)
    assert rows(results["fact_missing_values"]) == [(0,) * 6]
