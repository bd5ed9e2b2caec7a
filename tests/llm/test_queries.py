import pytest

from tallyhouse.llm import queries, queries_sql
from tallyhouse.llm.__main__ import main
from tests.llm.corpus import read_table_rows
from tests.support import assert_matches_sql, get_data_dir, pair_queries_with_sql

QUERIES_WITH_SQL = pair_queries_with_sql(queries, queries_sql)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, name):
    query, reference_sql = QUERIES_WITH_SQL[name]
    assert_matches_sql(
        query(spark, get_data_dir("sf0.001")), get_data_dir("sf0.001"), reference_sql
    )


def test_cli_writes_query_result_to_parquet(spark, tmp_path):
    main(["page_texts", get_data_dir("sf0.001"), str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(
        read_table_rows("sf0.001", "pages", "page_id")
    )
