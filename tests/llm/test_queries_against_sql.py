"""Test the corpus jobs against their reference SQL on the sample corpus and edge-case texts."""

import pytest

from tests.comparison import assert_matches_sql, run_sql
from tests.llm.made_up import EDGE_CASE_TEXTS
from tests.made_up import create_df
from tillroll.llm import queries, queries_sql
from tillroll.llm.tables import SCHEMAS

SQL_BY_QUERY = {
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
    queries.license_notices: queries_sql.KEY_PHRASE_POSITIONS,
    queries.quality_verdicts: queries_sql.BASE_QUALITY_COUNTS,
}


@pytest.fixture(scope="module")
def odd_texts_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd texts")
    notices = "cc by nc CC-BY-NC écc by nc\nUnder the\tMIT license; apache_license_version_2.0 "
    rows = [
        (n, text, None, None, None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, notices] * 2)
    ]
    create_df(spark, SCHEMAS["documents"], rows).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize("tables", ["shop_dir", "odd_texts_dir"])
@pytest.mark.parametrize("job", SQL_BY_QUERY)
def test_sql_expressible_columns_match_reference(spark, request, job, tables):
    data_dir = request.getfixturevalue(tables)
    sql = SQL_BY_QUERY[job]
    sql_columns = [column[0] for column in run_sql(f"DESCRIBE {sql}", data_dir)]
    result_df = job(spark, data_dir)
    assert result_df.columns[: len(sql_columns)] == sql_columns
    assert_matches_sql(result_df.select(*sql_columns), sql, data_dir)
