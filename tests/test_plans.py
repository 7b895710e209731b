"""Physical plans have the shape the jobs are designed for."""

import pytest

from shelfwise.plans import catalog_jobs, report_jobs


def full_plan(df) -> str:
    """The formatted physical plan, as DataFrame.explain("formatted") prints it."""
    jvm = df.sparkSession._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("job", [catalog_jobs.search_year_author_min, catalog_jobs.list_authors,
                                 report_jobs.top_books_per_year, report_jobs.rejected_rows,
                                 
                                 ])
def test_no_python_evaluation(spark, data_root, job):
    plan = full_plan(job(spark, f"{data_root}/sf0.01"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_catalog_scans_are_pruned_and_filtered(spark, data_root):
    plan = full_plan(catalog_jobs.search_year_author_min(spark, f"{data_root}/sf0.01"))
    assert "ReadSchema: struct<item_id:string,rating:int>" in plan
    assert "ReadSchema: struct<item_id:string,title:string,authors:string,year:string,line_no:bigint>" in plan
    assert "description" not in plan
    assert "IsNotNull(rating)" in plan
    assert "partial_sum" in plan


def test_top_k_per_year_limits_before_the_shuffle(spark, data_root):
    plan = full_plan(report_jobs.top_books_per_year(spark, f"{data_root}/sf0.01"))
    assert "WindowGroupLimit" in plan
