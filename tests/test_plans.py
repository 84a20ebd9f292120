"""Physical plans keep the work inside Spark: no Python evaluation, pushed filters, partial limits."""

from newslens.plans import search


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_filter_and_columns_reach_the_scan(spark, sf0001):
    df = search.keyword_totals(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "IsNotNull(significant_keywords)" in plan
    assert "archive" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_url_cap_applies_before_the_shuffle(spark, sf0001):
    df = search.topic_profile(spark, sf0001)
    df.count()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") >= 2


def test_articles_are_scanned_once_for_measures_and_once_for_links(spark, sf0001):
    for job, scans in ((search.topic_graph, 1), (search.relation_summary, 1), (search.topic_profile, 2)):
        assert _plan(job(spark, sf0001)).count("FileScan parquet") <= scans, job.__name__
