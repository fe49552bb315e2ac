"""Where jobs put their results: named tables, SQL databases and previews."""

from clicklens.plans import task_jobs
from clicklens.sources import catalog
from tests.conftest import sf_dir


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_runs_of_a_job_are_kept_in_one_table(spark):
    first = rows(task_jobs.run_category_top10_job(spark, sf_dir("0.001")))
    before = spark.table("category_top10").count()
    again = task_jobs.run_category_top10_job(spark, sf_dir("0.001"))
    assert first and rows(again) == first
    assert spark.table("category_top10").count() == before + len(first)


def test_results_go_to_a_database(spark, tmp_path, monkeypatch):
    # Stands in for a SQL database, which tests do not start.
    written = {}
    monkeypatch.setattr(task_jobs, "write_jdbc", lambda df, url, table, **options: written.update({(url, table): (rows(df), options)}))
    target = {"url": "jdbc:x", "table": "t", "user": "u"}
    result = task_jobs.page_dwell_job(spark, sf_dir("0.001"), path=str(tmp_path / "dwell"), database=target)
    assert written == {("jdbc:x", "t"): (rows(result), {"user": "u"})}


def test_a_previewed_stream_can_be_stopped(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "in"))
    query = catalog.preview(spark.readStream.schema("id long").parquet(str(tmp_path / "in")))
    query.processAllAvailable()
    assert query.isActive and query.lastProgress["numInputRows"] in (0, 3)
    query.stop()
    assert catalog.preview(spark.range(2)) is None
