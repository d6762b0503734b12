from eventide.operators.inference import header_fields
from eventide.operators.staging import accepted_records
from eventide.operators.typing import type_records
from eventide.plans import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_country_filter_reaches_the_scan(spark, small):
    df = jobs.events_by_country(spark, small, "DE")
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(country), EqualTo(country,DE)]" in text
    assert "ReadSchema: struct<id:bigint,name:string,country:string,event_type:string,event_date:date,event_metadata:string>" in text


def test_core_plans_run_without_python(spark, small):
    lines = spark.read.parquet(f"{small}/landed_lines.parquet")
    for df in (type_records(accepted_records(lines)), jobs.flatten_events(spark, small), jobs.cast_failure_counts(spark, small),
               jobs.detect_schema_per_file(spark, small), jobs.daily_country_activity(spark, small)):
        text = plan_text(df)
        assert "EvalPython" not in text and "PythonUDF" not in text and "MapInPandas" not in text


def test_staging_parses_each_record_once_in_generated_code(spark, small):
    lines = spark.read.parquet(f"{small}/landed_lines.parquet")
    text = plan_text(type_records(accepted_records(lines)))
    assert text.count("regexp_extract_all") == 1
    assert "*(" in text


def test_only_header_lines_are_split_for_the_headers(spark, small):
    plan = header_fields(jobs._lines(spark, small))._jdf.queryExecution().optimizedPlan().toString()
    assert not [step for step in plan.splitlines() if "Filter" in step and "regexp_extract_all" in step]


def test_the_full_export_is_parsed_once(spark, small):
    assert "regexp_extract_all" not in plan_text(jobs._full_export_batch(spark, small))
