"""A stopped job leaves readers the earlier outputs, at whatever point it stops."""

import json

import pytest

from salesflow.operators import quality
from salesflow.plans import etl
from salesflow.plans.etl import run_etl
from salesflow.operators.cleaning import fill_constants
from salesflow.operators.quality import quality_report, validate_table
from salesflow.sinks import files, releases
from salesflow.sinks.files import replace_table
from salesflow.sinks.releases import next_release, published, read_published

from .helpers import assert_rows_match
from .test_streaming import FILES, _lookups, _sales_file


def _input(folder, rows):
    folder.mkdir(exist_ok=True)
    _lookups(str(folder))
    _sales_file(str(folder), "daily_sales.parquet", rows)
    return str(folder)


def test_a_stop_between_steps_leaves_the_earlier_outputs(spark, tmp_path, monkeypatch):
    out, old, new = str(tmp_path / "out"), _input(tmp_path / "old", FILES[0]), _input(tmp_path / "new", FILES[0] + FILES[2])
    before = run_etl(spark, old, out).prepared.wide.collect()

    def stop(*args, **kwargs):
        raise RuntimeError("stopped for the test")

    steps = [(etl, "clean_stages"), (etl, "write_wide"), (files, "write_json_document"), (releases.Release, "publish")]
    for owner, step in steps:
        with monkeypatch.context() as patch:
            patch.setattr(owner, step, stop)
            with pytest.raises(RuntimeError, match="for the test"):
                run_etl(spark, new, out)
        assert_rows_match(read_published(spark, out, "wide").collect(), before)
        assert "daily_sales" in json.load(open(published(spark, out)["quality_report.json"], encoding="utf-8"))
    after = run_etl(spark, new, out).prepared.wide.collect()
    assert len(after) > len(before)
    assert_rows_match(read_published(spark, out, "wide").collect(), after)


def test_only_one_job_publishes_a_release(spark, tmp_path):
    first, second = next_release(spark, str(tmp_path)), next_release(spark, str(tmp_path))
    assert published(spark, str(tmp_path)) == {}
    first.publish(spark, ["a"])
    assert published(spark, str(tmp_path)) == {"a": f"{tmp_path}/slot=1/a"}
    with pytest.raises(KeyError):
        read_published(spark, str(tmp_path), "b")
    with pytest.raises(Exception, match="."):
        second.publish(spark, ["b"])
    assert set(published(spark, str(tmp_path))) == {"a"}


def test_rows_made_equal_by_filling_are_counted_and_dropped(spark, tmp_path):
    """A sale without an amount equals its copy once the median is filled in; another lies outside the oil prices."""
    rows = [(1, "2020-01-01", 1, "A", 10.0, 0), (1, "2020-01-01", 1, "A", None, 0), (2, "2020-01-02", 2, "A", 10.0, 0), (3, "2020-02-02", 2, "A", 10.0, 0)]
    done = run_etl(spark, _input(tmp_path / "in", rows), str(tmp_path / "out")).prepared
    assert done.validation.n_duplicates == 1 and done.wide.count() == 3
    assert_rows_match([done.validation], validate_table(done.joined).collect())
    assert_rows_match(done.wide.collect(), etl.finalize_wide(done.joined).collect())


def _two_sales(spark, tmp_path):
    rows = [(1, "2020-01-01", 1, "A", 10.0, 0), (2, "2020-01-02", 2, "A", None, 0)]
    return run_etl(spark, _input(tmp_path / "in", rows), str(tmp_path / "out")).prepared


def test_joined_rows_are_stored_and_not_joined_again(spark, tmp_path):
    done = _two_sales(spark, tmp_path)
    assert all("/stages/joined/" in name for name in done.joined.inputFiles())
    assert_rows_match(done.joined.collect(), etl.unify_star(done.cleaned).collect())


def test_defaults_are_filled_into_the_stored_rows(spark, tmp_path):
    done = _two_sales(spark, tmp_path)
    filled = fill_constants(done.joined)
    assert all("/stages/joined/" in name for name in filled.inputFiles())
    assert_rows_match(filled.collect(), fill_constants(etl.unify_star(done.cleaned)).collect())


def test_the_stored_rows_are_finished_without_the_lookups(spark, tmp_path):
    done = _two_sales(spark, tmp_path)
    finished = etl.finalize_wide(done.joined, done.validation)
    assert all("/stages/joined/" in name for name in finished.inputFiles())
    assert_rows_match(finished.collect(), done.wide.collect())


def test_the_report_of_the_cleaned_tables_is_made_once(spark, tmp_path):
    done = _two_sales(spark, tmp_path)
    assert all("/stages/report/" in name for name in done.report.inputFiles())
    assert_rows_match(done.report.drop("dtypes").collect(), quality_report(done.cleaned).drop("dtypes").collect())


def test_the_report_counts_rows_made_equal_by_filling(spark, tmp_path):
    rows = [(1, "2020-01-01", 1, "A", 10.0, 0), (1, "2020-01-01", 1, "A", None, 0), (2, "2020-01-02", 2, "A", 10.0, 0)]
    done = run_etl(spark, _input(tmp_path / "in", rows), str(tmp_path / "out")).prepared
    assert done.report.where("table_name = 'daily_sales'").first().n_duplicates == 1
    assert_rows_match(done.report.drop("dtypes").collect(), quality_report(done.cleaned).drop("dtypes").collect())


def test_tables_without_repeats_are_not_searched_for_them(spark, monkeypatch, tmp_path):
    searched = []
    mark = quality.mark_repeats
    monkeypatch.setattr(quality, "mark_repeats", lambda rows: searched.append(rows.columns) or mark(rows))
    _two_sales(spark, tmp_path)
    assert searched and not any("family" in columns for columns in searched)


def test_written_tables_take_little_room(spark, tmp_path):
    done = _two_sales(spark, tmp_path)
    results = replace_table(done.wide, str(tmp_path / "results"))
    assert all(name.endswith(".zstd.parquet") for df in (done.joined, done.wide, results) for name in df.inputFiles())
