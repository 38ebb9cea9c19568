"""Refresh jobs over the smallest landing folder: incremental runs equal one full rebuild."""

from builders import table, ts
from tidewater.plans import refresh
from tidewater.plans.tables import tables


def test_compaction_keeps_rows(spark, data_dir, work_dir):
    folder = f"{data_dir}/sf0.001"
    refresh.full_refresh(spark, folder, f"{work_dir}/t").collect()
    report = refresh.compact_tables(spark, f"{work_dir}/t").collect()
    assert all(r.error is None and r.rows_before == r.rows_after for r in report)
    assert all(r.files_after <= max(r.files_before, 1) for r in report)


def test_compaction_goes_on_after_a_failing_table(spark, monkeypatch):
    broken = tables()[0].name

    def compact(spark, path, *_):
        if path.endswith(f"/{broken}"):
            raise OSError("unreadable file")
        return {"files_before": 9, "files_after": 1, "rows_before": 5, "rows_after": 5}

    monkeypatch.setattr(refresh, "compact_table", compact)
    report = {r.table_name: r for r in refresh.compact_tables(spark, "tables").collect()}
    assert set(report) == {spec.name for spec in tables()}
    assert report.pop(broken)[1:] == (None, None, None, None, "OSError: unreadable file")
    assert all(r[1:] == (9, 1, 5, 5, None) for r in report.values())
