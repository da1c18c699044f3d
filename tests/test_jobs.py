"""Jobs that write tables, and posteriors of studies with two results."""

import numpy as np
import pytest

from confsearch.jobs import data, trees, trial_log
from confsearch.operators.history import study_history
from confsearch.sources.tables import Tables
from confsearch.storage import versions


@pytest.mark.parametrize("job", [data.load_libsvm_lines, data.clean_examples, trial_log.upsert_trial_log])
def test_a_second_run_doubles_nothing(spark, data_root, tmp_path, job):
    once = job(spark, f"{data_root}/odd", str(tmp_path))
    rows = once.count()
    again = job(spark, f"{data_root}/odd", str(tmp_path))
    assert rows == again.count() > 0
    assert again.exceptAll(once).isEmpty()


def test_quarantines_are_kept(spark, tiny, tmp_path):
    data.load_libsvm_lines(spark, tiny, str(tmp_path / "a"))
    data.clean_examples(spark, tiny, str(tmp_path / "b"))
    bad = spark.read.parquet(str(tmp_path / "a/quarantine")), spark.read.parquet(versions(spark, str(tmp_path / "b/quarantine"))[0])
    assert all(df.count() and df.where("reason is null").isEmpty() for df in bad)


def test_split_searches_read_the_labelled_rows_once(spark, tiny):
    stats, _ = trees._stats(Tables(spark, tiny), 32)
    assert not any("examples" in path for path in stats.inputFiles()) and stats.count() > 0
