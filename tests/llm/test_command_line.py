import pytest

from recordlift.llm import __main__ as command_line
from recordlift.llm import jobs
from tests.helpers import rows


def test_job_writes_output_and_cleans_up_scratch_tables(
    spark, corpus_dir, tmp_path, out, monkeypatch
):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    monkeypatch.setattr(
        "recordlift.storage.shared_folder", lambda spark: str(tmp_path / "shared")
    )
    command_line.main(["source_mix", "--data", corpus_dir, "--save", out])
    (scratch_dir,) = tmp_path.glob("shared/*/scratch")
    assert not any(scratch_dir.iterdir())
    assert rows(spark.read.parquet(out)) == rows(jobs.source_mix(spark, corpus_dir))


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        command_line.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in command_line.JOBS)
