"""Tests for the command-line interface."""

from datetime import date

import pytest

from tests.support import read_pandas
from tillwise import cli


def test_report_is_written_and_printed(spark, odd_folder, tmp_path, capsys):
    cli.main(
        [
            "category_year_pivot",
            odd_folder,
            "--output-folder",
            str(tmp_path),
            "--years",
            "1997",
            "1998",
        ]
    )
    assert list(read_pandas(tmp_path, "category_year_pivot").columns) == [
        "y1997",
        "y1998",
    ]
    assert "y1997" in capsys.readouterr().out


def test_publishing_job_receives_output_folder_and_options(spark, odd_folder, tmp_path):
    cli.main(
        [
            "cohort_retention",
            odd_folder,
            "--output-folder",
            str(tmp_path),
            "--since",
            "2021-07-01",
        ]
    )
    assert read_pandas(tmp_path, "cohort_matrix").cohort_month.min() == date(2021, 7, 1)


@pytest.mark.parametrize("job", ["customer_360", "stream_rfm_upsert"])
def test_publishing_and_streaming_jobs_require_output_folder(job, capsys):
    with pytest.raises(SystemExit):
        cli.main([job, "anywhere"])
    assert "required: --output-folder" in capsys.readouterr().err


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.all_jobs()) <= set(capsys.readouterr().out.split())
