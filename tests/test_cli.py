import pytest

from quadmart import Store
from quadmart.cli import main
from quadmart.jobs import all_jobs
from tests.support import append_source_file, row, values


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])

    help_text = capsys.readouterr().out
    assert all(name in help_text for name in all_jobs())


def test_passes_options_to_job_and_writes_output(spark, market_of, target):
    source = market_of(
        purchases=[row(1, purchased_at="2020-01-01"), row(2, purchased_at="2020-03-01")]
    )

    main(
        [
            "payment_method_volume",
            "--source",
            source,
            "--as-of",
            "2020-03-15",
            "--months",
            "1",
            "--output",
            target,
        ]
    )

    assert values(spark.read.parquet(target)) == [("Giro", 10, 1)]


def test_streaming_job_respects_files_per_batch_and_prints_result(
    spark, market_of, target, capsys
):
    source = market_of(offers=[row(1, amount=5)])
    append_source_file(source, "offers", [row(2, amount=777)])

    main(
        [
            "stream_highest_offer",
            "--source",
            source,
            "--target",
            target,
            "--files-per-batch",
            "1",
        ]
    )

    assert "777.00" in capsys.readouterr().out
    assert Store(spark, target).version == 2


def test_write_job_requires_target(empty_data, capsys):
    with pytest.raises(SystemExit):
        main(["insert_loans", "--source", empty_data])

    assert "--target" in capsys.readouterr().err
