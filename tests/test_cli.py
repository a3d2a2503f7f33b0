import pytest

from tests.support import assert_same_rows, make_message_rows, make_df, load
from tourmart import routes
from tourmart.catalog import all_jobs
from tourmart.cli import main


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert all_jobs().keys() <= set(capsys.readouterr().out.split())


def test_job_prints_result(spark, small_tables, capsys):
    main(["tourist_count", "--tables-dir", small_tables], spark)
    assert str(len(load(small_tables, "tourists"))) in capsys.readouterr().out


def test_report_reads_consumer_output(spark, tmp_path):
    message_rows = make_message_rows(*[(routes.TOURISTS.queue, '{"genero":"F"}')] * 2)
    make_df(spark, "messages", message_rows).write.parquet(f"{tmp_path}/input")
    stream_args = [
        f"--{name}-dir={tmp_path}/{name}" for name in ("input", "output", "checkpoint")
    ]
    main(["stream", "consumer", *stream_args], spark)
    report_args = [f"--tables-dir={tmp_path}/output", f"--result-dir={tmp_path}/result"]
    main(["tourists_by_gender", *report_args], spark)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/result"), [("F", 2)])
