"""The command line: job listing and the failing exit status of the shop tests."""

from tidemark.__main__ import main
from tidemark.plans.catalog import JOBS


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    assert set(capsys.readouterr().out.split()) == set(JOBS)


def test_build_and_test_exits_with_failure_when_a_test_fails(spark, tiny):
    # unpaid orders leave NULL amounts in the order mart, so the not-null tests fail
    assert main(["build-and-test", tiny]) == 1


def test_run_shows_a_job(spark, tiny, capsys):
    assert main(["run", "dq_freshness", tiny, "--rows", "4"]) == 0
    assert "order_loads" in capsys.readouterr().out
