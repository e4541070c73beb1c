"""The command-line entry point."""

from __future__ import annotations

import pytest

from carelens.__main__ import available, main


def test_every_job_is_listed(capsys):
    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert listed == sorted(available())
    assert "readmission_rate_30d" in listed and "publish_hospital_report" in listed


def test_writes_a_report(spark, sf0001, scratch):
    out = f"{scratch}/visit_reasons"
    main(["visit_reasons", sf0001, "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["description", "num_patient"]
    assert written.count() > 0


def test_ages_at_a_chosen_date(spark, sf0001, scratch):
    """The report for a date ten years on has older patients."""
    averages = []
    for date in ("2024-06-30", "2034-06-30"):
        main(["cost_by_patient", sf0001, "--as-of", date, "--out", f"{scratch}/{date}"])
        averages.append(spark.read.parquet(f"{scratch}/{date}").agg({"age": "avg"}).first()[0])
    assert 5 < averages[1] - averages[0] <= 10
    main(["publish_hospital_report", sf0001, "--as-of", "2034-06-30", "--out", f"{scratch}/report"])
    assert spark.read.parquet(f"{scratch}/report").count() == 22
    with pytest.raises(SystemExit):
        main(["revenue_totals", sf0001, "--as-of", "2034-06-30"])
