import pytest

from terrace.__main__ import main


def test_bronze_flow_from_the_command_line(spark, sf001, tmp_dir, capsys):
    assert main(["flow", "bronze", "--source", sf001, "--lake", tmp_dir + "/lake", "--audit", tmp_dir + "/audit"]) == 0
    out = capsys.readouterr().out.strip().split("\t")
    assert out[:4] == ["bronze", "1", "bronze_load", "success"] and int(out[4]) > 0
    assert spark.read.parquet(tmp_dir + "/audit").where("event = 'PIPELINE_END'").count() == 1


def test_rules_fail_with_status_one(spark, sf001, tmp_dir):
    assert main(["rules", "--source", sf001, "--report", tmp_dir + "/report"]) == 1
    assert spark.read.parquet(tmp_dir + "/report").count() == 33


def test_unknown_flow_is_refused(spark, sf001, tmp_dir):
    with pytest.raises(SystemExit):
        main(["flow", "nightly", "--source", sf001, "--lake", tmp_dir + "/lake"])
