from martloom.llm import __main__ as command_line


def test_job_writes_output(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda *_: spark)
    command_line.main(["licenses", str(data_root / "sf0.001"), str(tmp_path / "out")])
    input_df = spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == input_df.count()
