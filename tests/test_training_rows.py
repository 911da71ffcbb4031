"""Test that training data cleaning stays JIT-compilable regardless of session configuration."""

from loanloom.plans import inputs

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"


def test_cleaning_caps_codegen_method_size_at_jit_limit(untuned, data_dir, monkeypatch):
    limits = []
    monkeypatch.setattr(
        inputs,
        "clean_strictly",
        lambda df, _: limits.append(untuned.conf.get(HUGE_METHOD_LIMIT_KEY)) or df,
    )
    inputs.load_training_rows(untuned, data_dir)
    assert limits == ["8000"]
    assert untuned.conf.get(HUGE_METHOD_LIMIT_KEY, None) is None
