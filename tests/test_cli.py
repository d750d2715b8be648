"""The command line writes the summary and details and honours its options."""

import os
import tempfile

from grantscope import cli


def test_cli_runs_roles_only_with_threshold(spark, sf001, capsys):
    out = tempfile.mkdtemp(prefix="cli-out-")
    store = tempfile.mkdtemp(prefix="cli-store-")
    assert cli.main(["--exports", sf001, "--output", out, "--roles-only", "--threshold", "30",
                     "--store", store, "--digest", "--master", spark.sparkContext.master]) == 0
    session = spark
    summary = session.read.parquet(os.path.join(out, "summary")).collect()
    assert summary and all(r.total_users_audited == 0 for r in summary)
    details = session.read.parquet(os.path.join(out, "details"))
    assert details.filter("entity_type = 'User'").count() == 0
    assert os.path.isdir(os.path.join(store, "latest"))
    assert "Roles audited:" in capsys.readouterr().out
