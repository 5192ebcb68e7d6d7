"""The command line builds a release and fails validation with exit status 1."""

from __future__ import annotations

import tempfile

from nutrispark import cli

from .feed_rows import base_fixture


def test_build_then_validate(spark):
    folder = tempfile.mkdtemp(prefix="cli-")
    base_fixture(spark).write.parquet(f"{folder}/feed")
    assert cli.main(["build", f"{folder}/feed", f"{folder}/releases"]) == 0
    # three foods fail the expected release sizes, so the verdict is a failure
    assert cli.main(["validate", f"{folder}/releases"]) == 1
    assert cli.main(["validate", f"{folder}/nothing-here"]) == 1
