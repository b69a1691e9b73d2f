"""Test the command-line interface."""

import pytest

from hazeline.cli import available_jobs, main
from hazeline.sources.tables import read_table


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(f"  {name}\n" in help_text for name in available_jobs())
