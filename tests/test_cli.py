"""Tests for the command-line interface."""

import json

from loanloom.cli import build_parser, discover_jobs, main


def test_every_job_is_a_documented_subcommand():
    help_text = build_parser().format_help()
    assert all(
        name in help_text and job.__doc__ for name, job in discover_jobs().items()
    )
    assert "history" not in discover_jobs()
