import pytest

from arrears.catalog import discover_jobs
from arrears.cli import build_parser


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in discover_jobs())
