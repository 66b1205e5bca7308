"""CLI entry point: ``python -m arrears JOB --tables FOLDER [--output FOLDER] [options]``."""

from arrears.cli import main

main()
