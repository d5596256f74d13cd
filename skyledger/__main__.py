"""CLI entry point. Run `python -m skyledger` or pass this file to `spark-submit`."""

from skyledger.cli import main

main()
