"""CLI entry point for ``python -m boxsift`` and spark-submit."""

from boxsift.cli import main

main()
