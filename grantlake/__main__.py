"""CLI entry point for ``python -m grantlake`` and ``spark-submit``."""

from grantlake.cli import main

main()
