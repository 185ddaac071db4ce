"""CLI entry point. Run with ``python -m daybook``, or pass this file to ``spark-submit``."""

from daybook.cli import main

raise SystemExit(main())
