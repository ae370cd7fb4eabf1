"""CLI entry point for ``python -m tidegate`` and spark-submit."""

from tidegate.cli import main

raise SystemExit(main())
