"""The entry point for ``python -m salesmart`` and for spark-submit."""

from salesmart.cli import main

raise SystemExit(main())
