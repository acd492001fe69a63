"""Entry point for ``python -m centavo``."""

from centavo.cli import main

raise SystemExit(main())
