"""CLI entry point: `python -m loanloom JOB DATA_DIR [options]`."""

from loanloom.cli import main

raise SystemExit(main())
