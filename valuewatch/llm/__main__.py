"""Command-line entry point for corpus jobs: `python -m valuewatch.llm JOB DATA_DIR [options]`."""

from __future__ import annotations

import sys
from collections.abc import Sequence

from valuewatch import cli
from valuewatch.catalog import get_module_jobs
from valuewatch.llm import jobs

JOBS = get_module_jobs(jobs)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the corpus job named in `argv`."""
    return cli.main(argv, JOBS)


if __name__ == "__main__":
    sys.exit(main())
