"""CLI entry point for the corpus jobs."""

from loanloom.cli import main
from loanloom.llm import jobs

if __name__ == "__main__":
    raise SystemExit(main(modules=[jobs]))
