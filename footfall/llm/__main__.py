"""CLI entry point for ``python -m footfall.llm``, with one command per corpus job."""

from footfall.catalog import get_module_jobs
from footfall.cli import main
from footfall.llm import jobs

if __name__ == "__main__":
    main(commands=get_module_jobs(jobs))
