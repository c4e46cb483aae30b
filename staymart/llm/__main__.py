"""CLI entry point for the corpus jobs: `python -m staymart.llm <job> <data_dir> [options]`."""

from staymart import cli
from staymart.llm import jobs

if __name__ == "__main__":
    cli.main(offered=cli.get_module_jobs(jobs))
