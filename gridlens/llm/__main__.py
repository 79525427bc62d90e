"""Command-line interface for the text jobs: ``python -m gridlens.llm JOB DATA_DIR [options]``."""

from gridlens.cli import main
from gridlens.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
