"""Run a job with ``python -m shelfmark`` or by passing this file to ``spark-submit``."""

from shelfmark.cli import main

if __name__ == "__main__":
    main()
