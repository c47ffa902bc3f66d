"""Entry point for the daily job, run with `python -m windrow` or `spark-submit`."""

from windrow.cli import main

if __name__ == "__main__":
    main()
