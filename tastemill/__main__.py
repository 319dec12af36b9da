"""Run a job with `python -m tastemill`, or pass this file to `spark-submit`."""

from tastemill.cli import main

if __name__ == "__main__":
    main()
