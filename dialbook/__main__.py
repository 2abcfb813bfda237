"""CLI entry point for ``python -m dialbook`` and ``spark-submit``; requires no installation."""

import sys

from dialbook.cli import run_job, sales_data

if __name__ == "__main__":
    sys.exit(sales_data(sys.argv[2:]) if sys.argv[1:2] == ["sales-data"] else run_job())
