"""Entry point for ``python -m cohortstats`` and for spark-submit."""

from cohortstats.cli import main

if __name__ == "__main__":
    main()
