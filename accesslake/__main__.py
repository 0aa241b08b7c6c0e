"""Entry point for `python -m accesslake` and `spark-submit`."""

from accesslake.cli import main

if __name__ == "__main__":
    main()
