"""Entry point for `python -m wafsift` and `spark-submit`."""

from wafsift.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
