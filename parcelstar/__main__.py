"""CLI entry point for `python -m parcelstar` and `spark-submit parcelstar/__main__.py`."""

from parcelstar.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
