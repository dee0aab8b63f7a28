"""Entry point for ``python -m retailmart`` and for spark-submit."""

from retailmart.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
