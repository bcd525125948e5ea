"""Entry point for `python -m parcelworth` and for `spark-submit`."""

from parcelworth.cli import main

if __name__ == "__main__":
    main()
