"""Entry point for `python -m wardpost` and spark-submit."""

from wardpost.cli import main

if __name__ == "__main__":
    main()
