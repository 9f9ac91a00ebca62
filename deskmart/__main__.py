"""CLI entry point for `python -m deskmart`."""

from deskmart.cli import main

if __name__ == "__main__":
    main()
