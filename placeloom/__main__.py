"""Command-line entry point for `python -m placeloom`."""

from placeloom.cli import main

main()
